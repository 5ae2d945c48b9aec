"""SentencePiece encoding and decoding with an agenda of symbol pairs.

For merge-type vocabularies a text starts as single characters. An agenda holds
every pair of neighbouring symbols whose union is in the vocabulary; the pair with
the highest score, the leftmost among equals, is merged until none is left. What is
not in the vocabulary then falls back to its bytes. The sentencepiece library
encodes each Arrow batch too; where it ever disagrees its ids are returned and the
row says so.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from functools import lru_cache
from itertools import chain
from math import inf

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Encoded words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
# Longer words are rare and not remembered.
REMEMBERED_LENGTH = 64
ROWS_TOGETHER = 500
# Longest word whose agenda is a plain list.
SHORT_WORD = 40


class PieceEncoder:
    """Encodes texts with the merge-type vocabulary of a serialized sentencepiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.library
        ids = range(p.get_piece_size())
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) for i in ids]
        self.pieces = {p.id_to_piece(i): (-p.get_score(i), i) for i in ids if not special[i]}
        self.cost = {piece: cost for piece, (cost, _) in self.pieces.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            self.split = lambda text: [text]  # merges may cross words
        else:
            self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.words: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one word: merges never cross its ends."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        ids: list[int] = []
        for s in symbols:
            found = self.pieces.get(s)
            ids += (found[1],) if found else [self.bytes[b] for b in s.encode()]
        return tuple(ids)

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a plain list by place, which beats a heap while it is short."""
        cost, symbols = self.cost.get, list(word)
        agenda = [cost(a + b, inf) for a, b in zip(symbols, symbols[1:])]
        while agenda:
            best = min(agenda)
            if best == inf:
                break
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], inf)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], inf)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, with links between the symbols that are left."""
        cost, symbols, n = self.cost.get, list(word), len(word)
        agenda = [(cost(symbols[i] + symbols[i + 1], inf), i, i + 1, 2) for i in range(n - 1)]
        agenda = [pair for pair in agenda if pair[0] < inf]
        heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            _, left, right, length = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != length:
                continue  # one of them has been merged meanwhile
            symbols[left], symbols[right] = a + b, ""
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
            for first, second in ((before[left], left), (left, follower)):
                if first >= 0 and second < n:
                    both = symbols[first] + symbols[second]
                    if both in self.cost:
                        heappush(agenda, (self.cost[both], first, second, len(both)))
        return [s for s in symbols if s]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without an end id."""
        known, out = self.words, []
        for word in self.split(SPACE + text.replace(" ", SPACE)) if text else []:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return list(chain.from_iterable(out))


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The worker's encoder: tasks that run in it one after the other share the words it knows."""
    return PieceEncoder(model)


def model_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded, agrees) for every document.

    ids ends with the model's end id; decoded is the library's text for these ids,
    and agrees says that the library gives the same ids. ``docs`` needs doc_id and
    text; other columns are ignored. A null or empty text has only the end id;
    repeated rows and null ids stay. The model is read once by the Spark driver and
    sent to the tasks, so only the driver needs the file.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        library, end = encoder.library, encoder.library.eos_id()
        for whole in batches:
            for start in range(0, len(whole), ROWS_TOGETHER):
                batch = whole.slice(start, ROWS_TOGETHER)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = [encoder.encode(t) for t in texts]
                expected = library.encode(texts, num_threads=1)
                agrees = [a == b for a, b in zip(ids, expected)]
                ids = [[*b, end] for b in expected] if not all(agrees) else [[*a, end] for a in ids]
                decoded = library.decode(ids, num_threads=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string()), pa.array(agrees)], names=["doc_id", "ids", "decoded", "agrees"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>, decoded string, agrees boolean")
