"""Language identification by prediction by partial matching.

Each language has a tree of the symbols that followed every context of up to three
symbols in its texts. A text's code length under a language is the sum over its
symbols of -log2 of their probability: the count in the longest known context or,
if the symbol is new there, the context's escape probability times the probability
in the next shorter one. The language with the shortest code wins. The counts are
frozen once learned, so a symbol's code length depends on its context alone and is
looked up in a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
# Symbols: 0 for anything but letters, 1 to 26 for a to z, the rest for the bytes of other letters.
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
CONTEXT = 3
GROUP_BYTES = 1 << 21

_SYMBOL = np.zeros(256, dtype=np.uint32)
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 32
_LETTERLIKE = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    """Whether a text has a character of a Unicode letter category; numerals like ² or Ⅷ are none."""
    return any(any(map(str.isalpha, run[0])) for run in _LETTERLIKE.finditer(text))


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each symbol with the three before it, and the n + 1 offsets of the texts.

    Texts are lower-cased, runs of non-letters count as one symbol 0, and each text
    begins in the context of nothing but 0.
    """
    parts = [t.lower().encode() for t in texts]
    data = _SYMBOL[np.frombuffer(b"   " + b"   ".join([*parts, b""]), dtype=np.uint8)]
    begins = np.cumsum([CONTEXT, *(len(p) + CONTEXT for p in parts)])
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 0) | (data[:-1] != 0)
    for k in range(1, CONTEXT + 1):
        keep[begins - k] = True  # the context before each text
    place = np.cumsum(keep) - 1
    data = data[keep]
    codes = data.copy()
    for k in range(1, CONTEXT + 1):
        codes[k:] |= data[:-k] << np.uint32(SYMBOL_BITS * k)
    ends = place[begins - CONTEXT]  # where the context of the next text begins
    inside = np.ones(len(data), dtype=bool)
    inside[(ends[:, None] + np.arange(CONTEXT)).ravel()] = False
    counts = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], counts[ends]


def _grouped(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size > GROUP_BYTES or i + 1 == len(texts):
            yield start, i + 1
            start, size = i + 1, 0


def learn_counts(labelled: DataFrame) -> DataFrame:
    """(lang, code, n): how often each symbol followed each context in the texts of each language.

    ``labelled`` needs text and lang; rows where either is null teach nothing.
    """

    def count(batches):
        for batch in batches:
            langs, texts = np.array(batch.column(1).to_pylist(), dtype=object), batch.column(0).to_pylist()
            for start, end in _grouped(texts):
                codes, offsets = symbols(texts[start:end])
                names, which = np.unique(langs[start:end].astype(str), return_inverse=True)
                of = np.repeat(which.astype(np.uint64), np.diff(offsets)) << np.uint64(32)
                keys, n = np.unique(of | codes, return_counts=True)
                lang = names[(keys >> np.uint64(32)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(lang.tolist(), pa.string()), pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n)], names=["lang", "code", "n"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    return rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class CodeLengths:
    """Bits that each language's context tree spends on every symbol in every context.

    row_of maps a three-symbol context to its row; contexts that no language has
    seen share the row of their last two symbols.
    """

    def __init__(self, langs: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray):
        self.langs = langs
        seen = np.unique(code >> SYMBOL_BITS)
        pairs = SYMBOLS**2
        self.row_of = (np.arange(SYMBOLS**3) % pairs).astype(np.int32)
        self.row_of[seen] = pairs + np.arange(len(seen))
        self.bits = np.empty((pairs + len(seen), SYMBOLS, len(langs)), dtype=np.float32)
        for k in range(len(langs)):
            own, count = code[lang == k], n[lang == k].astype(np.float64)
            shorter = np.full((1, SYMBOLS), 1 / SYMBOLS)
            for order in range(3):
                cells = SYMBOLS ** (order + 1)
                total = np.bincount(own % cells, count, cells).reshape(-1, SYMBOLS)
                longer = np.tile(shorter, (len(total) // len(shorter), 1))
                shorter = self._with_escapes(total, longer)
            self.bits[:pairs, :, k] = -np.log2(shorter)
            total = np.zeros((len(seen), SYMBOLS))
            total[np.searchsorted(seen, own >> SYMBOL_BITS), own % SYMBOLS] = count
            self.bits[pairs:, :, k] = -np.log2(self._with_escapes(total, shorter[seen % pairs]))

    @staticmethod
    def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities in each context; a context's different symbols count as its escapes."""
        different = (counts > 0).sum(axis=1, keepdims=True)
        whole = counts.sum(axis=1, keepdims=True) + different
        escape = np.where(whole > 0, different / np.maximum(whole, 1), 1.0)
        return np.where(counts > 0, counts / np.maximum(whole, 1), escape * shorter)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Code length in bits of each text under each language."""
        codes, offsets = symbols(texts)
        if not len(codes):
            return np.zeros((len(texts), len(self.langs)))
        bits = np.zeros((len(codes) + 1, len(self.langs)), dtype=np.float32)  # the last row ends the last text
        bits[:-1] = self.bits[self.row_of[codes >> SYMBOL_BITS], codes % SYMBOLS]
        out = np.add.reduceat(bits, offsets[:-1], axis=0, dtype=np.float64)
        out[np.diff(offsets) == 0] = 0
        return out


def learn(labelled: DataFrame) -> CodeLengths:
    """Learn from all labelled rows. The counts that reach the Spark driver are bounded by the symbols, not the rows."""
    counts = learn_counts(labelled).toPandas().sort_values(["lang", "code"])
    langs = sorted(counts["lang"].unique())
    return CodeLengths(langs, np.searchsorted(np.array(langs, dtype=object), counts["lang"].to_numpy()) if langs else np.zeros(0, dtype=int), counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def identify(docs: DataFrame, model: CodeLengths) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score.

    score is the chance of lang_pred if every learned language is equally likely
    beforehand. A text that is null or has no letter, or any text if no language
    was learned, gets ``und`` and 0. Equal code lengths go to the first language by
    name. Only text is read; columns already named lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def predict(texts: list[str]) -> tuple[list[str], list[float]]:
        known = shared.value
        langs: list[str] = []
        scores: list[float] = []
        for start, end in _grouped(texts):
            part = texts[start:end]
            bits = known.lengths(part) if known.langs else np.zeros((len(part), 1))
            chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            lettered = [bool(known.langs) and has_letter(t) for t in part]
            langs += [known.langs[b] if ok else UNDETERMINED for b, ok in zip(bits.argmin(axis=1), lettered)]
            scores += [float(c) if ok else 0.0 for c, ok in zip(chance, lettered)]
        return langs, scores

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = predict([t or "" for t in batch.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*(StructField(f.name, f.dataType) for f in docs.schema), StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(add, schema)


def keep_identified(docs: DataFrame, model: CodeLengths) -> DataFrame:
    """The documents whose language can be told; only those without a text or a letter go.

    The same holds if no language was learned, as then no text has a known language.
    """
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)
