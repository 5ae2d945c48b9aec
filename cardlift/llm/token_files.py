"""Token ids as Arrow stream files of equal-length sequences.

Each file holds the ids of a range of documents, one after the other, cut into
sequences of equal length. A record batch has two fixed-size-list columns: ids
(unsigned, 16 bits where the vocabulary allows) and mask (false where the last
sequence of a file is padded). Sequence i of a batch is a slice of one flat
buffer, so a memory-mapped file gives random access without copying. A second
stream file beside it says where each document begins.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.llm.storage import keep

SEQUENCE = 2048
SEQUENCES_TOGETHER = 256
END_ID = 1
# Encoded words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
# Words of Latin letters that Unicode normalisation leaves alone; tokenizers keep each whole.
PLAIN_WORD = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+").fullmatch
WORDS_TOGETHER = 1000

INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes texts with a tokenizers file, each different word once.

    For tokenizers that drop white space, a text's ids are those of its words, one
    after the other.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else np.uint32
        self.code = np.dtype(self.dtype).char
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        # Which ids close a word, where the vocabulary marks them.
        self.word_ends = np.zeros(1 << 16, dtype=bool) if suffix and self.dtype == np.uint16 else None
        if self.word_ends is not None:
            self.word_ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as packed unsigned integers."""
        known = self.words
        # The tokenizer lower-cases all but its special tokens, which begin with "<|".
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = {w for words in split for w in words}
        # A full stop or comma after an ASCII letter or digit always stands alone.
        ends = [w for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalnum()]
        new.difference_update(ends)
        self._learn(list(new | {part for w in ends for part in (w[:-1], w[-1:]) if part not in known}))
        for w in ends:
            known[w] = known[w[:-1]] + known[w[-1:]]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        plain = [t for t in texts if PLAIN_WORD(t)] if self.word_ends is not None else []
        for start in range(0, len(plain), WORDS_TOGETHER):
            self._learn_plain(plain[start : start + WORDS_TOGETHER])
        others = [t for t in texts if t.encode() not in self.words] if plain else texts
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.words[word.encode()] = array(self.code, coded.ids).tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Learn words of letters alone from one text: each ends at the id that closes a word."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype=self.dtype)
        ends = ((np.flatnonzero(self.word_ends[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) == len(words):
            packed = ids.tobytes()
            for word, start, end in zip(words, [0, *ends], ends):
                self.words[word.encode()] = packed[start:end]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The worker's encoder: tasks that run in it one after the other share the words it knows."""
    return WordEncoder(definition)


def open_output(path: str):
    """A stream that writes a file of any storage that pyarrow reaches."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def open_input(path: str):
    """A file to read: memory-mapped where it is local."""
    store, name = fs.FileSystem.from_uri(path)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them with their mask."""

    def __init__(self, path: str, dtype: type, length: int):
        self.length, self.dtype = length, dtype
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = open_output(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting: list[bytes] = []
        self.held = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.length * SEQUENCES_TOGETHER * np.dtype(self.dtype).itemsize:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        flat = np.frombuffer(b"".join(self.waiting), dtype=self.dtype)
        whole = len(flat) // self.length * self.length
        self.waiting = [flat[whole:].tobytes()]
        self.held = len(self.waiting[0])
        mask = np.ones(whole, dtype=bool)
        if last and whole < len(flat):
            padding = self.length - (len(flat) - whole)
            mask = np.concatenate([np.ones(len(flat), dtype=bool), np.zeros(padding, dtype=bool)])
            flat, whole = np.concatenate([flat, np.zeros(padding, dtype=self.dtype)]), len(flat) + padding
        step = self.length * SEQUENCES_TOGETHER
        for start in range(0, whole, step):
            end = min(whole, start + step)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(c[start:end]), self.length) for c in (flat, mask)]
            self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        self._write(last=True)
        self.stream.close()
        self.sink.close()


def write_documents(docs: DataFrame, tokenizer_file: str, folder: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids below ``folder`` in ascending doc_id order; returns (part, path, n_tokens).

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts
    have only the end id; rows without doc_id come last and rows that share one are
    ordered by text. An empty table writes no file. ``folder`` has to be shared by
    all executors; a task that runs again writes files of its own, and only those
    of the attempt that ended well are listed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        encoder = writer = index = None
        total = 0
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                if encoder is None:
                    encoder = encoder_of(definition.value)
                    writer = SequenceWriter(f"{path}.arrows", encoder.dtype, length)
                    index_file = open_output(f"{path}.index.arrows")
                    index = pa.ipc.new_stream(index_file, INDEX)
                    end = np.array([end_id], dtype=encoder.dtype).tobytes()
                coded = [ids + end for ids in encoder.encode([t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()])]
                sizes = np.array([len(ids) for ids in coded], dtype=np.int64) // np.dtype(encoder.dtype).itemsize
                for ids in coded:
                    writer.add(ids)
                index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(total + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=INDEX))
                total += int(sizes.sum())
        if encoder is not None:
            writer.close()
            index.close()
            index_file.close()
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": path, "n_tokens": total}], schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    order = F.col("doc_id").asc_nulls_last()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return keep(rows.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(write, "part int, path string, n_tokens long"))


def document_ids(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start, ids) of every document of one written file, in order."""
    with open_input(f"{path}.arrows") as data, open_input(f"{path}.index.arrows") as places:
        sequences = (b.column(0).flatten().to_numpy() for b in pa.ipc.open_stream(data))
        held = next(sequences)
        for batch in pa.ipc.open_stream(places):
            for doc_id, start, n in zip(*(c.to_pylist() for c in batch.columns)):
                parts = []
                while n > len(held):
                    parts.append(held)
                    n -= len(held)
                    held = next(sequences)
                parts.append(held[:n])
                held = held[n:]
                yield doc_id, start, np.concatenate(parts) if len(parts) > 1 else parts[0]


def read_documents(written: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

    start counts the ids of all documents before it, in all files; ids_crc32 is the
    checksum of its ids as little-endian 32-bit integers. Each file is read by one
    task. Only the list of files passes through the Spark driver.
    """
    files, before = [], 0
    for part, path, n_tokens in sorted(written.collect()):
        files.append((path, before))
        before += n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for doc_id, start, ids in document_ids(path):
                    rows.append((doc_id, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 10_000:
                        yield made(rows)
                        rows = []
                if rows:
                    yield made(rows)

    def made(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = written.sparkSession
    listed = spark.createDataFrame(files, "path string, first long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
