"""Removal of passages that repeat across documents, with prefix-partitioned suffix trees.

A repeat is a run of at least ``window`` consecutive words that also starts in a
document with a smaller doc_id. Finding repeats with one suffix tree over a corpus
would need the corpus in one memory, so suffixes are grouped by a prefix, each
group gets a tree of its own, and the trees' internal nodes at a depth of
``window`` words are the repeats.

The prefix of a window is not its first words but the run of ``ANCHOR_WORDS``
words in it with the smallest hash, its anchor. Equal windows have equal anchors,
and neighbouring windows mostly share theirs, so one short piece of text brings
several suffixes to their tree. Where so many documents share an anchor that its
group would outgrow a task, the prefix is lengthened to the whole window.

Pieces whose anchor occurs in one document only hold no repeat and stay where they
are: a first pass counts the anchors and sets a bit for each repeated one in a
bitmap of fixed size. A full bitmap would let more pieces through, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.llm import word_hashes
from cardlift.llm.storage import keep

WINDOW = 13
ANCHOR_WORDS = 5
# log2 of the bits that tell repeated anchors from others: 16 MB for each executor's worker.
BITMAP_POWER = 27
# The same for anchors whose prefix is lengthened: 1 MB.
CROWDED_POWER = 23
# Documents that may share an anchor before its prefix is lengthened.
CROWDED_DOCUMENTS = 20_000
# Suffixes that meet in one tree.
TREE_SUFFIXES = 1 << 18
# Texts that are read together, so that their own copies needn't be shuffled.
GROUP_BYTES = 1 << 23


class Pieces:
    """Runs of neighbouring windows with one anchor, over a list of texts.

    text, first and count say where the windows start; anchor is their common
    prefix; begin is the place of the first word among all ``words``.
    """

    def __init__(self, texts: list[bytes], window: int):
        self.words, offsets = word_hashes.word_hashes(texts)
        width = min(ANCHOR_WORDS, window)
        n = len(self.words)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        place = np.arange(n) - offsets[:-1][owner]
        starts = np.flatnonzero(place + window <= np.diff(offsets)[owner])
        factors = word_hashes.mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        grams = np.zeros(max(0, n - width + 1), dtype=np.uint64)
        for k in range(width):
            grams += self.words[k : k + len(grams)] * factors[k]
        lowest = self._sliding_minimum(word_hashes.mix(grams), window - width + 1)
        anchors = lowest[starts] if len(starts) else np.zeros(0, dtype=np.uint64)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[starts[1:]] != owner[starts[:-1]])
        heads = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        # Repetitive text has long runs; none gets longer than a window, so that its ends cover it.
        new |= (np.arange(len(starts)) - heads[run] if len(heads) else np.zeros(0, dtype=int)) % window == 0
        heads = np.flatnonzero(new)
        self.begin = starts[heads]
        self.text, self.first, self.anchor = owner[self.begin], place[self.begin], anchors[heads]
        self.count = np.diff(np.append(heads, len(starts)))

    @staticmethod
    def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
        span = 1
        while 2 * span <= width:
            values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
            span *= 2
        rest = width - span
        return values if not rest else np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """doc_id (null: the largest), row_key and text of the rows, in groups of bounded size."""
    for batch in batches:
        ids = batch.column(0).fill_null(2**63 - 1).to_numpy()
        keys, texts = batch.column(1).to_numpy(), batch.column(2).cast(pa.large_binary())
        start, size = 0, 0
        lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy()
        for i, length in enumerate(lengths):
            size += int(length)
            if size > GROUP_BYTES or i + 1 == len(lengths):
                yield ids[start : i + 1], keys[start : i + 1], [t or b"" for t in texts[start : i + 1].to_pylist()]
                start, size = i + 1, 0


def _distinct(anchors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The anchors, each as often as it has different ids."""
    order = np.lexsort([ids, anchors])
    anchors, ids = anchors[order], ids[order]
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1])
    return anchors[new]


def count_anchors(rows: DataFrame, window: int) -> DataFrame:
    """(anchor, documents): in how many documents each anchor occurs."""

    def count(batches):
        for ids, _, texts in _groups(batches):
            pieces = Pieces(texts, window)
            anchors, documents = np.unique(_distinct(pieces.anchor, ids[pieces.text]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(documents)], names=["anchor", "documents"])

    return rows.mapInArrow(count, "anchor long, documents long").groupBy("anchor").agg(F.sum("documents").alias("documents"))


def anchor_bitmap(anchors: DataFrame, power: int) -> np.ndarray:
    """A bitmap of 2**power bits with one set for the top bits of every anchor."""
    place = F.shiftrightunsigned("anchor", 64 - power) + 1  # Spark's bitmap functions count from 1
    filled = anchors.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << power) // 8, dtype=np.uint8)
    for bucket, bits in filled.collect():
        bitmap[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def _has(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = anchors >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)
    return (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _window_hashes(words: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    factors = word_hashes.mix(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(window):
        total += words[at + k] * factors[k]
    return word_hashes.mix(total)


PIECES = "prefix long, doc_id long, row_key long, first int, count int, words binary"


def candidate_pieces(rows: DataFrame, repeated: np.ndarray, crowded: np.ndarray, window: int) -> DataFrame:
    """The pieces that may hold repeats, with their words as 32-bit hashes.

    Of equal pieces among the texts read together only the first document's needs
    a tree. The others are repeats already; they carry no words and an even
    prefix, so a passage that most documents share spreads over all tasks.
    """
    shared = rows.sparkSession.sparkContext.broadcast((repeated, crowded))

    def select(batches):
        for ids, keys, texts in _groups(batches):
            p = Pieces(texts, window)
            picked = np.flatnonzero(_has(shared.value[0], p.anchor))
            long = _has(shared.value[1], p.anchor[picked])
            # A lengthened prefix belongs to one window: its piece falls into single windows.
            times = np.where(long, p.count[picked], 1)
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            piece, long = np.repeat(picked, times), np.repeat(long, times)
            begin, first, count = p.begin[piece] + step, p.first[piece] + step, np.where(long, 1, p.count[piece])
            heads = _window_hashes(p.words, begin, window)
            prefix = np.where(long, heads, p.anchor[piece])
            content = word_hashes.mix(heads + np.uint64(3) * _window_hashes(p.words, begin + count - 1, window)) + count.astype(np.uint64)
            doc, key = ids[p.text[piece]], keys[p.text[piece]]
            order = np.lexsort([doc, content])
            new = np.ones(len(order), dtype=bool)
            new[1:] = content[order][1:] != content[order][:-1]
            lowest = np.empty(len(order), dtype=np.int64)
            lowest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            settled = doc > lowest
            low = p.words.astype(np.uint32)
            words = [None if done else low[b:e].tobytes() for done, b, e in zip(settled.tolist(), begin.tolist(), (begin + count + window - 1).tolist())]
            even = word_hashes.mix(doc.view(np.uint64) + (first.astype(np.uint64) << np.uint64(32)))
            columns = [np.where(settled, even, prefix).view(np.int64), doc, key, first.astype(np.int32), count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(words, pa.binary())], names=["prefix", "doc_id", "row_key", "first", "count", "words"])

    return rows.mapInArrow(select, PIECES)


def _repeated_suffixes(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree cut at its row width and read off its deepest internal nodes.

    The tree is held as its sorted suffixes: neighbours that agree in all words are
    leaves below one node. Returns which suffixes have a smaller document below
    their node, and the place of one suffix, with the smallest document, for each node.
    """
    padded = np.zeros((len(suffixes), suffixes.shape[1] + suffixes.shape[1] % 2), dtype=np.uint32)
    padded[:, : suffixes.shape[1]] = suffixes
    pairs = padded.view(np.uint64)
    order = np.lexsort([docs, *pairs.T[::-1]])
    ranked = pairs[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    firsts = order[np.flatnonzero(new)]
    lowest = np.empty(len(order), dtype=np.int64)
    lowest[order] = docs[firsts][np.cumsum(new) - 1]
    return docs > lowest, firsts


def repeats(pieces: DataFrame, window: int, tree_suffixes: int = TREE_SUFFIXES) -> DataFrame:
    """(doc_id, row_key, first, count): runs of windows that also start in a document with a smaller doc_id.

    Each task reads its prefixes in order and builds a tree for as many of them as
    fit. What fills a tree alone is read in parts: the next part's tree also gets
    one suffix for each node of the one before, with its smallest document.
    """
    names = ["doc_id", "row_key", "first", "count"]

    def trees(batches):
        known = (np.zeros((0, window), dtype=np.uint32), np.zeros(0, dtype=np.int64))
        known_prefix = None
        for batch in batches:
            prefix, doc, key, first, count = (batch.column(i).to_numpy() for i in range(5))
            settled = batch.column(5).is_null().to_numpy(zero_copy_only=False)
            if settled.any():
                yield pa.RecordBatch.from_arrays([pa.array(c[settled]) for c in (doc, key, first, count)], names=names)
            rows = np.flatnonzero(~settled)
            if not len(rows):
                continue
            column = batch.column(5).filter(pa.array(~settled))
            flat = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32)
            prefix, doc, key, first, count = (c[rows] for c in (prefix, doc, key, first, count))
            begin = np.cumsum(count + window - 1) - (count + window - 1)
            total = np.cumsum(count)
            start = 0
            while start < len(rows):
                end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + tree_suffixes, side="right")))
                n = count[start:end]
                row = np.repeat(np.arange(start, end), n)
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                suffixes = flat[(begin[row] + step)[:, None] + np.arange(window)]
                if known_prefix != prefix[start]:
                    known = (known[0][:0], known[1][:0])
                old = len(known[1])
                suffixes, docs = np.concatenate([known[0], suffixes]), np.concatenate([known[1], doc[row]])
                found, nodes = _repeated_suffixes(suffixes, docs)
                known_prefix = prefix[end - 1]
                # The last prefix may go on in the next part.
                open_ = np.concatenate([np.full(old, known_prefix == prefix[start]), prefix[row] == known_prefix])
                nodes = nodes[open_[nodes]]
                known = (suffixes[nodes], docs[nodes])
                hit = found[old:]
                edge = np.ones(len(hit), dtype=bool)
                edge[1:] = (hit[1:] != hit[:-1]) | (row[1:] != row[:-1])
                heads = np.flatnonzero(edge)
                length = np.diff(np.append(heads, len(hit)))
                heads, length = heads[hit[heads]], length[hit[heads]]
                at = row[heads]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[at], key[at], (first[at] + step[heads]).astype(np.int32), length.astype(np.int32))], names=names)
                start = end

    return pieces.repartition("prefix").sortWithinPartitions("prefix", "doc_id").mapInArrow(trees, "doc_id long, row_key long, first int, count int")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, power: int = BITMAP_POWER, crowded_documents: int = CROWDED_DOCUMENTS, tree_suffixes: int = TREE_SUFFIXES
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words of its repeats.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs
    without ASCII white space and stay as they are; the kept ones are joined by one
    space. Repeats are judged on the input, so a passage stays in the document with
    the smallest doc_id that has it. A null text has no words, a text under
    ``window`` words no repeat. Rows with one doc_id count as one document, as do
    those without doc_id, which come after all others. An empty table gives an
    empty result.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order_id"), F.xxhash64("text").alias("row_key"), "text", "doc_id")
    texts = rows.select("order_id", "row_key", "text")
    anchors = keep(count_anchors(texts, window).where("documents > 1"))
    repeated = anchor_bitmap(anchors, power)
    crowded = anchor_bitmap(anchors.where(F.col("documents") > crowded_documents), CROWDED_POWER)
    found = repeats(candidate_pieces(texts, repeated, crowded, window), window, tree_suffixes)
    runs = found.groupBy(F.col("doc_id").alias("order_id"), "row_key").agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def cut(batches):
        for batch in batches:
            out = []
            for text, firsts, counts in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), batch.column(3)):
                words = (text.as_py() or b"").split()
                n = len(words)
                if firsts.is_valid:
                    start, length = firsts.values.to_numpy(), counts.values.to_numpy()
                    change = np.zeros(n + 1, dtype=np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((n, n - len(words), b" ".join(words).decode()))
            n_words, n_removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(runs, ["order_id", "row_key"], "left").select("doc_id", "text", "firsts", "counts").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
