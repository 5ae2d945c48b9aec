"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the k smallest distinct 64-bit hashes of a text's shingles. The
sketch of a union is the k smallest of both sketches, so parts of a text or of a
corpus can be sketched apart and merged. Two sketches estimate the resemblance
(shared shingles over all), the containment (share of the first text's shingles
that the second has) and one alone the number of distinct shingles. Up to k
distinct shingles the estimates are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.llm import word_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch_hashes(hashes: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes, ascending."""
    n = len(hashes)
    if n > 8 * size:  # hashes are uniform, so few of them can be among the smallest
        low = np.unique(hashes[hashes < np.uint64(int(2**64 * (3 * size / n)))])
        if len(low) >= size:
            return low[:size]
    return np.unique(hashes)[:size]


def sketch_texts(texts: Iterable[bytes], width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Iterator[np.ndarray]:
    """One sketch for each UTF-8 text, in order; a text without words has an empty sketch."""
    for group in word_hashes.chunks(texts):
        hashes, offsets = word_hashes.shingle_hashes(*word_hashes.word_hashes(group), width)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield sketch_hashes(hashes[start:end], size)


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of all shingles of both parts."""
    return np.union1d(a, b)[:size]


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2**64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated shared share of both texts' shingles; two texts without words resemble fully."""
    both = np.sort(np.concatenate([a, b]))
    if not len(both):
        return 1.0
    repeated = both[1:] == both[:-1]
    new = np.concatenate([[True], ~repeated])
    seen = int(np.searchsorted(np.cumsum(new), min(size, int(new.sum())), side="left"))  # place of the last hash that counts
    union = int(new[: seen + 1].sum())
    return int(repeated[: seen + 1].sum()) / union


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    if not len(a):
        return 1.0
    likeness = resemblance(a, b, size)
    shared = likeness * distinct_shingles(merge(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def encode(sketch: np.ndarray) -> str:
    """A sketch as text: its hashes as little-endian bytes in base 64."""
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode("ascii")


def decode(text: str) -> np.ndarray:
    """The sketch that ``encode`` wrote."""
    return np.frombuffer(base64.b64decode(text), dtype="<u8")


def with_next_in_order(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal documents into ranges of doc_id so that each can meet the next one in descending order.

    Returns bucket, again, doc_id, text, grouped by bucket and in descending
    order of doc_id within it. The last row of each bucket (again = true) is a
    copy of the document that follows the bucket: the first of the next range, or
    the first of all after the last range. Only range limits and one id for each
    range pass through the Spark driver; each text is shuffled once.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("place"), "doc_id", "text")
    quantiles = [i / buckets for i in range(1, buckets)]
    limits = ids.select(F.percentile_approx("place", quantiles, 20 * buckets)).first()[0] if quantiles else []
    splits = [float("-inf"), *sorted(set(limits or [])), float("inf")]
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(ids)
        bucket = F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(F.col("range").cast("int"))
    else:
        ranged, bucket = ids, F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(F.lit(0))
    dealt = ranged.select(bucket.alias("bucket"), "doc_id", "text")
    firsts = sorted(dealt.groupBy("bucket").agg(F.max("doc_id").alias("first")).collect(), reverse=True)
    after = {own.bucket: follower.first for own, follower in zip(firsts, [*firsts[1:], *firsts[:1]])}
    heads = docs.sparkSession.createDataFrame([(b, i) for b, i in after.items()], "follows int, head long")
    copies = dealt.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")), "left")  # a row for each range
    places = F.array(F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("again")), F.struct(F.col("follows").alias("bucket"), F.lit(True).alias("again")))
    return (
        copies.withColumn("at", F.explode(F.when(F.col("follows").isNull(), F.slice(places, 1, 1)).otherwise(places)))
        .select("at.bucket", "at.again", "doc_id", "text")
        .repartition(F.col("bucket"))
        .sortWithinPartitions("bucket", "again", F.col("doc_id").desc_nulls_last(), "text")
    )


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


FINGERPRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_shingles double, next_in_edited double"


def fingerprint_edits(docs: DataFrame, width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE, buckets: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited text, and compare both with their neighbours.

    ``docs`` needs doc_id and text; other columns are ignored. The next document
    is the one with the next smaller doc_id; the first follows the last. A null
    text counts as empty, rows without doc_id come last, rows that share a doc_id
    are ordered by text, and an empty table gives an empty result. near_edited and
    near_next estimate the resemblance with the edited text and the next document,
    n_shingles the distinct shingles, and next_in_edited the share of the next
    document's shingles that the edited text has.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), *[(x, pa.float64()) for x in ("near_edited", "near_next", "n_shingles", "next_in_edited")]])

    def pairs(batches):
        """Each document with the text that follows it, in groups of bounded size."""
        before, group, held = None, [], 0
        for batch in batches:
            for bucket, again, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if before and before[0] == bucket and not before[1]:
                    group.append((before[2], before[3], text))
                    held += len(before[3]) + len(text)
                    if held > word_hashes.CHUNK_BYTES:
                        yield group
                        group, held = [], 0
                before = (bucket, again, doc_id, text)
        if group:
            yield group

    def fingerprints(batches):
        for group in pairs(batches):
            changed = [edited(text, following).encode() for _, text, following in group]
            # The text that follows a document is mostly the next document of the group.
            texts = [text.encode() for _, text, _ in group]
            own = list(sketch_texts([*texts, group[-1][2].encode()], width, size))
            new = list(sketch_texts(changed, width, size))
            following = [own[i + 1] if i + 1 == len(group) or group[i + 1][1] == group[i][2] else next(sketch_texts([group[i][2].encode()], width, size)) for i in range(len(group))]
            columns = [
                [doc_id for doc_id, _, _ in group],
                [len(text) for _, text, _ in group],
                [hashlib.sha256(x).hexdigest() for x in changed],
                [encode(x) for x in own[:-1]],
                [encode(x) for x in new],
                [resemblance(a, b, size) for a, b in zip(own, new)],
                [resemblance(a, b, size) for a, b in zip(own, following)],
                [distinct_shingles(a, size) for a in own[:-1]],
                [containment(b, a, size) for a, b in zip(new, following)],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    return with_next_in_order(docs, buckets).mapInArrow(fingerprints, FINGERPRINTS)
