"""Short codes for vectors: one codebook entry for each part of a vector.

Codebooks are fitted in rounds that assign every part to its nearest entry and then
move each entry to the mean of its parts. Each part remembers the few entries that
were closest to it with ordered lower bounds of their distances, one outer bound for
all other entries, and an upper bound for its own entry. Entries move less and less,
so after the first rounds the bounds settle most parts without measuring a distance.
Bounds are floating-point numbers, rounded to the safe side; parts that they leave
open are decided by exact integer distances. The remembered entries are stored with
the vectors between rounds, and their number falls when fewer are needed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.llm.storage import keep, remove_own
from cardlift.session import shared_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 4096
# Remembered entries as a share of all at the start, and their least share later.
FIRST_SHARE, LEAST_SHARE = 4, 8
# The remembered entries may become fewer if those left would have settled this share of the open parts.
SETTLED = 0.99

STORED = "vec_id long, label string, vector array<int>, near array<smallint>, bounds array<float>, error long, totals array<long>"


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to its own entry."""
    return ((x - entries) ** 2).sum(axis=-1)


def nearest(x: np.ndarray, book: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and the next ``width``, with their bounds, from all distances.

    Bounds are one upper bound, a lower bound for each remembered entry, and the outer bound.
    """
    measured = np.stack([_distances(x, entry) for entry in book], axis=1)
    order = np.argsort(measured, axis=1, kind="stable")  # ties go to the lower entry
    roots = np.sqrt(np.take_along_axis(measured, order, axis=1).astype(np.float64))
    outer = roots[:, width + 1] if len(book) > width + 1 else np.full(len(x), np.inf)
    return order[:, : width + 1].astype(np.int16), np.column_stack([_up(roots[:, 0]), _down(roots[:, 1 : width + 1]), _down(outer)])


def reassign(x: np.ndarray, book: np.ndarray, near: np.ndarray, bounds: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Bring ``near`` and ``bounds`` up to date after the entries ``moved``, in place.

    Returns how many remembered entries each row had to measure: 0 where the bounds
    settled it, one more than there are where all entries were measured.
    """
    width = near.shape[1] - 1
    bounds[:, 0] = _up(bounds[:, 0].astype(np.float64) + moved[near[:, 0]])
    bounds[:, 1:-1] = _down(bounds[:, 1:-1].astype(np.float64) - moved[near[:, 1:]])
    bounds[:, -1] = _down(bounds[:, -1].astype(np.float64) - moved.max())
    # rest[:, z]: a bound for all entries but the row's own and the first z remembered ones
    rest = np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1]
    needed = np.zeros(len(x), dtype=np.int64)
    unsure = np.flatnonzero(~(bounds[:, 0] < rest[:, 0]))
    bounds[unsure, 0] = _up(np.sqrt(_distances(x[unsure], book[near[unsure, 0]]).astype(np.float64)))
    clear = bounds[unsure, :1] < rest[unsure]
    needed[unsure] = np.where(clear.any(axis=1), clear.argmax(axis=1), width + 1)
    for z in range(1, width + 1):
        rows = np.flatnonzero(needed == z)
        if len(rows):
            some = near[rows, : z + 1]
            measured = _distances(x[rows, None, :], book[some])
            order = np.lexsort((some, measured), axis=-1)
            roots = np.sqrt(np.take_along_axis(measured, order, axis=1).astype(np.float64))
            near[rows, : z + 1] = np.take_along_axis(some, order, axis=1)
            bounds[rows, 0], bounds[rows, 1 : z + 1] = _up(roots[:, 0]), _down(roots[:, 1:])
    rows = np.flatnonzero(needed > width)
    if len(rows):
        near[rows], bounds[rows] = nearest(x[rows], book, width)
    return needed


class Codebooks:
    """The entries of every part, how far they last moved, and how many each part's vectors remember."""

    def __init__(self, vectors: np.ndarray, parts: int):
        self.books = list(np.moveaxis(vectors.reshape(len(vectors), parts, -1), 1, 0))
        self.moved: list[np.ndarray] = []
        self.kept: list[int] = []
        self.widths = [min(max(1, len(vectors) // FIRST_SHARE), len(vectors) - 1)] * parts

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel()).encode()).hexdigest()

    def move(self, totals: dict[int, int]) -> None:
        """Put each entry on the mean of its parts, rounded down; ``totals`` are laid out as in ``_totals``."""
        self.moved, self.kept, at = [], list(self.widths), 0
        for part, book in enumerate(self.books):
            k, d = book.shape
            sums = np.array([int(totals[at + i]) for i in range(k * (d + 1))], dtype=object).reshape(k, d + 1)
            at += k * (d + 1)
            levels = [int(totals[at + i]) for i in range(self.widths[part] + 2)]
            at += len(levels)
            new = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else list(old) for row, old in zip(sums, book)], dtype=np.int64).reshape(k, d)
            self.moved.append(np.sqrt(_distances(new, book).astype(np.float64)) * (1 + 1e-12))
            self.books[part] = new
            listed = np.cumsum(levels[1:-1])
            if len(listed) and listed[-1]:
                enough = int(np.argmax(listed >= SETTLED * listed[-1])) + 1
                self.widths[part] = min(self.widths[part], max(enough, k // LEAST_SHARE))


def _totals(x: np.ndarray, own: np.ndarray, entries: int, needed: np.ndarray, width: int) -> np.ndarray:
    """Component sums and count of each entry's parts, then how many rows measured 0, 1, ... entries."""
    sums = np.zeros((entries, x.shape[1] + 1), dtype=np.int64)
    np.add.at(sums, own, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
    return np.concatenate([sums.ravel(), np.bincount(needed, minlength=width + 2)])


def _listed(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assign(rows: DataFrame, codes: Codebooks, first: bool, last: bool) -> DataFrame:
    """One pass over the vectors: each batch's first row also carries the batch's totals."""
    books, moved, before, widths = codes.books, codes.moved, codes.kept, codes.widths

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            table = lambda i: batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            x = np.split(table(2).astype(np.int64), len(books), axis=1)
            near_out, bounds_out, totals, error, a, b = [], [], [], np.zeros(n, dtype=np.int64), 0, 0
            for part, book in enumerate(books):
                if first:
                    near, bounds = nearest(x[part], book, widths[part])
                    needed = np.zeros(n, dtype=np.int64)
                else:
                    had = before[part]
                    near, bounds = table(3)[:, a : a + had + 1], table(4)[:, b : b + had + 2]
                    a, b = a + had + 1, b + had + 2
                    outer = bounds[:, widths[part] + 1 :].min(axis=1)  # takes in the entries no longer remembered
                    near, bounds = near[:, : widths[part] + 1].copy(), np.column_stack([bounds[:, : widths[part] + 1], outer])
                    needed = reassign(x[part], book, near, bounds, moved[part])
                if last:
                    error += _distances(x[part], book[near[:, 0]])
                near_out.append(near)
                bounds_out.append(bounds)
                totals.append(_totals(x[part], near[:, 0], len(book), needed, widths[part]))
            sums = pa.array([np.concatenate(totals).tolist(), *[None] * (n - 1)], pa.list_(pa.int64()))
            columns = [*batch.columns[:3], _listed(np.hstack(near_out), pa.int16()), _listed(np.hstack(bounds_out), pa.float32()), pa.array(error), sums]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "near", "bounds", "error", "totals"])

    return rows.mapInArrow(assign, STORED)


def integer_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """(vec_id, label, vector) with integer components, for the rows whose vectors have only finite ones."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where(F.col("embedding").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = -(-longest // parts) * parts
    most = min(2**31 - 1, isqrt((2**63 - 1) // max(1, length)) // 2)  # no distance then exceeds 64 bits
    rounded = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(most)), F.lit(-most)).cast("int"))
    return kept.select("vec_id", "label", F.concat(rounded, F.array_repeat(F.lit(0), F.lit(length) - F.size("embedding"))).alias("vector"))


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Fit codebooks on all vectors and encode them: (vec_id, label, codes, error), and the codebooks.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored. Rows
    whose embedding is null or holds a null, NaN or infinite component are dropped.
    Components are rounded down to multiples of 1/4096 and counted in these; where a
    distance could exceed 64 bits (beyond +-46,000 for 64 components) they count as
    that bound. Shorter vectors, and lengths that ``parts`` does not divide, are
    filled up with zeros. The first codebooks are the vectors with the smallest
    vec_ids, so fewer vectors than ``entries`` give fewer entries. Ties go to the
    lower entry, repeated rows count each time, and ``error`` is the squared distance
    to the chosen entries. Without vectors the result is empty and has no codebooks.
    """
    spark = vectors.sparkSession
    if not 2 <= entries <= 1 << 15:
        raise ValueError("a codebook has from 2 to 32,768 entries")
    rows = integer_vectors(vectors, parts)
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, label string, codes array<smallint>, error long"), None
    codes = Codebooks(np.array([r.vector for r in start], dtype=np.int64), parts)
    folder = f"{shared_dir(spark)}/cardlift-codes/{uuid.uuid4().hex}"
    for k in range(rounds + 1):
        _assign(rows, codes, k == 0, k == rounds).write.parquet(f"{folder}/{k}")
        rows = spark.read.schema(STORED).parquet(f"{folder}/{k}")
        if k:
            remove_own(spark, f"{folder}/{k - 1}")
        if k < rounds:
            sums = rows.where("totals IS NOT NULL").select(F.posexplode("totals").alias("place", "total"))
            codes.move({r.place: r.total for r in sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()})
    first = np.cumsum([1, *(w + 1 for w in codes.widths[:-1])]).tolist()
    return rows.select("vec_id", "label", F.array(*(F.element_at("near", place) for place in first)).alias("codes"), "error"), codes


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all vectors of the same label; vectors without one count as one label."""
    # Stored, so that the join shuffles both sides itself and can split a label that many vectors share.
    sums = keep(encoded.groupBy(F.col("label").alias("sum_label")).agg(F.sum(F.col("error").cast("decimal(20,0)")).try_cast("long").alias("label_error")))
    return encoded.join(sums, encoded["label"].eqNullSafe(sums["sum_label"])).drop("sum_label")
