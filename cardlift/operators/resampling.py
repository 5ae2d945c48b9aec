"""Ranking quality under redrawn customers, for confidence intervals, in one pass over sorted rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose weights are held at once: 512 rows of 1,000 draws take 4 MB.
CHUNK_ROWS = 512
# A count of ten or more has a chance of one in ten million and is taken as nine.
POISSON_BOUNDS = np.array([2.0**53 * math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(9)]).astype(np.uint64)


def redrawn_weights(units: np.ndarray, draws: int) -> np.ndarray:
    """How often each unit comes up in each draw: a row per unit, Poisson with mean one.

    ``units`` holds 64-bit hashes of the units; a count depends on its hash and the
    draw's number alone, so every row of a unit gets the same one wherever it is read.
    Column 0 is one throughout and stands for the data as they are.
    """
    with np.errstate(over="ignore"):
        z = units.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    counts = np.searchsorted(POISSON_BOUNDS, z >> np.uint64(11), side="right")
    return np.hstack([np.ones((len(units), 1)), counts])


class _Stretch:
    """Positives, negatives and won pairs of a stretch of ascending scores, each for every draw."""

    def __init__(self, width: int):
        self.positives, self.negatives, self.wins = np.zeros((3, width))

    def add(self, positives: np.ndarray, negatives: np.ndarray, wins: np.ndarray | float | None = None) -> None:
        """Append higher scores, one row each; a positive wins over lower negatives and half over equal ones."""
        below = self.negatives + np.cumsum(negatives, axis=0) - negatives
        self.wins += (positives * below).sum(axis=0) + (positives * negatives / 2 if wins is None else wins).sum(axis=0)
        self.positives += positives.sum(axis=0)
        self.negatives += negatives.sum(axis=0)


def _partition_sums(batches: Iterable[pd.DataFrame], draws: int) -> Iterator[tuple[int, float | None, list[np.ndarray]]]:
    """Sums over one sorted partition: its lowest score, the scores between, its highest, and the top rows.

    The outer scores stay apart because neighbouring partitions may hold more rows of them.
    """
    width = draws + 1
    lowest, last, between, top = None, None, _Stretch(width), np.zeros((2, width))
    for batch in batches:
        for at in range(0, len(batch), CHUNK_ROWS):
            rows = batch.iloc[at : at + CHUNK_ROWS]
            weights, label = redrawn_weights(rows["unit"].to_numpy(), draws), rows["label"].to_numpy(dtype=float)[:, None]
            is_top = rows["is_top"].to_numpy(dtype=float)[:, None]
            top += (weights * label * is_top).sum(axis=0), (weights * is_top).sum(axis=0)
            scores, starts = np.unique(rows["score"].to_numpy(), return_index=True)
            sums = np.stack([np.add.reduceat(weights * label, starts), np.add.reduceat(weights * (1 - label), starts)])
            if last and last[0] == scores[0]:
                sums[:, 0] += last[1]
            elif last:
                scores, sums = np.append(last[0], scores), np.concatenate([last[1][:, None], sums], axis=1)
            last = (scores[-1], sums[:, -1].copy())
            closed = sums[:, :-1]
            if lowest is None and closed.shape[1]:
                lowest, closed = (scores[0], closed[:, 0].copy()), closed[:, 1:]
            between.add(*closed)
    if lowest:
        yield 0, lowest[0], [*lowest[1]]
        yield 1, None, [between.positives, between.negatives, between.wins]
    if last:
        yield 2, last[0], [*last[1]]
        yield 3, None, [*top]


def redrawn_quality(
    df: DataFrame, score: str, label: str, unit: str, is_top: str, draws: int = 1000, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """AUC and the positive rate of the marked top rows, for the data and for each draw of units.

    Element 0 of both arrays is the figure of the data themselves; the others are those
    of ``draws`` redrawn tables, in which every unit comes with all its rows. Undefined
    figures are NaN. Rows are sorted over the cluster, equal scores may span tasks, and
    each task returns four rows of sums, whose size depends on ``draws`` alone.
    ``df`` must give the same rows when it is read again, and its scores must not be null.
    """
    rows = df.select(
        F.col(score).cast("double").alias("score"),
        F.col(label).cast("int").alias("label"),
        F.xxhash64(F.lit(seed), F.col(unit)).alias("unit"),
        F.col(is_top).cast("int").alias("is_top"),
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        found = [(part, place, value, np.concatenate(sums).tobytes()) for place, value, sums in _partition_sums(batches, draws)]
        yield pd.DataFrame(found, columns=["part", "place", "score", "sums"])

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "score", "unit").sortWithinPartitions("score")
    sums = ordered.mapInPandas(summarise, "part int, place int, score double, sums binary").collect()

    whole, top, tied = _Stretch(draws + 1), np.zeros((2, draws + 1)), None
    for row in sorted(sums, key=lambda r: (r.part, r.place)):
        values = np.frombuffer(row.sums).reshape(-1, draws + 1)
        if row.place == 3:
            top += values
        elif tied and row.place != 1 and row.score == tied[0]:
            tied = (tied[0], tied[1] + values)
        else:
            if tied:
                whole.add(*tied[1][:, None])
            tied = (row.score, values) if row.place != 1 else None
            if row.place == 1:
                whole.add(*values[:, None])
    if tied:
        whole.add(*tied[1][:, None])
    with np.errstate(invalid="ignore", divide="ignore"):
        return whole.wins / (whole.positives * whole.negatives), top[0] / top[1]
