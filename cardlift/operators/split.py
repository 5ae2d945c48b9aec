"""Exact-size stratified holdout split, reproducible for a seed."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.operators.ranking import global_row_number
from cardlift.session import ensure_checkpoint_dir


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Train rows per class: floor shares of n_train, leftovers to the largest fractional parts."""
    n = sum(counts.values())
    n_test = math.ceil(round(test_share * n, 9))
    n_train = n - n_test
    exact = {k: n_train * c / n for k, c in counts.items()} if n else {}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = n_train - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[k] += 1
    return quota


def seeded_ranks(df: DataFrame, group: str, key: str, seed: int) -> tuple[DataFrame, dict[int, int]]:
    """Number the rows of each group 1..n in a seeded random order, as ``_within``; returns the group sizes too.

    The order is that of a seeded hash of ``key`` (then the key), so it depends on neither
    the order nor the partitioning of the rows. It is a global partitioned rank: no group
    is gathered into one task. ``group`` holds few distinct integers; their counts are the
    only figures collected.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Counted, sampled for the order and then sorted: work the rows out once for all three.
    df = df.checkpoint(eager=True)
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(group).count().collect()}
    before, total = {}, 0
    for k in sorted(counts):
        before[k] = total
        total += counts[k]
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked, _ = global_row_number(df.withColumn("_h", h), [F.col(group), F.col("_h"), F.col(key)], out="_r")
    return ranked.withColumn("_within", F.col("_r") - _by_group(before, group)).drop("_h", "_r"), counts


def _by_group(values: dict[int, int], group: str) -> Column:
    """The value of each row's group."""
    if not values:
        return F.lit(0)
    return F.element_at(F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair]), F.col(group).cast("int"))


def random_share(df: DataFrame, group: str, key: str, share: float, seed: int) -> DataFrame:
    """Add ``drawn``: true for exactly ceil(share * n) rows of each group of n, drawn at random.

    The share is taken as its decimal text, so 0.2 of 5 rows is one row.
    """
    ranked, counts = seeded_ranks(df, group, key, seed)
    quota = {k: math.ceil(Fraction(str(share)) * n) for k, n in counts.items()}
    return ranked.withColumn("drawn", F.col("_within") <= _by_group(quota, group)).drop("_within")


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test': test is ceil(test_share * n) rows with the class shares kept.

    Within a class, rows are in the random order of ``seeded_ranks`` and the first quota
    rows train.
    """
    ranked, counts = seeded_ranks(df, label, key, seed)
    trains = F.col("_within") <= _by_group(class_quotas(counts, test_share), label)
    return ranked.withColumn("split", F.when(trains, F.lit("train")).otherwise(F.lit("test"))).drop("_within")
