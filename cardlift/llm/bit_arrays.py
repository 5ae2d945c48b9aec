"""Bloom filters of a fixed size, built and probed with built-in functions.

A filter is one row with an array of 64-bit words. As a scalar subquery it reaches
every task once, so probing needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.llm.storage import keep


def _place(key: Column, seed: int, power: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - power)


def build(keys: DataFrame, power: int, seeds: list[int]) -> Column:
    """A filter of 2**power bits over the column ``key``, with one bit for each seed."""
    places = keys.select(F.explode(F.array(*(_place(F.col("key"), s, power) for s in seeds))).alias("place"))
    filled = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits"))
    words = keys.sparkSession.range(1 << (power - 6)).join(filled, F.col("id") == F.col("word"), "left")
    rows = words.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("rows"))
    return keep(rows.select(F.col("rows.bits").alias("bits"))).scalar()


def holds(words: Column, key: Column, power: int, seeds: list[int]) -> Column:
    """Whether the filter may hold the key; false is certain."""
    found = F.lit(True)
    for seed in seeds:
        place = _place(key, seed, power)
        found = found & (F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), (place.bitwiseAND(F.lit(63))).cast("int")) == 1)
    return found
