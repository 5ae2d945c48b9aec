"""Global ranks without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single partition. Instead rows are range-partitioned and sorted on the rank
order, each partition numbers its own rows, and a running offset from the
partition sizes (one small row per partition) makes the numbers global. The
sorted, numbered rows are checkpointed once so both uses read the same
partitioning even if an executor is lost and range bounds are sampled again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlift.session import ensure_checkpoint_dir

_POS_MASK = (1 << 33) - 1


def global_row_number(
    df: DataFrame, order: list[Column], out: str = "row_number", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number rows 1..n in ``order``, which must be a total order (end it with a unique key).

    Returns the numbered rows and n.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))
    )
    placed, total = _with_offsets(_fixed(tagged), F.count(F.lit(1)))
    numbered = placed.withColumn(out, F.col("_offset") + F.col("_pos") + F.lit(1))
    return numbered.drop("_part", "_pos", "_offset"), total


def global_running_total(df: DataFrame, order: list[Column], weight: str, out: str) -> tuple[DataFrame, int]:
    """Add the sum of ``weight`` over all rows up to and including each one in ``order``, a total order.

    Returns the rows and the sum over all of them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    placed, total = _with_offsets(_fixed(tagged), F.sum(weight))
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn(out, F.col("_offset") + F.sum(weight).over(so_far)).drop("_part", "_offset"), total


def _fixed(tagged: DataFrame) -> DataFrame:
    """Checkpoint rows once, so that every reader sees the same partitioning."""
    tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tagged.checkpoint(eager=True)
    finally:
        tagged.unpersist()


def _with_offsets(fixed: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Add to each row the summed size of all earlier partitions; returns the total as well.

    One row per partition reaches the Spark driver: bounded by the partition count, not by the data.
    """
    offsets, total = [], 0
    for part, n in sorted(tuple(r) for r in fixed.groupBy("_part").agg(size).collect()):
        offsets.append((part, total))
        total += n
    offset_df = fixed.sparkSession.createDataFrame(offsets, "_part int, _offset long")
    return fixed.join(F.broadcast(offset_df), "_part"), total


def quantile_bin(rank: Column, n: int, q: int = 10) -> Column:
    """Bin of rank r among 1..n into q interpolated, right-closed bins: max(1, ceil(q(r-1)/(n-1))).

    Bin sizes follow the rank alone (n=972 puts 98 rows in bin 10); n=1 gives bin 1.
    """
    if n <= 1:
        return F.lit(1).cast("int")
    return F.greatest(F.lit(1), F.ceil(F.lit(q) * (rank - F.lit(1)) / F.lit(n - 1))).cast("int")


def top_k_by_rank(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows whose rank is at most k, in rank order: a filter, never reliant on file order."""
    return df.where(F.col(rank_col) <= F.lit(k)).orderBy(rank_col)
