"""Summary statistics, frequency tables and two-way tables with margins."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.operators.ranking import global_running_total


def _pname(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "")


def describe_aggs(value: str | Column, percentiles: list[float], names: list[str] | None = None) -> list[Column]:
    """Aggregates n, mean, sample std, min, the percentiles and max of the non-null values.

    Percentiles interpolate linearly at position q(n-1), as pandas does. The
    exact ``percentile`` aggregate keeps one counter per distinct value, so use
    it for bounded domains such as day counts; for wide numeric domains see
    ``exact_quantiles``.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    names = names or [_pname(p) for p in percentiles]
    aggs = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min")]
    aggs += [F.percentile(v, F.lit(p)).alias(nm) for p, nm in zip(percentiles, names)]
    aggs.append(F.max(v).alias("max"))
    return aggs


def describe(
    df: DataFrame,
    value: str | Column,
    percentiles: list[float],
    group_cols: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """describe_aggs per group (or over all rows)."""
    grouped = df.groupBy(*group_cols) if group_cols else df
    return grouped.agg(*describe_aggs(value, percentiles, names))


def rows_to_long(wide: DataFrame, entries: list[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    """Turn named expressions over each wide row into (name, value) rows, without a join."""
    structs = [F.struct(F.lit(n).alias(name_col), e.alias(value_col)) for n, e in entries]
    return wide.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")


def exact_quantiles(
    df: DataFrame, value: str, percentiles: list[float], group_cols: list[str] | None = None, names=None, interpolate: bool = True
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group, from counts of each distinct value.

    Equal values are counted before any row is shuffled, and only the counts are sorted
    and added up over all partitions, so no task ever holds a whole group. The value at
    a position is the smallest one whose running count goes beyond it; the values on
    either side of q(n-1) are interpolated. Without ``interpolate`` the result is the
    ceil(q n)-th smallest value itself. Null values are ignored; a group with no values
    is absent.
    """
    group_cols = group_cols or []
    names = names or [_pname(p) for p in percentiles]
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("_v").asc()]
    summed, total = global_running_total(counts, order, "_c", out="_end")
    if group_cols:
        sizes = summed.groupBy(*group_cols).agg(F.min(F.col("_end") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
        sizes = sizes.withColumnsRenamed({c: f"_of_{c}" for c in group_cols})
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols])
        summed = summed.join(sizes, same)
    else:
        summed = summed.withColumns({"_start": F.lit(0), "_n": F.lit(total)})

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_end") - F.col("_start") > position, F.col("_v")))

    if not interpolate:
        ranks = [F.ceil(F.lit(Decimal(str(p))) * F.col("_n")) for p in percentiles]
        return summed.groupBy(*group_cols).agg(*[value_at(rank - F.lit(1)).alias(nm) for rank, nm in zip(ranks, names)])
    positions = [F.lit(p) * (F.col("_n") - F.lit(1)) for p in percentiles]
    sides = [agg for i, at in enumerate(positions) for agg in (
        value_at(F.floor(at)).alias(f"_lo{i}"), value_at(F.ceil(at)).alias(f"_hi{i}"), F.first(at - F.floor(at)).alias(f"_w{i}"))]
    between = [(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_w{i}")).alias(nm) for i, nm in enumerate(names)]
    return summed.groupBy(*group_cols).agg(*sides).select(*group_cols, *between)


def merge_rows(frames: list[DataFrame], keys: list[str] | None = None) -> DataFrame:
    """Combine frames that hold different columns of the same rows (one row per key, or one row).

    A union with the missing columns left null, then one aggregate taking each
    column's non-null value: no join, and no constant-key pairing.
    """
    keys = keys or []
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for c in unioned.columns if c not in keys]
    aggs = [F.max(F.col(c)).alias(c) for c in cols]
    return unioned.groupBy(*keys).agg(*aggs) if keys else unioned.agg(*aggs)


def crosstab_with_margins(df: DataFrame, a: Column, b: Column, out: str, a_values: tuple[str, ...] = (), b_values: tuple[str, ...] = ()) -> DataFrame:
    """Two-way counts of text keys a x b with 'All' margins and the grand total.

    Rows with a null key are dropped. Every pair of values appears, zero counts
    included: the observed ones and those given as ``a_values`` and ``b_values``.
    Without any row only the given values and the totals are left, all zero.
    """
    base = df.select(a.cast("string").alias("_a"), b.cast("string").alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    counts = base.cube("_a", "_b").agg(F.count(F.lit(1)).alias("_n")).select(F.coalesce("_a", F.lit("All")).alias("_a"), F.coalesce("_b", F.lit("All")).alias("_b"), "_n")

    def values(column: str, given: tuple[str, ...]) -> Column:
        return F.array_union(F.collect_set(column), F.array(*map(F.lit, (*given, "All"))))

    cells = base.agg(values("_a", a_values).alias("_as"), values("_b", b_values).alias("_bs"))
    cells = cells.select(F.explode("_as").alias("_a"), "_bs").select("_a", F.explode("_bs").alias("_b"))
    return cells.join(counts, ["_a", "_b"], "left").select("_a", "_b", F.coalesce("_n", F.lit(0)).cast("long").alias(out))


def standardized_mean_difference(df: DataFrame, group_col: str, treated, control, metrics: list[str]) -> DataFrame:
    """(mean_t - mean_c) / sqrt((var_t + var_c) / 2) per metric, sample variances, one pass.

    0 when the denominator is 0; null when a group has fewer than two rows.
    """
    is_t = F.col(group_col) == F.lit(treated)
    is_c = F.col(group_col) == F.lit(control)
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double")
        aggs += [
            F.avg(F.when(is_t, v)).alias(f"{m}_mt"),
            F.avg(F.when(is_c, v)).alias(f"{m}_mc"),
            F.var_samp(F.when(is_t, v)).alias(f"{m}_vt"),
            F.var_samp(F.when(is_c, v)).alias(f"{m}_vc"),
        ]
    rows = []
    for m in metrics:
        den = F.sqrt((F.col(f"{m}_vt") + F.col(f"{m}_vc")) / F.lit(2.0))
        smd = F.when(den == 0, F.lit(0.0)).otherwise((F.col(f"{m}_mt") - F.col(f"{m}_mc")) / den)
        rows.append(F.struct(F.lit(m).alias("metric"), smd.alias("smd")))
    # All metrics come from one aggregated row, so the input is read once.
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
