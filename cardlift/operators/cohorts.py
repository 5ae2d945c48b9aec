"""Card ownership, treated/control cohorts and pre/post activity panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.operators.range_join import range_join

PHYSICAL = "fisica"
VIRTUAL = "virtual"

# Ownership groups, from both card kinds to neither.
BOTH, PHYSICAL_ONLY, VIRTUAL_ONLY, OTHER = "physical_and_virtual", "physical_only", "virtual_only", "other"
TREATED, CONTROL = "treated", "control"
PRE, POST = "pre", "post"


def holder_summary(cards: DataFrame) -> DataFrame:
    """One row per card holder with ownership flags, group and first issue of each kind.

    A single aggregation over the cards serves ownership, cohorts and
    populations. All cards count, whenever issued (not point-in-time).
    """
    tipo = F.col("tipo")
    is_phys = F.coalesce(tipo == F.lit(PHYSICAL), F.lit(False))
    is_virt = F.coalesce(tipo == F.lit(VIRTUAL), F.lit(False))
    agg = cards.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.bool_or(is_phys).alias("has_physical"),
        F.bool_or(is_virt).alias("has_virtual"),
        F.min(F.when(is_phys, F.col("fecha_emision"))).alias("first_physical_issue"),
        F.min(F.when(is_virt, F.col("fecha_emision"))).alias("first_virtual_issue"),
    )
    group = (
        F.when(F.col("has_physical") & F.col("has_virtual"), F.lit(BOTH))
        .when(F.col("has_physical"), F.lit(PHYSICAL_ONLY))
        .when(F.col("has_virtual"), F.lit(VIRTUAL_ONLY))
        .otherwise(F.lit(OTHER))
    )
    return agg.withColumn("card_group", group)


def card_ownership(cards: DataFrame) -> DataFrame:
    """Per holder: has_physical, has_virtual and the ownership group."""
    return holder_summary(cards).select("cliente_id", "has_physical", "has_virtual", "card_group")


def master_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of the master."""
    return customers.select("cliente_id").where(F.col("cliente_id").isNotNull()).distinct()


def build_cohort(holders: DataFrame, master: DataFrame, control_date, drop_null_anchors: bool = False) -> DataFrame:
    """Treated (both card kinds, at first physical issue) and control (virtual only, at a fixed date).

    Both must be in the master. A treated member whose physical issue dates
    are all null stays, with a null index date and no activity, unless
    ``drop_null_anchors`` removes such members.
    """
    members = holders.join(master, "cliente_id", "left_semi").where(F.col("card_group").isin(BOTH, VIRTUAL_ONLY))
    if drop_null_anchors:
        members = members.where((F.col("card_group") != BOTH) | F.col("first_physical_issue").isNotNull())
    return members.select(
        "cliente_id",
        F.when(F.col("card_group") == BOTH, F.col("first_physical_issue"))
        .otherwise(F.lit(control_date).cast("timestamp"))
        .alias("index_date"),
        F.when(F.col("card_group") == BOTH, F.lit(TREATED)).otherwise(F.lit(CONTROL)).alias("cohort_group"),
    )


def tag_periods(
    cohort: DataFrame, transactions: DataFrame, pre: int = 60, post: int = 60, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each member's transactions labelled 'pre' (days -pre..-1) or 'post' (0..post-1); others dropped.

    ``keep`` names further transaction columns to carry along.
    """
    tx = transactions.select("cliente_id", "transaccion_id", "fecha", "monto", *keep)
    joined = range_join(cohort, tx, "cliente_id", "index_date", "fecha", -pre, post)
    return joined.select(
        "cliente_id",
        "cohort_group",
        "index_date",
        "transaccion_id",
        "fecha",
        "monto",
        F.when(F.col("day_offset") < 0, F.lit(PRE)).otherwise(F.lit(POST)).alias("period"),
        *keep,
    )


def activity(events: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    """Rows, absolute volume (nulls skipped) and distinct timestamps per key.

    Volume is summed as decimal and converted last. Distinct timestamps, not
    calendar days, are the active days.
    """
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}tx_count"),
        F.sum(F.abs(F.col("monto"))).cast("double").alias(f"{prefix}total_amount"),
        F.count_distinct(F.col("fecha")).alias(f"{prefix}active_days"),
    )


def _zero_fill(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}tx_count": F.coalesce(F.col(f"{prefix}tx_count"), F.lit(0)).cast("long"),
            f"{prefix}total_amount": F.coalesce(F.col(f"{prefix}total_amount"), F.lit(0.0)),
            f"{prefix}active_days": F.coalesce(F.col(f"{prefix}active_days"), F.lit(0)).cast("long"),
        }
    )


def pre_period_metrics(cohort: DataFrame, transactions: DataFrame, window: int = 60) -> DataFrame:
    """Per member, activity over days -window..-1 before the index date; zeros when inactive."""
    tx = transactions.select("cliente_id", "transaccion_id", "fecha", "monto")
    events = range_join(cohort.select("cliente_id", "index_date"), tx, "cliente_id", "index_date", "fecha", -window, 0)
    per_member = activity(events, ["cliente_id"], prefix="pre_")
    out = cohort.join(per_member, "cliente_id", "left")
    return _zero_fill(out, "pre_").select(
        "cliente_id", "cohort_group", "index_date", "pre_tx_count", "pre_total_amount", "pre_active_days"
    )


def period_panel(cohort: DataFrame, tagged: DataFrame) -> DataFrame:
    """Exactly two rows per member, 'pre' and 'post', zero-filled where nothing happened.

    The dense grid comes from expanding each member into both periods; no
    cross join with the data.
    """
    grid = cohort.select("cliente_id", "cohort_group", F.explode(F.array(F.lit(PRE), F.lit(POST))).alias("period"))
    per_period = activity(tagged, ["cliente_id", "period"])
    out = grid.join(per_period, ["cliente_id", "period"], "left")
    return _zero_fill(out).select("cliente_id", "cohort_group", "period", "tx_count", "total_amount", "active_days")
