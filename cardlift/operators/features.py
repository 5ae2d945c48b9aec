"""Labelled and candidate populations and their point-in-time features.

Each row carries its own reference date; only events strictly before it
count, so adding events at or after the reference date changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlift.functions.time import whole_days_between
from cardlift.operators.cohorts import BOTH, PHYSICAL, VIRTUAL_ONLY
from cardlift.operators.range_join import range_join

NUMERIC_FEATURES = ["tx_count", "total_amount", "active_days", "avg_amount", "recency_days", "age", "tenure_days"]
CATEGORICAL_FEATURES = ["ciudad", "canal_adquisicion"]
# Channel value used when the customer's acquisition channel is unknown.
UNKNOWN_CHANNEL = "desconocido"
# Birth dates before this are treated as data errors.
EARLIEST_BIRTH = "1900-01-01"


def registrations(customers: DataFrame) -> DataFrame:
    """Earliest non-null registration time per customer."""
    return customers.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.min("fecha_registro").alias("registration")
    )


def labelled_physical_cards(
    cards: DataFrame, holders: DataFrame, master: DataFrame, customers: DataFrame, window: int = 30
) -> DataFrame:
    """Physical cards with an issue time of master customers holding both kinds, labelled.

    target is 1 when activation comes 0..window whole days after issue, else 0
    (null and negative delays included). Carries the eligibility inputs and is
    not yet filtered by them.
    """
    both = holders.where(F.col("card_group") == BOTH).select("cliente_id", F.col("first_virtual_issue").alias("virtual_first"))
    phys = cards.where((F.col("tipo") == PHYSICAL) & F.col("fecha_emision").isNotNull() & F.col("cliente_id").isNotNull())
    rows = phys.join(both, "cliente_id").join(master, "cliente_id", "left_semi").join(registrations(customers), "cliente_id", "left")
    delay = whole_days_between(F.col("fecha_activacion"), F.col("fecha_emision"))
    return rows.select(
        "cliente_id",
        "tarjeta_id",
        F.col("fecha_emision").alias("reference_date"),
        F.coalesce(delay.between(0, window), F.lit(False)).cast("int").alias("target"),
        delay.alias("delay"),
        "virtual_first",
        "registration",
    )


def candidate_rows(holders: DataFrame, master: DataFrame, customers: DataFrame, scoring_date) -> DataFrame:
    """Virtual-only master customers at the scoring date, before the eligibility filter."""
    vo = holders.where(F.col("card_group") == VIRTUAL_ONLY).select("cliente_id", F.col("first_virtual_issue").alias("virtual_first"))
    rows = vo.join(master, "cliente_id", "left_semi").join(registrations(customers), "cliente_id", "left")
    return rows.select(
        "cliente_id", F.lit(scoring_date).cast("timestamp").alias("reference_date"), "virtual_first", "registration"
    )


def eligible(rows: DataFrame) -> DataFrame:
    """Rows whose first virtual card and registration both exist at or before the reference date."""
    return rows.where(
        F.coalesce(F.col("virtual_first") <= F.col("reference_date"), F.lit(False))
        & F.coalesce(F.col("registration") <= F.col("reference_date"), F.lit(False))
    )


def transaction_features(
    base: DataFrame,
    transactions: DataFrame,
    keys: list[str],
    window: int = 60,
    fixed_reference=None,
    active_days: str = "timestamps",
) -> DataFrame:
    """Activity over days -window..-1 before each row's reference date.

    tx_count, total_amount and avg_amount of absolute amounts (nulls skipped),
    active_days, recency_days of the latest event. A row without events gets
    zeros and recency window+1. ``active_days`` counts distinct event
    timestamps by default, or distinct UTC calendar days with
    ``"calendar_days"``; ``"both"`` counts calendar days there and timestamps in
    ``active_timestamps``. ``fixed_reference`` (the same date for every row)
    prunes transactions by literal bounds first.
    """
    if active_days not in ("timestamps", "calendar_days", "both"):
        raise ValueError("active_days is 'timestamps', 'calendar_days' or 'both'")
    active = {"active_days": F.col("fecha") if active_days == "timestamps" else F.to_date("fecha")}
    if active_days == "both":
        active["active_timestamps"] = F.col("fecha")
    tx = transactions.select("cliente_id", "fecha", "monto")
    bounds = None
    if fixed_reference is not None:
        ref = F.lit(fixed_reference).cast("timestamp")
        bounds = (ref - F.expr(f"INTERVAL {window} DAYS"), ref)
    anchors = base.select(*keys, *([] if "cliente_id" in keys else ["cliente_id"]), "reference_date")
    events = range_join(anchors, tx, "cliente_id", "reference_date", "fecha", -window, 0, event_window=bounds)
    amount = F.abs(F.col("monto"))
    agg = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(amount).cast("double").alias("total_amount"),
        (F.sum(amount).cast("double") / F.count(amount)).alias("avg_amount"),
        *[F.count_distinct(moment).alias(name) for name, moment in active.items()],
        F.max("fecha").alias("_last"),
    )
    out = base.join(agg, keys, "left")
    return out.withColumns(
        {
            "tx_count": F.coalesce("tx_count", F.lit(0)).cast("long"),
            "total_amount": F.coalesce("total_amount", F.lit(0.0)),
            "avg_amount": F.coalesce("avg_amount", F.lit(0.0)),
            **{name: F.coalesce(name, F.lit(0)).cast("long") for name in active},
            "recency_days": F.coalesce(whole_days_between(F.col("reference_date"), F.col("_last")), F.lit(window + 1)).cast("long"),
        }
    ).drop("_last")


def customer_attributes(customers: DataFrame) -> DataFrame:
    """One row per customer from its earliest-registered master row (ties broken by value)."""
    pick = F.min(
        F.struct(
            F.col("fecha_registro").isNull().alias("_no_reg"),
            F.col("fecha_registro").alias("fecha_registro"),
            F.col("fecha_nacimiento").alias("fecha_nacimiento"),
            F.col("ciudad").alias("ciudad"),
            F.col("canal_adquisicion").alias("canal_adquisicion"),
        )
    )
    return (
        customers.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(pick.alias("_c"))
        .select("cliente_id", "_c.fecha_registro", "_c.fecha_nacimiento", "_c.ciudad", "_c.canal_adquisicion")
    )


def add_customer_features(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Age, tenure, city and channel as of each row's reference date."""
    attrs = customer_attributes(customers)
    out = features.join(attrs, "cliente_id", "left")
    birth_ts = F.col("fecha_nacimiento").cast("timestamp")
    valid_birth = (F.col("fecha_nacimiento") >= F.lit(EARLIEST_BIRTH).cast("date")) & (birth_ts <= F.col("reference_date"))
    birth = F.when(valid_birth, birth_ts)
    return out.withColumns(
        {
            "age": whole_days_between(F.col("reference_date"), birth).cast("double") / F.lit(365.25),
            "tenure_days": whole_days_between(F.col("reference_date"), F.col("fecha_registro")),
            "canal_adquisicion": F.coalesce(F.col("canal_adquisicion"), F.lit(UNKNOWN_CHANNEL)),
        }
    ).drop("fecha_registro", "fecha_nacimiento")
