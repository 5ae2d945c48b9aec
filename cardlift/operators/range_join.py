"""Time-range and as-of joins between per-entity anchors and timestamped events.

Spark has no native range join. A plain equi-join on the entity key sends all
events of one entity to one task, and one entity may hold a large share of all
events. Here events are also keyed by a time bucket, and each anchor is
repeated once per bucket its window touches, so the join key (entity, bucket)
spreads a heavy entity over many tasks while the exact time test stays in the
join condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlift.functions.time import MICROS_PER_DAY, whole_days_between

# A window of two months touches three buckets of this width, so anchors are repeated few
# times, while the events of one entity over several years still fall into dozens of buckets.
BUCKET_DAYS = 30


def _shift_days(ts: Column, days: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts.cast("timestamp")) + F.lit(days * MICROS_PER_DAY))


def _bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def _in_buckets(anchors: DataFrame, anchor_ts: str, lo_days: int, hi_days: int, width: int) -> DataFrame:
    """Repeat each anchor once per time bucket that its window touches, numbered in ``_bucket``."""
    lo, hi = (F.unix_micros(_shift_days(F.col(anchor_ts), days)) for days in (lo_days, hi_days))
    return anchors.withColumn("_bucket", F.explode(F.sequence(_bucket(lo, width), _bucket(hi - F.lit(1), width))))


def range_join(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_ts: str,
    event_ts: str,
    lo_days: int,
    hi_days: int,
    bucket_days: int = BUCKET_DAYS,
    event_window: tuple[object, object] | None = None,
) -> DataFrame:
    """Pair each anchor with its entity's events in ``[anchor + lo_days, anchor + hi_days)``.

    Equivalent to: whole days from anchor to event (floored) in lo_days..hi_days-1.
    Anchors or events with a null time, key or no event in range produce no row.
    ``event_window`` bounds event times by literals, which prunes events in the
    scan; by default the bounds come from the earliest and latest anchor.
    Output: all anchor columns, all event columns except the key, and ``day_offset``.
    """
    width = bucket_days * MICROS_PER_DAY
    a = _in_buckets(anchors.where(F.col(key).isNotNull() & F.col(anchor_ts).isNotNull()), anchor_ts, lo_days, hi_days, width)
    e = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull())
    if event_window is None:
        first, last = anchors.agg(F.unix_micros(F.min(anchor_ts)), F.unix_micros(F.max(anchor_ts))).first()
        if first is not None:
            event_window = tuple(F.timestamp_micros(F.lit(t + days * MICROS_PER_DAY)) for t, days in ((first, lo_days), (last, hi_days)))
    if event_window is not None:
        lo, hi = event_window
        e = e.where((F.col(event_ts) >= F.lit(lo)) & (F.col(event_ts) < F.lit(hi)))
    e = e.withColumnRenamed(key, "_ekey").withColumn("_ebucket", _bucket(F.unix_micros(F.col(event_ts)), width))
    joined = a.join(
        e,
        (a[key] == e["_ekey"])
        & (a["_bucket"] == e["_ebucket"])
        & (e[event_ts] >= _shift_days(a[anchor_ts], lo_days))
        & (e[event_ts] < _shift_days(a[anchor_ts], hi_days)),
        "inner",
    )
    return joined.drop("_bucket", "_ekey", "_ebucket").withColumn(
        "day_offset", whole_days_between(F.col(event_ts), F.col(anchor_ts))
    )


def latest_prior_gap(
    anchors: DataFrame, events: DataFrame, key: str, anchor_ts: str, event_ts: str, out: str = "days_before"
) -> DataFrame:
    """Backward as-of join: whole days from the latest event at or before each anchor.

    One row per distinct anchor row; ``out`` is null when the entity has no event at or
    before the anchor. There is no tolerance limit. Events are reduced to one
    row per (entity, time) before the join, so repeated contacts cannot fan out.
    """
    e = (
        events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull())
        .select(F.col(key).alias("_ekey"), F.col(event_ts).alias("_ets"))
        .distinct()
    )
    joined = anchors.join(e, (anchors[key] == e["_ekey"]) & (e["_ets"] <= anchors[anchor_ts]), "left")
    return joined.groupBy(*anchors.columns).agg(
        F.min(whole_days_between(F.col(anchor_ts), F.col("_ets"))).alias(out)
    )
