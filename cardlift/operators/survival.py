"""Time to an event when some rows have not been observed long enough to have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_share_by_day(rows: DataFrame, day: str = "day", happened: str = "happened") -> DataFrame:
    """Product-limit (Kaplan-Meier) share of rows whose event has happened, per day with an event.

    ``day`` is the day of the event where ``happened`` is true, else the last day on which
    the row was observed without it. Columns: day, at_risk (rows whose day is this or
    later), events and share. Rows without a day are ignored.
    """
    counts = rows.where(F.col(day).isNotNull()).groupBy(F.col(day).cast("long").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(happened)).alias("events"))
    # One row per day: windows over all days are small.
    later = Window.partitionBy().orderBy(F.col("day").desc())
    at_risk = counts.withColumn("at_risk", F.sum("rows").over(later)).where("events > 0")
    so_far = Window.partitionBy().orderBy("day")
    left = F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(so_far)
    return at_risk.select("day", "at_risk", "events", (F.lit(1.0) - left).alias("share"))
