"""Day arithmetic on timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _micros(c: Column) -> Column:
    # The cast accepts both timestamp flavours; unix_micros alone rejects timestamp_ntz.
    return F.unix_micros(c.cast("timestamp"))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Elapsed whole days, floored: one second before the anchor is day -1.

    Exact integer arithmetic on microseconds, so no rounding of doubles.
    """
    diff = _micros(later) - _micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def month_start(c: Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(c), "month")
