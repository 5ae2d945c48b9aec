"""Round trips: values written the ways source systems write them parse back exactly."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cardlift.functions import parse_amount, parse_mixed_timestamp

MOMENTS = st.datetimes(min_value=dt.datetime(2001, 9, 10), max_value=dt.datetime(2099, 12, 31)).map(lambda t: t.replace(microsecond=0))


def _render_time(t: dt.datetime, style: int) -> str:
    epoch = int((t - dt.datetime(1970, 1, 1)).total_seconds())
    return [
        str(epoch),
        str(epoch * 1000 + 999),
        t.strftime("%Y-%m-%d %H:%M:%S"),
        t.strftime("%d/%m/%Y %H:%M:%S"),
        f"  {t.strftime('%Y-%m-%d %H:%M:%S')} ",
    ][style]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(MOMENTS, st.integers(0, 4)), min_size=1, max_size=60))
def test_times_parse_back(spark, values):
    rows = [(_render_time(t, s), t) for t, s in values]
    df = spark.createDataFrame(rows, "text string, want timestamp")
    got = df.select(parse_mixed_timestamp("text").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def _render_amount(cents: int, style: int) -> str:
    v = decimal.Decimal(cents) / 100
    sign = "-" if v < 0 else ""
    mag = abs(v)
    return [
        f"{v:.2f}",
        f"{sign}${mag:,.2f}",
        f"{sign}$ {mag:,.2f}",
        f"  {v:.2f} ",
        f"{mag:,.2f}" if v >= 0 else f"-{mag:,.2f}",
    ][style]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 4)), min_size=1, max_size=60))
def test_amounts_parse_back(spark, values):
    rows = [(_render_amount(c, s), decimal.Decimal(c) / 100) for c, s in values]
    df = spark.createDataFrame(rows, "text string, want decimal(18,2)")
    got = df.select(parse_amount("text").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)
