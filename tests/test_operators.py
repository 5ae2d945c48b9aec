"""Operators on small frames built here, with odd rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import inspect
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlift.functions.time import MICROS_PER_DAY, whole_days_between
from cardlift.operators import metrics, split, stats
from cardlift.operators.cleaning import distinct_with_parent_flag, flag_missing_parent
from cardlift.operators.cohorts import holder_summary
from cardlift.operators.features import labelled_physical_cards, transaction_features
from cardlift.operators.range_join import _in_buckets, latest_prior_gap, range_join
from cardlift.operators.ranking import global_row_number, quantile_bin
from cardlift.plans.targeting import clamp_limit


def test_global_row_number_is_exact_under_any_partitioning(spark):
    rng = random.Random(7)
    # A third of the rows share one score, to exercise a hot value.
    rows = [(i, 0.5 if i % 3 == 0 else rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, s double").repartition(13)
    ranked, n = global_row_number(df, [F.col("s").desc(), F.col("id").asc()], out="r", partitions=7)
    got = sorted((r.r, r.id) for r in ranked.collect())
    want = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert n == 3000
    assert [r for r, _ in got] == list(range(1, 3001))
    assert [i for _, i in got] == [i for i, _ in want]


def test_global_row_number_on_empty_input(spark):
    ranked, n = global_row_number(spark.createDataFrame([], "id long"), [F.col("id")], out="r")
    assert n == 0 and ranked.count() == 0


@pytest.mark.parametrize("n,top", [(5920, 592), (972, 98), (1, 1), (2, 1), (11, 1)])
def test_quantile_bins_follow_the_rank_rule(spark, n, top):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    bins = df.select(quantile_bin(F.col("r"), n).alias("b")).groupBy("b").count().collect()
    sizes = {r.b: r["count"] for r in bins}
    assert sum(sizes.values()) == n
    assert sizes[max(sizes)] == top
    if n == 5920:
        assert set(sizes.values()) == {592}


def test_roc_auc_equals_pair_counting_with_ties(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 20)), int(rng.random() < 0.4)) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, s double, y int")
    got = metrics.roc_auc(df, "s", "y").first()
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got.auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    assert got.positives == len(pos)


def test_decile_lift_and_gains_against_sorting(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", i, rng.random(), int(rng.random() < 0.3)) for i in range(972)]
    df = spark.createDataFrame(rows, "cliente_id string, tarjeta_id long, s double, target int")
    lift = {r.decile: r for r in metrics.decile_lift(df, "s", "target", ["cliente_id", "tarjeta_id"]).collect()}
    assert lift[10].rows == 98
    ordered = sorted(rows, key=lambda x: (x[2], x[0], x[1]))
    top = ordered[-98:]
    rate = sum(t for *_, t in top) / 98
    overall = sum(t for *_, t in rows) / len(rows)
    assert lift[10].positive_rate == pytest.approx(rate)
    assert lift[10].lift == pytest.approx(rate / overall)
    g = {round(r.top_share, 2): r for r in metrics.gains(df, "s", "target", ["cliente_id", "tarjeta_id"]).collect()}
    k = math.ceil(972 * 0.3)
    desc = sorted(rows, key=lambda x: (-x[2], x[0], x[1]))[:k]
    assert g[0.3].rows == k
    assert g[0.3].captured_share == pytest.approx(sum(t for *_, t in desc) / sum(t for *_, t in rows))


def test_stratified_split_sizes_and_reproducibility(spark):
    rows = [(i, 1 if i % 7 < 3 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "tarjeta_id long, target int")
    a = split.stratified_split(df, "target", "tarjeta_id", 0.2, 42)
    b = split.stratified_split(df, "target", "tarjeta_id", 0.2, 42)
    test = a.where(F.col("split") == "test")
    n_test = math.ceil(0.2 * 1003)
    assert test.count() == n_test
    quotas = split.class_quotas({0: sum(1 for _, t in rows if t == 0), 1: sum(1 for _, t in rows if t == 1)}, 0.2)
    got = {r.target: r["count"] for r in a.where(F.col("split") == "train").groupBy("target").count().collect()}
    assert got == quotas
    assert sorted(a.collect()) == sorted(b.collect())


def test_class_quotas_largest_remainder():
    q = split.class_quotas({0: 5, 1: 3, 2: 2}, 0.25)
    assert sum(q.values()) == 10 - math.ceil(2.5)
    assert q == {0: 4, 1: 2, 2: 1}


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=997), np.zeros(400)])
    groups = ["a" if i % 4 else None for i in range(len(vals))]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)] + [("a", None)], "g string, v double")
    out = {r.g: r for r in stats.exact_quantiles(df, "v", [0.5, 0.9, 0.995], ["g"], names=["p50", "p90", "p995"]).collect()}
    for key in ["a", None]:
        sel = np.array([v for g, v in zip(groups, vals) if g == key])
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.995, "p995")]:
            assert out[key][name] == pytest.approx(np.percentile(sel, q * 100), abs=1e-12)


def test_crosstab_has_zero_cells_and_margins(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 1), ("b", None)], "t string, c int")
    out = {(r._a, r._b): r.n for r in stats.crosstab_with_margins(df, F.col("t"), F.col("c"), "n").collect()}
    assert out == {("a", "1"): 2, ("a", "2"): 0, ("b", "1"): 0, ("b", "2"): 1, ("a", "All"): 2, ("b", "All"): 1,
                   ("All", "1"): 2, ("All", "2"): 1, ("All", "All"): 3}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_floored_days_and_feature_window_boundaries(spark):
    anchor = ts("2026-05-01 00:00:00")
    # Made-up events around one anchor: just outside, on the window edges, and at the anchor itself.
    events = [
        ("c1", ts("2026-03-01 23:59:59"), 1.0),   # t - 60 d - 1 s: out
        ("c1", ts("2026-03-02 00:00:00"), -2.0),  # t - 60 d: in
        ("c1", ts("2026-04-30 23:59:59"), None),  # t - 1 s: in, recency 0
        ("c1", ts("2026-05-01 00:00:00"), 8.0),   # t: out
        ("c1", ts("2026-04-30 23:59:59"), 4.0),   # same instant again: one active timestamp
        ("c2", None, 3.0),
        (None, ts("2026-04-20 00:00:00"), 5.0),
    ]
    tx = spark.createDataFrame(events, "cliente_id string, fecha timestamp, monto double").withColumn("monto", F.col("monto").cast("decimal(18,2)"))
    base = spark.createDataFrame([("c1", anchor), ("c2", anchor), ("c3", anchor)], "cliente_id string, reference_date timestamp")
    out = {r.cliente_id: r for r in transaction_features(base, tx, ["cliente_id"], 60).collect()}
    c1 = out["c1"]
    assert (c1.tx_count, c1.total_amount, c1.active_days, c1.recency_days) == (3, 6.0, 2, 0)
    assert c1.avg_amount == pytest.approx(3.0)
    for k in ("c2", "c3"):
        assert (out[k].tx_count, out[k].total_amount, out[k].avg_amount, out[k].active_days, out[k].recency_days) == (0, 0.0, 0.0, 0, 61)
    d = spark.createDataFrame([(ts("2026-04-30 23:00:00"), anchor)], "a timestamp, b timestamp")
    assert d.select(whole_days_between(F.col("a"), F.col("b"))).first()[0] == -1


def test_adding_events_at_or_after_the_reference_changes_nothing(spark):
    anchor = ts("2026-05-01 00:00:00")
    base = spark.createDataFrame([("c1", anchor)], "cliente_id string, reference_date timestamp")
    before = [("c1", ts("2026-04-10 10:00:00"), 10.0)]
    after = before + [("c1", anchor, 99.0), ("c1", ts("2026-06-01 00:00:00"), 7.0)]
    mk = lambda rows: spark.createDataFrame(rows, "cliente_id string, fecha timestamp, monto double").withColumn("monto", F.col("monto").cast("decimal(18,2)"))
    a = transaction_features(base, mk(before), ["cliente_id"]).collect()
    b = transaction_features(base, mk(after), ["cliente_id"]).collect()
    assert a == b


def test_label_window_edges(spark):
    issue = ts("2026-03-10 12:00:00")
    # Made-up cards: activation 1 s before issue, at issue, 30 d 23 h later, 31 d later, never.
    acts = [issue - dt.timedelta(seconds=1), issue, issue + dt.timedelta(days=30, hours=23), issue + dt.timedelta(days=31), None]
    cards = spark.createDataFrame(
        [(i, "c1", "fisica", issue, a) for i, a in enumerate(acts)] + [(99, "c1", "virtual", ts("2025-01-01 00:00:00"), None)],
        "tarjeta_id long, cliente_id string, tipo string, fecha_emision timestamp, fecha_activacion timestamp",
    )
    customers = spark.createDataFrame([("c1", ts("2024-01-01 00:00:00"))], "cliente_id string, fecha_registro timestamp")
    holders = holder_summary(cards)
    master = customers.select("cliente_id")
    got = {r.tarjeta_id: r.target for r in labelled_physical_cards(cards, holders, master, customers).collect()}
    assert [got[i] for i in range(5)] == [0, 1, 1, 0, 0]


def test_backward_as_of_gap(spark):
    anchors = spark.createDataFrame([("a", ts("2026-05-10 00:00:00")), ("b", ts("2026-05-10 00:00:00"))], "k string, t timestamp")
    events = spark.createDataFrame(
        [("a", ts("2026-05-09 23:00:00")), ("a", ts("2026-04-01 00:00:00")), ("a", ts("2026-05-11 00:00:00")), ("b", ts("2026-05-12 00:00:00")), ("a", None)],
        "k string, e timestamp",
    )
    out = {r.k: r.gap for r in latest_prior_gap(anchors, events, "k", "t", "e", "gap").collect()}
    assert out == {"a": 0, "b": None}


def test_range_join_spreads_a_hot_key_over_buckets(spark):
    anchors = spark.createDataFrame([("hot", ts("2026-05-01 00:00:00"))], "k string, t timestamp")
    events = spark.range(0, 120 * 24).select(F.lit("hot").alias("k"), (F.lit(ts("2026-03-01 00:00:00")) + F.make_dt_interval(hours=F.col("id"))).alias("e"))
    joined = range_join(anchors, events, "k", "t", "e", -60, 0, bucket_days=7)
    want = events.where((F.col("e") >= F.lit(ts("2026-03-02 00:00:00"))) & (F.col("e") < F.lit(ts("2026-05-01 00:00:00")))).count()
    assert joined.count() == want


@pytest.mark.parametrize("raw,want", [(None, 100), ("x", 100), (0, 1), (5000, 1000), ("25", 25), (-3, 1), (True, 100)])
def test_lookup_limit_rule(raw, want):
    assert clamp_limit(raw) == want


def test_active_days_counts_timestamps_or_calendar_days(spark):
    anchor = ts("2026-05-01 00:00:00")
    base = spark.createDataFrame([("c1", anchor)], "cliente_id string, reference_date timestamp")
    rows = [("c1", ts("2026-04-10 08:00:00"), 1.0), ("c1", ts("2026-04-10 17:30:00"), 2.0), ("c1", ts("2026-04-11 09:00:00"), 3.0)]
    tx = spark.createDataFrame(rows, "cliente_id string, fecha timestamp, monto double").withColumn("monto", F.col("monto").cast("decimal(18,2)"))
    assert transaction_features(base, tx, ["cliente_id"]).first().active_days == 3
    assert transaction_features(base, tx, ["cliente_id"], active_days="calendar_days").first().active_days == 2


def test_crosstab_keeps_given_values_and_totals(spark):
    df = spark.createDataFrame([("false", "true"), ("false", "false")], "t string, c string")
    both = ("true", "false")
    out = {(r._a, r._b): r.n for r in stats.crosstab_with_margins(df, F.col("t"), F.col("c"), "n", both, both).collect()}
    assert len(out) == 9 and out["true", "All"] == 0 and out["All", "All"] == 2
    assert [tuple(r) for r in stats.crosstab_with_margins(df.limit(0), F.col("t"), F.col("c"), "n").collect()] == [("All", "All", 0)]


def test_range_join_reads_only_the_anchors_time_range(spark, tmp_path):
    spark.createDataFrame([("c1", ts("2026-05-01 00:00:00"))], "k string, fecha timestamp").write.parquet(f"{tmp_path}/events")
    anchors = spark.createDataFrame([("c1", ts("2026-05-03 00:00:00"))], "k string, at timestamp")
    joined = range_join(anchors, spark.read.parquet(f"{tmp_path}/events"), "k", "at", "fecha", -5, 0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fecha,2026-04-28" in plan and joined.count() == 1


def test_profile_of_an_empty_table_and_epochs_before_a_line_break(spark):
    from cardlift.functions.parsing import parse_mixed_timestamp
    from cardlift.operators import profiling

    rows = profiling.column_profile(spark.createDataFrame([], "a string, b int"), "t").collect()
    assert sorted((r.column_name, r.null_count, r.null_pct, r.distinct_count) for r in rows) == [("a", 0, None, 0), ("b", 0, None, 0)]
    df = spark.createDataFrame([("1777600000\n",), ("1777600000",)], "v string")
    assert [r.t is None for r in df.select(parse_mixed_timestamp("v").alias("t")).collect()] == [True, False]


def test_copies_of_a_parent_table_count_in_the_choice_to_broadcast(spark):
    rows = spark.range(10).select("id", F.col("id").cast("string").alias("k"))
    parents = spark.range(10000).select(F.col("id").cast("string").alias("k"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Above the parents' own size and below that of their copies.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        flagged = flag_missing_parent(rows, parents, "k", "missing", key_parts=32)
        assert "BroadcastHashJoin" not in flagged._jdf.queryExecution().sparkPlan().toString()
        assert flagged.where("NOT missing").count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_of_one_key_are_flagged_and_deduplicated_in_many_parts(spark):
    # Most rows have one key, some have none, and every row stands there twice.
    keys = ["busy"] * 6000 + [None] * 2000 + [f"k{i % 50}" for i in range(2000)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)] * 2, "id long, k string")
    parents = spark.createDataFrame([("busy",), ("busy",), (None,), ("k1",)], "k string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = distinct_with_parent_flag(rows, parents, "k", "missing").withColumn("part", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.missing) for r in found) == [(i, k not in ("busy", None, "k1")) for i, k in enumerate(keys)]
    assert max(Counter(r.part for r in found).values()) < 0.3 * len(keys)


def test_range_join_repeats_an_anchor_a_few_times(spark):
    anchors = spark.createDataFrame([(ts(f"2026-05-{day:02} 00:00:00"),) for day in range(1, 31)], "t timestamp")
    width = inspect.signature(range_join).parameters["bucket_days"].default
    copies = _in_buckets(anchors, "t", -60, 60, width * MICROS_PER_DAY)
    assert copies.columns == ["t", "_bucket"] and copies.count() <= 5 * 30


def test_split_works_out_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def label(i):
        seen.add(1)
        return i % 2

    rows = spark.range(100).withColumn("y", F.udf(label, "int")("id"))
    assert split.stratified_split(rows, "y", "id").where("split = 'test'").count() == 20
    assert seen.value == 100
