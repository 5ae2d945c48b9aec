"""Ranking quality: exact ROC AUC, decile lift and gains, all on distributed ranks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlift.operators.ranking import global_row_number, quantile_bin


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact area under the ROC curve by the rank-sum rule; tied scores count one half.

    Rows are ranked by score with the partitioned row number; each distinct
    score gets the mean of its ranks. One row: rows, positives, auc (null when
    a class is empty).
    """
    base = df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("int").alias("_y"))
    base = base.withColumn("_tie", F.monotonically_increasing_id())
    ranked, _ = global_row_number(base, [F.col("_s"), F.col("_tie")], out="_r")
    per_score = ranked.groupBy("_s").agg(
        ((F.min("_r") + F.max("_r")) / F.lit(2.0)).alias("_mid"), F.sum("_y").alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    t = per_score.agg(
        F.sum("_n").alias("rows"), F.sum("_pos").alias("positives"), F.sum(F.col("_mid") * F.col("_pos")).alias("_rsum")
    )
    p = F.col("positives").cast("double")
    q = (F.col("rows") - F.col("positives")).cast("double")
    auc = F.when((p > 0) & (q > 0), (F.col("_rsum") - p * (p + F.lit(1.0)) / F.lit(2.0)) / (p * q))
    return t.select(F.col("rows").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def decile_lift(df: DataFrame, score: str, label: str, tie_keys: list[str]) -> DataFrame:
    """Lift per decile of the ascending rank (ties by ``tie_keys``); decile 10 holds the best scores.

    One row per decile: rows, positives, positive_rate, lift (rate / overall
    rate, null when the overall rate is 0).
    """
    order = [F.col(score).asc()] + [F.col(k).asc() for k in tie_keys]
    ranked, n = global_row_number(df.select(score, label, *tie_keys), order, out="_r")
    by = ranked.withColumn("decile", quantile_bin(F.col("_r"), n)).groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives")
    )
    # At most ten rows: totals over the whole table of deciles are cheap.
    everything = Window.partitionBy()
    rate = F.col("positives") / F.col("rows")
    overall = F.sum("positives").over(everything) / F.sum("rows").over(everything)
    return by.select(
        F.col("decile").cast("int"),
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        rate.alias("positive_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def gains(df: DataFrame, score: str, label: str, tie_keys: list[str], shares=(0.1, 0.2, 0.3, 0.4, 0.5)) -> DataFrame:
    """For the top ceil(n*c) rows by score (ties by ``tie_keys``): rows, rate, lift, share of positives captured."""
    order = [F.col(score).desc()] + [F.col(k).asc() for k in tie_keys]
    ranked, n = global_row_number(df.select(score, label, *tie_keys), order, out="_r")
    depths = [(c, max(1, math.ceil(round(n * c, 9)))) for c in shares] if n else []
    y = F.col(label).cast("long")
    aggs = [F.sum(y).alias("_p")]
    for i, (_, k) in enumerate(depths):
        aggs.append(F.sum(F.when(F.col("_r") <= k, y).otherwise(F.lit(0))).alias(f"_p{i}"))
    t = ranked.agg(*aggs)
    rows = []
    for i, (c, k) in enumerate(depths):
        pos = F.col(f"_p{i}")
        rate = pos / F.lit(float(k))
        overall = F.col("_p") / F.lit(float(n))
        rows.append(
            F.struct(
                F.lit(c).alias("top_share"),
                F.lit(k).cast("long").alias("rows"),
                pos.cast("long").alias("positives"),
                rate.alias("positive_rate"),
                F.when(F.col("_p") > 0, rate / overall).alias("lift"),
                F.when(F.col("_p") > 0, pos / F.col("_p")).alias("captured_share"),
            )
        )
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "top_share double, rows bigint, positives bigint, positive_rate double, lift double, captured_share double"
        )
    return t.select(F.explode(F.array(*rows)).alias("_g")).select("_g.*")
