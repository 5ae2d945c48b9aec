"""Planning of the next wave: data readiness, drift, validation over time, budget cuts and random control groups."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlift.functions.time import month_start, whole_days_between
from cardlift.operators import features as feat
from cardlift.operators import metrics, model, resampling, split, stats, survival
from cardlift.operators.ranking import global_row_number, quantile_bin
from cardlift.plans.context import Run
from cardlift.plans.targeting import (
    FEATURE_WINDOW,
    LABEL_WINDOW,
    candidate_features,
    published_run,
    training_feature_table,
    training_population,
)
from cardlift.session import ensure_checkpoint_dir, output_dir
from cardlift.sources.layers import publish_layer_once, write_layer

# Issues before this time train the model in out_of_time_validation, later ones test it.
VALIDATION_SPLIT = "2026-05-01 00:00:00"
# What a scorer is judged by, with its type.
JUDGED = {"auc": "double", "top_rows": "long", "top_positive_rate": "double", "top_lift": "double"}
# Share that stands in for an empty bin in the stability index, whose logarithm needs one.
EMPTY_BIN_SHARE = 0.0001


def scoring_snapshot_readiness(
    spark: SparkSession, data_dir: str, min_share: float = 0.5, lookback: int = FEATURE_WINDOW
) -> DataFrame:
    """Completeness of each month of transactions, and the latest date to score candidates on complete data.

    A month is complete with at least ``min_share`` of the busiest earlier month's rows. Its
    end is a ready snapshot date when all months of the ``lookback`` days before are there
    and complete. Months without rows are listed; without dated transactions there are none.
    """
    tx = Run(spark, data_dir).transactions.where(F.col("fecha").isNotNull())
    counts = tx.groupBy(month_start(F.col("fecha")).alias("month")).agg(F.count(F.lit(1)).alias("transactions"))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select("first", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # One row per calendar month: windows over all of them are small.
    ordered = Window.partitionBy().orderBy("month")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    listed = (
        months.join(counts, "month", "left")
        .withColumn("transactions", F.coalesce("transactions", F.lit(0)))
        .withColumn("earlier_peak", F.max("transactions").over(earlier))
        .withColumn("is_complete", F.coalesce(F.col("transactions") >= F.lit(min_share) * F.col("earlier_peak"), F.lit(True)))
        .withColumn("snapshot_date", F.add_months("month", 1))
        .withColumn("_from", F.trunc(F.date_sub("snapshot_date", lookback), "month"))
        .withColumn("_gap", F.max(F.when(~F.col("is_complete"), F.col("month"))).over(ordered))
        .withColumn("is_ready", (F.col("_from") >= F.col("first")) & F.coalesce(F.col("_gap") < F.col("_from"), F.lit(True)))
    )
    latest = F.max(F.when(F.col("is_ready"), F.col("month"))).over(Window.partitionBy())
    return listed.select(
        "month", "transactions", "earlier_peak", "is_complete", "snapshot_date", "is_ready",
        F.coalesce(F.col("month") == latest, F.lit(False)).alias("is_latest"),
    )


def activation_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows whose window was still open when the data ended, and the label rate with and without them.

    The data end at the last transaction, or at the end of the last complete month, which
    clock errors do not move. Without dated transactions only the overall figures are known.
    """
    last = Run(spark, data_dir).transactions.agg(F.unix_micros(F.max("fecha"))).first()[0]
    complete = scoring_snapshot_readiness(spark, data_dir).where("is_complete")
    month_end = complete.agg(F.unix_micros(F.max("snapshot_date").cast("timestamp"))).first()[0]
    final = F.col("reference_date") + F.expr(f"INTERVAL {LABEL_WINDOW + 1} DAYS")
    aggs, rows = [F.count(F.lit(1)).alias("rows"), F.avg("target").alias("positive_rate")], []
    for name, micros in (("last_transaction", last), ("last_complete_month", month_end)):
        cutoff = F.timestamp_micros(F.lit(micros).cast("long"))
        is_open = final > cutoff
        known = lambda value: F.when(F.lit(micros is not None), value)
        aggs += [
            known(F.count_if(is_open)).alias(f"open_{name}"),
            known(F.count_if(is_open & (F.col("target") == 1))).alias(f"positives_{name}"),
            F.avg(F.when(~is_open, F.col("target"))).alias(f"closed_{name}"),
        ]
        rows.append(F.struct(
            F.lit(name).alias("cutoff"), cutoff.alias("cutoff_time"), F.col("rows"), F.col(f"open_{name}").alias("open_rows"),
            F.col(f"positives_{name}").alias("open_positives"), F.col("positive_rate"), F.col(f"closed_{name}").alias("closed_positive_rate"),
        ))
    return training_population(spark, data_dir).agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _bin(feature: str, cuts: list[float]) -> Column:
    """Bin of a model input as text: its value, or the number of cut points below it; null stays null."""
    if feature in feat.CATEGORICAL_FEATURES:
        return F.col(feature)
    below = [F.when(F.col(feature).cast("double") > F.lit(cut), 1).otherwise(0) for cut in cuts]
    return F.when(F.col(feature).isNotNull(), sum(below, F.lit(0)).cast("string"))


def feature_stability_index(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Population stability index of each model input between training rows and candidates.

    Numeric inputs are cut at the training rows' quantiles, categories at each value, and
    nulls have a bin of their own. The index is null when either population is empty.
    """
    ensure_checkpoint_dir(spark)
    inputs = feat.NUMERIC_FEATURES + feat.CATEGORICAL_FEATURES
    populations = [df.select(F.lit(i == 0).alias("is_training"), *inputs) for i, df in enumerate((training_feature_table(spark, data_dir), candidate_features(spark, data_dir)))]
    both = populations[0].unionByName(populations[1]).checkpoint()
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in feat.NUMERIC_FEATURES]
    values = both.where("is_training").select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    shares = [Fraction(j, bins) for j in range(1, bins)]
    names = [f"cut{j}" for j in range(1, bins)]
    cuts = {r.feature: sorted({r[n] for n in names}) for r in stats.exact_quantiles(
        values, "value", [float(s) for s in shares], ["feature"], names, interpolate=False).collect()}  # a row per feature
    binned = [F.struct(F.lit(f).alias("feature"), _bin(f, cuts.get(f, [])).alias("bin")) for f in inputs]
    found = both.select("is_training", F.explode(F.array(*binned)).alias("_b")).groupBy("_b.feature", "_b.bin").agg(
        F.count_if("is_training").alias("training"), F.count_if(~F.col("is_training")).alias("candidates")
    )
    sizes = both.agg(F.count_if("is_training"), F.count_if(~F.col("is_training"))).first()

    def share(population: str, size: int) -> Column:
        rows = F.col(population)
        return F.when(rows == 0, F.lit(EMPTY_BIN_SHARE)).otherwise(rows / F.lit(size))

    t, c = share("training", sizes[0]), share("candidates", sizes[1])
    psi = F.sum((c - t) * F.log(c / t)) if all(sizes) else F.lit(None).cast("double")
    result = found.groupBy("feature").agg(F.count(F.lit(1)).alias("bins"), psi.alias("psi"))
    listed = spark.createDataFrame([(f,) for f in inputs], "feature string")
    return listed.join(result, "feature", "left").select("feature", F.coalesce("bins", F.lit(0)).alias("bins"), "psi")


def _judged(scored: DataFrame, scorer: str, score: str) -> DataFrame:
    """AUC and best decile of one scorer on the test rows, as one row."""
    name = F.lit(scorer).alias("scorer")
    auc = metrics.roc_auc(scored, score, "target").select(name, "auc", F.lit(0).cast("long").alias("top_rows"))
    top = metrics.decile_lift(scored, score, "target", ["cliente_id", "tarjeta_id"]).where("decile = 10").select(
        name, F.col("rows").alias("top_rows"), F.col("positive_rate").alias("top_positive_rate"), F.col("lift").alias("top_lift")
    )
    return stats.merge_rows([auc, top], ["scorer"])


def _early_and_late(spark: SparkSession, data_dir: str, split_time: str) -> tuple[DataFrame, DataFrame]:
    """Labelled rows whose label was known at ``split_time``, and those of cards issued from then on."""
    ensure_checkpoint_dir(spark)
    rows = training_feature_table(spark, data_dir).checkpoint()
    at = F.lit(split_time).cast("timestamp")
    known = F.col("reference_date") + F.expr(f"INTERVAL {LABEL_WINDOW + 1} DAYS") <= at
    return rows.where(known), rows.where(F.col("reference_date") >= at)


def _validate(spark: SparkSession, data_dir: str, split_time: str, untrained: dict, fits: dict) -> DataFrame:
    """Judge scorers on card issues from ``split_time`` on, one row each.

    ``untrained`` maps a scorer to a column of the rows, ``fits`` to a function that fits
    on the training rows and scores the test rows as 'score'.
    """
    train, test = _early_and_late(spark, data_dir, split_time)
    sizes = train.agg(F.count(F.lit(1)), F.count_distinct("target")).first()
    tested = test.agg(F.count(F.lit(1)), F.count_if(F.col("target") == 1)).first()
    judged = [_judged(test, scorer, column) for scorer, column in untrained.items()]
    for scorer, fit in fits.items():
        if sizes[1] == 2:
            judged.append(_judged(fit(train, test).checkpoint(), scorer, "score"))
        else:
            judged.append(spark.range(1).select(F.lit(scorer).alias("scorer"), *[F.lit(None).cast(t).alias(c) for c, t in JUDGED.items()]))
    counts = {"train_rows": sizes[0], "test_rows": tested[0], "test_positives": tested[1]}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), judged).select(
        "scorer", *[F.lit(n).cast("long").alias(name) for name, n in counts.items()], *JUDGED
    )


def _logistic(train: DataFrame, test: DataFrame) -> DataFrame:
    return model.predict(model.fit_propensity(train).pipeline, test, out="score")


def out_of_time_validation(spark: SparkSession, data_dir: str, split_time: str = VALIDATION_SPLIT) -> DataFrame:
    """Fit the model on early card issues and judge it on later ones, beside the transaction count.

    Training rows are those whose label was known at ``split_time``; test rows were issued
    from then on. Where the training rows lack a class there is no model to judge, and its
    figures are null.
    """
    return _validate(spark, data_dir, split_time, {"tx_count": "tx_count"}, {"model": _logistic})


def model_advantage_interval(
    spark: SparkSession, data_dir: str, split_time: str = VALIDATION_SPLIT, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """How far the model beats the transaction count on later card issues, with a 95% interval.

    The interval comes from ``draws`` tables of redrawn test customers, each with all its
    rows; the model and the best decile of each scorer stay as they are. Draws in which a
    figure is undefined are left out.
    """
    train, test = _early_and_late(spark, data_dir, split_time)
    undefined = np.full(draws + 1, np.nan)

    def quality(scored: DataFrame, score: str) -> tuple[np.ndarray, np.ndarray]:
        ranked, n = global_row_number(scored, [F.col(c) for c in (score, "cliente_id", "tarjeta_id")], out="_rank")
        marked = ranked.withColumn("_top", quantile_bin(F.col("_rank"), n) == 10)
        return resampling.redrawn_quality(marked, score, "target", "cliente_id", "_top", draws, seed)

    baseline = quality(test, "tx_count")
    trainable = train.agg(F.count_distinct("target")).first()[0] == 2
    fitted = quality(_logistic(train, test), "score") if trainable else (undefined, undefined)
    rows = []
    for metric, ours, theirs in zip(("auc", "top_positive_rate"), fitted, baseline):
        advantage = ours - theirs
        defined = advantage[1:][~np.isnan(advantage[1:])]
        interval = np.quantile(defined, [0.025, 0.975]) if len(defined) and not np.isnan(advantage[0]) else [np.nan, np.nan]
        figures = [float(v) for v in (ours[0], theirs[0], advantage[0], *interval)]
        rows.append((metric, *[None if math.isnan(v) else v for v in figures]))
    return spark.createDataFrame(
        rows, "metric string, model_value double, baseline_value double, advantage double, low double, high double"
    )


def challenger_model_comparison(spark: SparkSession, data_dir: str, split_time: str = VALIDATION_SPLIT, seed: int = 42) -> DataFrame:
    """The logistic model and two tree models, fitted on the same early card issues and judged on the same later ones."""
    trees = {
        name: lambda train, test, t=t: model.predict_trees(model.fit_trees(train, t, "tarjeta_id"), test, out="score")
        for name, t in model.tree_challengers(seed).items()
    }
    return _validate(spark, data_dir, split_time, {}, {"logistic": _logistic, **trees})


def ranking_budget_cuts(
    spark: SparkSession, data_dir: str, shares: tuple[float, ...] = (0.1, 0.3), lowest_deciles: tuple[int, ...] = (10, 9)
) -> DataFrame:
    """Candidates selected by a share of the published ranking or by its best deciles, one row per cut.

    A share takes the first ceil(share * n) ranks, computed from its decimal text.
    """
    if not all(0 < s <= 1 for s in shares) or not all(1 <= d <= 10 for d in lowest_deciles):
        raise ValueError("shares lie above 0 and up to 1, deciles between 1 and 10")
    ranking = spark.read.parquet(f"{published_run(spark, data_dir)}/ranking_parquet")
    n = ranking.count()
    cuts = [
        F.when(F.col("priority_rank") <= math.ceil(Fraction(str(s)) * n), F.lit(f"top_{float(Fraction(str(s)) * 100):g}_percent"))
        for s in shares
    ] + [
        F.when(F.col("priority_decile") >= d, F.lit("decile_10" if d == 10 else f"deciles_10_{d}")) for d in lowest_deciles
    ]
    return ranking.select(F.explode(F.array_compact(F.array(*cuts))).alias("cut"), *ranking.columns)


def randomized_wave_assignment(spark: SparkSession, data_dir: str, control_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Draw a control group at random within each decile of the published ranking; the others get the card.

    Exactly ceil(share * n) candidates of a decile are control. The assignment is written
    once per ranking, share and seed, so that outcomes can be joined to it later.
    """
    gold = published_run(spark, data_dir)
    key = hashlib.sha1(f"{gold}|{control_share}|{seed}".encode("utf-8")).hexdigest()[:20]

    def write(folder: str) -> None:
        ranking = spark.read.parquet(f"{gold}/ranking_parquet")
        drawn = split.random_share(ranking, "priority_decile", "cliente_id", control_share, seed)
        arm = F.when(F.col("drawn"), F.lit("control")).otherwise(F.lit("card")).alias("arm")
        write_layer({"wave_assignment": drawn.select(*ranking.columns, arm)}, folder)

    published = publish_layer_once(spark, write, output_dir(spark, data_dir, "waves", key))
    return spark.read.parquet(f"{published}/wave_assignment")


def activation_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of physical cards activated by each day after issue, open cards counted as long as they were observed.

    Observation ends with the last complete month of transactions; without one there are
    no rows. Cards activated before their issue are left out.
    """
    end = scoring_snapshot_readiness(spark, data_dir).where("is_complete").agg(F.unix_micros(F.max("snapshot_date").cast("timestamp"))).first()[0]
    until = F.timestamp_micros(F.lit(end).cast("long"))
    issued, activated = F.col("fecha_emision"), F.col("fecha_activacion")
    cards = Run(spark, data_dir).physical_cards().where((issued < until) & ~F.coalesce(activated < issued, F.lit(False)))
    happened = F.coalesce(activated < until, F.lit(False))
    days = cards.select(happened.alias("happened"), whole_days_between(F.when(happened, activated).otherwise(until), issued).alias("day"))
    curve = survival.event_share_by_day(days)
    return curve.select("day", "at_risk", F.col("events").alias("activated"), F.col("share").alias("activated_share"))
