"""Targeting: populations, point-in-time features, the propensity model and the ranking."""

from __future__ import annotations

import hashlib
import inspect
import sys
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlift.operators import features as feat
from cardlift.operators import logistic, metrics, model, range_join, ranking, split, stats
from cardlift.operators.ranking import global_row_number, quantile_bin, top_k_by_rank
from cardlift.plans.context import SCORING_DATE, Run
from cardlift.plans.silver import silver_snapshot
from cardlift.session import ensure_checkpoint_dir, output_dir
from cardlift.sources import ranking_io
from cardlift.sources.layers import latest_run, publish_run, write_layer

LABEL_WINDOW = 30
FEATURE_WINDOW = 60
TRAINING_COLUMNS = ["cliente_id", "tarjeta_id", "reference_date", "target"]
FEATURE_COLUMNS = feat.NUMERIC_FEATURES + feat.CATEGORICAL_FEATURES


def _feature_columns(active_days: str) -> list[str]:
    at = FEATURE_COLUMNS.index("active_days") + 1
    return FEATURE_COLUMNS[:at] + (["active_timestamps"] if active_days == "both" else []) + FEATURE_COLUMNS[at:]


def _labelled(run: Run, window: int = LABEL_WINDOW) -> DataFrame:
    return feat.labelled_physical_cards(run.cards, run.holders, run.master, run.customers, window)


def _candidates_all(run: Run, scoring_date: str = SCORING_DATE) -> DataFrame:
    return feat.candidate_rows(run.holders, run.master, run.customers, scoring_date)


def training_population(spark: SparkSession, data_dir: str, window: int = LABEL_WINDOW) -> DataFrame:
    """Labelled, eligible physical cards: activation within the window of issue."""
    return feat.eligible(_labelled(Run(spark, data_dir), window)).select(*TRAINING_COLUMNS)


def candidate_population(spark: SparkSession, data_dir: str, scoring_date: str = SCORING_DATE) -> DataFrame:
    """Eligible virtual-only customers at the scoring date."""
    return feat.eligible(_candidates_all(Run(spark, data_dir), scoring_date)).select("cliente_id", "reference_date")


def eligibility_audit(spark: SparkSession, data_dir: str, scoring_date: str = SCORING_DATE) -> DataFrame:
    """Rows failing each point-in-time test, before the tests are applied."""
    run = Run(spark, data_dir)
    vf, reg, ref = F.col("virtual_first"), F.col("registration"), F.col("reference_date")
    rules = [
        ("missing_virtual_issue", vf.isNull()),
        ("virtual_after_reference", vf > ref),
        ("registered_after_reference", reg > ref),
    ]

    def audit(rows: DataFrame, population: str, extra) -> DataFrame:
        entries = rules + extra
        wide = rows.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in entries])
        structs = [F.struct(F.lit(population).alias("population"), F.lit(n).alias("rule"), F.col(n).alias("rows")) for n, _ in entries]
        return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")

    return audit(_labelled(run), "training", [("virtual_same_instant", vf == ref)]).unionByName(
        audit(_candidates_all(run, scoring_date), "candidates", [])
    )


def label_audit(spark: SparkSession, data_dir: str, window: int = LABEL_WINDOW) -> DataFrame:
    """Class balance of the label and activations before issue or after the window."""
    rows = _labelled(Run(spark, data_dir), window)
    out = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
        F.count_if(F.col("delay") < 0).alias("activations_before_issue"),
        F.count_if(F.col("delay") > window).alias("activations_after_window"),
    )
    return out.select(
        "rows", "positives", "negatives",
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("positive_rate"),
        "activations_before_issue", "activations_after_window",
    )


def _training_features(run: Run, active_days: str = "timestamps") -> DataFrame:
    base = feat.eligible(_labelled(run)).select(*TRAINING_COLUMNS)
    tx = feat.transaction_features(base, run.transactions, ["tarjeta_id"], FEATURE_WINDOW, active_days=active_days)
    out = feat.add_customer_features(tx, run.customers)
    return out.select(*TRAINING_COLUMNS, *_feature_columns(active_days))


def _candidate_features(run: Run, scoring_date: str = SCORING_DATE, active_days: str = "timestamps") -> DataFrame:
    base = feat.eligible(_candidates_all(run, scoring_date)).select("cliente_id", "reference_date")
    tx = feat.transaction_features(base, run.transactions, ["cliente_id"], FEATURE_WINDOW, fixed_reference=scoring_date, active_days=active_days)
    out = feat.add_customer_features(tx, run.customers)
    return out.select("cliente_id", "reference_date", *_feature_columns(active_days))


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time features of each labelled training row."""
    return _training_features(Run(spark, data_dir))


def candidate_features(spark: SparkSession, data_dir: str, scoring_date: str = SCORING_DATE) -> DataFrame:
    """The same features for every candidate at the scoring date."""
    return _candidate_features(Run(spark, data_dir), scoring_date)


def calendar_active_days_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of both populations with active calendar days beside the count of distinct event times."""
    run = Run(spark, data_dir)
    training = _training_features(run, active_days="both").withColumn("population", F.lit("training"))
    candidates = _candidate_features(run, active_days="both").withColumn("population", F.lit("candidates"))
    both = training.unionByName(candidates, allowMissingColumns=True)
    return both.select("population", *TRAINING_COLUMNS, *_feature_columns("both"))


def _both_populations(run: Run) -> DataFrame:
    return (
        _training_features(run).select(F.lit("training").alias("population"), *FEATURE_COLUMNS)
        .unionByName(_candidate_features(run).select(F.lit("candidates").alias("population"), *FEATURE_COLUMNS))
    )


def feature_distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric feature in both populations."""
    both = _both_populations(Run(spark, data_dir))
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in feat.NUMERIC_FEATURES]
    long = both.select("population", F.explode(F.array(*entries)).alias("_f")).select("population", "_f.*")
    v = F.col("value")
    keys = ["population", "feature"]
    moments = long.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    # One distributed sort serves all features and both populations; no task holds a whole feature.
    pct = stats.exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys, names=["p25", "p50", "p75"])
    return moments.join(pct, keys, "left").select(*keys, "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def feature_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each population breaking plausibility rules."""
    both = _both_populations(Run(spark, data_dir))
    rules = [
        ("missing_age", F.col("age").isNull()),
        ("negative_tenure", F.col("tenure_days") < 0),
        ("age_under_18", F.col("age") < 18),
        ("age_over_100", F.col("age") > 100),
    ]
    wide = both.groupBy("population").agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules])
    structs = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n, _ in rules]
    return wide.select("population", F.explode(F.array(*structs)).alias("_r")).select("population", "_r.*")


def _fit_all(run: Run) -> tuple[model.FittedModel, DataFrame]:
    train = _training_features(run)
    return model.fit_propensity(train), train


def numeric_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted median fill, mean, population std and scale of each numeric input."""
    stats = model.fit_numeric_stats(_training_features(Run(spark, data_dir)))
    rows = [(s.feature, s.fill_value, s.mean, s.std, s.scale) for s in stats]
    return spark.createDataFrame(rows, "feature string, fill_value double, mean double, std double, scale double")


def categorical_feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted fill value and sorted indicator levels of each categorical input."""
    train = _training_features(Run(spark, data_dir))
    fills = model.fit_category_fill(train)
    parts = []
    for f, fill in fills.items():
        filled = F.coalesce(F.col(f), F.lit(fill)) if fill is not None else F.col(f)
        levels = train.select(filled.alias("level")).where(F.col("level").isNotNull()).distinct()
        parts.append(levels.select(F.lit(f).alias("feature"), "level", F.lit(fill).cast("string").alias("fill_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Levels are a category domain (a handful of values per feature): a window per feature is small.
    pos = F.row_number().over(Window.partitionBy("feature").orderBy(F.col("level").asc())) - 1
    return out.select(
        "feature", "level", "fill_value", pos.cast("int").alias("position"),
        F.concat(F.col("feature"), F.lit("_"), F.col("level")).alias("column_name"),
    )


def _coefficient_frame(spark: SparkSession, fitted: model.FittedModel) -> DataFrame:
    pairs = model.coefficients(fitted.pipeline)
    inputs = sorted([p for p in pairs if p[0] != "intercept"], key=lambda p: (-abs(p[1]), p[0]))
    rows = [(name, coef, i + 1) for i, (name, coef) in enumerate(inputs)]
    rows += [(name, coef, None) for name, coef in pairs if name == "intercept"]
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_rank int")


def propensity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model coefficients on the scaled inputs, by absolute size."""
    fitted, _ = _fit_all(Run(spark, data_dir))
    return _coefficient_frame(spark, fitted)


def top_model_drivers(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Strongest positive and negative coefficients."""
    fitted, _ = _fit_all(Run(spark, data_dir))
    pairs = [p for p in model.coefficients(fitted.pipeline) if p[0] != "intercept"]
    pos = sorted([p for p in pairs if p[1] > 0], key=lambda p: (-p[1], p[0]))[:k]
    neg = sorted([p for p in pairs if p[1] < 0], key=lambda p: (p[1], p[0]))[:k]
    rows = [("positive", i + 1, n, c) for i, (n, c) in enumerate(pos)] + [("negative", i + 1, n, c) for i, (n, c) in enumerate(neg)]
    return spark.createDataFrame(rows, "direction string, rank int, feature string, coefficient double")


def rank_scores(scored: DataFrame) -> DataFrame:
    """priority_rank 1..n by score descending (ties by id) and priority_decile, 10 the best."""
    ranked, n = global_row_number(
        scored.select("cliente_id", "priority_score"),
        [F.col("priority_score").desc(), F.col("cliente_id").asc()],
        out="priority_rank",
    )
    decile = (F.lit(11) - quantile_bin(F.col("priority_rank"), n)).cast("int") if n > 1 else F.lit(10)
    return ranked.select("cliente_id", "priority_score", F.col("priority_rank").cast("long"), decile.alias("priority_decile"))


@lru_cache(maxsize=1)
def _rules_digest() -> str:
    """Digest of the source that features, model and ranking come from."""
    src = "".join(inspect.getsource(m) for m in (feat, range_join, model, logistic, ranking, sys.modules[__name__]))
    return hashlib.sha1(src.encode("utf-8")).hexdigest()[:12]


def published_base(spark: SparkSession, data_dir: str, kind: str = "gold") -> str:
    """Folder of all runs of one kind over the present version of the input."""
    silver = silver_snapshot(spark, data_dir)
    inputs = "|".join([_rules_digest(), *map(silver.version, ("holders", "transactions"))])
    return output_dir(spark, data_dir, kind, hashlib.sha1(inputs.encode("utf-8")).hexdigest()[:20])


def run_targeting(spark: SparkSession, data_dir: str, gold_dir: str, scoring_date: str = SCORING_DATE) -> DataFrame:
    """``rank_candidates`` over the silver tables of a data folder."""
    return rank_candidates(Run(spark, data_dir), gold_dir, scoring_date)


def rank_candidates(run: Run, gold_dir: str, scoring_date: str = SCORING_DATE) -> DataFrame:
    """Whole targeting job: fit on labelled rows, score candidates, write ranking and model.

    Features are written once to the gold folder and read back, so the fit,
    the scoring and the report do not recompute the feature plans.
    """
    spark = run.spark
    write_layer({"training_features": _training_features(run), "candidate_features": _candidate_features(run, scoring_date)}, gold_dir)
    train = spark.read.parquet(f"{gold_dir}/training_features")
    cands = spark.read.parquet(f"{gold_dir}/candidate_features")
    fitted = model.fit_propensity(train)
    ranking = rank_scores(model.predict(fitted.pipeline, cands))
    ranking_io.publish_ranking(ranking, gold_dir)
    ranking_io.save_model(fitted.pipeline, f"{gold_dir}/model")
    counts = train.select(F.lit("training").alias("population")).unionByName(cands.select(F.lit("candidates").alias("population")))
    write_layer({"run_report": counts.groupBy("population").agg(F.count(F.lit(1)).alias("rows"))}, gold_dir)
    return spark.read.parquet(f"{gold_dir}/ranking_parquet")


def targeting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting job publishing below the shared folder for this dataset; returns the ranking.

    Ranking, CSV, features and model appear together once all are written, so readers
    never see outputs of two runs.
    """
    return spark.read.parquet(f"{_publish(spark, data_dir)}/ranking_parquet")


def _publish(spark: SparkSession, data_dir: str) -> str:
    return publish_run(spark, lambda folder: run_targeting(spark, data_dir, folder), published_base(spark, data_dir))


def published_run(spark: SparkSession, data_dir: str) -> str:
    """The newest run over the present input; one is made where there is none."""
    return latest_run(spark, published_base(spark, data_dir)) or _publish(spark, data_dir)


def saved_model_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model and score the candidates of the same run again, without refitting."""
    gold = published_run(spark, data_dir)
    fitted = ranking_io.load_model(f"{gold}/model")
    return rank_scores(model.predict(fitted, spark.read.parquet(f"{gold}/candidate_features")))


def clamp_limit(limit) -> int:
    """Lookup limit rule: absent or not an integer gives 100, then clamp to 1..1000."""
    try:
        n = int(str(limit).strip()) if limit is not None and not isinstance(limit, bool) else 100
    except ValueError:
        n = 100
    return max(1, min(1000, n))


def top_priorities_lookup(spark: SparkSession, data_dir: str, limit=None) -> DataFrame:
    """First N rows of the published ranking, by rank, with a JSON record per row."""
    gold = published_run(spark, data_dir)
    ranking = ranking_io.read_ranking_csv(spark, f"{gold}/ranking_csv")
    cols = ["cliente_id", "priority_score", "priority_rank", "priority_decile"]
    top = top_k_by_rank(ranking, "priority_rank", clamp_limit(limit))
    return top.select(*cols, ranking_io.json_records(top, cols).alias("record"))


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and score range per priority decile of the published ranking."""
    gold = published_run(spark, data_dir)
    ranking = spark.read.parquet(f"{gold}/ranking_parquet")
    return ranking.groupBy("priority_decile").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min("priority_score").alias("min_score"),
        F.max("priority_score").alias("max_score"),
        F.avg("priority_score").alias("mean_score"),
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test split of the labelled rows with exact sizes per class."""
    train = _training_features(Run(spark, data_dir)).select(*TRAINING_COLUMNS)
    return split.stratified_split(train, "target", "tarjeta_id", test_share, seed).select(*TRAINING_COLUMNS, "split")


def baseline_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of the naive past-transaction-count scorer over all labelled rows."""
    rows = _training_features(Run(spark, data_dir))
    return metrics.decile_lift(rows, "tx_count", "target", ["cliente_id", "tarjeta_id"])


class Holdout:
    """Train/test split, model fitted on train only, and holdout scores; features read once."""

    def __init__(self, spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42):
        ensure_checkpoint_dir(spark)
        feats = _training_features(Run(spark, data_dir))
        labelled = split.stratified_split(feats, "target", "tarjeta_id", test_share, seed)
        labelled = labelled.checkpoint(eager=True)
        self.train = labelled.where(F.col("split") == "train").drop("split")
        self.test = labelled.where(F.col("split") == "test").drop("split")
        self.fitted = model.fit_propensity(self.train)
        self.scored = model.predict(self.fitted.pipeline, self.test, out="score").checkpoint(eager=True)

    def auc(self) -> DataFrame:
        return metrics.roc_auc(self.scored, "score", "target")

    def model_lift(self) -> DataFrame:
        return metrics.decile_lift(self.scored, "score", "target", ["cliente_id", "tarjeta_id"])

    def baseline_lift(self) -> DataFrame:
        return metrics.decile_lift(self.scored, "tx_count", "target", ["cliente_id", "tarjeta_id"])

    def gains(self) -> DataFrame:
        return metrics.gains(self.scored, "score", "target", ["cliente_id", "tarjeta_id"])


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout AUC of the model fitted on the train part."""
    return Holdout(spark, data_dir).auc()


def holdout_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout lift table of the model by decile of score (10 best)."""
    return Holdout(spark, data_dir).model_lift()


def holdout_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout gains for the top 10..50 percent by model score."""
    return Holdout(spark, data_dir).gains()


def _top_decile(h: Holdout) -> DataFrame:
    model_top = h.model_lift().where(F.col("decile") == 10).select(F.lit("model").alias("scorer"), "rows", "positive_rate", "lift")
    base_top = h.baseline_lift().where(F.col("decile") == 10).select(F.lit("baseline_tx_count").alias("scorer"), "rows", "positive_rate", "lift")
    return model_top.unionByName(base_top)


def model_vs_baseline_top_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-decile rate and lift of the model beside the transaction-count baseline, same holdout."""
    return _top_decile(Holdout(spark, data_dir))


def holdout_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole evaluation report as (section, metric, value) rows: sizes, AUC, lift, gains, baseline."""
    h = Holdout(spark, data_dir)
    parts = [
        h.train.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("split").alias("section"), F.lit("train_rows").alias("metric"), "value"),
        h.test.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("split").alias("section"), F.lit("test_rows").alias("metric"), "value"),
        h.test.agg(F.avg(F.col("target").cast("double")).alias("value")).select(F.lit("split").alias("section"), F.lit("test_positive_rate").alias("metric"), "value"),
        h.auc().select(F.lit("auc").alias("section"), F.lit("roc_auc").alias("metric"), F.col("auc").alias("value")),
    ]
    lift = h.model_lift()
    parts.append(lift.select(F.lit("model_lift").alias("section"), F.concat(F.lit("decile_"), F.col("decile").cast("string")).alias("metric"), F.col("lift").alias("value")))
    g = h.gains()
    for col in ["positive_rate", "lift", "captured_share"]:
        parts.append(g.select(F.lit("gains").alias("section"), F.concat(F.lit(f"top_"), F.round(F.col("top_share") * 100).cast("int").cast("string"), F.lit(f"pct_{col}")).alias("metric"), F.col(col).alias("value")))
    top = _top_decile(h)
    for col in ["positive_rate", "lift"]:
        parts.append(top.select(F.lit("top_decile").alias("section"), F.concat(F.col("scorer"), F.lit(f"_{col}")).alias("metric"), F.col(col).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
