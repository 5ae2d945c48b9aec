"""Training and scoring as separate scheduled jobs that meet in a model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.operators import model
from cardlift.plans.targeting import LABEL_WINDOW, candidate_features, published_base, rank_scores, training_feature_table
from cardlift.session import ensure_checkpoint_dir
from cardlift.sources.layers import latest_run, publish_run
from cardlift.sources.registry import ModelRegistry

TRAINING_DATES = ("2026-06-01 00:00:00", "2026-07-01 00:00:00", "2026-08-01 00:00:00")
SCORING_DATES = ("2026-07-01 00:00:00", "2026-09-01 00:00:00")
SCORES = "scoring_date timestamp, cliente_id string, model_version int, priority_score double, priority_rank long, priority_decile int"


def known_labels(rows: DataFrame, moment) -> DataFrame:
    """Training rows whose label window had closed at a time."""
    return rows.where(F.col("reference_date") + F.expr(f"INTERVAL {LABEL_WINDOW + 1} DAYS") <= F.lit(moment).cast("timestamp"))


def register_versions(rows: DataFrame, registry: ModelRegistry, dates: tuple[str, ...]) -> None:
    """Fit the activation model at each date on the labels known by then, and register it.

    A date whose rows lack a class registers nothing.
    """
    for date in sorted(dates):
        train = known_labels(rows, date)
        n, positives, classes = train.agg(F.count(F.lit(1)), F.count_if(F.col("target") == 1), F.count_distinct("target")).first()
        if classes == 2:
            trained_at = rows.sparkSession.sql("SELECT CAST(:date AS TIMESTAMP)", args={"date": date}).first()[0]
            registry.register(model.fit_propensity(train).pipeline, trained_at, n, positives)


def model_registry_run(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = TRAINING_DATES) -> DataFrame:
    """Training job: register a model version per training date, and judge each as loaded from the registry.

    Each run has a registry of its own; the scoring job uses the newest.
    """
    ensure_checkpoint_dir(spark)
    rows = training_feature_table(spark, data_dir).checkpoint()
    folder = publish_run(spark, lambda base: register_versions(rows, ModelRegistry(spark, base), dates), published_base(spark, data_dir, "models"))
    registry = ModelRegistry(spark, folder)
    last, losses = registry.count(), []
    for r in registry.versions().collect():  # a row per version
        scored = model.predict(registry.load(r.version), known_labels(rows, r.trained_at), out="p")
        own = F.when(F.col("target") == 1, F.col("p")).otherwise(1 - F.col("p"))
        losses.append((r.version, scored.agg(F.avg(-F.log(own))).first()[0]))
    found = registry.versions().join(spark.createDataFrame(losses, "version int, log_loss double"), "version")
    return found.select("version", "trained_at", "training_rows", "positives", "log_loss", (F.col("version") == last).alias("is_current"))


def score_on_schedule(spark: SparkSession, data_dir: str, registry: ModelRegistry, folder: str, dates: tuple[str, ...]) -> DataFrame:
    """Rank each date's candidates with the version current then, and keep the rankings by date in ``folder``.

    A date that is scored again replaces its own rows only. Returns the rows of the given dates.
    """
    written = []
    for date in dict.fromkeys(dates):
        version = registry.current_at(date)
        if version is None:
            continue
        ranked = rank_scores(model.predict(registry.load(version), candidate_features(spark, data_dir, date)))
        rows = ranked.select(F.lit(date).cast("timestamp").alias("scoring_date"), "cliente_id", F.lit(version).cast("int").alias("model_version"), "priority_score", "priority_rank", "priority_decile")
        written.append("".join(c for c in date if c.isdigit()))
        by_date = rows.withColumn("scored_for", F.lit(written[-1]))
        by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scored_for").parquet(folder)
    if not written:
        return spark.createDataFrame([], SCORES)
    # Listed after the last write; each date has a folder of its own, so other dates are not read.
    return spark.read.schema(f"{SCORES}, scored_for string").parquet(folder).where(F.col("scored_for").isin(written)).drop("scored_for")


def scheduled_scoring_run(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = SCORING_DATES) -> DataFrame:
    """Scoring job: candidates ranked at each date with the model version that was current, without fitting."""
    base = published_base(spark, data_dir, "models")
    folder = latest_run(spark, base)
    if folder is None:
        model_registry_run(spark, data_dir)
        folder = latest_run(spark, base)
    scores = f"{published_base(spark, data_dir, 'scores')}/{folder.rsplit('/', 1)[1]}"
    return score_on_schedule(spark, data_dir, ModelRegistry(spark, folder), scores, dates)
