"""Uplift: how much the card changes a customer's outcome, learned from a randomized experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlift.operators import model
from cardlift.operators.ranking import global_row_number, quantile_bin
from cardlift.session import ensure_checkpoint_dir

CARD, CONTROL = "card", "control"


def score_uplift(experiment: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Add card_score, control_score and uplift to each customer of ``population``.

    Each arm of ``experiment`` (columns arm and outcome beside the model's inputs) gets
    the propensity model of its own, fitted with the outcome as target. A customer's
    uplift is the difference of both predictions. By default the experiment's own
    customers are scored. If an arm lacks an outcome class the scores are null.
    """
    ensure_checkpoint_dir(experiment.sparkSession)
    experiment = experiment.checkpoint()
    scored = experiment if population is None else population
    classes = {r.arm: r.n for r in experiment.groupBy("arm").agg(F.count_distinct("outcome").alias("n")).where(F.col("arm").isin(CARD, CONTROL)).collect()}
    known = classes.get(CARD) == 2 and classes.get(CONTROL) == 2
    for arm in (CARD, CONTROL):
        name = f"{arm}_score"
        if known:
            fitted = model.fit_propensity(experiment.where(F.col("arm") == arm).withColumn("target", F.col("outcome")))
            scored = model.predict(fitted.pipeline, scored, out=name)
        else:
            scored = scored.withColumn(name, F.lit(None).cast("double"))
    return scored.withColumn("uplift", F.col("card_score") - F.col("control_score"))


def rank_uplift(scored: DataFrame) -> DataFrame:
    """Add uplift_rank, 1 for the largest uplift, ties by cliente_id; null where uplift is unknown."""
    ranked, _ = global_row_number(scored, [F.col("uplift").desc(), F.col("cliente_id").asc()], out="uplift_rank")
    return ranked.withColumn("uplift_rank", F.when(F.col("uplift").isNotNull(), F.col("uplift_rank").cast("long")))


def qini_curve(ranked: DataFrame, points: int = 20) -> DataFrame:
    """What giving the card to the best-ranked customers gains, at each of ``points`` shares of the ranking.

    ``gain`` counts the positive outcomes of the card arm among the customers so far,
    less those of the control arm scaled to the card arm's size. ``random_gain`` is what
    the same share would gain in random order, so a useful ranking lies above it.
    ``qini`` repeats the mean distance of the curve from that line, per customer.
    A gain without control customers is null. Unranked customers are left out.
    """
    n = ranked.where("uplift_rank IS NOT NULL").count()
    is_card, won = F.col("arm") == CARD, F.col("outcome") == 1
    steps = ranked.where("uplift_rank IS NOT NULL").groupBy(quantile_bin(F.col("uplift_rank"), n, points).alias("point")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(is_card).alias("card"), F.count_if(~is_card).alias("control"),
        F.count_if(is_card & won).alias("card_won"), F.count_if(~is_card & won).alias("control_won"),
    )
    # One row per point: running totals over all of them are small.
    so_far, everything = Window.partitionBy().orderBy("point"), Window.partitionBy()
    steps = steps.select("point", *[F.sum(c).over(so_far).alias(c) for c in steps.columns[1:]])
    gain = F.col("card_won") - F.try_divide(F.col("control_won") * F.col("card"), F.col("control"))
    steps = steps.withColumn("gain", gain).withColumn("random_gain", F.max_by("gain", "point").over(everything) * F.col("customers") / F.lit(max(n, 1)))
    qini = F.avg(F.col("gain") - F.col("random_gain")).over(everything) / F.lit(max(n, 1))
    return steps.select("point", "customers", "card", "control", "gain", "random_gain", qini.alias("qini"))
