"""Uplift job: rank customers by what the card changes instead of by how likely they are to activate it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlift.operators import uplift
from cardlift.sources.layers import publish_run, write_layer

RANKING = ["cliente_id", "arm", "outcome", "card_score", "control_score", "uplift", "uplift_rank"]


def rank_by_uplift(experiment: DataFrame, base: str) -> str:
    """Learn from an experiment whom the card changes most; returns the folder with the results.

    ``experiment`` has a row per customer: the model's inputs, arm ('card' or 'control')
    and outcome (0 or 1), for example a random wave assignment joined to what happened
    later. The folder, new below ``base`` in each run, holds ``uplift_ranking`` and the
    ranking's ``qini_curve``.
    """
    spark = experiment.sparkSession

    def write(folder: str) -> None:
        ranked = uplift.rank_uplift(uplift.score_uplift(experiment)).select(*RANKING)
        write_layer({"uplift_ranking": ranked}, folder)
        write_layer({"qini_curve": uplift.qini_curve(spark.read.parquet(f"{folder}/uplift_ranking"))}, folder)

    return publish_run(spark, write, base)
