"""A registry of fitted models: numbered versions that never change and stay loadable."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.sources.layers import exists, publish_layer_once, write_layer
from cardlift.sources.ranking_io import load_model, save_model

RECORD = "version int, trained_at timestamp, training_rows long, positives long"


class ModelRegistry:
    """Versions 1, 2, ... in folders of their own below ``base``: the whole pipeline and a record of its training.

    Preprocessing and model are stored together, so a version scores new rows with its own
    fill values, scaling and categories. A version appears in one step once it is
    complete. One job registers at a time.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def _folder(self, version: int) -> str:
        return f"{self.base}/{version}"

    def count(self) -> int:
        """The highest version, 0 for an empty registry."""
        version = 0
        while exists(self.spark, f"{self._folder(version + 1)}/_COMPLETE"):
            version += 1
        return version

    def register(self, model: PipelineModel, trained_at: datetime, training_rows: int, positives: int) -> int:
        """Store a fitted pipeline as the next version and return its number."""
        version = self.count() + 1

        def write(folder: str) -> None:
            save_model(model, f"{folder}/model")
            write_layer({"record": self.spark.createDataFrame([(version, trained_at, training_rows, positives)], RECORD).coalesce(1)}, folder)

        publish_layer_once(self.spark, write, self._folder(version))
        return version

    def load(self, version: int) -> PipelineModel:
        """The pipeline of one version, as it was registered."""
        return load_model(f"{self._folder(version)}/model")

    def versions(self) -> DataFrame:
        """One row per version: version, trained_at, training_rows and positives."""
        records = [f"{self._folder(v)}/record" for v in range(1, self.count() + 1)]
        return self.spark.read.schema(RECORD).parquet(*records) if records else self.spark.createDataFrame([], RECORD)

    def current_at(self, moment) -> int | None:
        """The highest version trained at or before a time, if there is one."""
        return self.versions().where(F.col("trained_at") <= F.lit(moment).cast("timestamp")).agg(F.max("version")).first()[0]
