"""Published ranking and model: Parquet and headered CSV in rank order, JSON records, model folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# Schema of the published ranking CSV as consumers read it.
RANKING_CSV_SCHEMA = StructType(
    [
        StructField("cliente_id", StringType(), True),
        StructField("priority_score", DoubleType(), True),
        StructField("priority_rank", IntegerType(), True),
        StructField("priority_decile", IntegerType(), True),
    ]
)


def publish_ranking(ranking: DataFrame, base: str) -> tuple[str, str]:
    """Overwrite the ranking as Parquet and as headered UTF-8 CSV, both sorted by rank.

    The sort range-partitions on the rank, so part files in name order hold
    consecutive ranks; readers still filter on the rank column, never on file order.
    """
    ordered = ranking.orderBy("priority_rank")
    parquet_path, csv_path = f"{base}/ranking_parquet", f"{base}/ranking_csv"
    ordered.write.mode("overwrite").parquet(parquet_path)
    ordered.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(csv_path)
    return parquet_path, csv_path


def read_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published ranking CSV with its fixed schema."""
    return spark.read.schema(RANKING_CSV_SCHEMA).option("header", True).option("encoding", "UTF-8").csv(path)


def json_records(df: DataFrame, cols: list[str]) -> Column:
    """One JSON object per row with the given columns as typed values."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def save_model(model: PipelineModel, path: str) -> str:
    """Store the fitted pipeline, replacing the previous one."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline stored by save_model."""
    return PipelineModel.load(path)
