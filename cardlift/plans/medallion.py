"""The whole flow from raw files to the ranking, with every layer published in the session's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.plans.context import Run
from cardlift.plans.silver import CLEANERS, MADE_FROM, RAW_NAMES
from cardlift.plans.targeting import rank_candidates
from cardlift.session import output_dir, use_utc
from cardlift.sources.layers import NESTED_PARQUET, publish_run, register_table, write_layer
from cardlift.sources.raw import RAW_TABLES, raw_path

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
RANKING = "customer_targeting"


def medallion_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw tables, silver tables and the ranking in the catalog; report rows and columns of each.

    Raw tables are named where they lie, one Parquet file or any tree of them; a table
    without a Parquet file raises an error. Each later stage reads the one before by table
    name, writes a new folder below the shared one, and then points the name to it, so a
    second run replaces tables and appends nothing.
    """
    use_utc(spark)
    bronze = {name: register_table(spark, f"{BRONZE}.{name}", raw_path(data_dir, name), **NESTED_PARQUET) for name in RAW_TABLES}
    silver: dict[str, DataFrame] = {}
    # Customers and merchants come first: the flags of the others are made from them.
    for name in sorted(RAW_NAMES, key=lambda n: len(MADE_FROM.get(n, []))):
        cleaned = CLEANERS[name](bronze[RAW_NAMES[name]], *[silver[parent] for parent in MADE_FROM.get(name, [])])
        table = f"clean_{name}"
        folder = publish_run(spark, lambda path: write_layer({table: cleaned}, path), output_dir(spark, data_dir, "catalog", table))
        silver[name] = register_table(spark, f"{SILVER}.{table}", f"{folder}/{table}")
    run = Run.over(spark, silver)
    folder = publish_run(spark, lambda path: rank_candidates(run, path), output_dir(spark, data_dir, "catalog", RANKING))
    ranking = register_table(spark, f"{GOLD}.{RANKING}", f"{folder}/ranking_parquet")
    tables = [(BRONZE, name, df) for name, df in bronze.items()]
    tables += [(SILVER, f"clean_{name}", df) for name, df in silver.items()] + [(GOLD, RANKING, ranking)]
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("long").alias("columns"))
        for layer, name, df in tables
    ])
