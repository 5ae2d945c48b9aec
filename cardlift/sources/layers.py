"""Layer folders: read tables by catalog name or folder, overwrite Parquet tables."""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Reads every Parquet file below a folder, nested folders included, as one table.
NESTED_PARQUET = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}


def read_catalog_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Load a table registered in the session catalog."""
    return spark.table(table_name)


def register_table(spark: SparkSession, name: str, path: str, **options: str) -> DataFrame:
    """Give Parquet files a name in the catalog, in place of the files it named before, and read it by name.

    The files stay where they are. A table whose files the catalog manages itself is not
    replaced, because dropping it would delete them.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table or a view; choose another catalog or remove it first")
        spark.sql(f"DROP TABLE {name}")
    schema = spark.read.options(**options).parquet(path).schema
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, **options)
    return read_catalog_table(spark, name)


def write_layer(
    tables: dict[str, DataFrame],
    base: str,
    partition_by: dict[str, list[str]] | None = None,
    concurrent: bool = True,
    sort_within: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Overwrite one Parquet table per entry below ``base``; returns the paths written.

    ``sort_within`` sorts each output file by the given columns (a local sort,
    no shuffle), which keeps Parquet min/max statistics tight so filters on
    those columns skip row groups. The tables are independent jobs, so they are
    submitted from parallel threads and the scheduler overlaps their stages.
    Overwrite makes a rerun after a stop give the same output.
    """
    def write(item):
        name, df = item
        path = f"{base.rstrip('/')}/{name}"
        if sort_within and sort_within.get(name):
            df = df.sortWithinPartitions(*sort_within[name])
        writer = df.write.mode("overwrite")
        if partition_by and partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        return name, path

    if not concurrent or len(tables) < 2:
        return dict(write(item) for item in tables.items())
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        return dict(pool.map(write, tables.items()))


def read_layer(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read one table that write_layer wrote; a known schema skips footer inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{base.rstrip('/')}/{name}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files below a path: each one's name, length and modification time.

    Spark lists the files and adds up their checksums without opening them, in no
    more tasks than the session has cores; one row reaches the Spark driver. Any
    file added, removed or rewritten changes the digest, nested folders included.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    known = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    row = known.coalesce(spark.sparkContext.defaultParallelism).agg(F.count(F.lit(1)), F.sum("file")).first()
    return hashlib.sha1(f"{path}|{row[0]}|{row[1]}".encode("utf-8")).hexdigest()[:20]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def publish_layer_once(spark: SparkSession, write, target: str) -> str:
    """Write a layer to a fresh folder, then rename it to ``target`` in one step.

    ``write(folder)`` writes the layer's tables into the folder; it is called
    only when the layer is missing. Readers only ever see a complete layer. If
    another run published the same target first, this run's copy (a folder it
    made itself) is removed and the existing one is used.
    """
    marker = f"{target}/_COMPLETE"
    if exists(spark, marker):
        return target
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    write(staging)
    fs, p = _fs(spark, staging)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staging}/_COMPLETE")).close()
    _, t = _fs(spark, target)
    if not fs.rename(p, t):
        fs.delete(p, True)
        if not exists(spark, marker):
            raise RuntimeError(f"could not publish layer to {target}")
    return target


def publish_run(spark: SparkSession, write, base: str) -> str:
    """Write the outputs of one run to a new folder below ``base`` and show them in one step.

    Folders are named by time, so the last name is the newest run. Earlier runs stay.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return publish_layer_once(spark, write, f"{base}/{started}-{uuid.uuid4().hex[:8]}")


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete folder of ``publish_run`` below ``base``, if there is one."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(p))
    complete = [name for name in names if ".staging-" not in name]
    return f"{base}/{complete[-1]}" if complete else None
