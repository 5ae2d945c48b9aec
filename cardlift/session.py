"""Session settings and the shared folder where jobs publish their outputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# All times in the source systems are UTC; parsing and day arithmetic assume it.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so text times parse the same everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Published tables, saved models, streaming checkpoints and lineage
    checkpoints all live below it, so every executor can reach them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for outputs and checkpoints"
        )
    return base.rstrip("/")


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output folder for one input dataset below the shared folder.

    The folder is keyed by the input location so that jobs over different
    datasets never overwrite each other, and reruns over the same dataset
    overwrite their previous output.
    """
    key = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return "/".join([shared_dir(spark), "cardlift", key, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/cardlift-lineage")
