"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import tempfile

from cardlift.__main__ import jobs, main
from tests.conftest import data_dir


def test_runner_lists_jobs_taking_spark_and_a_folder():
    found = jobs()
    assert "pilot_impact_evaluation" in found and "targeting_run" in found
    assert "run_cleaning" not in found  # needs an output folder as well


def test_runner_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="cardlift-cli-") + "/conversion"
    assert main(["physical_conversion_summary", data_dir("odd"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
