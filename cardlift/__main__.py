"""Run one job from the command line.

    python -m cardlift JOB DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]

JOB is the name of a job in cardlift.plans (for example pilot_impact_evaluation
or targeting_run); DATA_DIR holds the raw tables. With --output the result is
written there (overwriting), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from cardlift.plans import effects, evaluation, medallion, profiling, schedule, silver, targeting, waves
from cardlift.streaming import transactions


def jobs() -> dict:
    """Every public (spark, data_dir) job of the library, by name."""
    found = {}
    for module in (silver, evaluation, effects, targeting, waves, schedule, profiling, medallion, transactions):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None:
                continue
            required = code.co_argcount - len(fn.__defaults__ or ())
            returns_frame = fn.__annotations__.get("return") in ("DataFrame", DataFrame)
            if list(code.co_varnames[:2]) == ["spark", "data_dir"] and required == 2 and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m cardlift", description="Run one cardlift job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cardlift-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
