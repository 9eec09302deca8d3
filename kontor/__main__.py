"""Run one job from the command line and write its result as parquet.

    python -m kontor JOB DATA_DIR OUT [--master local[8]] [--partitions 200]

JOB is the name of a job function in ``kontor.plans`` (for example
``apply_commands`` or ``fan_out_alerts``); DATA_DIR holds the tables as
``<table>.parquet``; OUT is the folder the result is written to.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kontor.plans import (alert_jobs, desk_jobs, id_jobs, journal_jobs, ledger_jobs, sketch_jobs,
                          stream_jobs)
from kontor.session import build_session

MODULES = [ledger_jobs, journal_jobs, desk_jobs, alert_jobs, id_jobs, sketch_jobs, stream_jobs]


def find_job(name: str):
    """The job function called ``name`` (some carry a ``_job`` suffix) defined in ``kontor.plans``."""
    for candidate in (f"{name}_job", name):
        for module in MODULES:
            fn = getattr(module, candidate, None)
            if callable(fn) and not candidate.startswith("_") and fn.__module__ == module.__name__:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kontor", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=200)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    if owned:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
