"""Run one job by name and store or show its result.

    spark-submit plantline/cli.py gold_production_daily /data/source --out /data/reports/gold
    python -m plantline.cli defect_pareto /data/source --show 20

The job reads the seven source tables from the folder; with ``--out`` the
result is written as Parquet (replacing that folder), otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from plantline import jobs
from plantline.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a plantline job on a folder of source tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for the seven source tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"plantline-{args.job}", shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
