"""Command line: run the daily job, a backfill, maintenance or the alert
stream against a lake on shared storage.

    spark-submit -m trendlake run-day --lake hdfs:///lake/videos --day 2025-01-14
    python -m trendlake backfill --lake /data/lake --from 2024-12-15 --to 2025-01-14

The landed files are expected under ``<lake>/raw/videos/<day>/``; the run
time stamped on rebuilt tables is the current UTC time unless ``--now``
gives one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from trendlake.operators.quality import CheckFailed
from trendlake.plans import catchup, maintenance, regions, runs
from trendlake.plans.lake import Lake
from trendlake.session import build_session
from trendlake.sources.landing import read_day_files
from trendlake.sources.tables import folder_names


def _days(spark: SparkSession, lake: Lake, first: str | None, last: str | None) -> list[str]:
    """Landed day folders of the lake (one listing entry per day) within an
    optional range."""
    days = sorted(n for n in folder_names(spark, lake.landing) if not n.startswith((".", "_")))
    return [d for d in days if (first is None or d >= first) and (last is None or d <= last)]


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="trendlake")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local[*])")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-day", "backfill", "catch-up", "regions", "maintain", "check-ids", "alerts"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True, help="lake root on shared storage")
        p.add_argument("--now", default=None, help="run time, ISO format (default: now, UTC)")
        p.add_argument("--source", default="video_api")
        if name in ("run-day", "regions"):
            p.add_argument("--day", required=True)
        if name == "backfill":
            p.add_argument("--from", dest="first", default=None)
            p.add_argument("--to", dest="last", default=None)
            p.add_argument("--days-per-run", type=int, default=1)
        if name == "alerts":
            p.add_argument("--metrics", required=True, help="folder receiving metric Parquet files")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master or (None if _in_submit() else "local[*]"))
    lake = Lake(args.lake.rstrip("/"))
    now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if args.command == "run-day":
        runs.run_day(spark, lake, args.day, now, args.source)
    elif args.command == "backfill":
        runs.backfill(spark, lake, _days(spark, lake, args.first, args.last), now, args.source, args.days_per_run)
    elif args.command == "catch-up":
        catchup.catch_up(spark, lake, now, args.source).show()
    elif args.command == "regions":
        regions.merge_listings(spark, lake, read_day_files(spark, lake.landing, args.day))
        regions.build_region_mart(spark, lake, now)
    elif args.command == "maintain":
        maintenance.maintain_silver(spark, lake)
    elif args.command == "check-ids":
        try:
            runs.check_ids(spark, lake, now).show()
        except CheckFailed as failed:
            print(failed, file=sys.stderr)
            return 1
    elif args.command == "alerts":
        from trendlake.streaming import jobs
        jobs.run(jobs.start_alerts(spark, args.metrics, f"{lake.root}/alerts", f"{lake.root}/_checkpoints/alerts",
                                   trigger={"processingTime": "1 minute"}))
    return 0


def _in_submit() -> bool:
    """Whether a master was already chosen by spark-submit."""
    import os
    return "PYSPARK_GATEWAY_PORT" in os.environ or "SPARK_SUBMIT_OPTS" in os.environ


if __name__ == "__main__":
    sys.exit(main())
