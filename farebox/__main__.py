"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m farebox``.

Examples::

    spark-submit --py-files farebox.zip farebox/__main__.py clean-month --service yellow \
        --src s3://landing --dest s3://lake/cleaned/yellow --date 2021-03-01
    python -m farebox backfill --service green --src /landing --dest /lake/cleaned/green --first 2019-01 --last 2021-12
    python -m farebox full-rebuild --src /landing --out /lake
    python -m farebox run-month --src /landing --out /lake --month 2021-03
    python -m farebox catch-up --src /landing --out /lake
    python -m farebox refresh --out /lake --first 2021-01 --last 2021-03
    python -m farebox build-marts --out /lake --target dev

Output roots follow the layout described in ``farebox.plans.pipeline``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from farebox.plans import loading, pipeline
from farebox.plans.models import DEFAULT_FIRST, DEFAULT_LAST


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox", description="Batch jobs of the trip pipeline.")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("clean-month", help="clean one landed month file of a service")
    p.add_argument("--service", required=True, choices=["yellow", "green"])
    p.add_argument("--src", required=True, help="landing root")
    p.add_argument("--dest", required=True, help="cleaned dataset root of the service")
    p.add_argument("--date", required=True, help="file date, YYYY-MM or YYYY-MM-DD")

    p = jobs.add_parser("backfill", help="clean every landed month of a range in one job")
    p.add_argument("--service", required=True, choices=["yellow", "green"])
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--first", default=DEFAULT_FIRST)
    p.add_argument("--last", default=DEFAULT_LAST)

    p = jobs.add_parser("clean-zones", help="clean the zone lookup into a one-file snapshot")
    p.add_argument("--src", required=True)
    p.add_argument("--dest", required=True)

    p = jobs.add_parser("build-marts", help="build and check the marts from the cleaned datasets under --out")
    p.add_argument("--out", required=True)
    p.add_argument("--target", default="prod", choices=["prod", "dev"])

    p = jobs.add_parser("full-rebuild", help="raw files to cleaned datasets, marts and checks")
    p.add_argument("--src", required=True)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("run-month", help="clean one month of both services and refresh that month of the marts")
    p.add_argument("--src", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--month", required=True)

    p = jobs.add_parser("catch-up", help="take in new and corrected landed files and bring the marts up to date")
    p.add_argument("--src", required=True)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("refresh", help="rebuild fact and monthly tables for a month range")
    p.add_argument("--out", required=True)
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)

    p = jobs.add_parser("publish-by-day", help="copy the cleaned trips partitioned by pickup date")
    p.add_argument("--out", required=True)
    p.add_argument("--months", nargs="+", help="copy only trips filed in these months, YYYY-MM")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "clean-month":
        pipeline.clean_month(spark, args.service, args.src, args.dest, args.date)
    elif args.job == "backfill":
        pipeline.backfill(spark, args.service, args.src, args.dest, args.first, args.last)
    elif args.job == "clean-zones":
        pipeline.clean_zones_snapshot(spark, args.src, args.dest)
    elif args.job == "build-marts":
        pipeline.build_marts(spark, args.out, args.target)
    elif args.job == "full-rebuild":
        pipeline.full_rebuild_job(spark, args.src, args.out)
    elif args.job == "run-month":
        pipeline.run_month_job(spark, args.src, args.out, args.month)
    elif args.job == "catch-up":
        loading.refresh_from_landing(spark, args.src, args.out)
    elif args.job == "refresh":
        pipeline.refresh_months(spark, args.out, args.first, args.last)
    elif args.job == "publish-by-day":
        pipeline.publish_by_day(spark, args.out, args.months)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    try:
        run(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
