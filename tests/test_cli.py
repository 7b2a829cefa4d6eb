"""The command line drives the same jobs."""

from __future__ import annotations

import os

from farebox.__main__ import build_parser, run
from tests.landing import new_root


def test_cli_backfill_and_clean_zones(spark, sf001):
    out = new_root()
    run(spark, build_parser().parse_args(["backfill", "--service", "green", "--src", sf001, "--dest", os.path.join(out, "green"), "--first", "2019-01", "--last", "2019-03"]))
    run(spark, build_parser().parse_args(["clean-zones", "--src", sf001, "--dest", os.path.join(out, "zones")]))
    months = {(r["year"], r["month"]) for r in spark.read.parquet(os.path.join(out, "green")).select("year", "month").distinct().collect()}
    assert months == {(2019, 1), (2019, 2), (2019, 3)}
    assert spark.read.parquet(os.path.join(out, "zones")).count() > 0
