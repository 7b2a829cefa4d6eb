"""Physical plans: no Python evaluation, pushed filters, broadcast zone joins, pre-shuffle limits."""

from __future__ import annotations

import contextlib
import io

from farebox.operators.marts import MONTHLY_INPUTS
from farebox.plans import marts
from farebox.plans.models import TripModels, clean_service
from farebox.services import YELLOW


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fact_plan_is_native_and_broadcasts_zones(spark, sf001):
    plan = plan_text(marts.fact_trips(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(marts.staging_yellow_trips(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_month_read_pushes_file_filter_and_prunes_columns(spark, sf001):
    df = clean_service(spark, sf001, YELLOW, "2019-03", "2019-04").select("VendorID", "year")
    plan = plan_text(df)
    assert "PushedFilters: [In(source_file" in plan
    assert "fare_amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_check_report_reads_few_staged_columns(spark, sf001):
    """Each service is deduplicated once, into a working table without the columns that no check needs."""
    m = TripModels(spark, sf001).with_written_staging(MONTHLY_INPUTS)
    plan = plan_text(m.monthly)
    assert "Window [row_number()" not in plan and plan.count("FileScan parquet") == 4
    assert "tip_amount" in plan and "store_and_fwd_flag" not in plan
    assert set(m.staged_checks) == {"staging_yellow_trips", "staging_green_trips"}
