"""Writing jobs: the quality gate, the development target and external tables over growing data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.quality import QualityGateError
from farebox.plans import pipeline
from farebox.services import GREEN, YELLOW
from farebox.sources import sinks
from farebox.sources.raw import LAYOUT_SCHEMAS
from farebox.streaming import jobs as streaming
from tests.landing import new_root, write_table
from tests.test_golden import GREEN_ROWS, YELLOW_ROWS, ZONES


@pytest.fixture()
def cleaned_golden(spark):
    root, out = new_root(), new_root()
    write_table(spark, root, "yellow_tripdata", YELLOW_ROWS)
    write_table(spark, root, "green_tripdata", GREEN_ROWS)
    write_table(spark, root, "zone_lookup", ZONES)
    for svc in ("yellow", "green"):
        pipeline.backfill(spark, svc, root, pipeline.cleaned_path(out, svc), "2020-01", "2020-02")
    pipeline.clean_zones_snapshot(spark, root, pipeline.cleaned_path(out, "zones"))
    return out


def test_gate_raises_after_publishing_and_reporting(spark, cleaned_golden):
    out = cleaned_golden
    with pytest.raises(QualityGateError, match="revenue_monthly_total_amount"):
        pipeline.build_marts(spark, out)
    assert pipeline.read_mart(spark, out, "fact_trips").count() == 5
    assert pipeline.read_mart(spark, out, "fact_trips_monthly").count() == 4
    report = spark.read.parquet(os.path.join(out, "checks", "quality_report"))
    assert report.count() == 13
    assert report.where("status = 'error'").count() == 1
    assert spark.table(pipeline.catalog_name(spark, out, "fact_trips")).count() == 5


def test_report_is_returned_when_the_gate_is_off(spark, cleaned_golden):
    report = pipeline.build_marts(spark, cleaned_golden, fail_on_error=False)
    assert {r["status"] for r in report.collect()} == {"pass", "warn", "error"}


def test_dev_target_caps_staging_and_publishes_views(spark, cleaned_golden):
    pipeline.build_marts(spark, cleaned_golden, target="dev", fail_on_error=False)
    later = spark.newSession()  # the samples outlive the session that built them
    assert later.table(pipeline.catalog_name(spark, cleaned_golden, "staging_yellow_trips", "dev")).count() == 9  # fewer than ten staged rows: all of them
    assert later.table(pipeline.catalog_name(spark, cleaned_golden, "staging_zones", "dev")).count() == 5


def test_external_tables_see_months_added_later(spark, sf001):
    out = new_root()
    pipeline.backfill(spark, "green", sf001, pipeline.cleaned_path(out, "green"), "2019-01", "2019-02")
    sinks.register_external(spark, "green_growing_external", pipeline.cleaned_path(out, "green"), ["year", "month"])
    assert spark.table("green_growing_external").select("year", "month").distinct().count() == 2
    pipeline.backfill(spark, "green", sf001, pipeline.cleaned_path(out, "green"), "2019-03", "2019-03")
    sinks.refresh_external(spark, "green_growing_external", partitioned=True)
    assert spark.table("green_growing_external").select("year", "month").distinct().count() == 3


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_development_build_leaves_production_alone(spark, cleaned_golden):
    out = cleaned_golden
    pipeline.build_marts(spark, out, fail_on_error=False)
    before = sorted(map(str, pipeline.read_mart(spark, out, "fact_trips").collect()))
    # Without trips, the development fact is empty and must still be a table.
    for svc in (YELLOW, GREEN):
        sinks.overwrite_months(pipeline.read_cleaned(spark, out, svc).where("false"), pipeline.cleaned_path(out, svc.name), ["2020-01", "2020-02"])
    pipeline.build_marts(spark, out, target="dev", fail_on_error=False)
    assert spark.table(pipeline.catalog_name(spark, out, "fact_trips", "dev")).count() == 0
    assert sorted(map(str, pipeline.read_mart(spark, out, "fact_trips").collect())) == before and spark.table(pipeline.catalog_name(spark, out, "fact_trips")).count() == len(before)


def test_wrong_source_and_failed_write_change_nothing(spark, cleaned_golden):
    path = pipeline.cleaned_path(cleaned_golden, "yellow")
    before = _rows(spark, path)
    with pytest.raises(FileNotFoundError):
        pipeline.backfill(spark, "yellow", new_root(), path, "2020-01", "2020-02")
    broken = pipeline.read_cleaned(spark, cleaned_golden, YELLOW).withColumn("store_and_fwd_flag", F.raise_error(F.lit("a lost disk")).cast("string"))
    with pytest.raises(Exception, match="a lost disk"):
        sinks.overwrite_months(broken, path, ["2020-01", "2020-02"])
    assert before and _rows(spark, path) == before


def test_months_without_rows_are_emptied_and_absent_ones_read_as_empty(spark, cleaned_golden):
    path = pipeline.cleaned_path(cleaned_golden, "yellow")
    cleaned = spark.createDataFrame(pipeline.read_cleaned(spark, cleaned_golden, YELLOW).collect(), spark.read.parquet(path).select(*YELLOW.cleaned_columns).schema)
    sinks.overwrite_months(cleaned.where("month = 1"), path, ["2020-01", "2020-02"])
    assert {r["month"] for r in spark.read.parquet(path).select("month").collect()} == {1}
    fresh = f"{new_root()}/yellow"
    sinks.overwrite_months(cleaned.where("false"), fresh, ["2020-01"])
    assert spark.read.parquet(fresh).count() == 0


def test_managed_tables_are_never_replaced(spark, cleaned_golden):
    spark.sql("CREATE TABLE kept_by_catalog USING parquet AS SELECT 1 AS a")
    with pytest.raises(ValueError, match="managed"):
        sinks.register_external(spark, "kept_by_catalog", pipeline.cleaned_path(cleaned_golden, "zones"))
    assert spark.table("kept_by_catalog").count() == 1


def test_streams_and_batch_jobs_share_a_dataset(spark):
    """A backfill, then a stream over a file that arrives later, then a rerun give the rows of one full backfill."""
    root, out = new_root(), new_root()
    path, checkpoint = f"{out}/yellow", f"{out}/_checkpoint"
    january, february = ([r for r in YELLOW_ROWS if r[-1].endswith(f"{m}.parquet")] for m in ("2020-01", "2020-02"))
    assert january and february
    write_table(spark, root, "yellow_tripdata", january)
    pipeline.backfill(spark, YELLOW, root, path, "2020-01", "2020-02")
    assert streaming.stream_clean(spark, root, YELLOW, path, checkpoint).count() == len(january)
    spark.createDataFrame(february + january[:1], LAYOUT_SCHEMAS["yellow_tripdata"]).write.parquet(f"{root}/yellow_tripdata-later.parquet")
    for _ in range(2):  # the second run finds nothing new
        assert streaming.stream_clean(spark, root, YELLOW, path, checkpoint).count() == len(YELLOW_ROWS) + 1
    pipeline.clean_month(spark, YELLOW, root, path, "2020-02")
    pipeline.backfill(spark, YELLOW, root, f"{out}/whole", "2020-01", "2020-02")
    assert _rows(spark, path) == _rows(spark, f"{out}/whole")


def test_a_month_in_two_files_survives_archiving(spark):
    """The first file of a month is gone before the second comes; streams, later batches and reruns keep both."""
    root, whole, out = new_root(), new_root(), new_root()
    path, checkpoint = f"{out}/yellow", f"{out}/_checkpoint"
    january = [r for r in YELLOW_ROWS if r[-1].endswith("2020-01.parquet")]
    write_table(spark, whole, "yellow_tripdata", january)
    pipeline.backfill(spark, YELLOW, whole, f"{out}/whole", "2020-01", "2020-01")
    for n, rows in enumerate((january[:4], january[4:])):
        spark.createDataFrame(rows, LAYOUT_SCHEMAS["yellow_tripdata"]).coalesce(1).write.parquet(f"{root}/yellow_tripdata-{n}.parquet")
        streaming.stream_clean(spark, root, YELLOW, path, checkpoint)
        if n == 0:
            os.makedirs(f"{out}/archive")
            os.rename(f"{root}/yellow_tripdata-0.parquet", f"{out}/archive/yellow_tripdata-0.parquet")
    assert _rows(spark, path) == _rows(spark, f"{out}/whole")
    pipeline.clean_month(spark, YELLOW, root, path, "2020-01")
    assert _rows(spark, path) == _rows(spark, f"{out}/whole")
    os.rename(f"{out}/archive/yellow_tripdata-0.parquet", f"{root}/yellow_tripdata-0.parquet")  # back in place, it counts once
    pipeline.clean_month(spark, YELLOW, root, path, "2020-01")
    assert _rows(spark, path) == _rows(spark, f"{out}/whole")
