"""Laws and brute-force checks on the sample tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.operators.marts import FACT_COLUMNS
from farebox.plans import analyses, marts, pipeline, quality
from farebox.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.landing import new_root


def test_monthly_trips_add_up_to_fact_rows(spark, sf001):
    fact = marts.fact_trips(spark, sf001).count()
    monthly = marts.fact_trips_monthly(spark, sf001).agg(F.sum("total_monthly_trips")).first()[0]
    assert fact == monthly


def test_reconciliation_laws(spark, sf001):
    for r in quality.row_count_reconciliation(spark, sf001).collect():
        assert r["raw_rows"] == r["cleaned_rows"] and r["staged_rows"] <= r["cleaned_rows"]
        assert r["monthly_trips"] == r["fact_rows"]


def test_month_by_month_refresh_equals_full_build(spark, sf001):
    out = new_root()
    for svc in ("yellow", "green"):
        pipeline.backfill(spark, svc, sf001, pipeline.cleaned_path(out, svc))
    pipeline.clean_zones_snapshot(spark, sf001, pipeline.cleaned_path(out, "zones"))
    pipeline.refresh_months(spark, out, "2020-07", "2021-12")
    pipeline.refresh_months(spark, out, "2019-01", "2020-06")
    written = pipeline.read_mart(spark, out, "fact_trips").select(*FACT_COLUMNS)
    assert_same_rows(written, marts.fact_trips(spark, sf001).toPandas())


def test_run_month_equals_full_build_for_that_month(spark, sf001):
    got = pipeline.run_month(spark, sf001, "2020-03")
    want = marts.fact_trips_monthly(spark, sf001).where("year = 2020 AND month = 3").toPandas()
    assert_same_rows(got, want)


def test_duration_percentiles_are_nearest_rank(spark, sf001):
    got = {(r["pickup_borough"], r["dropoff_borough"]): r for r in analyses.trip_duration_percentiles(spark, sf001).collect()}
    fact = marts.fact_trips(spark, sf001).select("pickup_borough", "dropoff_borough", "pickup_datetime", "dropoff_datetime").toPandas()
    fact["m"] = (fact.dropoff_datetime - fact.pickup_datetime).dt.total_seconds() / 60
    for key, grp in fact.groupby(["pickup_borough", "dropoff_borough"]):
        d = np.sort(grp.m.to_numpy())
        n = len(d)
        p50 = d[int(np.ceil(0.5 * n)) - 1]
        p90 = d[int(np.ceil(0.9 * n)) - 1]
        r = got[key]
        assert r["trips"] == n and r["p50_minutes"] == pytest.approx(p50) and r["p90_minutes"] == pytest.approx(p90)
        assert r["max_minutes"] == pytest.approx(d[-1])


def test_streamed_monthly_revenue_equals_batch(spark, sf001):
    assert_same_rows(streaming.stream_monthly_revenue(spark, sf001), marts.fact_trips_monthly(spark, sf001).toPandas())


def test_streamed_cleaning_equals_backfill_and_survives_restart(spark, sf001):
    out = new_root()
    dest, ck = os.path.join(out, "yellow"), os.path.join(out, "ck")
    first = streaming.stream_clean(spark, sf001, streaming.YELLOW, dest, ck).count()
    again = streaming.stream_clean(spark, sf001, streaming.YELLOW, dest, ck)  # restart: nothing new arrives
    assert again.count() == first
    assert_same_rows(again, pipeline.backfill_yellow(spark, sf001).toPandas())


def test_stream_dedupe_emits_each_key_once_across_restarts(spark, sf001):
    out = new_root()
    dest, ck = os.path.join(out, "deduped"), os.path.join(out, "ck")
    first = streaming.stream_dedupe(spark, streaming.cleaned_dataset_streams(spark, sf001, out), dest, ck)
    n = first.count()
    again = streaming.stream_dedupe(spark, streaming.cleaned_dataset_streams(spark, sf001, out), dest, ck)
    assert again.count() == n
    keys = again.groupBy("service_type", "vendorid", "pickup_datetime").count()
    assert keys.where("count > 1").count() == 0
    from farebox.plans.models import TripModels

    m = TripModels(spark, sf001)
    expected = (
        m.cleaned_yellow.where("VendorID IS NOT NULL").select("VendorID", "tpep_pickup_datetime").distinct().count()
        + m.cleaned_green.where("VendorID IS NOT NULL").select("VendorID", "lpep_pickup_datetime").distinct().count()
    )
    assert keys.count() == expected


def test_stream_hourly_counts_equal_batch(spark, sf001):
    from farebox.plans.models import TripModels

    got = streaming.stream_hourly_zone_counts(spark, sf001)
    m = TripModels(spark, sf001)
    parts = []
    for label, df, p in (("Yellow", m.cleaned_yellow, "tpep_pickup_datetime"), ("Green", m.cleaned_green, "lpep_pickup_datetime")):
        hour = F.date_trunc("hour", F.col(p))
        parts.append(
            df.where(F.col(p).isNotNull())
            .groupBy(hour.alias("window_start"), F.lit(label).alias("service_type"), F.col("PULocationID").alias("pickup_locationid"))
            .count()
            .select(
                F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "service_type",
                "pickup_locationid",
                F.col("count").alias("trips"),
            )
        )
    assert_same_rows(got, parts[0].unionByName(parts[1]).toPandas())


def test_refresh_of_an_emptied_month_drops_its_old_rows(spark, sf001):
    out = new_root()
    for svc in ("yellow", "green"):
        pipeline.backfill(spark, svc, sf001, pipeline.cleaned_path(out, svc))
    pipeline.clean_zones_snapshot(spark, sf001, pipeline.cleaned_path(out, "zones"))
    pipeline.refresh_months(spark, out, "2019-01", "2021-12")
    # A landing root derived from the sample without the yellow file of 2019-03.
    reduced = new_root()
    for table in ("yellow_tripdata", "yellow_tripdata_recent", "green_tripdata", "zone_lookup"):
        df = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
        if table == "yellow_tripdata":
            df = df.where(F.col("source_file") != "yellow_tripdata_2019-03.parquet")
        df.write.parquet(os.path.join(reduced, f"{table}.parquet"))
    pipeline.backfill(spark, "yellow", reduced, pipeline.cleaned_path(out, "yellow"), "2019-03", "2019-03")
    refreshed = pipeline.refresh_months(spark, out, "2019-03", "2019-03")
    assert refreshed.where("service_type = 'Yellow'").count() == 0
    want = marts.fact_trips(spark, reduced).where("year = 2019 AND month = 3")
    assert_same_rows(refreshed, want.toPandas())
    monthly = pipeline.read_mart(spark, out, "fact_trips_monthly").where("year = 2019 AND month = 3")
    assert monthly.where("service_type = 'Yellow'").count() == 0
    other = pipeline.read_mart(spark, out, "fact_trips").where("year = 2019 AND month = 4 AND service_type = 'Yellow'")
    assert other.count() > 0


def test_expand_copies_splits_large_groups(spark):
    from farebox.operators.diagnostics import expand_copies

    # Made-up rows: one with a few copies, one with many.
    df = spark.createDataFrame([("a", 3), ("b", 25), ("c", 1)], "k string, copies long")
    out = expand_copies(df, per_task=4)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 3, "b": 25, "c": 1}
    assert out.columns == ["k", "copies"]


def test_rejected_rows_agree_with_outcome_counts(spark, odd):
    rows = {
        (r["service_type"], r["year"], r["month"], r["reason"]): r["count"]
        for r in quality.rejected_trips(spark, odd).groupBy("service_type", "year", "month", "reason").count().collect()
    }
    summary = {
        (r["service_type"], r["year"], r["month"], r["reason"]): r["rows"]
        for r in quality.rejection_summary(spark, odd).collect()
        if r["reason"] != "kept"
    }
    assert rows == summary
