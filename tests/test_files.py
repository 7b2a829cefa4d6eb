"""File-level behaviour: type drift, bad numbers, missing columns, malformed zones, reruns, bounds.

All trips and zones here are made up for the test.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.cleaning import MissingColumnError
from farebox.plans import marts, pipeline
from farebox.services import YELLOW
from farebox.sources.zones import scan_zone_csv
from tests.landing import new_root, ts, write_table

LEGACY_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee int, source_file string"
)


def legacy_row(month, riders, congestion=2.5, pickup="2019-{m}-10 10:00", dropoff="2019-{m}-10 10:20"):
    m = month
    return (1, ts(pickup.format(m=m)), ts(dropoff.format(m=m)), riders, 1.0, 1.0, "N", 1, 1, 1,
            10.0, 0.5, 0.5, 1.0, 0.0, 0.3, 12.3, congestion, None, f"yellow_tripdata_2019-{m}.parquet")


def recent_row(month, riders):
    return (2, ts(f"2021-{month}-05 09:00"), ts(f"2021-{month}-05 09:30"), riders, 2.0, 2, "Y", 1, 1, 1,
            20.0, 0.5, 0.5, 0.0, 0.0, 0.3, 21.3, 2.5, 1.25, f"yellow_tripdata_2021-{month}.parquet")


@pytest.fixture()
def drift_root(spark):
    root = new_root()
    write_table(spark, root, "yellow_tripdata", [legacy_row("01", 1.0), legacy_row("01", float("nan")), legacy_row("02", 1.9, congestion=float("nan")), legacy_row("02", 3e9)], LEGACY_DDL)
    write_table(spark, root, "yellow_tripdata_recent", [recent_row("01", 3), recent_row("02", None)])
    write_table(spark, root, "zone_lookup", [("1", "Calder", "Ashby", "Yellow Zone"), ("bad", "Calder", "Oddly", "Boro Zone")])
    return root


def test_backfill_reads_conflicting_layouts(spark, drift_root):
    out = pipeline.backfill(spark, YELLOW, drift_root, os.path.join(new_root(), "cleaned"))
    assert out.columns == YELLOW.cleaned_columns
    assert out.count() == 6
    fees = sorted((r["year"], r["airport_fee"]) for r in out.select("year", "airport_fee").collect())
    assert fees == [(2019, None)] * 4 + [(2021, 1.25)] * 2


def test_bad_numbers_become_null_or_truncate(spark, drift_root):
    out = pipeline.backfill(spark, YELLOW, drift_root, os.path.join(new_root(), "cleaned")).where("year = 2019")
    riders = sorted((r["passenger_count"] for r in out.collect()), key=lambda v: (v is None, v))
    assert riders == [1, 1, None, None]
    congestion = [r["congestion_surcharge"] for r in out.where("month = 2").collect()]
    assert sorted(congestion) == [0.0, 2.5]


def test_missing_column_names_file_and_column(spark):
    root = new_root()
    ddl = LEGACY_DDL.replace("total_amount double, ", "")
    row = legacy_row("01", 1.0)
    write_table(spark, root, "yellow_tripdata", [row[:16] + row[17:]], ddl)
    with pytest.raises(MissingColumnError, match="total_amount") as err:
        pipeline.clean_month(spark, YELLOW, root, os.path.join(new_root(), "cleaned"), "2019-01")
    assert "yellow_tripdata" in str(err.value)


def test_extra_columns_pass_through(spark):
    root = new_root()
    write_table(spark, root, "yellow_tripdata", [legacy_row("01", 1.0) + ("x",)], LEGACY_DDL + ", note string")
    out = pipeline.backfill(spark, YELLOW, root, os.path.join(new_root(), "cleaned"), "2019-01", "2019-01")
    assert out.first()["note"] == "x"


def test_malformed_zone_id_loads_as_null(spark, drift_root):
    zones = pipeline.clean_zones_snapshot(spark, drift_root, os.path.join(new_root(), "zones")).collect()
    assert [(z["id"], z["zone"]) for z in zones] == [(None, "Oddly"), (1, "Ashby")]


def test_rerun_replaces_only_its_month(spark, drift_root):
    dest = os.path.join(new_root(), "cleaned")
    pipeline.clean_month(spark, YELLOW, drift_root, dest, "2019-01")
    pipeline.clean_month(spark, YELLOW, drift_root, dest, "2019-02")
    before = sorted(map(repr, spark.read.parquet(dest).where("month = 1").collect()))
    pipeline.clean_month(spark, YELLOW, drift_root, dest, "2019-02")
    assert spark.read.parquet(dest).where("month = 2").count() == 2
    pipeline.clean_month(spark, YELLOW, drift_root, dest, "2019-03")  # no file: contributes nothing
    assert sorted(map(repr, spark.read.parquet(dest).where("month = 1").collect())) == before
    emptied = new_root()
    write_table(spark, emptied, "yellow_tripdata", [legacy_row("01", 1.0)], LEGACY_DDL)
    pipeline.clean_month(spark, YELLOW, emptied, dest, "2019-02")  # the month's file is now gone
    assert spark.read.parquet(dest).where("month = 2").count() == 0
    assert spark.read.parquet(dest).where("month = 1").count() == 2


def test_sub_second_dropoff_past_month_end_is_dropped(spark):
    root = new_root()
    inside = legacy_row("01", 1.0, pickup="2019-01-31 23:50", dropoff="2019-01-31 23:59:59")
    outside = legacy_row("01", 1.0, pickup="2019-01-31 23:40", dropoff="2019-01-31 23:59:59.500000")
    write_table(spark, root, "yellow_tripdata", [inside, outside], LEGACY_DDL)
    write_table(spark, root, "zone_lookup", [("1", "Calder", "Ashby", "Yellow Zone")])
    fact = marts.fact_trips(spark, root).collect()
    assert [r["pickup_datetime"] for r in fact] == [ts("2019-01-31 23:50")]
    assert not math.isnan(fact[0]["fare_amount"])


def test_fractional_pickup_id_text(spark):
    root = new_root()
    write_table(spark, root, "yellow_tripdata", [legacy_row("01", 1.0, pickup="2019-01-10 10:00:00.250000")], LEGACY_DDL)
    write_table(spark, root, "zone_lookup", [("1", "Calder", "Ashby", "Yellow Zone")])
    staged = marts.staging_yellow_trips(spark, root).select("id", F.md5(F.lit("1-2019-01-10 10:00:00.25+00")).alias("want")).first()
    assert staged["id"] == staged["want"]


def test_zone_csv_with_bad_id_and_plus_in_path(spark):
    folder = os.path.join(new_root(), "taxi+_zone_lookup")
    os.makedirs(folder)
    with open(os.path.join(folder, "taxi+_zone_lookup.csv"), "w", encoding="utf-8") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,Calder,Ashby,Yellow Zone\nbad,Calder,Oddly,Boro Zone\n")
        f.write("LocationID,Borough,Zone,service_zone\n2,,Nowhere,N/A\n")
    rows = sorted(scan_zone_csv(spark, os.path.join(folder, "taxi+_zone_lookup.csv")).collect(), key=lambda r: repr(r))
    assert [(r["id"], r["borough"], r["zone"]) for r in rows] == [
        (1, "Calder", "Ashby"), (2, None, "Nowhere"), (None, "Borough", "Zone"), (None, "Calder", "Oddly"),
    ]
