"""A hand-built fixture whose cleaned, staged, fact, monthly and check results are derived by hand.

Every trip and zone below is made up for the test.
"""

from __future__ import annotations

import hashlib

import pytest

from farebox.plans import marts, quality
from farebox.plans.models import TripModels
from tests.landing import new_root, ts, write_table

ZONES = [
    ("3", "Manhattan", "Midtown", "Yellow Zone"),
    ("1", "EWR", "Newark Airport", "EWR"),
    ("2", "Queens", "Astoria", "Boro Zone"),
    ("3", "Manhattan", "Midtown", "Yellow Zone"),
    ("4", "Unknown", "NV", "N/A"),
    ("5", None, "Nowhere", "N/A"),
]


def yellow(file_month, vendor, pickup, dropoff, pu, do, riders, miles, fare, rate=1.0, pay=1):
    return (
        vendor, ts(pickup), ts(dropoff), riders, miles, rate, None, pu, do, pay,
        fare, 0.5, 0.5, 1.0, 0.0, None, fare + 2, None, None, f"yellow_tripdata_2020-{file_month}.parquet",
    )


def green(file_month, vendor, pickup, dropoff, pu, do, riders, miles, fare, total="default"):
    total = fare + 2 if total == "default" else total
    return (
        vendor, ts(pickup), ts(dropoff), None, 1.0, pu, do, riders, miles, fare, 0.5, 0.5, 1.0, 0.0,
        None, None, total, 1.0, None, None, f"green_tripdata_2020-{file_month}.parquet",
    )


YELLOW_ROWS = [
    yellow("01", 1, "2020-01-15 08:00", "2020-01-15 08:20", 3, 2, 1.0, 2.0, 10.0),  # 1 kept
    yellow("01", 1, "2020-01-15 08:00", "2020-01-15 08:30", 3, 2, 4.0, 9.0, 99.0),  # 2 loses on dropoff
    yellow("01", 2, "2020-01-15 08:00", "2020-01-15 08:10", 3, 1, None, 4.0, 20.0, rate=99.0, pay=0),  # 3 kept
    yellow("01", None, "2020-01-16 09:00", "2020-01-16 09:10", 3, 2, 1.0, 1.0, 5.0),  # 4 no vendor
    yellow("01", 1, "2020-01-17 10:00", "2020-01-17 10:00", 3, 2, 1.0, 1.0, 5.0),  # 5 zero duration
    yellow("01", 1, "2019-12-31 23:50", "2020-01-01 00:10", 3, 2, 1.0, 1.0, 5.0),  # 6 starts before month
    yellow("01", 1, "2020-01-31 23:50", "2020-02-01 00:00", 3, 2, 1.0, 1.0, 5.0),  # 7 ends after month
    yellow("01", 2, "2020-01-31 23:40", "2020-01-31 23:59:59", 2, 3, 2.0, 3.0, 12.0),  # 8 kept, inclusive bound
    yellow("01", 1, "2020-01-18 11:00", "2020-01-18 11:10", 4, 2, 1.0, 1.0, 5.0),  # 9 unknown borough
    yellow("01", 1, "2020-01-19 11:00", "2020-01-19 11:10", 3, 99, 1.0, 1.0, 5.0),  # 10 orphan dropoff
    yellow("01", 1, "2020-01-20 11:00", "2020-01-20 11:10", None, 2, 1.0, 1.0, 5.0),  # 11 NULL pickup zone
    yellow("02", 1, "2020-01-15 08:00", "2020-01-15 08:05", 3, 2, 1.0, 1.0, 5.0),  # 12 wrong file, loses
]
GREEN_ROWS = [
    green("01", 1, "2020-01-15 08:00", "2020-01-15 08:15", 2, 2, 1.0, 1.0, 6.0),  # 13 kept, shares row 1's id
    green("02", 2, "2020-02-29 12:00", "2020-02-29 12:30", 2, 1, 3.0, 8.0, 30.0, total=None),  # 14 kept, NULL total
]


@pytest.fixture(scope="module")
def golden(spark):
    root = new_root()
    write_table(spark, root, "yellow_tripdata", YELLOW_ROWS)
    write_table(spark, root, "green_tripdata", GREEN_ROWS)
    write_table(spark, root, "zone_lookup", ZONES)
    return root


def test_layer_counts(spark, golden):
    m = TripModels(spark, golden)
    assert (m.cleaned_yellow.count(), m.cleaned_green.count()) == (12, 2)
    assert (m.staged_yellow.count(), m.staged_green.count()) == (9, 2)
    assert m.zones.count() == 5
    dims = {r["id"]: r["service_zone"] for r in m.dim_zones.collect()}
    assert dims == {1: "EWR", 2: "Green Zone", 3: "Yellow Zone"}


def test_decoded_codes(spark, golden):
    row3 = TripModels(spark, golden).cleaned_yellow.where("VendorID = 2 AND PULocationID = 3").first()
    assert (row3["rate_code"], row3["payment_type"], row3["store_and_fwd_flag"]) == ("Unknown", "Unknown", "Unknown")
    assert row3["improvement_surcharge"] == 0.0 and row3["congestion_surcharge"] == 0.0 and row3["airport_fee"] is None


def test_fact_rows(spark, golden):
    fact = marts.fact_trips(spark, golden).collect()
    kept = sorted((r["service_type"], r["vendorid"], r["fare_amount"]) for r in fact)
    assert kept == [("Green", 1, 6.0), ("Green", 2, 30.0), ("Yellow", 1, 10.0), ("Yellow", 2, 12.0), ("Yellow", 2, 20.0)]
    ids = {(r["service_type"], r["fare_amount"]): r["id"] for r in fact}
    assert ids[("Yellow", 10.0)] == ids[("Green", 6.0)] == "bb2a49a102d1de8d39874d28cd0a45ef"


def test_whole_fact_rows(spark, golden):
    """Every column of a yellow and a green trip; money and distance are 32-bit values widened to double."""
    fact = {(r["service_type"], r["fare_amount"]): r.asDict() for r in marts.fact_trips(spark, golden).collect()}
    shared = {"extra": 0.5, "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "ehail_fee": 0.0, "improvement_surcharge": 0.0, "congestion_surcharge": 0.0, "store_and_fwd_flag": "Unknown"}
    assert fact[("Yellow", 20.0)] == shared | {
        "id": hashlib.md5(b"2-2020-01-15 08:00:00+00").hexdigest(), "year": 2020, "month": 1, "vendorid": 2, "service_type": "Yellow",
        "pickup_locationid": 3, "dropoff_locationid": 1, "pickup_borough": "Manhattan", "pickup_zone": "Midtown",
        "dropoff_borough": "EWR", "dropoff_zone": "Newark Airport", "pickup_datetime": ts("2020-01-15 08:00"), "dropoff_datetime": ts("2020-01-15 08:10"),
        "rate_code": "Unknown", "passenger_count": None, "trip_distance": 4.0, "trip_type": "Street-hail", "payment_type": "Unknown",
        "fare_amount": 20.0, "total_amount": 22.0,
    }
    assert fact[("Green", 30.0)] == shared | {
        "id": hashlib.md5(b"2-2020-02-29 12:00:00+00").hexdigest(), "year": 2020, "month": 2, "vendorid": 2, "service_type": "Green",
        "pickup_locationid": 2, "dropoff_locationid": 1, "pickup_borough": "Queens", "pickup_zone": "Astoria",
        "dropoff_borough": "EWR", "dropoff_zone": "Newark Airport", "pickup_datetime": ts("2020-02-29 12:00"), "dropoff_datetime": ts("2020-02-29 12:30"),
        "rate_code": "Standard Rate", "passenger_count": 3, "trip_distance": 8.0, "trip_type": "Unknown", "payment_type": "Credit Card",
        "fare_amount": 30.0, "total_amount": None,
    }


def test_monthly(spark, golden):
    rows = {
        (r["revenue_zone"], r["year"], r["month"], r["service_type"]): (
            r["revenue_monthly_fare"], r["revenue_monthly_total_amount"], r["total_monthly_trips"],
            r["avg_montly_passenger_count"], r["avg_montly_trip_distance"],
        )
        for r in marts.fact_trips_monthly(spark, golden).collect()
    }
    assert rows == {
        ("Midtown", 2020, 1, "Yellow"): (30.0, 34.0, 2, 1.0, 3.0),
        ("Astoria", 2020, 1, "Yellow"): (12.0, 14.0, 1, 2.0, 3.0),
        ("Astoria", 2020, 1, "Green"): (6.0, 8.0, 1, 1.0, 1.0),
        ("Astoria", 2020, 2, "Green"): (30.0, None, 1, 3.0, 8.0),
    }


def test_quality_report(spark, golden):
    report = {(r["table_name"], r["column_name"], r["check_name"]): (r["failures"], r["status"]) for r in quality.quality_report(spark, golden).collect()}
    assert len(report) == 13
    failing = {k: v for k, v in report.items() if v[1] != "pass"}
    assert failing == {
        ("staging_yellow_trips", "dropoff_locationid", "relationships"): (1, "warn"),
        ("fact_trips_monthly", "revenue_monthly_total_amount", "not_null"): (1, "error"),
    }


def test_rejections_cover_every_cleaned_row(spark, golden):
    summary = {(r["service_type"], r["year"], r["month"], r["reason"]): r["rows"] for r in quality.rejection_summary(spark, golden).collect()}
    assert summary[("Yellow", 2020, 1, "kept")] == 3
    assert summary[("Yellow", 2020, 1, "no_vendor")] == 1
    assert summary[("Yellow", 2020, 1, "duplicate")] == 1
    assert summary[("Yellow", 2020, 2, "duplicate")] == 1
    assert summary[("Yellow", 2020, 1, "pickup_zone")] == 2
    assert summary[("Yellow", 2020, 1, "dropoff_zone")] == 1
    assert summary[("Yellow", 2020, 1, "bad_duration")] == 1
    assert summary[("Yellow", 2020, 1, "outside_month")] == 2
    assert sum(v for k, v in summary.items() if k[0] == "Yellow") == 12
