"""Refunds, taxis in use, forecasts and durations against results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from farebox.operators import analysis, fleet, refunds
from farebox.plans.models import TripModels
from farebox.services import YELLOW
from tests.landing import new_root, ts, write_table
from tests.test_golden import yellow

TRIP = "service_type string, id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def test_refunds_reverse_one_charge_each(spark):
    root, trip = new_root(), (1, "2020-01-15 08:00", "2020-01-15 08:20", 3, None)
    rows = [
        yellow("01", *trip, 1.0, 2.0, 10.0),  # total 12
        yellow("02", *trip, 1.0, 2.0, 10.0),  # the same record filed again
        yellow("01", *trip, 2.0, 2.0, -14.0),  # total -12
        yellow("01", *trip, 3.0, 2.0, -14.0),  # a second refund of one charge
        yellow("01", 2, "2020-01-16 08:00", "2020-01-16 08:20", 3, 2, 1.0, 2.0, 5.0),  # never refunded
    ]
    write_table(spark, root, "yellow_tripdata", rows)
    m = TripModels(spark, root)
    (found,) = refunds.match_refunds(m.cleaned_yellow, m.staged_yellow, YELLOW).collect()
    assert found[5] is None and tuple(found)[6:] == (12.0, 1, 2, 1, -12.0, 12.0)


def test_taxis_in_use_are_counted_per_date(spark):
    night = ("Green", "a", ts("2020-01-01 23:00"), ts("2020-01-02 01:00"))
    rows = [
        night,
        night,  # repeated by a zone with two rows
        ("Green", "b", ts("2020-01-02 00:00"), ts("2020-01-02 00:30")),
        ("Green", "c", ts("2020-01-02 00:30"), ts("2020-01-02 00:45")),  # starts as b ends
        ("Green", "d", ts("2020-01-02 22:00"), ts("2020-01-03 00:00")),  # not under way on the 3rd
        ("Yellow", "a", ts("2020-01-02 12:00"), ts("2020-01-02 13:00")),
        ("Yellow", "b", ts("2020-01-02 12:30"), ts("2020-01-02 13:00")),
    ]
    got = {(r[0], r[1].day): (r[2], r[3], r[4]) for r in fleet.fleet_in_use(spark.createDataFrame(rows, TRIP)).collect()}
    assert got == {
        ("Green", 1): (1, ts("2020-01-01 23:00"), 1.0),
        ("Green", 2): (2, ts("2020-01-02 00:00"), 3.75),
        ("Yellow", 2): (2, ts("2020-01-02 12:30"), 1.5),
    }


@pytest.mark.parametrize("seconds, median, most", [((60, 60, 120), 1.0, 2.0), ((30, 90, 90, 600), 1.5, 10.0), ((6,), 0.1, 0.1)])
def test_duration_ranks(spark, seconds, median, most):
    start = ts("2020-01-01 00:00")
    rows = [("X", None, start, ts(f"2020-01-01 00:{s // 60:02d}:{s % 60:02d}")) for s in seconds]
    fact = spark.createDataFrame(rows, "pickup_borough string, dropoff_borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    (row,) = analysis.trip_duration_percentiles(fact.fillna("Y", "dropoff_borough")).collect()
    assert tuple(row) == ("X", "Y", len(seconds), median, most, most)
