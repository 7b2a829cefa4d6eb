"""Column functions on edge values (all values made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.functions import decode_codes, month_end, month_start, trip_id, within
from farebox.functions.codes import RATE_CODES
from farebox.functions.time import in_month, minutes_between

EDGES = [
    ("2020-01-31 23:59:59", 2020, 1),
    ("2020-01-31 23:59:59.5", 2020, 1),
    ("2020-01-31 23:59:58.999999", 2020, 1),
    ("2020-02-01 00:00:00", 2020, 1),
    ("2020-02-01 00:00:00", 2020, 2),
    ("2020-02-29 23:59:59.000001", 2020, 2),
    ("2020-02-29 23:59:59", 2020, 2),
    ("2019-12-31 23:59:59.9", 2019, 12),
    ("2020-01-15 23:59:59.5", 2020, 1),
    ("2020-03-31 12:00:00", 2020, 3),
    (None, 2020, 1),
]


def test_in_month_equals_bounds(spark):
    rows = [(t, y, m) for t, y, m in EDGES]
    df = spark.createDataFrame(rows, "t string, y int, m int").select(
        F.col("t").cast("timestamp_ntz").alias("t"), "y", "m"
    )
    out = df.select(
        in_month(F.col("t"), F.col("y"), F.col("m")).alias("fast"),
        within(F.col("t"), month_start(F.col("y"), F.col("m")), month_end(F.col("y"), F.col("m"))).alias("bounds"),
    ).collect()
    assert [r["fast"] for r in out] == [r["bounds"] for r in out]
    assert [r["fast"] for r in out][:3] == [True, False, True]


def test_decode_and_key(spark):
    df = spark.createDataFrame([(1, "2020-01-15 08:00:00"), (99, "2020-01-15 08:00:00.250"), (None, None)], "c int, t string")
    out = df.select(
        decode_codes(F.col("c"), RATE_CODES).alias("label"),
        trip_id(F.col("c"), F.col("t").cast("timestamp_ntz")).alias("id"),
        F.md5(F.lit("99-2020-01-15 08:00:00.25+00")).alias("want"),
    ).collect()
    assert [r["label"] for r in out] == ["Standard Rate", "Unknown", "Unknown"]
    assert out[0]["id"] == "bb2a49a102d1de8d39874d28cd0a45ef"
    assert out[1]["id"] == out[1]["want"]
    assert out[2]["id"] == spark.range(1).select(F.md5(F.lit("_null_-_null_"))).first()[0]


def test_minutes_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2021-03-14 01:30:00", "2021-03-14 03:30:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
