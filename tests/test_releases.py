"""Tables that are replaced together: stopped builds, single months, and files that stay. All rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import pipeline
from farebox.sources import releases, sinks
from tests.landing import new_root, write_table
from tests.test_golden import GREEN_ROWS, YELLOW_ROWS, ZONES


def _trips(spark, *rows):
    return spark.createDataFrame(rows, "id int, year int, month int")


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_readers_see_whole_releases_only(spark):
    root = new_root()
    spark.sql("CREATE NAMESPACE IF NOT EXISTS release_tests")
    names = {"trips": "release_tests.trips", "zones": "release_tests.zones"}
    with releases.Release(spark, root) as first:
        first.write(_trips(spark, (1, 2020, 1), (2, 2020, 2)), "trips", ["year", "month"])
        first.write(spark.range(3), "zones")
    releases.register_tables(spark, root, names)
    reader = spark.newSession()
    with pytest.raises(ZeroDivisionError):
        with releases.Release(spark, root) as stopped:
            stopped.write(_trips(spark, (9, 2020, 1)), "trips", ["year", "month"])
            assert _ids(reader.table(names["trips"])) == [1, 2]  # written, but not finished
            1 / 0
    assert _ids(reader.table(names["trips"])) == [1, 2] and reader.table(names["zones"]).count() == 3
    assert _ids(releases.read_table(spark, root, "trips")) == [1, 2]

    # The views that were registered once follow the next finished release.
    with releases.Release(spark, root) as second:
        second.write(_trips(spark, (3, 2020, 2), (4, 2020, 3)), "trips", ["year", "month"], months=[(2020, 2), (2020, 3)])
    assert _ids(reader.table(names["trips"])) == [1, 3, 4] and reader.table(names["zones"]).count() == 3
    with releases.Release(spark, root) as third:  # a month without rows
        third.write(_trips(spark), "trips", ["year", "month"], months=[(2020, 3)])
    assert _ids(reader.table(names["trips"])) == [1, 3] == _ids(releases.read_table(spark, root, "trips"))


def test_tables_without_rows_and_missing_tables(spark):
    root = new_root()
    with pytest.raises(FileNotFoundError):
        releases.read_table(spark, root, "trips")
    with releases.Release(spark, root) as release:
        assert release.write(_trips(spark).withColumn("day", F.lit(None).cast("date")), "trips", ["year", "month", "day"]).count() == 0
    assert releases.read_table(spark, root, "trips").columns == ["id", "year", "month", "day"]


@pytest.fixture()
def lake(spark):
    root, out = new_root(), new_root()
    for table, rows in (("yellow_tripdata", YELLOW_ROWS), ("green_tripdata", GREEN_ROWS), ("zone_lookup", ZONES)):
        write_table(spark, root, table, rows)
    pipeline.clean_all_landed(spark, root, out)
    pipeline.clean_zones_snapshot(spark, root, pipeline.cleaned_path(out, "zones"))
    return out


def test_a_month_published_again_leaves_other_files(spark, lake):
    before = {r["pickup_date"]: r["trips"] for r in pipeline.publish_by_day(spark, lake).where("service_type = 'Yellow'").collect()}
    files = set(glob.glob(f"{lake}/published/yellow_trips/**/*.parquet", recursive=True))
    again = {r["pickup_date"]: r["trips"] for r in pipeline.publish_by_day(spark, lake, ["2020-02"]).where("service_type = 'Yellow'").collect()}
    new = set(glob.glob(f"{lake}/published/yellow_trips/**/*.parquet", recursive=True)) - files
    assert again == before and new and all("month=2" in f for f in new)
    assert files <= set(glob.glob(f"{lake}/published/yellow_trips/**/*.parquet", recursive=True))


def test_a_failed_snapshot_keeps_the_old_one(spark):
    path = f"{new_root()}/zones"
    sinks.write_snapshot(spark.range(3).coalesce(1), path)
    with pytest.raises(Exception, match="a lost disk"):
        sinks.write_snapshot(spark.range(9).select(F.raise_error(F.lit("a lost disk")).cast("long").alias("id")), path)
    assert _ids(spark.read.parquet(path)) == [0, 1, 2]
    sinks.write_snapshot(spark.range(5), path)
    assert _ids(spark.read.parquet(path)) == [0, 1, 2, 3, 4]
    assert [f for f in os.listdir(path) if f.endswith(".parquet")] == ["snapshot.parquet"]


def test_registered_files_are_replaced_in_place(spark):
    one, two, name = f"{new_root()}/one", f"{new_root()}/two", "moving_external"
    _trips(spark, (1, 2020, 1), (2, 2020, 2)).write.partitionBy("year", "month").parquet(one)
    _trips(spark, (3, 2020, 2), (4, 2020, 3)).withColumn("note", F.lit("x")).select("id", "note", "year", "month").write.partitionBy("year", "month").parquet(two)
    sinks.register_external(spark, name, one, ["year", "month"])
    sinks.register_external(spark, name, two, ["year", "month"])
    assert sorted((r["id"], r["note"], r["month"]) for r in spark.table(name).collect()) == [(3, "x", 2), (4, "x", 3)]


def test_small_months_have_one_file_each(spark):
    path = f"{new_root()}/trips"
    rows = spark.range(3600).select("id", F.lit(2020).alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month")).repartition(8)
    sinks.overwrite_months(rows, path, [])
    assert len(glob.glob(f"{path}/year=*/month=*/*.parquet")) == 12


def test_output_roots_of_one_name_have_their_own_tables(spark):
    assert pipeline.catalog_name(spark, "/a/lake", "fact_trips") != pipeline.catalog_name(spark, "/b/lake/", "fact_trips")
