"""Catching up with single landed files, and history followed by live files. All rows are made up for the tests."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import loading, pipeline
from farebox.services import YELLOW
from farebox.sources.raw import LAYOUT_SCHEMAS
from tests.landing import new_root, write_table
from tests.test_golden import GREEN_ROWS, YELLOW_ROWS, ZONES


def _land(spark, landing: str, name: str, rows: list[tuple], ddl: str) -> None:
    """Write ``rows`` as the single Parquet file ``name``, without their source_file."""
    work = new_root()
    spark.createDataFrame(rows, ddl).drop("source_file").coalesce(1).write.mode("overwrite").parquet(work)
    os.rename(glob.glob(f"{work}/part-*.parquet")[0], f"{landing}/{name}")


def _rows(spark, out: str):
    return sorted(map(str, pipeline.read_cleaned(spark, out, YELLOW).collect()))


def test_files_with_conflicting_types_are_cleaned_once(spark):
    landing, out = new_root(), new_root()
    ddl = LAYOUT_SCHEMAS["yellow_tripdata"]
    january, february = ([r for r in YELLOW_ROWS if r[-1].endswith(f"{m}.parquet")] for m in ("2020-01", "2020-02"))
    _land(spark, landing, "yellow_tripdata_2020-01.parquet", january, ddl)
    first = loading.catch_up(spark, landing, out).collect()
    assert [(r["file"], r["dataset"], r["month"], r["landed_rows"], r["cleaned_rows"]) for r in first] == [
        ("yellow_tripdata_2020-01.parquet", "yellow", 1, 11, 11)
    ]
    untouched = set(glob.glob(f"{out}/cleaned/yellow/year=2020/month=1/*"))

    # The next file stores the vendor as a double; the lookup has a quoted line end and an empty text.
    doubles = [(float(r[0]), *r[1:]) for r in february]
    _land(spark, landing, "yellow_tripdata_2020-02.parquet", doubles, ddl.replace("VendorID bigint", "VendorID double"))
    with open(f"{landing}/taxi+_zone_lookup.csv", "w", encoding="utf-8") as file:
        file.write('LocationID,Borough,Zone,service_zone\n1,EWR,"Newark ""A""\nAirport ",EWR\n2,"",,Boro Zone\n2,"",,Boro Zone\n')
    second = {r["file"]: (r["landed_rows"], r["cleaned_rows"], r["passengers"]) for r in loading.catch_up(spark, landing, out).collect()}
    assert second["yellow_tripdata_2020-02.parquet"] == (1, 1, 1)
    assert second["taxi+_zone_lookup.csv"] == (3, 2, None)
    assert set(glob.glob(f"{out}/cleaned/yellow/year=2020/month=1/*")) == untouched
    zones = [tuple(r) for r in spark.read.parquet(f"{out}/cleaned/zones").collect()]
    assert zones == [(1, "EWR", 'Newark "A"\nAirport ', "EWR"), (2, "", None, "Boro Zone")]

    root, whole = new_root(), new_root()
    write_table(spark, root, "yellow_tripdata", YELLOW_ROWS)
    pipeline.backfill(spark, YELLOW, root, pipeline.cleaned_path(whole, "yellow"), "2020-01", "2020-02")
    assert _rows(spark, out) == _rows(spark, whole)


def test_absent_landing_area_changes_nothing(spark):
    out = new_root()
    with pytest.raises(FileNotFoundError):
        loading.catch_up(spark, f"{out}/nowhere", out)
    assert os.listdir(out) == []


def _land_all(spark, landing):
    """The sample trips as single files in a folder per service, and the zone lookup as CSV."""
    ddl = {"yellow": LAYOUT_SCHEMAS["yellow_tripdata"], "green": LAYOUT_SCHEMAS["green_tripdata"]}
    for svc, rows in (("yellow", YELLOW_ROWS), ("green", GREEN_ROWS)):
        os.makedirs(f"{landing}/{svc}_tripdata")
        for name in {r[-1] for r in rows}:
            _land(spark, f"{landing}/{svc}_tripdata", name, [r for r in rows if r[-1] == name], ddl[svc])
    os.makedirs(f"{landing}/taxi_zone")
    with open(f"{landing}/taxi_zone/taxi+_zone_lookup.csv", "w", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        writer.writerows(ZONES)


def _mart(spark, out, name):
    return sorted(map(str, pipeline.read_mart(spark, out, name).collect()))


def test_monthly_jobs_read_folders_of_single_files(spark):
    root, landing = new_root(), new_root()
    for table, rows in (("yellow_tripdata", YELLOW_ROWS), ("green_tripdata", GREEN_ROWS), ("zone_lookup", ZONES)):
        write_table(spark, root, table, rows)
    _land_all(spark, landing)
    february = f"{landing}/yellow_tripdata/yellow_tripdata_2020-02.parquet"
    doubles = spark.read.parquet(february).withColumn("PULocationID", F.col("PULocationID").cast("double")).collect()
    os.remove(february)
    _land(spark, f"{landing}/yellow_tripdata", "yellow_tripdata_2020-02.parquet", doubles, LAYOUT_SCHEMAS["yellow_tripdata"].replace("PULocationID bigint", "PULocationID double").replace(", source_file string", ""))
    results = []
    for source in (root, landing):
        out = new_root()
        for month in ("2020-02", "2020-01"):
            pipeline.run_month_job(spark, source, out, month, fail_on_error=False)
        results.append([_mart(spark, out, name) for name in pipeline.MARTS])
        pipeline.backfill(spark, YELLOW, source, f"{out}/again", "2020-01", "2020-02")
        results[-1].append(sorted(map(str, spark.read.parquet(f"{out}/again").collect())))
    assert results[0] == results[1] and all(results[0])


def test_corrected_and_damaged_files(spark):
    landing, out = new_root(), new_root()
    _land_all(spark, landing)
    january, february = (f"{landing}/yellow_tripdata/yellow_tripdata_2020-{m}.parquet" for m in ("01", "02"))
    with open(february, "rb") as file:
        whole = file.read()
    with open(february, "wb") as file:  # the footer is whole, the pages before it are not
        file.write(whole[:4] + bytes(len(whole) // 2) + whole[4 + len(whole) // 2 :])
    intake = loading.refresh_from_landing(spark, landing, out, fail_on_error=False)
    with pytest.raises(loading.DamagedFilesError, match="yellow_tripdata_2020-02.parquet"):
        intake.require_complete()
    assert {r["month"] for r in pipeline.read_cleaned(spark, out, YELLOW).collect()} == {1}
    first = _mart(spark, out, "fact_trips")

    with open(february, "wb") as file:
        file.write(whole)
    untouched = set(glob.glob(f"{out}/cleaned/yellow/year=2020/month=1/*"))
    assert loading.refresh_from_landing(spark, landing, out, fail_on_error=False).months == {"2020-02"}
    assert set(glob.glob(f"{out}/cleaned/yellow/year=2020/month=1/*")) == untouched
    assert {r["status"] for r in loading.read_manifest(spark, out).collect()} == {"cleaned"}
    assert pipeline.read_cleaned(spark, out, YELLOW).where("month = 2").count() == 1
    assert set(first) <= set(_mart(spark, out, "fact_trips"))

    # A correction under the same name replaces its month, and nothing more is done afterwards.
    fewer = [r for r in YELLOW_ROWS if r[-1].endswith("2020-01.parquet")][:2]
    os.remove(january)
    _land(spark, f"{landing}/yellow_tripdata", "yellow_tripdata_2020-01.parquet", fewer, LAYOUT_SCHEMAS["yellow_tripdata"])
    assert loading.refresh_from_landing(spark, landing, out, fail_on_error=False).months == {"2020-01"}
    assert pipeline.read_cleaned(spark, out, YELLOW).where("month = 1").count() == 2
    releases = os.listdir(f"{out}/marts/finished")
    assert loading.refresh_from_landing(spark, landing, out) == loading.Intake()
    assert os.listdir(f"{out}/marts/finished") == releases


def test_history_then_live_equals_a_backfill(spark):
    root, out, whole = new_root(), new_root(), new_root()
    for table, rows in (("yellow_tripdata", YELLOW_ROWS), ("green_tripdata", GREEN_ROWS), ("zone_lookup", ZONES)):
        write_table(spark, root, table, rows)
    pipeline.backfill(spark, YELLOW, root, pipeline.cleaned_path(whole, "yellow"), "2020-01", "2020-02")
    for _ in range(2):  # a restart neither loses nor repeats a file
        report = loading.load_history_then_live(spark, root, out, "2020-02").collect()
        assert {(r["service_type"], r["month"], r["loaded_by"], r["rows"]) for r in report} == {
            ("Yellow", 1, "batch", 11), ("Yellow", 2, "stream", 1), ("Green", 1, "batch", 1), ("Green", 2, "stream", 1)
        }
        assert _rows(spark, out) == _rows(spark, whole)
