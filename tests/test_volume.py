"""How much the jobs shuffle and read: rows move between tasks only where they have to."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import functions as F

from farebox.operators import learning, quality, staging
from farebox.operators.cleaning import clean_trips
from farebox.plans import pipeline
from farebox.plans.models import TripModels
from farebox.services import YELLOW
from farebox.sources import releases, sinks


def stages(spark, action: Callable[[], object]) -> int:
    """How many stages an action runs; each shuffle adds one."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return len({stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds})


def months(spark, n: int = 400):
    return spark.range(0, n, 1, 2).select("id", F.lit(2019).alias("year"), (F.col("id") * 4 / n + 1).cast("int").alias("month"))


def test_months_are_written_by_the_tasks_that_read_them(spark, tmp_path):
    path = f"{tmp_path}/cleaned"
    assert stages(spark, lambda: sinks.overwrite_months(months(spark), path, [], grouped=True)) == 1
    assert {month: len(files) for month, files in sinks.month_files(spark, path).items()} == {(2019, m): 1 for m in range(1, 5)}


def test_grouped_rows_are_released_without_a_shuffle(spark, tmp_path):
    with releases.Release(spark, str(tmp_path)) as release:
        assert stages(spark, lambda: release.write(months(spark), "trips", ["year", "month"], grouped=True)) == 1
    assert releases.read_table(spark, str(tmp_path), "trips").count() == 400


def test_each_task_stages_one_stretch_of_pickup_time(spark, sf001):
    rows = clean_trips(spark.read.parquet(f"{sf001}/yellow_tripdata.parquet"), YELLOW)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        times = F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last")
        found = staging.stage_trips_in_month(rows, YELLOW).groupBy(F.spark_partition_id().alias("task")).agg(*times).orderBy("first").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) > 1
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]))


def test_steady_columns_lie_side_by_side_in_the_shuffle(spark, sf001):
    trips = staging.conform_columns(clean_trips(spark.read.parquet(f"{sf001}/yellow_tripdata.parquet"), YELLOW), YELLOW)
    dealt = staging.by_pickup_time(trips)
    assert tuple(dealt.columns[: len(staging.STEADY_COLUMNS)]) == staging.STEADY_COLUMNS
    assert sorted(dealt.columns) == sorted(trips.columns)


def test_repeated_values_are_counted_exactly(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), ("a",), ("c",), ("c",), (None,), (None,)], "id string")
    assert quality.count_repeated(rows, "id") == 2
    assert quality.count_repeated(rows.where("id = 'b' OR id IS NULL"), "id") == 0


def test_some_months_of_written_staging_give_the_fact_of_their_files(spark, sf001):
    earlier = F.col("year") == 2019
    whole = TripModels(spark, sf001).with_written_staging()
    alone = TripModels(spark, sf001, "2019-01", "2019-12")
    fact = whole.filed_in(earlier).fact
    assert fact.count() == alone.fact.count() > 0
    assert fact.exceptAll(alone.fact).isEmpty()


def test_targets_share_the_staged_trips(spark, sf001, monkeypatch):
    stage, staged = staging.stage_trips, []
    monkeypatch.setattr(staging, "stage_trips", lambda cleaned, svc: staged.append(svc.name) or stage(cleaned, svc))
    found = {(r["target"], r["table_name"]): r["row_count"] for r in pipeline.build_both_targets(spark, sf001).collect()}
    assert sorted(staged) == ["green", "yellow"]
    assert found["prod", "fact_trips"] == TripModels(spark, sf001).fact.count() > 20 >= found["dev", "fact_trips"]


def test_clusters_read_the_trips_once(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def watched(zone):
        read.add(1)
        return zone

    counted = F.udf(watched, "string").asNondeterministic()  # so that it runs once per row read
    fact = TripModels(spark, sf001).fact.select("pickup_zone", "pickup_datetime").localCheckpoint()
    learning.zone_demand_clusters(fact.withColumn("pickup_zone", counted("pickup_zone"))).collect()
    assert read.value == fact.count()




def test_partitions_are_written_side_by_side_only_inside(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with sinks.partitions_side_by_side(spark):
        assert int(spark.conf.get(name)) == sinks.OPEN_PARTITIONS
    assert spark.conf.get(name) == before
