"""How many taxis are on trips at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fleet_in_use(fact: DataFrame) -> DataFrame:
    """Per service and date: the most trips under way at one instant, when that is first reached, and the hours driven.

    A trip counts from its pickup up to, but not at, its dropoff. Trips are cut
    at midnight, so every date stands alone: what was under way before starts
    again at midnight. Starts and ends are summed per instant before the
    running count, whose windows hold one date's distinct instants of a
    service, however many trips there are.
    """
    trips = fact.select("service_type", "id", "pickup_datetime", "dropoff_datetime").distinct()  # a zone with two rows repeats trips
    last = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 0.000001 SECOND"))
    by_date = trips.withColumn("trip_date", F.explode(F.sequence(F.to_date("pickup_datetime"), last)))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    parts = by_date.select(
        "service_type",
        "trip_date",
        F.greatest("pickup_datetime", midnight).alias("start"),
        F.least("dropoff_datetime", midnight + F.expr("INTERVAL 1 DAY")).alias("end"),
    )
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    micros = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    instants = (
        # The duration goes with the start alone, so that it counts once.
        parts.select("service_type", "trip_date", micros.alias("us"), changes.alias("change"))
        .groupBy("service_type", "trip_date", F.col("change.at").alias("at"))
        .agg(F.sum("change.by").alias("by"), F.sum(F.when(F.col("change.by") > 0, F.col("us")).otherwise(0)).alias("us"))
    )
    so_far = Window.partitionBy("service_type", "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("trips", F.sum("by").over(so_far))
    return running.groupBy("service_type", "trip_date").agg(
        F.max("trips").cast("bigint").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("trips"), F.col("at"))).alias("peak_time"),
        (F.sum("us") / 3_600_000_000.0).alias("trip_hours"),
    )
