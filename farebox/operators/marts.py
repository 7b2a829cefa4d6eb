"""Marts: the zone dimension, the trip fact and monthly revenue.

The fact joins the zone dimension in both of its roles (pickup and dropoff).
Spark broadcasts the dimension while its size is below
``spark.sql.autoBroadcastJoinThreshold``; past that the joins shuffle, and
adaptive execution splits skewed zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import in_month

FACT_COLUMNS = (
    "id", "year", "month", "vendorid", "service_type", "pickup_locationid", "dropoff_locationid",
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "rate_code", "store_and_fwd_flag", "passenger_count", "trip_distance",
    "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "congestion_surcharge",
)

MONTHLY_SUMS = (
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
)

MONTHLY_KEYS = ("revenue_zone", "year", "month", "service_type")

# The staged columns that monthly revenue is built from.
MONTHLY_INPUTS = (
    "id", "year", "month", "pickup_locationid", "dropoff_locationid", "pickup_datetime", "dropoff_datetime",
    "passenger_count", "trip_distance", *(column for _, column in MONTHLY_SUMS),
)


def known_boroughs(zones: DataFrame) -> DataFrame:
    """Zones whose borough is not 'Unknown'; a NULL borough fails the comparison and is dropped too."""
    return zones.where(F.col("borough") != "Unknown")


def relabel_service_zone(service_zone: Column) -> Column:
    """Every 'Boro' inside the service zone becomes 'Green' (case-sensitive): 'Boro Zone' -> 'Green Zone'."""
    return F.replace(service_zone, F.lit("Boro"), F.lit("Green"))


def dim_zones(staged_zones: DataFrame) -> DataFrame:
    """Zones with a known borough, service zone relabelled. Ids that occur in several rows all stay."""
    return known_boroughs(staged_zones).select(
        "id", "borough", "zone", relabel_service_zone(F.col("service_zone")).alias("service_zone")
    )


def tag_service(staged: DataFrame, label: str) -> DataFrame:
    return staged.withColumn("service_type", F.lit(label))


def positive_duration(trips: DataFrame) -> DataFrame:
    """Trips whose dropoff is strictly after pickup; a NULL time fails."""
    return trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))


def within_file_month(trips: DataFrame) -> DataFrame:
    """Trips with pickup and dropoff both between start_of_month and end_of_month inclusive; a NULL time fails."""
    year, month = F.col("year"), F.col("month")
    return trips.where(in_month(F.col("pickup_datetime"), year, month) & in_month(F.col("dropoff_datetime"), year, month))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Both validity rules of the fact."""
    return within_file_month(positive_duration(trips))


def union_services(*staged: DataFrame) -> DataFrame:
    """Append tagged services by name, keeping every row: never deduplicated across services."""
    out = staged[0]
    for df in staged[1:]:
        out = out.unionByName(df)
    return out


def select_fact_columns(df: DataFrame) -> DataFrame:
    """The fact's columns in order; airport_fee and the month bounds are left out."""
    return df.select(*FACT_COLUMNS)


def join_zones(trips: DataFrame, dims: DataFrame) -> DataFrame:
    """Inner-join the dimension as pickup and as dropoff zone.

    NULL, orphan and Unknown-borough ids drop the trip; an id with two
    dimension rows doubles it.
    """
    pick = dims.select(
        F.col("id").alias("_pu_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    drop = dims.select(
        F.col("id").alias("_do_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")
    )
    joined = trips.join(pick, F.col("pickup_locationid") == F.col("_pu_id"), "inner")
    return joined.join(drop, F.col("dropoff_locationid") == F.col("_do_id"), "inner")


def located_trips(staged_yellow: DataFrame, staged_green: DataFrame, dims: DataFrame) -> DataFrame:
    """Valid trips of both services (appended, never deduplicated together) with both zones and all staged columns."""
    return join_zones(valid_trips(union_services(tag_service(staged_yellow, "Yellow"), tag_service(staged_green, "Green"))), dims)


def fact_trips(staged_yellow: DataFrame, staged_green: DataFrame, dims: DataFrame) -> DataFrame:
    """The trip fact: valid trips of both services with both zones."""
    return select_fact_columns(located_trips(staged_yellow, staged_green, dims))


def fact_trips_monthly(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name, file month and service.

    Sums skip NULLs (an all-NULL group gives NULL), the trip count counts
    non-null ids with repeats, and averages skip NULLs but count zeros.
    """
    aggs = [F.sum(src).alias(name) for name, src in MONTHLY_SUMS]
    aggs += [
        F.count("id").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").alias("avg_montly_trip_distance"),
    ]
    return fact.groupBy(F.col("pickup_zone").alias("revenue_zone"), "year", "month", "service_type").agg(*aggs)
