"""Models fitted on the trip fact: a tip regression and zone demand clusters.

The regression is fitted from one pass of numerically stable moments
(``covar_pop``/``var_pop``), solved in closed form as column expressions, so
nothing but a fixed number of aggregates leaves the executors. Clustering uses
Spark ML k-means on per-zone weekly profiles.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.codes import AIRPORT_RATE_CODES

HOURS_PER_WEEK = 168


def tip_drivers_model(fact: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Ordinary least squares of tip on an intercept, distance and an airport-rate flag, card trips only."""
    rows = fact.where(
        (F.col("payment_type") == "Credit Card")
        & F.col("tip_amount").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= max_miles)
    ).select(
        F.col("tip_amount").alias("y"),
        F.col("trip_distance").alias("x1"),
        F.when(F.col("rate_code").isin(*AIRPORT_RATE_CODES), 1.0).otherwise(0.0).alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    # A column that never varies explains nothing: its coefficient is 0 and the other one is fitted alone.
    b1 = F.coalesce(F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det), F.try_divide("s1y", "s11"), F.lit(0.0))
    b2 = F.coalesce(F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det), F.when(F.col("s11") == 0, F.try_divide("s2y", "s22")), F.lit(0.0))
    solved = m.select("n", "my", "m1", "m2", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("coefficient")),
        F.struct(F.lit("trip_distance").alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit("airport_rate").alias("term"), F.col("b2").alias("coefficient")),
    )
    return solved.select(F.inline(terms), F.col("n").cast("bigint").alias("n"))


def weekly_profiles(fact: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its trips in each of the 168 weekday-hour slots."""
    slot = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    cells = fact.groupBy("pickup_zone", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    per_zone = cells.groupBy("pickup_zone").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_cells"), F.sum("n").alias("trips")
    )  # at most 168 entries per zone
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("_cells"), i), F.lit(0)) / F.col("trips"),
    )
    return per_zone.select("pickup_zone", F.col("trips").cast("bigint"), shares.alias("profile"))


def zone_demand_clusters(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by their weekly demand profile with k-means.

    Output per zone: its cluster, trips, peak weekday (ISO) and hour, and the
    share of its trips on weekends and at night (22:00-05:59).
    """
    # The fit and its application both read the profiles, one row per zone; the trips are read once.
    profiles = weekly_profiles(fact).where(F.col("pickup_zone").isNotNull()).checkpoint()
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="demand_cluster").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    weekend = F.aggregate(F.slice("profile", 5 * 24 + 1, 48), F.lit(0.0), lambda a, x: a + x)
    night = F.aggregate(
        F.filter(F.col("profile"), lambda x, i: (i % 24 >= 22) | (i % 24 < 6)), F.lit(0.0), lambda a, x: a + x
    )
    return clustered.select(
        "pickup_zone",
        F.col("demand_cluster").cast("int"),
        "trips",
        (F.floor(peak / 24) + 1).cast("int").alias("peak_weekday"),
        (peak % 24).cast("int").alias("peak_hour"),
        weekend.alias("weekend_share"),
        night.alias("night_share"),
    )
