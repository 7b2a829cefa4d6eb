"""Analyses over the trip fact and the monthly revenue table.

Each is a grouped aggregation (partial, then final), optionally followed by a
window over the already-aggregated rows, whose size is bounded by months,
zones or boroughs rather than by trips. Shares against a total use a one-row
aggregate joined back, not a global window over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.codes import AIRPORT_RATE_CODES
from farebox.functions.time import minutes_between


def _count() -> Column:
    return F.count(F.lit(1))


def _is_airport_rate() -> Column:
    return F.coalesce(F.col("rate_code").isin(*AIRPORT_RATE_CODES), F.lit(False))


def _share_of(df: DataFrame, keys: list[str], value: str = "trips", name: str = "share") -> DataFrame:
    """Add ``value`` divided by its sum over ``keys``; ``df`` is aggregated already, so the window is small."""
    return df.withColumn(name, F.col(value) / F.sum(value).over(Window.partitionBy(*keys)))


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


# --- monthly demand -------------------------------------------------------------


def demand_trend(monthly: DataFrame) -> DataFrame:
    """Trips and fares per file month over both services, ranked from the lowest demand up."""
    per_month = monthly.groupBy("year", "month").agg(
        F.sum("total_monthly_trips").cast("bigint").alias("trips"), F.sum("revenue_monthly_fare").alias("fares")
    )
    rank = F.rank().over(Window.orderBy("trips"))  # one row per month: a small, bounded window
    return per_month.withColumn("trip_rank", rank.cast("int")).withColumn("is_lowest", F.col("trip_rank") == 1)


def yoy_change(trend: DataFrame) -> DataFrame:
    """Change against the same month one calendar year earlier; absent months stay NULL."""
    cur = trend.select("year", "month", "trips", "fares")
    prev = trend.select(
        (F.col("year") + 1).alias("year"), "month", F.col("trips").alias("prev_trips"), F.col("fares").alias("prev_fares")
    )
    out = cur.join(prev, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "trips",
        "fares",
        "prev_trips",
        "prev_fares",
        (F.try_divide(F.col("trips"), F.nullif(F.col("prev_trips"), F.lit(0))) - 1).alias("trips_change"),
        (F.try_divide(F.col("fares"), F.nullif(F.col("prev_fares"), F.lit(0.0))) - 1).alias("fares_change"),
    )


def recovery_index(trend: DataFrame, base_year: int = 2019) -> DataFrame:
    """Each month's trips as a share of the same month in ``base_year``."""
    base = trend.where(F.col("year") == base_year).select("month", F.col("trips").alias("base_trips"))
    out = trend.select("year", "month", "trips").join(base, "month", "left")
    recovery = F.try_divide(F.col("trips").cast("double"), F.nullif(F.col("base_trips"), F.lit(0)))
    return out.select("year", "month", "trips", "base_trips", recovery.alias("recovery"))


def per_service_month(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("service_type", "year", "month").agg(
        F.sum("total_monthly_trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum("revenue_monthly_total_amount"), F.lit(0.0)).alias("total_amount"),
    )


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Trips and revenue per service against the previous calendar month."""
    cur = per_service_month(monthly).withColumn("_m", month_index(F.col("year"), F.col("month")))
    prev = cur.select(
        "service_type", (F.col("_m") + 1).alias("_m"), F.col("trips").alias("prev_trips"), F.col("total_amount").alias("prev_total")
    )
    out = cur.join(prev, ["service_type", "_m"], "left")
    return out.select(
        "service_type",
        "year",
        "month",
        "trips",
        "total_amount",
        "prev_trips",
        "prev_total",
        (F.try_divide(F.col("trips"), F.nullif(F.col("prev_trips"), F.lit(0))) - 1).alias("trips_change"),
        (F.try_divide(F.col("total_amount"), F.nullif(F.col("prev_total"), F.lit(0.0))) - 1).alias("total_change"),
    )


def service_market_share(monthly: DataFrame) -> DataFrame:
    """Monthly trips of each service and the green share of all fact trips."""
    trips = F.col("total_monthly_trips")
    out = monthly.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("service_type") == "Yellow", trips)), F.lit(0)).cast("bigint").alias("yellow_trips"),
        F.coalesce(F.sum(F.when(F.col("service_type") == "Green", trips)), F.lit(0)).cast("bigint").alias("green_trips"),
    )
    share = F.try_divide(F.col("green_trips").cast("double"), F.col("yellow_trips") + F.col("green_trips"))
    return out.withColumn("green_share", share)


def revenue_ytd_running(monthly: DataFrame) -> DataFrame:
    """Monthly revenue per service with a running total that restarts each January."""
    per = per_service_month(monthly).select("service_type", "year", "month", F.col("total_amount").alias("monthly_total"))
    w = Window.partitionBy("service_type", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("ytd_total", F.sum("monthly_total").over(w))


def trips_moving_average(monthly: DataFrame) -> DataFrame:
    """Monthly trips per service with a mean over this and the two previous calendar months present."""
    per = per_service_month(monthly).select("service_type", "year", "month", "trips")
    w = Window.partitionBy("service_type").orderBy(month_index(F.col("year"), F.col("month"))).rangeBetween(-2, 0)
    return per.select(
        "*", F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"), F.avg("trips").over(w).alias("moving_avg")
    )


def top_pickup_zones_monthly(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones per file month and service; ties by zone name."""
    w = Window.partitionBy("year", "month", "service_type").orderBy(F.col("total_monthly_trips").desc(), F.col("revenue_zone").asc())
    ranked = monthly.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(
        "year",
        "month",
        "service_type",
        F.col("position").cast("int"),
        "revenue_zone",
        F.col("total_monthly_trips").alias("trips"),
        F.col("revenue_monthly_total_amount").alias("total_amount"),
    )


# --- routes ---------------------------------------------------------------------

ROUTE = ["pickup_borough", "dropoff_borough"]


def route_share(fact: DataFrame) -> DataFrame:
    """Share of all fact trips per pickup and dropoff borough pair."""
    return _share_of(fact.groupBy(*ROUTE).agg(_count().alias("trips")), [])


def route_fare_composition(fact: DataFrame) -> DataFrame:
    """Average fare components per borough route, ranked by average fare."""
    comps = [
        ("avg_fare", "fare_amount"), ("avg_extra", "extra"), ("avg_mta_tax", "mta_tax"), ("avg_tip", "tip_amount"),
        ("avg_tolls", "tolls_amount"), ("avg_improvement_surcharge", "improvement_surcharge"),
        ("avg_congestion_surcharge", "congestion_surcharge"), ("avg_total", "total_amount"),
    ]
    out = fact.groupBy(*ROUTE).agg(_count().alias("trips"), *[F.avg(c).alias(n) for n, c in comps])
    rank = F.rank().over(Window.orderBy(F.col("avg_fare").desc_nulls_last()))  # one row per route
    return out.withColumn("fare_rank", rank.cast("int"))


def route_tips(fact: DataFrame) -> DataFrame:
    """Average tip, tip per mile and airport-rate share per borough route, ranked by tip."""
    both = F.col("tip_amount").isNotNull() & F.col("trip_distance").isNotNull()
    out = fact.groupBy(*ROUTE).agg(
        _count().alias("trips"),
        F.avg("tip_amount").alias("avg_tip"),
        F.sum(F.when(both, F.col("tip_amount"))).alias("_tips"),
        F.sum(F.when(both, F.col("trip_distance"))).alias("_miles"),
        F.count_if(_is_airport_rate()).alias("_airport"),
    )
    rank = F.rank().over(Window.orderBy(F.col("avg_tip").desc_nulls_last()))
    return out.select(
        *ROUTE,
        "trips",
        "avg_tip",
        F.try_divide(F.col("_tips"), F.nullif(F.col("_miles"), F.lit(0.0))).alias("tip_per_mile"),
        (F.col("_airport") / F.col("trips")).alias("airport_share"),
        rank.cast("int").alias("tip_rank"),
    )


def trip_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, of minutes per route.

    Trips are counted once per route and exact duration. Two bounded passes
    over these counts follow, instead of ordering a route's trips in one task:
    a running count per whole second (a fact trip lasts less than a month, so
    a route has at most a month's seconds) finds the second that holds each
    target rank, and only the durations inside those seconds are ranked
    exactly (at most a million values).
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    durations = fact.groupBy(*ROUTE, micros.alias("us")).agg(_count().alias("m")).withColumn("sec", F.floor(F.col("us") / 1_000_000))
    seconds = durations.groupBy(*ROUTE, "sec").agg(F.sum("m").alias("n"), F.max("us").alias("max_us"))
    running = Window.partitionBy(*ROUTE).orderBy("sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_route = Window.partitionBy(*ROUTE)
    cum = seconds.select(
        "*", F.sum("n").over(running).alias("cum"), F.sum("n").over(per_route).alias("trips"), F.max("max_us").over(per_route).alias("top_us")
    )
    # Nearest rank in integers: ceil(0.5 n) and ceil(0.9 n).
    ranks = F.array(
        F.struct(F.lit("p50").alias("q"), F.floor((F.col("trips") + 1) / 2).alias("r")),
        F.struct(F.lit("p90").alias("q"), F.floor((F.col("trips") * 9 + 9) / 10).alias("r")),
    )
    targets = (
        cum.select(*ROUTE, "sec", "n", "cum", F.explode(ranks).alias("t"))
        .where((F.col("cum") - F.col("n") < F.col("t.r")) & (F.col("t.r") <= F.col("cum")))
        .select(*ROUTE, "sec", F.col("t.q").alias("q"), (F.col("t.r") - (F.col("cum") - F.col("n"))).alias("k"))
    )  # two rows per route: bounded by the borough pairs
    fine = durations.join(targets, [*ROUTE, "sec"])
    within = Window.partitionBy(*ROUTE, "q").orderBy("us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        fine.select("*", F.sum("m").over(within).alias("c"))
        .where(F.col("c") >= F.col("k"))
        .groupBy(*ROUTE)
        .agg(
            F.min(F.when(F.col("q") == "p50", F.col("us"))).alias("p50_us"),
            F.min(F.when(F.col("q") == "p90", F.col("us"))).alias("p90_us"),
        )
    )
    totals = cum.groupBy(*ROUTE).agg(F.max("trips").alias("trips"), F.max("top_us").alias("top_us"))
    minute = 60_000_000.0
    return totals.join(picked, ROUTE, "left").select(
        *ROUTE,
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("p50_us") / minute).alias("p50_minutes"),
        (F.col("p90_us") / minute).alias("p90_minutes"),
        (F.col("top_us") / minute).alias("max_minutes"),
    )


def top_routes_yearly(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most travelled zone-to-zone routes per file year."""
    routes = fact.groupBy("year", "pickup_zone", "dropoff_zone").agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total"))
    w = Window.partitionBy("year").orderBy(F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc())
    ranked = routes.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return ranked.select("year", "position", "pickup_zone", "dropoff_zone", "trips", "avg_total")


# --- zones and boroughs -------------------------------------------------------------


def zone_activity_summary(dims: DataFrame, fact: DataFrame) -> DataFrame:
    """Pickups, dropoffs, net inflow and pickup revenue per dimension zone id."""
    ids = dims.where(F.col("id").isNotNull()).select(F.col("id").alias("locationid")).distinct()
    picks = fact.groupBy(F.col("pickup_locationid").alias("locationid")).agg(
        _count().alias("pickups"), F.sum("total_amount").alias("pickup_revenue")
    )
    drops = fact.groupBy(F.col("dropoff_locationid").alias("locationid")).agg(_count().alias("dropoffs"))
    out = ids.join(picks, "locationid", "left").join(drops, "locationid", "left")
    p = F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("dropoffs"), F.lit(0)).cast("bigint")
    return out.select(
        "locationid",
        p.alias("pickups"),
        d.alias("dropoffs"),
        (d - p).alias("net_inflow"),
        F.coalesce(F.col("pickup_revenue"), F.lit(0.0)).alias("pickup_revenue"),
    )


def airport_trip_share(fact: DataFrame) -> DataFrame:
    """Share of trips billed at an airport rate per file month and pickup borough."""
    out = fact.groupBy("year", "month", "pickup_borough").agg(_count().alias("trips"), F.count_if(_is_airport_rate()).alias("airport_trips"))
    return out.withColumn("share", F.col("airport_trips") / F.col("trips"))


def tip_rate_by_borough(fact: DataFrame) -> DataFrame:
    """Tip as a fraction of fare for card trips with a positive fare, per pickup borough and service."""
    card = fact.where((F.col("payment_type") == "Credit Card") & (F.col("fare_amount") > 0))
    out = card.groupBy("pickup_borough", "service_type").agg(
        _count().alias("trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        F.count_if(F.col("tip_amount") == 0).alias("_zero"),
    )
    return out.select("pickup_borough", "service_type", "trips", "tip_rate", (F.col("_zero") / F.col("trips")).alias("zero_tip_share"))


def busiest_hour_per_zone(fact: DataFrame) -> DataFrame:
    """Per pickup zone, the hour of day with most trips (smallest hour on ties)."""
    hourly = fact.groupBy("pickup_zone", F.hour("pickup_datetime").alias("hour")).agg(_count().alias("n"))
    # Largest count first, then smallest hour: max of (count, -hour).
    best = hourly.groupBy("pickup_zone").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("_best"), F.sum("n").alias("zone_trips")
    )
    return best.select(
        "pickup_zone",
        (-F.col("_best.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("_best.n").alias("hour_trips"),
        F.col("zone_trips").cast("bigint"),
        (F.col("_best.n") / F.col("zone_trips")).alias("share"),
    )


def zone_revenue_share_in_borough(fact: DataFrame) -> DataFrame:
    """Each pickup zone's share of its borough's revenue, ranked within the borough."""
    zones = fact.groupBy("pickup_borough", "pickup_zone").agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"))
    borough = Window.partitionBy("pickup_borough")  # zones of one borough: bounded by the dimension
    share = F.try_divide(F.col("total_amount"), F.nullif(F.sum("total_amount").over(borough), F.lit(0.0)))
    rank = F.rank().over(borough.orderBy(F.col("total_amount").desc()))
    return zones.select("*", share.alias("share"), rank.cast("int").alias("borough_rank"))


def fare_per_mile_by_zone(fact: DataFrame) -> DataFrame:
    """Fare per mile of trips with a positive distance and a fare, per pickup zone and service."""
    metered = (F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull()
    out = fact.groupBy("pickup_zone", "service_type").agg(
        _count().alias("trips"),
        F.count_if(metered).alias("metered_trips"),
        F.sum(F.when(metered, F.col("fare_amount"))).alias("_fare"),
        F.sum(F.when(metered, F.col("trip_distance"))).alias("_miles"),
    )
    return out.select("pickup_zone", "service_type", "trips", "metered_trips", F.try_divide(F.col("_fare"), F.col("_miles")).alias("fare_per_mile"))


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    """Trips per pickup borough, ISO weekday and hour, with the share of the borough's trips."""
    cells = fact.groupBy(
        "pickup_borough",
        (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(_count().alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough"))  # at most 168 cells per borough
    return cells.select("pickup_borough", F.col("weekday").cast("int"), F.col("hour").cast("int"), "trips", share.alias("share"))


def borough_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Yearly trips and revenue by pickup borough and service, with subtotals and a grand total."""
    out = fact.rollup("year", "pickup_borough", "service_type").agg(
        _count().alias("trips"), F.sum("total_amount").alias("total_amount"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return out.select(level.cast("int").alias("level"), "year", "pickup_borough", "service_type", "trips", "total_amount")


# --- distributions ----------------------------------------------------------------------

DISTANCE_BANDS = ((0, 1, "0-1"), (1, 2, "1-2"), (2, 5, "2-5"), (5, 10, "5-10"), (10, 20, "10-20"), (20, 50, "20-50"), (50, 500, "50-500"))


def distance_band(d: Column) -> Column:
    band = F.when(d.isNull(), "missing").when(d < 0, "negative").when(d == 0, "zero")
    for lo, hi, name in DISTANCE_BANDS:
        band = band.when((d >= lo) & (d < hi), name)
    return band.otherwise("500+")


def trip_distance_histogram(fact: DataFrame) -> DataFrame:
    """Trips per distance band and service, zero, negative and absurd distances included."""
    out = fact.groupBy("service_type", distance_band(F.col("trip_distance")).alias("band")).agg(_count().alias("trips"))
    return _share_of(out, ["service_type"])


def passenger_count_distribution(fact: DataFrame) -> DataFrame:
    """Trips per recorded passenger count (NULL included) and service."""
    out = fact.groupBy("service_type", "passenger_count").agg(_count().alias("trips"))
    return _share_of(out, ["service_type"])


def payment_mix_monthly(fact: DataFrame) -> DataFrame:
    """Share of trips per payment type in each file month and service."""
    out = fact.groupBy("year", "month", "service_type", "payment_type").agg(_count().alias("trips"), F.avg("tip_amount").alias("avg_tip"))
    return _share_of(out, ["year", "month", "service_type"]).select(
        "year", "month", "service_type", "payment_type", "trips", "share", "avg_tip"
    )


def refund_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips with a negative fare or total per file month, service and payment type."""
    neg = fact.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0))
    return neg.groupBy("year", "month", "service_type", "payment_type").agg(
        _count().alias("trips"), F.sum("total_amount").alias("total_amount"), F.sum("fare_amount").alias("fare_amount")
    )


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, fares, revenue and mean distance per pickup date and service."""
    return fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type").agg(
        _count().alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def vendor_monthly_summary(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and mean minutes per vendor, service and file month."""
    minutes = minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return fact.groupBy("vendorid", "service_type", "year", "month").agg(
        _count().alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(minutes).alias("avg_minutes"),
    )


def congestion_surcharge_coverage(fact: DataFrame) -> DataFrame:
    """Share of trips charged the congestion surcharge per file month, service and pickup borough.

    ``charged`` counts trips with a positive surcharge; ``avg_charged`` is the
    mean surcharge over those trips, NULL when there are none.
    """
    charged = F.col("congestion_surcharge") > 0
    out = fact.groupBy("year", "month", "service_type", "pickup_borough").agg(
        _count().alias("trips"),
        F.count_if(charged).alias("charged"),
        F.avg(F.when(charged, F.col("congestion_surcharge"))).alias("avg_charged"),
    )
    return out.select(
        "year", "month", "service_type", "pickup_borough", "trips", "charged",
        (F.col("charged") / F.col("trips")).alias("share"), "avg_charged",
    )
