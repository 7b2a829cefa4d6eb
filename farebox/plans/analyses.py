"""Analysis queries over a landing root: demand, routes, zones and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import analysis, fleet, refunds
from farebox.plans.models import TripModels
from farebox.services import GREEN, YELLOW


def route_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of all fact trips per pickup and dropoff borough pair."""
    return analysis.route_share(TripModels(spark, root).fact)


def route_fare_composition(spark: SparkSession, root: str) -> DataFrame:
    """Average fare components per borough route, ranked by average fare."""
    return analysis.route_fare_composition(TripModels(spark, root).fact)


def route_tips(spark: SparkSession, root: str) -> DataFrame:
    """Average tip, tip per mile and airport-rate share per borough route."""
    return analysis.route_tips(TripModels(spark, root).fact)


def trip_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th percentile and maximum trip minutes per borough route."""
    return analysis.trip_duration_percentiles(TripModels(spark, root).fact)


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of airport-rate trips per file month and pickup borough."""
    return analysis.airport_trip_share(TripModels(spark, root).fact)


def tip_rate_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Tip as a fraction of fare for card trips per pickup borough and service."""
    return analysis.tip_rate_by_borough(TripModels(spark, root).fact)


def busiest_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """The hour of day with most pickups, per pickup zone."""
    return analysis.busiest_hour_per_zone(TripModels(spark, root).fact)


def zone_revenue_share_in_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup zone's share of its borough's revenue, ranked."""
    return analysis.zone_revenue_share_in_borough(TripModels(spark, root).fact)


def fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Fare per metered mile per pickup zone and service."""
    return analysis.fare_per_mile_by_zone(TripModels(spark, root).fact)


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand profile per pickup borough: weekday by hour."""
    return analysis.hourly_demand_profile(TripModels(spark, root).fact)


def borough_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trips and revenue by borough and service with subtotals."""
    return analysis.borough_revenue_rollup(TripModels(spark, root).fact)


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trips per distance band and service."""
    return analysis.trip_distance_histogram(TripModels(spark, root).fact)


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips per recorded passenger count and service."""
    return analysis.passenger_count_distribution(TripModels(spark, root).fact)


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips per payment type per file month and service."""
    return analysis.payment_mix_monthly(TripModels(spark, root).fact)


def refund_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips with negative charges per file month, service and payment type."""
    return analysis.refund_trip_summary(TripModels(spark, root).fact)


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares and revenue per pickup date and service."""
    return analysis.daily_trip_summary(TripModels(spark, root).fact)


def vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, distance and duration per vendor, service and month."""
    return analysis.vendor_monthly_summary(TripModels(spark, root).fact)


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fares per file month, ranked from the lowest demand up."""
    return analysis.demand_trend(TripModels(spark, root).monthly)


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per service against the previous calendar month."""
    return analysis.month_over_month_change(TripModels(spark, root).monthly)


def service_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips per service and the green share."""
    return analysis.service_market_share(TripModels(spark, root).monthly)


def revenue_ytd_running(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per service with its running year-to-date total."""
    return analysis.revenue_ytd_running(TripModels(spark, root).monthly)


def trips_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips per service with a three-month moving average."""
    return analysis.trips_moving_average(TripModels(spark, root).monthly)


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and fares against the same month one year earlier."""
    return analysis.yoy_change(analysis.demand_trend(TripModels(spark, root).monthly))


def recovery_index(spark: SparkSession, root: str, base_year: int = 2019) -> DataFrame:
    """Monthly trips as a share of the same month in a base year."""
    return analysis.recovery_index(analysis.demand_trend(TripModels(spark, root).monthly), base_year)


def top_pickup_zones_monthly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k busiest pickup zones per file month and service."""
    return analysis.top_pickup_zones_monthly(TripModels(spark, root).monthly, k)


def top_routes_yearly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most travelled zone-to-zone routes per file year."""
    return analysis.top_routes_yearly(TripModels(spark, root).fact, k)


def zone_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pickups, dropoffs, net inflow and pickup revenue per dimension zone."""
    m = TripModels(spark, root)
    return analysis.zone_activity_summary(m.dim_zones, m.fact)


def congestion_surcharge_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of fact trips charged the congestion surcharge per file month, service and pickup borough."""
    return analysis.congestion_surcharge_coverage(TripModels(spark, root).fact)


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    """Refunded trips with their charges, refunds and net amount, and the amount that deduplication keeps."""
    m = TripModels(spark, root)
    return refunds.match_refunds(m.cleaned_yellow, m.staged_yellow, YELLOW).unionByName(refunds.match_refunds(m.cleaned_green, m.staged_green, GREEN))


def fleet_in_use_daily(spark: SparkSession, root: str) -> DataFrame:
    """The most taxis on trips at once per service and date, when that was, and the hours driven."""
    return fleet.fleet_in_use(TripModels(spark, root).fact)
