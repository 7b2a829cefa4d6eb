"""The analysis queries restated as DuckDB SQL over the model CTEs, used as independent checks."""

from __future__ import annotations

from farebox.plans.models_sql import TRIP_MODELS_SQL

_WITH = TRIP_MODELS_SQL.rstrip() + ","

_PER_SERVICE_MONTH = """
per_service_month AS (
    SELECT service_type, year, month, CAST(sum(total_monthly_trips) AS BIGINT) AS trips,
           coalesce(sum(revenue_monthly_total_amount), 0) AS total_amount
    FROM fact_trips_monthly GROUP BY ALL)"""

_TREND = """
trend AS (
    SELECT year, month, CAST(sum(total_monthly_trips) AS BIGINT) AS trips, sum(revenue_monthly_fare) AS fares
    FROM fact_trips_monthly GROUP BY year, month)"""

ROUTE_FARE_COMPOSITION_SQL = TRIP_MODELS_SQL + """
SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(extra) AS avg_extra,
       avg(mta_tax) AS avg_mta_tax, avg(tip_amount) AS avg_tip, avg(tolls_amount) AS avg_tolls,
       avg(improvement_surcharge) AS avg_improvement_surcharge, avg(congestion_surcharge) AS avg_congestion_surcharge,
       avg(total_amount) AS avg_total,
       CAST(rank() OVER (ORDER BY avg(fare_amount) DESC NULLS LAST) AS INTEGER) AS fare_rank
FROM fact_trips GROUP BY pickup_borough, dropoff_borough"""

ROUTE_TIPS_SQL = TRIP_MODELS_SQL + """
SELECT pickup_borough, dropoff_borough, count(*) AS trips, avg(tip_amount) AS avg_tip,
       sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND trip_distance IS NOT NULL)
         / nullif(sum(trip_distance) FILTER (WHERE tip_amount IS NOT NULL AND trip_distance IS NOT NULL), 0) AS tip_per_mile,
       count(*) FILTER (WHERE rate_code IN ('JFK', 'Newark')) / count(*) AS airport_share,
       CAST(rank() OVER (ORDER BY avg(tip_amount) DESC NULLS LAST) AS INTEGER) AS tip_rank
FROM fact_trips GROUP BY pickup_borough, dropoff_borough"""

AIRPORT_TRIP_SHARE_SQL = TRIP_MODELS_SQL + """
SELECT year, month, pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE rate_code IN ('JFK', 'Newark')) AS airport_trips,
       count(*) FILTER (WHERE rate_code IN ('JFK', 'Newark')) / count(*) AS share
FROM fact_trips GROUP BY year, month, pickup_borough"""

TIP_RATE_BY_BOROUGH_SQL = TRIP_MODELS_SQL + """
SELECT pickup_borough, service_type, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       count(*) FILTER (WHERE tip_amount = 0) / count(*) AS zero_tip_share
FROM fact_trips WHERE payment_type = 'Credit Card' AND fare_amount > 0
GROUP BY pickup_borough, service_type"""

BUSIEST_HOUR_PER_ZONE_SQL = TRIP_MODELS_SQL.rstrip() + """,
hourly AS (SELECT pickup_zone, hour(pickup_datetime) AS hour, count(*) AS n FROM fact_trips GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY n DESC, hour) AS rn,
           sum(n) OVER (PARTITION BY pickup_zone) AS zone_trips
    FROM hourly)
SELECT pickup_zone, CAST(hour AS INTEGER) AS busiest_hour, n AS hour_trips, CAST(zone_trips AS BIGINT) AS zone_trips,
       n / zone_trips AS share
FROM ranked WHERE rn = 1"""

ZONE_REVENUE_SHARE_IN_BOROUGH_SQL = TRIP_MODELS_SQL.rstrip() + """,
zones_total AS (
    SELECT pickup_borough, pickup_zone, coalesce(sum(total_amount), 0) AS total_amount FROM fact_trips GROUP BY ALL)
SELECT pickup_borough, pickup_zone, total_amount,
       total_amount / nullif(sum(total_amount) OVER (PARTITION BY pickup_borough), 0) AS share,
       CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY total_amount DESC) AS INTEGER) AS borough_rank
FROM zones_total"""

TRIP_DISTANCE_HISTOGRAM_SQL = TRIP_MODELS_SQL.rstrip() + """,
banded AS (
    SELECT service_type, CASE
        WHEN trip_distance IS NULL THEN 'missing' WHEN trip_distance < 0 THEN 'negative'
        WHEN trip_distance = 0 THEN 'zero' WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
        WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 20 THEN '10-20'
        WHEN trip_distance < 50 THEN '20-50' WHEN trip_distance < 500 THEN '50-500' ELSE '500+' END AS band
    FROM fact_trips)
SELECT service_type, band, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY service_type) AS share
FROM banded GROUP BY service_type, band"""

PASSENGER_COUNT_DISTRIBUTION_SQL = TRIP_MODELS_SQL + """
SELECT service_type, passenger_count, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type) AS share
FROM fact_trips GROUP BY service_type, passenger_count"""

PAYMENT_MIX_MONTHLY_SQL = TRIP_MODELS_SQL + """
SELECT year, month, service_type, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month, service_type) AS share, avg(tip_amount) AS avg_tip
FROM fact_trips GROUP BY year, month, service_type, payment_type"""

REFUND_TRIP_SUMMARY_SQL = TRIP_MODELS_SQL + """
SELECT year, month, service_type, payment_type, count(*) AS trips, sum(total_amount) AS total_amount,
       sum(fare_amount) AS fare_amount
FROM fact_trips WHERE fare_amount < 0 OR total_amount < 0 GROUP BY year, month, service_type, payment_type"""

DAILY_TRIP_SUMMARY_SQL = TRIP_MODELS_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips, sum(fare_amount) AS fares,
       sum(total_amount) AS total_amount, avg(trip_distance) AS avg_distance
FROM fact_trips GROUP BY ALL"""

HOURLY_DEMAND_PROFILE_SQL = TRIP_MODELS_SQL + """
SELECT pickup_borough, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
FROM fact_trips GROUP BY 1, 2, 3"""

BOROUGH_REVENUE_ROLLUP_SQL = TRIP_MODELS_SQL + """
SELECT CAST(CASE grouping(year, pickup_borough, service_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       year, pickup_borough, service_type, count(*) AS trips, sum(total_amount) AS total_amount
FROM fact_trips GROUP BY ROLLUP (year, pickup_borough, service_type)"""

VENDOR_MONTHLY_SUMMARY_SQL = TRIP_MODELS_SQL + """
SELECT vendorid, service_type, year, month, count(*) AS trips, sum(total_amount) AS total_amount,
       avg(trip_distance) AS avg_distance,
       avg(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0) AS avg_minutes
FROM fact_trips GROUP BY ALL"""

FARE_PER_MILE_BY_ZONE_SQL = TRIP_MODELS_SQL + """
SELECT pickup_zone, service_type, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance > 0 AND fare_amount IS NOT NULL) AS metered_trips,
       sum(fare_amount) FILTER (WHERE trip_distance > 0 AND fare_amount IS NOT NULL)
         / sum(trip_distance) FILTER (WHERE trip_distance > 0 AND fare_amount IS NOT NULL) AS fare_per_mile
FROM fact_trips GROUP BY ALL"""

SERVICE_MARKET_SHARE_SQL = TRIP_MODELS_SQL.rstrip() + """,
per_month AS (
    SELECT year, month,
           CAST(coalesce(sum(total_monthly_trips) FILTER (WHERE service_type = 'Yellow'), 0) AS BIGINT) AS yellow_trips,
           CAST(coalesce(sum(total_monthly_trips) FILTER (WHERE service_type = 'Green'), 0) AS BIGINT) AS green_trips
    FROM fact_trips_monthly GROUP BY year, month)
SELECT year, month, yellow_trips, green_trips,
       CASE WHEN yellow_trips + green_trips = 0 THEN NULL ELSE green_trips / (yellow_trips + green_trips) END AS green_share
FROM per_month"""

REVENUE_YTD_RUNNING_SQL = _WITH + _PER_SERVICE_MONTH + """
SELECT service_type, year, month, total_amount AS monthly_total,
       sum(total_amount) OVER (PARTITION BY service_type, year ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_total
FROM per_service_month"""

TRIPS_MOVING_AVERAGE_SQL = _WITH + _PER_SERVICE_MONTH + """
SELECT service_type, year, month, trips,
       CAST(count(*) OVER w AS INTEGER) AS months_in_window, avg(trips) OVER w AS moving_avg
FROM per_service_month
WINDOW w AS (PARTITION BY service_type ORDER BY year * 12 + month - 1 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

MONTH_OVER_MONTH_CHANGE_SQL = _WITH + _PER_SERVICE_MONTH + """
SELECT c.service_type, c.year, c.month, c.trips, c.total_amount, p.trips AS prev_trips, p.total_amount AS prev_total,
       CASE WHEN p.trips IS NULL OR p.trips = 0 THEN NULL ELSE c.trips / p.trips - 1 END AS trips_change,
       CASE WHEN p.total_amount IS NULL OR p.total_amount = 0 THEN NULL ELSE c.total_amount / p.total_amount - 1 END AS total_change
FROM per_service_month c
LEFT JOIN per_service_month p
  ON p.service_type = c.service_type AND p.year * 12 + p.month = c.year * 12 + c.month - 1"""

RECOVERY_INDEX_SQL = _WITH + _TREND + """
SELECT t.year, t.month, t.trips, b.trips AS base_trips,
       CASE WHEN b.trips IS NULL OR b.trips = 0 THEN NULL ELSE t.trips / b.trips END AS recovery
FROM trend t LEFT JOIN trend b ON b.year = 2019 AND b.month = t.month"""

TOP_PICKUP_ZONES_MONTHLY_SQL = TRIP_MODELS_SQL + """
SELECT year, month, service_type, CAST(position AS INTEGER) AS position, revenue_zone, trips, total_amount
FROM (
  SELECT year, month, service_type, revenue_zone, total_monthly_trips AS trips, revenue_monthly_total_amount AS total_amount,
         row_number() OVER (PARTITION BY year, month, service_type
                            ORDER BY total_monthly_trips DESC, revenue_zone NULLS FIRST) AS position
  FROM fact_trips_monthly)
WHERE position <= 10"""

TOP_ROUTES_YEARLY_SQL = TRIP_MODELS_SQL + """
SELECT year, CAST(position AS INTEGER) AS position, pickup_zone, dropoff_zone, trips, avg_total
FROM (
  SELECT year, pickup_zone, dropoff_zone, count(*) AS trips, avg(total_amount) AS avg_total,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, pickup_zone NULLS FIRST, dropoff_zone NULLS FIRST) AS position
  FROM fact_trips GROUP BY year, pickup_zone, dropoff_zone)
WHERE position <= 10"""

ZONE_ACTIVITY_SUMMARY_SQL = TRIP_MODELS_SQL.rstrip() + """,
ids AS (SELECT DISTINCT id AS locationid FROM dim_zones WHERE id IS NOT NULL),
picks AS (SELECT pickup_locationid AS locationid, count(*) AS pickups, sum(total_amount) AS revenue FROM fact_trips GROUP BY 1),
drops AS (SELECT dropoff_locationid AS locationid, count(*) AS dropoffs FROM fact_trips GROUP BY 1)
SELECT i.locationid, coalesce(p.pickups, 0) AS pickups, coalesce(d.dropoffs, 0) AS dropoffs,
       coalesce(d.dropoffs, 0) - coalesce(p.pickups, 0) AS net_inflow, coalesce(p.revenue, 0) AS pickup_revenue
FROM ids i LEFT JOIN picks p USING (locationid) LEFT JOIN drops d USING (locationid)"""

TRIP_DURATION_PERCENTILES_SQL = TRIP_MODELS_SQL.rstrip() + """,
durations AS (
    SELECT pickup_borough, dropoff_borough, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS m
    FROM fact_trips),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_borough, dropoff_borough ORDER BY m) AS k,
           count(*) OVER (PARTITION BY pickup_borough, dropoff_borough) AS n
    FROM durations)
SELECT pickup_borough, dropoff_borough, max(n) AS trips,
       max(m) FILTER (WHERE k = ceil(0.5 * n)) AS p50_minutes,
       max(m) FILTER (WHERE k = ceil(0.9 * n)) AS p90_minutes,
       max(m) AS max_minutes
FROM ranked GROUP BY pickup_borough, dropoff_borough"""

DEMAND_TREND_SQL = _WITH + _TREND + """
SELECT year, month, trips, fares, CAST(rank() OVER (ORDER BY trips) AS INTEGER) AS trip_rank,
       rank() OVER (ORDER BY trips) = 1 AS is_lowest
FROM trend"""

YOY_CHANGE_SQL = _WITH + _TREND + """
SELECT c.year, c.month, c.trips, c.fares, p.trips AS prev_trips, p.fares AS prev_fares,
       CASE WHEN p.trips IS NULL OR p.trips = 0 THEN NULL ELSE c.trips / p.trips - 1 END AS trips_change,
       CASE WHEN p.fares IS NULL OR p.fares = 0 THEN NULL ELSE c.fares / p.fares - 1 END AS fares_change
FROM trend c LEFT JOIN trend p ON p.year = c.year - 1 AND p.month = c.month"""

ROUTE_SHARE_SQL = TRIP_MODELS_SQL + """
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       count(*) / (SELECT count(*) FROM fact_trips) AS share
FROM fact_trips GROUP BY pickup_borough, dropoff_borough"""

CONGESTION_SURCHARGE_COVERAGE_SQL = TRIP_MODELS_SQL + """
SELECT year, month, service_type, pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
       count(*) FILTER (WHERE congestion_surcharge > 0) / count(*) AS share,
       avg(congestion_surcharge) FILTER (WHERE congestion_surcharge > 0) AS avg_charged
FROM fact_trips GROUP BY year, month, service_type, pickup_borough"""
