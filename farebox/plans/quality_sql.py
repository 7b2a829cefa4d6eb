"""Checks and diagnostics restated as DuckDB SQL over the model CTEs, used as independent checks."""

from __future__ import annotations

from farebox.plans.models_sql import TRIP_MODELS_SQL
from farebox.services import GREEN, YELLOW

_YELLOW_ROW = "(" + ", ".join(YELLOW.cleaned_columns) + ")"
_GREEN_ROW = "(" + ", ".join(GREEN.cleaned_columns) + ")"

CHECK_UNIQUE_IDS_SQL = TRIP_MODELS_SQL + """
SELECT 'staging_yellow_trips' AS table_name, 'id' AS column_name, id AS value, count(*) AS occurrences
FROM staged_yellow WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'staging_green_trips', 'id', id, count(*) FROM staged_green WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'zones', 'id', CAST(id AS VARCHAR), count(*) FROM zones WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_ZONE_RELATIONSHIPS_SQL = TRIP_MODELS_SQL + """
SELECT 'staging_yellow_trips' AS table_name, 'pickup_locationid' AS column_name, id, pickup_locationid AS value
FROM staged_yellow WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT id FROM staged_zones WHERE id IS NOT NULL)
UNION ALL
SELECT 'staging_yellow_trips', 'dropoff_locationid', id, dropoff_locationid
FROM staged_yellow WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT id FROM staged_zones WHERE id IS NOT NULL)
UNION ALL
SELECT 'staging_green_trips', 'pickup_locationid', id, pickup_locationid
FROM staged_green WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT id FROM staged_zones WHERE id IS NOT NULL)
UNION ALL
SELECT 'staging_green_trips', 'dropoff_locationid', id, dropoff_locationid
FROM staged_green WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT id FROM staged_zones WHERE id IS NOT NULL)"""

ZONE_ID_CONFLICTS_SQL = TRIP_MODELS_SQL + """
SELECT id, count(*) AS rows, count(DISTINCT zone) AS names, count(DISTINCT borough) AS boroughs
FROM zones WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

SHARED_ZONE_NAMES_SQL = TRIP_MODELS_SQL + """
SELECT zone, count(DISTINCT id) AS ids, min(id) AS min_id, max(id) AS max_id
FROM dim_zones WHERE zone IS NOT NULL AND id IS NOT NULL GROUP BY zone HAVING count(DISTINCT id) > 1"""

FACT_DUPLICATE_TRIP_IDS_SQL = TRIP_MODELS_SQL + """
SELECT service_type, id, count(*) AS rows, min(pickup_locationid) AS pickup_locationid, min(dropoff_locationid) AS dropoff_locationid
FROM fact_trips GROUP BY service_type, id HAVING count(*) > 1"""

CROSS_SERVICE_ID_COLLISIONS_SQL = TRIP_MODELS_SQL + """
SELECT y.id, y.vendorid, y.pickup_datetime, printf('%04d-%02d', y.year, y.month) AS yellow_month,
       printf('%04d-%02d', g.year, g.month) AS green_month
FROM staged_yellow y JOIN staged_green g ON y.id = g.id"""

LATE_TRIP_RECORDS_SQL = TRIP_MODELS_SQL.rstrip() + """,
late AS (
    SELECT 'Yellow' AS service_type, year, month, year(tpep_pickup_datetime) AS py, month(tpep_pickup_datetime) AS pm
    FROM cleaned_yellow WHERE tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'Green', year, month, year(lpep_pickup_datetime), month(lpep_pickup_datetime)
    FROM cleaned_green WHERE lpep_pickup_datetime IS NOT NULL)
SELECT service_type, year, month, CAST(py AS INTEGER) AS pickup_year, CAST(pm AS INTEGER) AS pickup_month,
       CAST((year * 12 + month) - (py * 12 + pm) AS INTEGER) AS months_behind, count(*) AS rows
FROM late WHERE py <> year OR pm <> month GROUP BY ALL"""

DUPLICATE_TRIP_KEYS_SQL = TRIP_MODELS_SQL.rstrip() + """,
keyed AS (
    SELECT 'Yellow' AS service_type, VendorID AS vendorid, tpep_pickup_datetime AS pickup_datetime, year, month,
           CAST(""" + _YELLOW_ROW + """ AS VARCHAR) AS whole_row
    FROM cleaned_yellow WHERE VendorID IS NOT NULL
    UNION ALL
    SELECT 'Green', VendorID, lpep_pickup_datetime, year, month, CAST(""" + _GREEN_ROW + """ AS VARCHAR)
    FROM cleaned_green WHERE VendorID IS NOT NULL)
SELECT service_type, vendorid, pickup_datetime, count(*) AS rows, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT (year, month)) AS files
FROM keyed GROUP BY service_type, vendorid, pickup_datetime HAVING count(*) > 1"""

TOTAL_AMOUNT_MISMATCH_SQL = TRIP_MODELS_SQL.rstrip() + """,
staged AS (SELECT 'Yellow' AS service_type, * FROM staged_yellow UNION ALL BY NAME SELECT 'Green' AS service_type, * FROM staged_green),
flagged AS (
    SELECT service_type, year, month,
           total_amount IS NULL OR abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
             + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0) + coalesce(improvement_surcharge, 0)
             + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) > 0.005 AS bad
    FROM staged)
SELECT service_type, year, month, count(*) AS rows, count(*) FILTER (WHERE bad) AS mismatched,
       count(*) FILTER (WHERE bad) / count(*) AS share
FROM flagged GROUP BY ALL"""

CHECK_NOT_NULL_SQL = TRIP_MODELS_SQL + """
SELECT 'staging_yellow_trips' AS table_name, 'id' AS column_name, id AS row_key FROM staged_yellow WHERE id IS NULL
UNION ALL SELECT 'staging_yellow_trips', 'year', id FROM staged_yellow WHERE year IS NULL
UNION ALL SELECT 'staging_yellow_trips', 'month', id FROM staged_yellow WHERE month IS NULL
UNION ALL SELECT 'staging_green_trips', 'id', id FROM staged_green WHERE id IS NULL
UNION ALL SELECT 'staging_green_trips', 'year', id FROM staged_green WHERE year IS NULL
UNION ALL SELECT 'staging_green_trips', 'month', id FROM staged_green WHERE month IS NULL
UNION ALL
SELECT 'fact_trips_monthly', 'revenue_monthly_total_amount',
       concat_ws('|', coalesce(revenue_zone, ''), coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), ''),
                 coalesce(service_type, ''))
FROM fact_trips_monthly WHERE revenue_monthly_total_amount IS NULL"""

IMPLAUSIBLE_TRIPS_SQL = TRIP_MODELS_SQL.rstrip() + """,
measured AS (
    SELECT service_type, id, pickup_zone, dropoff_zone, trip_distance,
           date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS minutes
    FROM fact_trips),
flagged AS (
    SELECT *, trip_distance / (minutes / 60.0) AS mph FROM measured)
SELECT service_type, id, pickup_zone, dropoff_zone, trip_distance, minutes, mph,
       coalesce(trip_distance IS NOT NULL AND mph > 100, false) AS too_fast,
       coalesce(trip_distance IS NOT NULL AND trip_distance > 500, false) AS too_far,
       coalesce(minutes > 720, false) AS too_long
FROM flagged
WHERE coalesce(trip_distance IS NOT NULL AND mph > 100, false) OR coalesce(trip_distance > 500, false) OR minutes > 720"""
