"""Final results of the streaming jobs that are fixed, restated as DuckDB SQL, used as independent checks."""

from __future__ import annotations

from farebox.plans.models_sql import TRIP_MODELS_SQL

STREAM_CLEAN_YELLOW_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_yellow"
STREAM_CLEAN_GREEN_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_green"

STREAM_HOURLY_ZONE_COUNTS_SQL = TRIP_MODELS_SQL.rstrip() + """,
pickups AS (
    SELECT tpep_pickup_datetime AS p, 'Yellow' AS service_type, PULocationID AS pickup_locationid FROM cleaned_yellow
    UNION ALL SELECT lpep_pickup_datetime, 'Green', PULocationID FROM cleaned_green)
SELECT date_trunc('hour', p) AS window_start, date_trunc('hour', p) + INTERVAL 1 HOUR AS window_end,
       service_type, pickup_locationid, count(*) AS trips
FROM pickups WHERE p IS NOT NULL GROUP BY 1, 2, 3, 4"""
