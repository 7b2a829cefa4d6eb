"""What the writing jobs return, restated as DuckDB SQL over the model CTEs, used as independent checks."""

from __future__ import annotations

from farebox.plans.models_sql import TRIP_MODELS_SQL
from farebox.sources.raw import LAYOUT_SCHEMAS

CLEAN_YELLOW_MONTH_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_yellow WHERE year = 2019 AND month = 1"
CLEAN_GREEN_MONTH_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_green WHERE year = 2019 AND month = 1"
CLEAN_ZONES_SQL = TRIP_MODELS_SQL + "SELECT * FROM zones"

REGISTER_CLEANED_TABLES_SQL = TRIP_MODELS_SQL + """
SELECT 'yellow_trips_external' AS table_name, count(*) AS row_count, count(DISTINCT (year, month)) AS months FROM cleaned_yellow
UNION ALL
SELECT 'green_trips_external', count(*), count(DISTINCT (year, month)) FROM cleaned_green
UNION ALL
SELECT 'zones_external', count(*), CAST(0 AS BIGINT) FROM zones"""

PUBLISH_TRIPS_BY_DAY_SQL = TRIP_MODELS_SQL + """
SELECT 'Yellow' AS service_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM cleaned_yellow GROUP BY 1, 2
UNION ALL
SELECT 'Green', CAST(lpep_pickup_datetime AS DATE), count(*) FROM cleaned_green GROUP BY 1, 2"""

DEV_SAMPLE_STAGING_SQL = TRIP_MODELS_SQL + """
SELECT table_name, CAST(position AS INTEGER) AS position, row_id FROM (
  SELECT 'staging_yellow_trips' AS table_name, row_number() OVER (ORDER BY id NULLS LAST) AS position, id AS row_id FROM staged_yellow
  UNION ALL
  SELECT 'staging_green_trips', row_number() OVER (ORDER BY id NULLS LAST), id FROM staged_green
  UNION ALL
  SELECT 'staging_zones',
         row_number() OVER (ORDER BY id NULLS LAST, borough NULLS LAST, zone NULLS LAST, service_zone NULLS LAST),
         CAST(id AS VARCHAR)
  FROM staged_zones)
WHERE position <= 10"""


def _columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in LAYOUT_SCHEMAS[table].split(",")]


def _profile(table: str, service: str, prefix: str) -> str:
    row = "CAST((" + ", ".join(_columns(table)) + ") AS VARCHAR)"
    p, d = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    return f"""
    SELECT source_file, '{service}' AS service, VendorID IS NULL AS no_vendor, {p} AS p, {d} AS d, {row} AS whole_row,
           CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS INTEGER) AS year,
           CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS INTEGER) AS month
    FROM {table}"""


RAW_FILE_PROFILE_SQL = f"""
WITH raw AS ({_profile('yellow_tripdata', 'yellow', 'tpep')} UNION ALL {_profile('yellow_tripdata_recent', 'yellow', 'tpep')}
             UNION ALL {_profile('green_tripdata', 'green', 'lpep')}),
bounded AS (
    SELECT *, make_timestamp(year, month, 1, 0, 0, 0) AS s,
           make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS e
    FROM raw)
SELECT source_file, service, year, month, count(*) AS rows,
       count(*) FILTER (WHERE no_vendor) AS null_vendor,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup,
       count(*) FILTER (WHERE p IS NOT NULL AND (p < s OR p > e)) AS outside_month,
       count(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d <= p) AS bad_duration,
       count(*) - count(DISTINCT whole_row) AS repeats,
       min(p) AS min_pickup, max(p) AS max_pickup
FROM bounded GROUP BY source_file, service, year, month"""

ROW_COUNT_RECONCILIATION_SQL = TRIP_MODELS_SQL.rstrip() + """,
raw_rows AS (
    SELECT 'Yellow' AS service_type, year, month, count(*) AS n FROM cleaned_yellow GROUP BY ALL
    UNION ALL SELECT 'Green', year, month, count(*) FROM cleaned_green GROUP BY ALL),
staged_rows AS (
    SELECT 'Yellow' AS service_type, year, month, count(*) AS n FROM staged_yellow GROUP BY ALL
    UNION ALL SELECT 'Green', year, month, count(*) FROM staged_green GROUP BY ALL),
fact_rows AS (SELECT service_type, year, month, count(*) AS n FROM fact_trips GROUP BY ALL),
monthly_rows AS (SELECT service_type, year, month, CAST(sum(total_monthly_trips) AS BIGINT) AS n FROM fact_trips_monthly GROUP BY ALL)
SELECT r.service_type, r.year, r.month, r.n AS raw_rows, r.n AS cleaned_rows, coalesce(s.n, 0) AS staged_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(m.n, 0) AS monthly_trips
FROM raw_rows r
LEFT JOIN staged_rows s USING (service_type, year, month)
LEFT JOIN fact_rows f USING (service_type, year, month)
LEFT JOIN monthly_rows m USING (service_type, year, month)"""

REJECTION_SUMMARY_SQL = TRIP_MODELS_SQL.rstrip() + """,
dim_ids AS (SELECT DISTINCT id FROM dim_zones WHERE id IS NOT NULL),
survivors AS (
    SELECT 'Yellow' AS service_type, * FROM staged_yellow
    UNION ALL BY NAME SELECT 'Green' AS service_type, * FROM staged_green),
outcomes AS (
    SELECT service_type, year, month, CASE
        WHEN pickup_locationid IS NULL OR pickup_locationid NOT IN (SELECT id FROM dim_ids) THEN 'pickup_zone'
        WHEN dropoff_locationid IS NULL OR dropoff_locationid NOT IN (SELECT id FROM dim_ids) THEN 'dropoff_zone'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime THEN 'bad_duration'
        WHEN pickup_datetime < start_of_month OR pickup_datetime > end_of_month
          OR dropoff_datetime < start_of_month OR dropoff_datetime > end_of_month THEN 'outside_month'
        ELSE 'kept' END AS reason
    FROM survivors),
survivor_counts AS (SELECT service_type, year, month, reason, count(*) AS rows FROM outcomes GROUP BY ALL),
cleaned AS (
    SELECT 'Yellow' AS service_type, year, month, VendorID FROM cleaned_yellow
    UNION ALL SELECT 'Green', year, month, VendorID FROM cleaned_green),
per_month AS (
    SELECT service_type, year, month, count(*) FILTER (WHERE VendorID IS NULL) AS no_vendor,
           count(*) FILTER (WHERE VendorID IS NOT NULL) AS with_vendor
    FROM cleaned GROUP BY ALL),
survived AS (SELECT service_type, year, month, sum(rows) AS n FROM survivor_counts GROUP BY ALL),
all_counts AS (
    SELECT * FROM survivor_counts
    UNION ALL SELECT service_type, year, month, 'no_vendor', no_vendor FROM per_month
    UNION ALL
    SELECT p.service_type, p.year, p.month, 'duplicate', p.with_vendor - coalesce(s.n, 0)
    FROM per_month p LEFT JOIN survived s USING (service_type, year, month))
SELECT service_type, year, month, reason, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY service_type, year, month) AS share
FROM all_counts WHERE rows > 0"""

_ORDER_REST = (
    "year NULLS LAST, month NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST, rate_code NULLS LAST, "
    "passenger_count NULLS LAST, trip_distance NULLS LAST, store_and_fwd_flag NULLS LAST, {trip_type} NULLS LAST, "
    "payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, "
    "tolls_amount NULLS LAST, {ehail} NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST, "
    "congestion_surcharge NULLS LAST, {airport} NULLS LAST"
)


def _ranked(cleaned: str, label: str, prefix: str, trip_type: str, ehail: str, airport: str) -> str:
    p, d = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    order = _ORDER_REST.format(trip_type=trip_type, ehail=ehail, airport=airport)
    return f"""
    SELECT '{label}' AS service_type, year, month, VendorID AS vendorid, {p} AS pickup_datetime, {d} AS dropoff_datetime,
           PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
           CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(total_amount AS DOUBLE) AS total_amount,
           make_timestamp(year, month, 1, 0, 0, 0) AS s,
           make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS e,
           CASE WHEN VendorID IS NULL THEN NULL ELSE row_number() OVER (
               PARTITION BY VendorID IS NULL, VendorID, {p}
               ORDER BY CASE WHEN coalesce({p} BETWEEN make_timestamp(year, month, 1, 0, 0, 0)
                                  AND make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 SECOND, false)
                             THEN 0 ELSE 1 END,
                        {d} NULLS LAST, {order}) END AS rn
    FROM {cleaned}"""


REJECTED_TRIPS_SQL = TRIP_MODELS_SQL.rstrip() + f""",
dim_ids AS (SELECT DISTINCT id FROM dim_zones WHERE id IS NOT NULL),
ranked AS (
    {_ranked('cleaned_yellow', 'Yellow', 'tpep', "'Street-hail'", '0.0', 'airport_fee')}
    UNION ALL
    {_ranked('cleaned_green', 'Green', 'lpep', 'trip_type', 'ehail_fee', '0.0')}),
reasoned AS (
    SELECT *, CASE
        WHEN vendorid IS NULL THEN 'no_vendor'
        WHEN rn > 1 THEN 'duplicate'
        WHEN pickup_locationid IS NULL OR pickup_locationid NOT IN (SELECT id FROM dim_ids) THEN 'pickup_zone'
        WHEN dropoff_locationid IS NULL OR dropoff_locationid NOT IN (SELECT id FROM dim_ids) THEN 'dropoff_zone'
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime THEN 'bad_duration'
        WHEN pickup_datetime < s OR pickup_datetime > e OR dropoff_datetime < s OR dropoff_datetime > e THEN 'outside_month'
        ELSE 'kept' END AS reason
    FROM ranked)
SELECT service_type, year, month, vendorid, pickup_datetime, dropoff_datetime, pickup_locationid, dropoff_locationid,
       fare_amount, total_amount, reason
FROM reasoned WHERE reason <> 'kept'"""

# DuckDB type names of the landed columns, as Spark SQL names them.
_SPARK_TYPE_NAMES = "MAP {'INTEGER': 'int', 'BIGINT': 'bigint', 'DOUBLE': 'double', 'FLOAT': 'float', 'TIMESTAMP': 'timestamp_ntz', 'VARCHAR': 'string'}"


def _typed_columns(table: str, service: str) -> str:
    parts = [
        f"SELECT '{service}' AS service, '{c.lower()}' AS column_name, {_SPARK_TYPE_NAMES}[typeof({c})] AS raw_type, "
        f"regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.parquet$', 1) AS file_month, source_file FROM {table}"
        for c in _columns(table)
        if c != "source_file"
    ]
    return "\n    UNION ALL ".join(parts)


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH typed AS (
    {_typed_columns('yellow_tripdata', 'yellow')}
    UNION ALL {_typed_columns('yellow_tripdata_recent', 'yellow')}
    UNION ALL {_typed_columns('green_tripdata', 'green')}),
per_type AS (
    SELECT service, column_name, raw_type, count(DISTINCT source_file) AS files, min(file_month) AS first_month,
           max(file_month) AS last_month
    FROM typed GROUP BY ALL),
service_files AS (SELECT service, count(DISTINCT source_file) AS n FROM typed GROUP BY service)
SELECT t.service, t.column_name, t.raw_type, t.files, t.first_month, t.last_month,
       count(*) OVER w > 1 OR sum(t.files) OVER w < s.n AS conflicting
FROM per_type t JOIN service_files s USING (service)
WINDOW w AS (PARTITION BY t.service, t.column_name)"""
