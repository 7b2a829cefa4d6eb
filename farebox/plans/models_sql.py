"""The pipeline's models restated as one DuckDB SQL prefix, used as an independent check.

``TRIP_MODELS_SQL`` is a ``WITH`` clause over the landed tables, registered as
views under their names (yellow_tripdata, yellow_tripdata_recent,
green_tripdata, zone_lookup). It defines cleaned_yellow, cleaned_green, zones,
staged_yellow, staged_green and dim_zones; a query appends its own SELECT.
Queries over fact_trips and fact_trips_monthly expect these two as further views. DuckDB rounds when it casts double to integer,
so fractions are truncated explicitly to match the cleaning rules.
"""

from __future__ import annotations


def _int(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"


def _fill(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0::FLOAT ELSE {expr} END"


def _decode(expr: str, mapping: str) -> str:
    return f"coalesce({mapping}[{_int(expr)}], 'Unknown')"


RATE_MAP = "MAP {1: 'Standard Rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau or Westchester', 5: 'Negotiated Fare', 6: 'Group Ride'}"
PAYMENT_MAP = "MAP {1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 5: 'Unknown', 6: 'Voided Trip'}"
TRIP_TYPE_MAP = "MAP {1: 'Street-hail', 2: 'Dispatch'}"

_FILE_YEAR = "CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 1) AS INTEGER)"
_FILE_MONTH = "CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})\\.parquet$', 2) AS INTEGER)"


def _clean_yellow(table: str) -> str:
    return f"""
    SELECT {_int('VendorID')} AS VendorID,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
           {_int('passenger_count')} AS passenger_count,
           CAST(trip_distance AS FLOAT) AS trip_distance,
           coalesce(CAST(store_and_fwd_flag AS VARCHAR), 'Unknown') AS store_and_fwd_flag,
           {_int('PULocationID')} AS PULocationID,
           {_int('DOLocationID')} AS DOLocationID,
           {_decode('payment_type', PAYMENT_MAP)} AS payment_type,
           CAST(fare_amount AS FLOAT) AS fare_amount, CAST(extra AS FLOAT) AS extra,
           CAST(mta_tax AS FLOAT) AS mta_tax, CAST(tip_amount AS FLOAT) AS tip_amount,
           CAST(tolls_amount AS FLOAT) AS tolls_amount,
           {_fill('CAST(improvement_surcharge AS FLOAT)')} AS improvement_surcharge,
           CAST(total_amount AS FLOAT) AS total_amount,
           {_fill('CAST(congestion_surcharge AS FLOAT)')} AS congestion_surcharge,
           CAST(airport_fee AS FLOAT) AS airport_fee,
           {_FILE_YEAR} AS year, {_FILE_MONTH} AS month,
           {_decode('RatecodeID', RATE_MAP)} AS rate_code
    FROM {table}"""


_CLEAN_GREEN = f"""
    SELECT {_int('VendorID')} AS VendorID,
           CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
           CAST(lpep_dropoff_datetime AS TIMESTAMP) AS lpep_dropoff_datetime,
           coalesce(CAST(store_and_fwd_flag AS VARCHAR), 'Unknown') AS store_and_fwd_flag,
           {_int('PULocationID')} AS PULocationID,
           {_int('DOLocationID')} AS DOLocationID,
           {_int('passenger_count')} AS passenger_count,
           CAST(trip_distance AS FLOAT) AS trip_distance,
           CAST(fare_amount AS FLOAT) AS fare_amount, CAST(extra AS FLOAT) AS extra,
           CAST(mta_tax AS FLOAT) AS mta_tax, CAST(tip_amount AS FLOAT) AS tip_amount,
           CAST(tolls_amount AS FLOAT) AS tolls_amount,
           {_fill('CAST(ehail_fee AS FLOAT)')} AS ehail_fee,
           {_fill('CAST(improvement_surcharge AS FLOAT)')} AS improvement_surcharge,
           CAST(total_amount AS FLOAT) AS total_amount,
           {_decode('payment_type', PAYMENT_MAP)} AS payment_type,
           {_decode('trip_type', TRIP_TYPE_MAP)} AS trip_type,
           {_fill('CAST(congestion_surcharge AS FLOAT)')} AS congestion_surcharge,
           {_FILE_YEAR} AS year, {_FILE_MONTH} AS month,
           {_decode('RatecodeID', RATE_MAP)} AS rate_code
    FROM green_tripdata"""

_ORDER_TAIL = (
    "year NULLS LAST, month NULLS LAST, pickup_locationid NULLS LAST, dropoff_locationid NULLS LAST, "
    "rate_code NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST, store_and_fwd_flag NULLS LAST, "
    "trip_type NULLS LAST, payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, "
    "tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST, improvement_surcharge NULLS LAST, "
    "total_amount NULLS LAST, congestion_surcharge NULLS LAST, airport_fee NULLS LAST"
)


def _stage(cleaned: str, prefix: str, trip_type: str, ehail: str, airport: str) -> str:
    return f"""
    SELECT vendorid, year, month, pickup_locationid, dropoff_locationid, pickup_datetime, dropoff_datetime,
           rate_code, passenger_count, trip_distance, store_and_fwd_flag, trip_type, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee, start_of_month, end_of_month
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY vendorid, pickup_datetime
          ORDER BY CASE WHEN coalesce(pickup_datetime BETWEEN start_of_month AND end_of_month, false) THEN 0 ELSE 1 END,
                   dropoff_datetime NULLS LAST, {_ORDER_TAIL}) AS rn
      FROM (
        SELECT VendorID AS vendorid, year, month, PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
               {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
               rate_code, passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance, store_and_fwd_flag,
               {trip_type} AS trip_type, payment_type,
               CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra,
               CAST(mta_tax AS DOUBLE) AS mta_tax, CAST(tip_amount AS DOUBLE) AS tip_amount,
               CAST(tolls_amount AS DOUBLE) AS tolls_amount, {ehail} AS ehail_fee,
               CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
               CAST(total_amount AS DOUBLE) AS total_amount,
               CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, {airport} AS airport_fee,
               make_timestamp(year, month, 1, 0, 0, 0) AS start_of_month,
               make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS end_of_month
        FROM {cleaned} WHERE VendorID IS NOT NULL
      )
    ) WHERE rn = 1"""


def _with_id(pre: str) -> str:
    return (
        "SELECT md5(CAST(vendorid AS VARCHAR) || '-' || coalesce(CAST(pickup_datetime AS VARCHAR) || '+00', '_null_')) "
        f"AS id, * FROM {pre}"
    )


TRIP_MODELS_SQL = f"""
WITH cleaned_yellow AS ({_clean_yellow('yellow_tripdata')} UNION ALL {_clean_yellow('yellow_tripdata_recent')}),
cleaned_green AS ({_CLEAN_GREEN}),
zones AS (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(LocationID, '[+-]?[0-9]+') THEN TRY_CAST(LocationID AS INTEGER) END AS id,
           Borough AS borough, Zone AS zone, service_zone
    FROM zone_lookup),
staged_zones AS (SELECT id, borough, zone, service_zone FROM zones),
dim_zones AS (
    SELECT id, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM staged_zones WHERE borough <> 'Unknown'),
staged_yellow_pre AS ({_stage('cleaned_yellow', 'tpep', "'Street-hail'", 'CAST(0 AS DOUBLE)', 'CAST(airport_fee AS DOUBLE)')}),
staged_green_pre AS ({_stage('cleaned_green', 'lpep', 'trip_type', 'CAST(ehail_fee AS DOUBLE)', 'CAST(0 AS DOUBLE)')}),
staged_yellow AS ({_with_id('staged_yellow_pre')}),
staged_green AS ({_with_id('staged_green_pre')})
"""

STAGED_YELLOW_SQL = TRIP_MODELS_SQL + "SELECT * FROM staged_yellow"
STAGED_GREEN_SQL = TRIP_MODELS_SQL + "SELECT * FROM staged_green"
STAGED_ZONES_SQL = TRIP_MODELS_SQL + "SELECT * FROM staged_zones"
DIM_ZONES_SQL = TRIP_MODELS_SQL + "SELECT * FROM dim_zones"

CLEANED_YELLOW_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_yellow"
CLEANED_GREEN_SQL = TRIP_MODELS_SQL + "SELECT * FROM cleaned_green"

_STAGED_CHECKS = """
    SELECT '{table}' AS table_name, c.column_name, c.check_name, 'warn' AS severity, c.failures
    FROM (
      SELECT 'id' AS column_name, 'unique' AS check_name,
             (SELECT count(*) FROM (SELECT id FROM {staged} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
      UNION ALL SELECT 'id', 'not_null', (SELECT count(*) FROM {staged} WHERE id IS NULL)
      UNION ALL SELECT 'year', 'not_null', (SELECT count(*) FROM {staged} WHERE year IS NULL)
      UNION ALL SELECT 'month', 'not_null', (SELECT count(*) FROM {staged} WHERE month IS NULL)
      UNION ALL SELECT 'pickup_locationid', 'relationships',
             (SELECT count(*) FROM {staged} t WHERE t.pickup_locationid IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM staged_zones z WHERE z.id = t.pickup_locationid))
      UNION ALL SELECT 'dropoff_locationid', 'relationships',
             (SELECT count(*) FROM {staged} t WHERE t.dropoff_locationid IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM staged_zones z WHERE z.id = t.dropoff_locationid))
    ) c"""

QUALITY_REPORT_SQL = TRIP_MODELS_SQL + """
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (""" + _STAGED_CHECKS.format(table="staging_yellow_trips", staged="staged_yellow") + """
  UNION ALL""" + _STAGED_CHECKS.format(table="staging_green_trips", staged="staged_green") + """
  UNION ALL
  SELECT 'fact_trips_monthly', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM fact_trips_monthly WHERE revenue_monthly_total_amount IS NULL)
)"""

