"""Landed raw trip files.

A landing root holds one Parquet table per raw file layout of a service
(``yellow_tripdata``, ``yellow_tripdata_recent``, ``green_tripdata``). Each
table holds many monthly files; the ``source_file`` column names the file a
row arrived in (``<service>_tripdata_<YYYY-MM>.parquet``). Single monthly files
of that name, in the root or in a folder per service, are read as well
(``farebox.sources.files``); the scan then tells the file name.

Layouts are read separately because their column types conflict; a single
multi-file read with ``mergeSchema`` cannot reconcile bigint with double.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.services import Service
from farebox.sources.files import monthly_files, scan_files

FILE_MONTH_PATTERN = r"(\d{4})-(\d{2})\.parquet$"


def table_path(root: str, table: str) -> str:
    """A layout's files: ``<table>.parquet`` and ``<table>-<anything>.parquet``, each a file or a folder of part files."""
    return f"{root.rstrip('/')}/{{{table}.parquet,{table}-*.parquet}}"


def _with_source_file(df: DataFrame) -> DataFrame:
    if any(c.lower() == "source_file" for c in df.columns):
        return df
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Read one landed layout with its own footer schema; None when it is absent."""
    try:
        df = spark.read.parquet(table_path(root, table))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return _with_source_file(df)


def scan_layouts(spark: SparkSession, root: str, svc: Service, months: list[str] | None = None) -> list[tuple[str, DataFrame]]:
    """All landed layouts of a service as (name, DataFrame) pairs, each under its own types.

    Single monthly files that share their columns are one layout; with
    ``months``, only those of these months are read. A service with nothing
    landed yields one empty frame under its first layout's declared schema, so
    that it contributes no rows downstream.
    """
    out = []
    for table in svc.tables:
        df = scan_table(spark, root, table)
        if df is not None:
            out.append((table, df if months is None else only_files(df, [svc.file_name(m) for m in months])))
    single = monthly_files(spark, root, svc)
    wanted = [file.path for month, file in single.items() if months is None or month in months]
    out += [(f"{svc.name}_tripdata files", df) for df in scan_files(spark, wanted)]
    if not out:
        first = svc.tables[0]
        out.append((first, spark.createDataFrame([], LAYOUT_SCHEMAS[first])))
    return out


def landed_months(spark: SparkSession, root: str, svc: Service) -> list[str]:
    """The file months (YYYY-MM) that have landed, read from the one column that tells them."""
    tables = [df.select("source_file").distinct() for df in (scan_table(spark, root, table) for table in svc.tables) if df is not None]
    names = {row["source_file"] for df in tables for row in df.collect()}  # one row per monthly file
    return sorted({name[-15:-8] for name in names if name} | set(monthly_files(spark, root, svc)))


def landed_paths(spark: SparkSession, root: str, svc: Service) -> list[str]:
    """The paths of all files that hold a service's landed trips, as scans tell them."""
    tables = [df for df in (scan_table(spark, root, table) for table in svc.tables) if df is not None]
    return [path for df in tables for path in df.inputFiles()] + [file.path for file in monthly_files(spark, root, svc).values()]


def require_landed(spark: SparkSession, root: str, *services: Service) -> None:
    """Raise if nothing has landed under ``root`` for any of the services, as with a mistyped path."""
    if not any(monthly_files(spark, root, svc) or any(scan_table(spark, root, table) is not None for table in svc.tables) for svc in services):
        raise FileNotFoundError(f"no trip files of {' or '.join(svc.name for svc in services)} under {root}")


def _file_month_text(source_file: Column) -> Column:
    """The ``YYYY-MM.parquet`` tail of a landed file name (text after its last underscore)."""
    return F.substring_index(source_file, "_", -1)


def file_year(source_file: Column) -> Column:
    """Year of the file's month, from ``<service>_tripdata_<YYYY-MM>.parquet``; plain substrings, no regex."""
    return F.substring(_file_month_text(source_file), 1, 4).try_cast("int")


def file_month(source_file: Column) -> Column:
    """Month of the file's month, from ``<service>_tripdata_<YYYY-MM>.parquet``."""
    return F.substring(_file_month_text(source_file), 6, 2).try_cast("int")


def parse_month(text: str) -> date:
    """Parse YYYY-MM (or a YYYY-MM-DD file date) to the first day of that month."""
    parts = text.strip().split("-")
    if len(parts) < 2:
        raise ValueError(f"month {text!r} is not YYYY-MM")
    return date(int(parts[0]), int(parts[1]), 1)


def month_range(first: str, last: str) -> list[str]:
    """Months from first to last inclusive, as YYYY-MM."""
    a, b = parse_month(first), parse_month(last)
    if b < a:
        raise ValueError(f"empty month range {first}..{last}")
    out, y, m = [], a.year, a.month
    while (y, m) <= (b.year, b.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def scan_month(spark: SparkSession, root: str, svc: Service, month: str) -> list[tuple[str, DataFrame]]:
    """The rows of one landed month file, from whichever layout holds it, each under its own schema."""
    return scan_layouts(spark, root, svc, [month])


def only_files(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows of the named files; an IN filter that reaches the Parquet scan."""
    return df.where(F.col("source_file").isin(names))


# Declared schemas of the landed layouts, for readers that cannot infer one (file streams).
LAYOUT_SCHEMAS = {
    "yellow_tripdata": (
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, airport_fee int, source_file string"
    ),
    "yellow_tripdata_recent": (
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, Airport_fee double, source_file string"
    ),
    "green_tripdata": (
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
        "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
        "total_amount double, payment_type double, trip_type double, congestion_surcharge double, source_file string"
    ),
}
