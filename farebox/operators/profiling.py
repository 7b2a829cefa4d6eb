"""Profiles of raw landed files: per-file counts and per-column physical types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.time import month_end, month_start
from farebox.services import Service
from farebox.sources.raw import file_month, file_year

MONTH_TEXT_PATTERN = r"(\d{4}-\d{2})\.parquet$"


def raw_file_profile(raw: DataFrame, svc: Service) -> DataFrame:
    """One row per raw file: counts of rows, missing values, stray pickups, bad durations, repeats.

    Verbatim repeats are counted by first collapsing identical rows (a hash
    aggregation with map-side combine), then summing per file.
    """
    vendor = next(c for c in raw.columns if c.lower() == "vendorid")
    pickup = next(c for c in raw.columns if c.lower() == svc.pickup.lower())
    dropoff = next(c for c in raw.columns if c.lower() == svc.dropoff.lower())
    collapsed = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    y, m = file_year(F.col("source_file")), file_month(F.col("source_file"))
    start, end = month_start(y, m), month_end(y, m)
    p, d, n = F.col(f"`{pickup}`"), F.col(f"`{dropoff}`"), F.col("_n")
    outside = p.isNotNull() & ((p < start) | (p > end))
    bad = p.isNotNull() & d.isNotNull() & (d <= p)
    per_file = collapsed.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col(f"`{vendor}`").isNull(), n).otherwise(0)).alias("null_vendor"),
        F.sum(F.when(p.isNull(), n).otherwise(0)).alias("null_pickup"),
        F.sum(F.when(outside, n).otherwise(0)).alias("outside_month"),
        F.sum(F.when(bad, n).otherwise(0)).alias("bad_duration"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
    )
    return per_file.select(
        "source_file",
        F.lit(svc.name).alias("service"),
        file_year(F.col("source_file")).alias("year"),
        file_month(F.col("source_file")).alias("month"),
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_vendor", "null_pickup", "outside_month", "bad_duration")],
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeats"),
        "min_pickup",
        "max_pickup",
    )


COLUMN_TYPES_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("raw_type", T.StringType())]
)


def layout_column_types(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The layout's footer schema as rows of (column_name lower-case, Spark SQL type name)."""
    pairs = [(f.name.lower(), f.dataType.simpleString()) for f in raw.schema.fields if f.name.lower() != "source_file"]
    return spark.createDataFrame(pairs, COLUMN_TYPES_SCHEMA)


def schema_drift(spark: SparkSession, layouts: list[DataFrame], svc: Service) -> DataFrame:
    """Per column and physical type: how many files use it, first and last month, and a drift flag.

    A file's types are those of the layout holding it. A column conflicts when
    the service's files use more than one type for it, or some file lacks it.
    """
    summaries, typed = [], []
    for raw in layouts:
        files = raw.select(F.regexp_extract("source_file", MONTH_TEXT_PATTERN, 1).alias("file_month")).distinct()
        summary = files.agg(
            F.count(F.lit(1)).alias("files"), F.min("file_month").alias("first_month"), F.max("file_month").alias("last_month")
        ).where(F.col("files") > 0)
        summaries.append(summary.select("files"))
        typed.append(summary.crossJoin(layout_column_types(spark, raw)))  # one summary row times the layout's columns
    union = typed[0]
    for t in typed[1:]:
        union = union.unionByName(t)
    all_files = summaries[0]
    for t in summaries[1:]:
        all_files = all_files.unionByName(t)
    service_files = all_files.agg(F.sum("files").alias("_service_files"))
    per_type = union.groupBy("column_name", "raw_type").agg(
        F.sum("files").alias("files"), F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month")
    )
    per_column = Window.partitionBy("column_name")
    drift = (F.count(F.lit(1)).over(per_column) > 1) | (F.sum("files").over(per_column) < F.col("_service_files"))
    return per_type.crossJoin(service_files).select(
        F.lit(svc.name).alias("service"),
        "column_name",
        "raw_type",
        F.col("files").cast("bigint").alias("files"),
        "first_month",
        "last_month",
        drift.alias("conflicting"),
    )
