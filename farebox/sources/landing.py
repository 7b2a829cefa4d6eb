"""Cleaning and counting of single landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_trips, union_layouts
from farebox.services import Service
from farebox.sources.files import scan_files
from farebox.sources.raw import FILE_MONTH_PATTERN


def clean_files(spark: SparkSession, svc: Service, paths: list[str]) -> DataFrame:
    """Cleaned rows of the given monthly files, whatever types each of them uses."""
    return union_layouts([clean_trips(raw, svc) for raw in scan_files(spark, paths)], svc)


def count_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records per file (file, landed_rows), files without any record included."""
    if not paths:
        return spark.createDataFrame([], "file string, landed_rows bigint")
    counts = [df.groupBy(F.col("source_file").alias("file")).agg(F.count(F.lit(1)).alias("landed_rows")) for df in scan_files(spark, paths)]
    names = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in paths], "file string")
    return names.join(reduce(DataFrame.union, counts), "file", "left").fillna(0, "landed_rows")


def month_of(file: F.Column, part: int) -> F.Column:
    """Year (part 1) or month (part 2) of a monthly file's name."""
    return F.regexp_extract(file, FILE_MONTH_PATTERN, part).try_cast("int")
