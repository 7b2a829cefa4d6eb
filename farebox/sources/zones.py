"""The zone lookup as landed text: a Parquet table of four text fields, or the CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.operators.cleaning import zone_fields
from farebox.sources.files import zone_file
from farebox.sources.raw import table_path

ZONE_TABLE = "zone_lookup"

# The lookup read as text: every field is a string, bound by position.
ZONE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ("LocationID", "Borough", "Zone", "service_zone")]
)


def scan_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Landed zone lookup, as a table or a CSV, under the fixed four-field schema (id int, three texts)."""
    landed = zone_file(spark, root)
    return zone_fields(spark.read.parquet(table_path(root, ZONE_TABLE))) if landed is None else scan_zone_csv(spark, landed.path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV with a header line under an explicit schema: fields bind by position, bad fields become NULL.

    Quoted fields may hold line ends and doubled quotes. An empty field is NULL, a quoted empty one is empty text.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("multiLine", True).option("escape", '"')
    return reader.option("nullValue", "\0").option("emptyValue", "").csv(path)  # a null marker other than empty text keeps the two apart


def scan_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup CSV with a header line, under the fixed schema.

    Fields are read as text and bound by position; an id that is not a plain
    integer (such as a repeated header line) becomes NULL.
    """
    return zone_fields(scan_csv(spark, path, ZONE_TEXT_SCHEMA))
