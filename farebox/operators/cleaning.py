"""Cleaning of raw trip records and of the zone lookup.

Trips: one narrow projection per raw layout. Each named column is coerced with
``try_cast`` (fractions truncate; NaN and out-of-range values give NULL),
codes are decoded with a native map lookup, fees and the flag are filled, and
the file's year and month are stamped. No row is dropped and no shuffle is
needed, so cleaning scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.codes import UNKNOWN
from farebox.services import DECODERS, FLOAT, INT, TEXT, TIME, Service
from farebox.sources.raw import file_month, file_year


class MissingColumnError(ValueError):
    """A raw file lacks a column that cleaning needs."""


def _resolve(df: DataFrame) -> dict[str, str]:
    """Lower-case name to actual name; column names match whatever their case."""
    return {c.lower(): c for c in df.columns}


def require_columns(df: DataFrame, svc: Service, source: str) -> None:
    """Fail with the file and column named when a required raw column is missing."""
    names = _resolve(df)
    for col, _ in svc.raw_columns:
        if col.lower() not in names:
            raise MissingColumnError(f"{source}: required column {col!r} is missing from the {svc.name} trip file")


def to_int(c: Column, dtype: T.DataType) -> Column:
    """Integer coercion that never fails: text goes through double, fractions truncate."""
    if isinstance(dtype, T.StringType):
        c = c.try_cast("double")
    return c.try_cast("int")


def align_types(df: DataFrame, svc: Service) -> dict[str, Column]:
    """Coerced expressions of the required raw columns, keyed by canonical name."""
    names = _resolve(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, Column] = {}
    for col, kind in svc.raw_columns:
        actual = names[col.lower()]
        c = F.col(f"`{actual}`")
        if kind == INT:
            out[col] = to_int(c, types[actual])
        elif kind == FLOAT:
            out[col] = c.try_cast("float")
        elif kind == TIME:
            out[col] = c if isinstance(types[actual], T.TimestampNTZType) else c.try_cast("timestamp_ntz")
        elif kind == TEXT:
            out[col] = c.cast("string")
        else:
            raise ValueError(f"unknown column kind {kind!r}")
    return out


def fill_zero(c: Column) -> Column:
    """NULL and NaN become 0; unlike ``coalesce`` this also replaces NaN."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast("float")).otherwise(c)


def fill_flag(c: Column) -> Column:
    """A NULL store-and-forward flag becomes 'Unknown'."""
    return F.coalesce(c, F.lit(UNKNOWN))


def stamp_period(source_file: Column) -> tuple[Column, Column]:
    """Integer year and month of the file a row arrived in."""
    return file_year(source_file).alias("year"), file_month(source_file).alias("month")


def clean_trips(raw: DataFrame, svc: Service, source: str | None = None) -> DataFrame:
    """Clean raw trip rows of one layout.

    ``raw`` must carry ``source_file``; the year and month come from the file
    name. Extra raw columns pass through unchanged after the required ones.
    """
    require_columns(raw, svc, source or f"{svc.name} trips")
    exprs = align_types(raw, svc)
    for col, dictionary in svc.decoded:
        exprs[col] = DECODERS[dictionary](exprs[col])
    for col in svc.zero_filled:
        exprs[col] = fill_zero(exprs[col])
    exprs["store_and_fwd_flag"] = fill_flag(exprs["store_and_fwd_flag"])
    rate_code = DECODERS["rate_code"](exprs.pop("RatecodeID"))

    required = {c.lower() for c, _ in svc.raw_columns} | {"source_file"}
    extras = [c for c in raw.columns if c.lower() not in required]
    selected = [exprs[c].alias(c) for c, _ in svc.raw_columns if c != "RatecodeID"]
    selected += [F.col(f"`{c}`") for c in extras]
    selected += [*stamp_period(F.col("source_file")), rate_code.alias("rate_code")]
    return raw.select(*selected)


def union_layouts(cleaned: list[DataFrame], svc: Service) -> DataFrame:
    """Union cleaned layouts by name; extra columns are NULL where a layout lacks them."""
    out = cleaned[0]
    for df in cleaned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    head = [c for c in svc.cleaned_columns if c not in ("year", "month", "rate_code")]
    extras = [c for c in out.columns if c not in svc.cleaned_columns]
    return out.select(*head, *extras, "year", "month", "rate_code")


# --- zones -------------------------------------------------------------------

ZONE_COLUMNS = ("id", "borough", "zone", "service_zone")
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def zone_fields(raw_text: DataFrame) -> DataFrame:
    """Bind the four text fields of the lookup by position, under the fixed schema.

    The id is a plain decimal 32-bit integer; any other text, such as a header
    line repeated inside the data, gives NULL. Other fields keep their text.
    """
    if len(raw_text.columns) < 4:
        raise MissingColumnError(f"zone lookup has {len(raw_text.columns)} fields, expected 4")
    c0, c1, c2, c3 = (F.col(f"`{c}`") for c in raw_text.columns[:4])
    id_text = c0.cast("string")
    zone_id = F.when(id_text.rlike(PLAIN_INTEGER), id_text.try_cast("int"))
    return raw_text.select(
        zone_id.alias("id"),
        c1.cast("string").alias("borough"),
        c2.cast("string").alias("zone"),
        c3.cast("string").alias("service_zone"),
    )


def clean_zones(zones: DataFrame) -> DataFrame:
    """Drop whole-row repeats (NULLs equal) and sort by id, NULL first.

    Two rows that share an id but differ elsewhere both stay.
    """
    return zones.dropDuplicates().orderBy(F.col("id").asc_nulls_first(), "borough", "zone", "service_zone")
