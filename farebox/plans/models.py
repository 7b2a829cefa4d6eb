"""The pipeline's models as one lazy plan over a landing root.

``TripModels`` builds cleaned, staged, dimension, fact and monthly DataFrames
on demand; nothing is computed until an action runs. Jobs that publish tables
write these DataFrames; queries return them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from farebox.operators import marts, quality, staging
from farebox.operators.cleaning import clean_trips, union_layouts
from farebox.services import GREEN, YELLOW, Service
from farebox.sources.raw import month_range, scan_layouts
from farebox.sources.sinks import write_and_read
from farebox.sources.zones import scan_zone_lookup
from farebox.workspace import fresh_dir

DEFAULT_FIRST = "2019-01"
DEFAULT_LAST = "2021-12"


def clean_service(
    spark: SparkSession, root: str, svc: Service, first: str | None = None, last: str | None = None, months: list[str] | None = None
) -> DataFrame:
    """Cleaned rows of every landed file of a service, across its layouts.

    With a month range or a list of months, only the files of those months are
    read (an IN filter on ``source_file`` that reaches the Parquet scan).
    """
    if first and last:
        months = month_range(first, last)
    parts = []
    for table, raw in scan_layouts(spark, root, svc, months):
        parts.append(clean_trips(raw, svc, source=f"{root}/{table}"))
    return union_layouts(parts, svc)


class TripModels:
    """Lazy models of one landing root."""

    def __init__(self, spark: SparkSession, root: str | None, first: str | None = None, last: str | None = None):
        self.spark = spark
        self.root = root
        self.first = first
        self.last = last
        self.staged_checks: dict[str, dict[str, int]] = {}  # failures counted while staged tables were written
        self.staging_written = False

    @classmethod
    def from_cleaned(cls, spark: SparkSession, yellow: DataFrame, green: DataFrame, zones: DataFrame) -> "TripModels":
        """Models over already cleaned datasets (for example the written backfill outputs)."""
        m = cls(spark, None)
        m.__dict__.update(cleaned_yellow=yellow, cleaned_green=green, zones=zones)
        return m

    @classmethod
    def from_staged(cls, spark: SparkSession, zones: DataFrame) -> "TripModels":
        """Models over staged tables that the caller sets."""
        m = cls(spark, None)
        m.__dict__["staged_zones"] = zones
        return m

    def with_written_staging(self, columns: tuple[str, ...] = staging.STAGED_COLUMNS) -> "TripModels":
        """Deduplicate each service once, into working tables of the given columns, and build the rest from them.

        For jobs that read both the staged tables and the fact: the fact's
        validity filter keeps in-month survivors only, so the same survivors
        serve both. The tables lie in the session's shared folder, which cuts
        the lineage. Their checks are counted on the way, into ``staged_checks``.
        Ids are left out of the files, where they would take the most room, and
        made again from vendor and pickup time when the tables are read. Tables
        that are written already are not written again.
        """
        if self.staging_written:
            return self
        stored = tuple(dict.fromkeys(("vendorid", *columns)))
        for name in ("yellow", "green"):
            path = fresh_dir(self.spark, f"staged_{name}")
            staged = getattr(self, f"staged_{name}").select(*stored)
            written, self.staged_checks[f"staging_{name}_trips"] = quality.write_watched(
                staged, self.staged_zones, lambda df, path=path: staging.with_trip_id(write_and_read(df.drop("id"), path))
            )
            self.__dict__[f"staged_{name}"] = written.select(*columns)
        self.staging_written = True
        return self.located_from_staging()

    def filed_in(self, months: Column) -> "TripModels":
        """Models over the written staged trips of some file months, given as a condition on ``year`` and ``month``.

        Their fact is the one that these months' files alone would give, since
        a trip in its own file month always wins its key. The checks' counts
        stay with the models that cover all months.
        """
        part = TripModels.from_staged(self.spark, self.staged_zones)
        part.__dict__.update(staged_yellow=self.staged_yellow.where(months), staged_green=self.staged_green.where(months))
        part.staging_written = self.staging_written
        return part.located_from_staging()

    def located_from_staging(self) -> "TripModels":
        """Take the fact's trips from the staged tables as they are, instead of deduplicating again."""
        self.__dict__["located"] = marts.located_trips(self.staged_yellow, self.staged_green, self.dim_zones)
        return self

    def cleaned(self, svc: Service) -> DataFrame:
        return clean_service(self.spark, self.root, svc, self.first, self.last)

    @cached_property
    def cleaned_yellow(self) -> DataFrame:
        return self.cleaned(YELLOW)

    @cached_property
    def cleaned_green(self) -> DataFrame:
        return self.cleaned(GREEN)

    @cached_property
    def zones(self) -> DataFrame:
        """Cleaned zones (distinct rows), unsorted: order only matters for the snapshot file."""
        return scan_zone_lookup(self.spark, self.root).dropDuplicates()

    @cached_property
    def staged_yellow_in_month(self) -> DataFrame:
        return staging.stage_trips_in_month(self.cleaned_yellow, YELLOW)

    @cached_property
    def staged_green_in_month(self) -> DataFrame:
        return staging.stage_trips_in_month(self.cleaned_green, GREEN)

    @cached_property
    def staged_zones(self) -> DataFrame:
        return staging.stage_zones(self.zones)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return marts.dim_zones(self.staged_zones)

    @cached_property
    def staged_yellow(self) -> DataFrame:
        return staging.stage_trips(self.cleaned_yellow, YELLOW)

    @cached_property
    def staged_green(self) -> DataFrame:
        return staging.stage_trips(self.cleaned_green, GREEN)

    @cached_property
    def located(self) -> DataFrame:
        """Valid trips with both zones, from in-month survivors only (same rows, smaller shuffle)."""
        return marts.located_trips(self.staged_yellow_in_month, self.staged_green_in_month, self.dim_zones)

    @cached_property
    def fact(self) -> DataFrame:
        """The trip fact."""
        return marts.select_fact_columns(self.located)

    @cached_property
    def monthly(self) -> DataFrame:
        return marts.fact_trips_monthly(self.located)
