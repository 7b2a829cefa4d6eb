"""Loading jobs that keep the cleaned datasets current: catching up with landed files, history and then live files.

What was taken in is remembered in a manifest, a small table under
``<out>/landed`` with the name, size and time of every landed file. A file that
is delivered again under its name differs from its entry and is taken in anew.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_zones
from farebox.plans import pipeline
from farebox.services import GREEN, YELLOW, Service
from farebox.sources import landing as landed_files
from farebox.sources import releases, sinks
from farebox.sources.files import ZONE_CSV, Damage, LandedFile, inspect, monthly_files, zone_file
from farebox.sources.raw import landed_months, month_range, parse_month, require_landed
from farebox.sources.zones import scan_zone_csv
from farebox.streaming import jobs as streaming
from farebox.workspace import fresh_dir

LANDED_COLUMNS = "file string, dataset string, year int, month int, landed_rows bigint, cleaned_rows bigint, passengers bigint, total_amount double"
MANIFEST = "file string, dataset string, size bigint, modified bigint, status string, missing_column string"
CLEANED = "cleaned"


class DamagedFilesError(RuntimeError):
    """Some landed files were set aside; everything else was taken in."""


@dataclass
class Intake:
    """What a run found: the months it cleaned, whether the zones changed, and the files it set aside."""

    months: set[str] = field(default_factory=set)
    zones: bool = False
    set_aside: dict[str, Damage] = field(default_factory=dict)

    def require_complete(self) -> None:
        """Raise if files were set aside, naming them."""
        if self.set_aside:
            reasons = (f"{name} ({damage.missing_column or damage.status})" for name, damage in sorted(self.set_aside.items()))
            raise DamagedFilesError(f"damaged files were set aside: {', '.join(reasons)}")


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed file as it was last seen: file, dataset, size, modified, status and missing_column.

    The status is ``cleaned``, ``unreadable`` or ``missing_column``.
    """
    try:
        return releases.read_table(spark, f"{out}/landed", "files")
    except FileNotFoundError:
        return spark.createDataFrame([], MANIFEST)


def _clean_readable(spark: SparkSession, svc: Service, files: list[LandedFile], dest: str) -> dict[str, Damage]:
    """Clean the months of ``files`` into ``dest`` and return those set aside; no part of these is written.

    Footers tell most damage beforehand. Damage further inside shows when the
    file is read: the write then fails as a whole and is repeated without it.
    """
    damaged = inspect(spark, svc, files)
    while good := [file for file in files if file.name not in damaged]:
        try:
            sinks.overwrite_months(landed_files.clean_files(spark, svc, [file.path for file in good]), dest, [file.month for file in good], grouped=True)
            break
        except PySparkException as failure:
            unread = [file.name for file in good if re.search(rf"READ_FILE.*{re.escape(file.name)}", str(failure), re.DOTALL)]
            if not unread:
                raise
            damaged |= {name: Damage("unreadable") for name in unread}
    return damaged


def take_in(spark: SparkSession, landing: str, out: str) -> Intake:
    """Clean the monthly files and the zone CSV that are new or were delivered again since the last run.

    Each file is read with its own column types and replaces its month; other
    months' files stay untouched. Damaged files are set aside with the reason,
    and whatever an earlier delivery of them brought stays. They are tried
    again in every run. An absent landing area raises before anything is written.
    """
    if not sinks.folder_exists(spark, landing):
        raise FileNotFoundError(f"no landing area at {landing}")
    seen = {(r["file"], r["size"], r["modified"]) for r in read_manifest(spark, out).where(F.col("status") == CLEANED).collect()}  # one row per landed file
    intake, rows = Intake(), []
    for svc in (YELLOW, GREEN):
        files = list(monthly_files(spark, landing, svc).values())
        dest = pipeline.cleaned_path(out, svc.name)
        stored = sinks.stored_months(spark, dest)
        new = [f for f in files if (f.name, f.size, f.modified) not in seen or f.month not in stored]
        damaged = _clean_readable(spark, svc, new, dest)
        intake.months |= {f.month for f in new if f.name not in damaged}
        intake.set_aside |= damaged
        for f in files:
            damage = damaged.get(f.name, Damage(CLEANED))
            rows.append((f.name, svc.name, f.size, f.modified, damage.status, damage.missing_column))
    zones = zone_file(spark, landing)
    if zones is not None:
        dest = pipeline.cleaned_path(out, "zones")
        if (zones.name, zones.size, zones.modified) not in seen or not sinks.is_written(spark, dest):
            sinks.write_snapshot(clean_zones(scan_zone_csv(spark, zones.path)), dest)
            intake.zones = True
        rows.append((zones.name, "zones", zones.size, zones.modified, CLEANED, None))
    if intake.months or intake.zones or intake.set_aside:
        with releases.Release(spark, f"{out}/landed") as release:
            release.write(spark.createDataFrame(rows, MANIFEST).coalesce(1), "files")
    return intake


def refresh_from_landing(spark: SparkSession, landing: str, out: str, fail_on_error: bool = True) -> Intake:
    """Take in what has landed since the last run and bring the marts up to date with it.

    New or changed months are refreshed alone; a changed zone lookup touches
    every trip, so the marts are then built anew, as they are the first time.
    The checks follow. Files that were set aside and failed checks raise at
    the end unless ``fail_on_error`` is off. Without new files nothing is written.
    """
    intake = take_in(spark, landing, out)
    if intake.zones:
        pipeline.build_marts(spark, out, fail_on_error=fail_on_error)
    elif intake.months:
        pipeline.refresh(spark, out, sorted(intake.months), fail_on_error)
    if fail_on_error:
        intake.require_complete()
    return intake


def catch_up(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Take in what has landed since the last run, and report every landed file.

    One row per file: file, dataset, year, month, its records (landed_rows,
    NULL if it can't be read), its rows in the dataset (cleaned_rows), and
    their passengers and total_amount.
    """
    intake = take_in(spark, landing, out)
    reports = []
    for svc in (YELLOW, GREEN):
        files = monthly_files(spark, landing, svc)
        if not files:
            continue
        stored = pipeline.read_cleaned(spark, out, svc).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("cleaned_rows"), F.sum("passenger_count").alias("passengers"), F.sum(F.col("total_amount").cast("double")).alias("total_amount")
        )
        readable = [f.path for f in files.values() if intake.set_aside.get(f.name, Damage(CLEANED)).status != "unreadable"]
        names = spark.createDataFrame([(f.name,) for f in files.values()], "file string")
        records = names.join(landed_files.count_records(spark, readable), "file", "left")
        records = records.select("*", F.lit(svc.name).alias("dataset"), landed_files.month_of(F.col("file"), 1).alias("year"), landed_files.month_of(F.col("file"), 2).alias("month"))
        reports.append(records.join(stored, ["year", "month"], "left").fillna(0, "cleaned_rows"))
    zones = zone_file(spark, landing)
    if zones is not None:
        stored = spark.read.parquet(pipeline.cleaned_path(out, "zones"))
        row = (ZONE_CSV, "zones", None, None, scan_zone_csv(spark, zones.path).count(), stored.count(), None, None)
        reports.append(spark.createDataFrame([row], LANDED_COLUMNS))
    columns = [part.strip().split(" ")[0] for part in LANDED_COLUMNS.split(",")]
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], LANDED_COLUMNS)).select(*columns)


def load_history_then_live(spark: SparkSession, root: str, out: str, first_live: str) -> DataFrame:
    """Load file months before ``first_live`` in one batch and stream the later ones into the same datasets.

    Months that the datasets have are left alone, and progress of the stream is
    kept under ``out``, so calling this again only takes in what arrived since. Returns rows and total_amount per
    service and file month, and how the month was loaded.
    """
    require_landed(spark, root, YELLOW, GREEN)
    for svc in (YELLOW, GREEN):
        dest = pipeline.cleaned_path(out, svc.name)
        history = [month for month in landed_months(spark, root, svc) if month < first_live]
        missing = sorted(set(history) - sinks.stored_months(spark, dest))
        if missing:
            pipeline.replace_months(spark, root, svc, dest, missing)
        streaming.stream_clean(spark, root, svc, dest, f"{out}/_checkpoints/live_{svc.name}", first=first_live)
    return loaded_months(spark, out, first_live)


def loaded_months(spark: SparkSession, out: str, first_live: str) -> DataFrame:
    """Rows and total_amount of each stored month, by service, and whether a batch or the stream brought it."""
    first = parse_month(first_live)
    live = F.col("year") * 12 + F.col("month") >= first.year * 12 + first.month
    parts = [
        pipeline.read_cleaned(spark, out, svc)
        .groupBy(F.lit(svc.label).alias("service_type"), "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("total_amount").cast("double")).alias("total_amount"))
        for svc in (YELLOW, GREEN)
    ]
    loaded_by = F.when(live, "stream").otherwise("batch").alias("loaded_by")
    return parts[0].unionByName(parts[1]).select("service_type", "year", "month", loaded_by, "rows", "total_amount")


def history_then_live_load(spark: SparkSession, root: str, first_live: str = "2021-01") -> DataFrame:
    """Load history in batch and later files as a stream, then clean the months on both sides of the change again in batch."""
    out = fresh_dir(spark, "history_then_live_load")
    load_history_then_live(spark, root, out, first_live)
    first = parse_month(first_live)
    previous = f"{first.year - (first.month == 1)}-{(first.month - 2) % 12 + 1:02d}"
    for month in month_range(previous, first_live):
        for svc in (YELLOW, GREEN):
            pipeline.clean_month(spark, svc, root, pipeline.cleaned_path(out, svc.name), month, may_lack=True)
    return loaded_months(spark, out, first_live)
