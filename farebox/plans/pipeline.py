"""Batch jobs that write: month cleaning, backfill, marts, monthly runs and refreshes.

A job writes under an output root laid out as::

    <out>/cleaned/yellow, <out>/cleaned/green   partitioned by year, month
    <out>/cleaned/zones                         one-file snapshot
    <out>/marts                                 dim_zones, fact_trips, fact_trips_monthly
    <out>/checks/quality_report                 the last check report
    <out>/published                             copies of the cleaned trips by month and pickup date
    <out>/quarantine                            rejected rows by month and service

Marts, copies and quarantine are releases (``farebox.sources.releases``): a
build replaces its tables together once it is complete, and a stopped one
changes nothing. Their tables are registered in the catalog under their names,
in a namespace of their output root and target. Written tables cut the lineage
between stages, so a lost executor only recomputes work since the last table. Functions named like the queries take
``(spark, root)`` and run the job into a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import pickup_date
from farebox.operators import diagnostics, marts, quality
from farebox.operators.cleaning import clean_trips, clean_zones as order_zones, union_layouts
from farebox.plans.models import DEFAULT_FIRST, DEFAULT_LAST, TripModels, clean_service
from farebox.services import GREEN, YELLOW, Service, service
from farebox.sources import releases, sinks
from farebox.sources.arrivals import archived_rows
from farebox.sources.raw import LAYOUT_SCHEMAS, month_range, parse_month, require_landed, scan_month
from farebox.sources.zones import scan_zone_lookup
from farebox.workspace import fresh_dir

EXTERNAL_TABLES = {"yellow": "yellow_trips_external", "green": "green_trips_external", "zones": "zones_external"}


def _month_text(file_date: str) -> str:
    d = parse_month(file_date)
    return f"{d.year:04d}-{d.month:02d}"


def cleaned_path(out: str, name: str) -> str:
    return f"{out}/cleaned/{name}"


def marts_root(out: str, target: str = "prod") -> str:
    """Where a target's marts are; every target but ``prod`` has a folder of its own."""
    return f"{out}/marts" if target == "prod" else f"{out}/{target}/marts"


def read_mart(spark: SparkSession, out: str, name: str, target: str = "prod") -> DataFrame:
    """A mart as of the last finished build."""
    return releases.read_table(spark, marts_root(out, target), name)


def catalog_name(spark: SparkSession, out: str, name: str, target: str = "prod") -> str:
    """A table's full name in the catalog: ``farebox_<last folder of the output root>_<hash of its path>_<target>.<name>``.

    The namespace is created when absent. Jobs register tables nowhere else, so
    tables of the same name in other namespaces stay as they are.
    """
    root = out.rstrip("/")
    folder = re.sub(r"\W+", "_", root.rsplit("/", 1)[-1]).lower()
    space = f"farebox_{folder}_{hashlib.sha256(root.encode()).hexdigest()[:8]}_{target}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {space}")
    return f"{space}.{name}"


def _register(spark: SparkSession, out: str, root: str, names: tuple[str, ...], target: str = "prod") -> None:
    releases.register_tables(spark, root, {name: catalog_name(spark, out, name, target) for name in names})


def _filed_in(rows: DataFrame, months: list[str] | None) -> DataFrame:
    """Rows filed in the given months (all for None); a partition filter on written datasets."""
    if months is None:
        return rows
    return rows.where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in sinks.month_parts(months)]))


def read_cleaned(spark: SparkSession, out: str, svc: Service) -> DataFrame:
    """A service's cleaned trips; none while nothing was cleaned."""
    if not sinks.stored_months(spark, cleaned_path(out, svc.name)):
        return clean_trips(spark.createDataFrame([], LAYOUT_SCHEMAS[svc.tables[0]]), svc)
    return sinks.read_dataset(spark, cleaned_path(out, svc.name), svc.cleaned_columns)


# --- cleaning -------------------------------------------------------------------------


def _overwrite(spark: SparkSession, landed: DataFrame, src_root: str, svc: Service, dest: str, months: list[str]) -> None:
    """Replace months by their landed rows and those that a stream took in from files since archived."""
    archived = archived_rows(spark, src_root, svc, dest, months)
    sinks.overwrite_months(landed if archived is None else union_layouts([landed, archived], svc), dest, months, grouped=True)


def replace_months(spark: SparkSession, src_root: str, svc: Service, dest: str, months: list[str]) -> None:
    """Clean all files of some months and replace these months of the dataset."""
    _overwrite(spark, clean_service(spark, src_root, svc, months=months), src_root, svc, dest, months)


def clean_month(spark: SparkSession, svc: Service | str, src_root: str, dest_root: str, file_date: str, may_lack: bool = False) -> DataFrame:
    """Clean one landed month file of a service and overwrite only that month of the dataset.

    Returns the month's cleaned rows as written. A rerun replaces the month and
    leaves every other month untouched. A month without a file has no rows. A
    source without any file of the service raises, unless ``may_lack`` is set.
    """
    svc = service(svc) if isinstance(svc, str) else svc
    if not may_lack:
        require_landed(spark, src_root, svc)
    month = _month_text(file_date)
    parts = [
        clean_trips(raw, svc, source=f"{src_root}/{table} ({svc.file_name(month)})")
        for table, raw in scan_month(spark, src_root, svc, month)
    ]
    _overwrite(spark, union_layouts(parts, svc), src_root, svc, dest_root, [month])
    return _filed_in(sinks.read_dataset(spark, dest_root, svc.cleaned_columns), [month])


def backfill(
    spark: SparkSession, svc: Service | str, src_root: str, dest_root: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST
) -> DataFrame:
    """Clean every landed file of a month range, across conflicting layouts, in one write.

    Each layout is read with its own types and cast to the cleaned types
    before the union. Only the range's months are replaced; a rerun after a
    stop rewrites them and converges to the same dataset. A source without any
    file of the service raises and changes nothing.
    """
    svc = service(svc) if isinstance(svc, str) else svc
    require_landed(spark, src_root, svc)
    _overwrite(spark, clean_service(spark, src_root, svc, first, last), src_root, svc, dest_root, month_range(first, last))
    return _filed_in(sinks.read_dataset(spark, dest_root, svc.cleaned_columns), month_range(first, last))


def clean_zones_snapshot(spark: SparkSession, src_root: str, dest: str) -> DataFrame:
    """Clean the zone lookup and overwrite one snapshot file sorted by id."""
    sinks.write_snapshot(order_zones(scan_zone_lookup(spark, src_root)), dest)
    return spark.read.parquet(dest)


def register_cleaned(spark: SparkSession, out: str) -> DataFrame:
    """Register the cleaned datasets as external tables and report what each one sees."""
    reports = []
    for key, name in EXTERNAL_TABLES.items():
        table = catalog_name(spark, out, name)
        sinks.register_external(spark, table, cleaned_path(out, key), None if key == "zones" else ["year", "month"])
        reports.append(sinks.count_rows_months(spark.table(table)).select(F.lit(name).alias("table_name"), "row_count", "months"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


PUBLISHED = {"yellow": "yellow_trips", "green": "green_trips"}


def publish_by_day(spark: SparkSession, out: str, months: list[str] | None = None) -> DataFrame:
    """Full copies of the cleaned trip datasets partitioned by pickup date, and rows per date.

    With ``months``, only the rows filed in these are copied anew; the others'
    files stay as they are.
    """
    root, parts = f"{out}/published", None if months is None else sinks.month_parts(months)
    with releases.Release(spark, root) as release:
        for svc in (YELLOW, GREEN):
            rows = _filed_in(read_cleaned(spark, out, svc), months).withColumn("pickup_date", pickup_date(F.col(svc.pickup)))
            release.write(rows, PUBLISHED[svc.name], ["year", "month", "pickup_date"], parts)
    _register(spark, out, root, tuple(PUBLISHED.values()))
    reports = [
        releases.read_table(spark, root, PUBLISHED[svc.name]).groupBy(F.lit(svc.label).alias("service_type"), "pickup_date").agg(F.count(F.lit(1)).alias("trips"))
        for svc in (YELLOW, GREEN)
    ]
    return reports[0].unionByName(reports[1])


# --- marts ----------------------------------------------------------------------------


def _cleaned_models(spark: SparkSession, out: str) -> TripModels:
    zones = spark.read.parquet(cleaned_path(out, "zones"))
    return TripModels.from_cleaned(spark, read_cleaned(spark, out, YELLOW), read_cleaned(spark, out, GREEN), zones)


def _write_report(spark: SparkSession, out: str, report: DataFrame, target: str) -> DataFrame:
    path = f"{out}/checks/quality_report" if target == "prod" else f"{out}/{target}/checks/quality_report"
    sinks.write_snapshot(report, path)
    return spark.read.parquet(path)


def run_checks(spark: SparkSession, out: str, staged_checks: dict[str, dict[str, int]], fail_on_error: bool, target: str = "prod") -> DataFrame:
    """Complete the checks with the published monthly table, write the report, then enforce errors."""
    report = _write_report(spark, out, quality.quality_report(spark, staged_checks, read_mart(spark, out, "fact_trips_monthly", target)), target)
    if fail_on_error:
        quality.enforce(report.where(F.col("severity") == quality.ERROR).collect())  # at most one row per check
    return report


def dev_sample(staged: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` staged rows by id (NULLs last); a distributed top-n."""
    return staged.orderBy(F.col("id").asc_nulls_last()).limit(n)


def dev_sample_zones(zones: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in ("id", "borough", "zone", "service_zone")]
    return zones.orderBy(*order).limit(n)


MARTS = ("dim_zones", "fact_trips", "fact_trips_monthly")
STAGED = ("staging_yellow_trips", "staging_green_trips", "staging_zones")


def build_marts(spark: SparkSession, out: str, target: str = "prod", fail_on_error: bool = True, models: TripModels | None = None) -> DataFrame:
    """Build dim_zones, fact_trips and fact_trips_monthly from the cleaned datasets, then check them.

    All three tables are replaced at once, each target's own ones only; if the
    build stops before that, they stay as they were. In ``dev``, each staging
    table is capped at ten repeatable rows and published with the marts. The
    checks run on what was published, the report is written, and then an
    error-severity failure raises. Builds of several targets can share
    ``models`` over the cleaned datasets, so that trips are staged once.
    """
    m = publish_marts(spark, out, models or _cleaned_models(spark, out), target)
    return run_checks(spark, out, m.staged_checks, fail_on_error, target)


def publish_marts(spark: SparkSession, out: str, m: TripModels, target: str = "prod", release: type[releases.Release] = releases.Release) -> TripModels:
    """Write a target's marts from the given models, let readers have them and return the models as staged."""
    with release(spark, marts_root(out, target)) as build:
        m = _sampled(m, build) if target == "dev" else m.with_written_staging()
        write_marts(build, m)
    _register(spark, out, marts_root(out, target), MARTS + (STAGED if target == "dev" else ()), target)
    return m


def _sampled(m: TripModels, release: releases.Release) -> TripModels:
    """The models over ten rows of each staging table, which are written as tables of the release."""
    zones = release.write(dev_sample_zones(m.staged_zones), "staging_zones")
    out = TripModels.from_staged(m.spark, zones)
    for name in ("yellow", "green"):
        table = f"staging_{name}_trips"
        staged = dev_sample(getattr(m, f"staged_{name}"))
        out.__dict__[f"staged_{name}"], out.staged_checks[table] = quality.write_watched(staged, zones, lambda df, table=table: release.write(df, table))
    return out.located_from_staging()


def write_marts(release: releases.Release, m: TripModels, months: list[str] | None = None) -> DataFrame:
    """Write the three marts into a release, whole or only for some months; returns the fact rows written.

    The monthly table is aggregated from the fact as written rather than from a
    second run of its plan.
    """
    parts = None if months is None else sinks.month_parts(months)
    release.write(m.dim_zones, "dim_zones")
    fact = release.write(m.fact, "fact_trips", ["year", "month"], parts, grouped=True)
    release.write(marts.fact_trips_monthly(fact), "fact_trips_monthly", ["year", "month"], parts)
    return fact


def refresh(spark: SparkSession, out: str, months: list[str], fail_on_error: bool | None = None) -> DataFrame:
    """Rebuild the given months of the fact and the monthly table from the cleaned datasets; returns their fact rows.

    A month's fact rows depend only on that month's file (in-month rows win
    their key), so reading just these months' cleaned partitions gives the same
    rows as a full build. Other months keep their files; an emptied month ends
    with no rows. Unless ``fail_on_error`` is None, the checks follow: on the
    staged rows of these months and on the whole monthly table.
    """
    zones = spark.read.parquet(cleaned_path(out, "zones"))
    m = TripModels.from_cleaned(spark, *(_filed_in(read_cleaned(spark, out, svc), months) for svc in (YELLOW, GREEN)), zones)
    with releases.Release(spark, marts_root(out)) as release:
        if fail_on_error is not None:
            m.with_written_staging()
        fact = write_marts(release, m, months)
    _register(spark, out, marts_root(out), MARTS)
    if fail_on_error is not None:
        run_checks(spark, out, m.staged_checks, fail_on_error)
    return fact


def refresh_months(spark: SparkSession, out: str, first: str, last: str) -> DataFrame:
    """Rebuild fact_trips and fact_trips_monthly for a month range; returns its fact rows."""
    return refresh(spark, out, month_range(first, last))


def run_month_job(spark: SparkSession, src_root: str, out: str, file_date: str, fail_on_error: bool = True) -> DataFrame:
    """Monthly run: clean both services' files of a month, refresh that month of the marts, check.

    A service without a file for the month contributes nothing. Rerunning a
    month changes nothing further; running every month in any order gives
    the same tables as a full rebuild.
    """
    month = _month_text(file_date)
    require_landed(spark, src_root, YELLOW, GREEN)
    for svc in (YELLOW, GREEN):
        clean_month(spark, svc, src_root, cleaned_path(out, svc.name), month, may_lack=True)
    clean_zones_snapshot(spark, src_root, cleaned_path(out, "zones"))
    refresh(spark, out, [month], fail_on_error)
    return _filed_in(read_mart(spark, out, "fact_trips_monthly"), [month])


def full_rebuild_job(spark: SparkSession, src_root: str, out: str, fail_on_error: bool = True) -> DataFrame:
    """Raw files to cleaned datasets, registered tables, marts and checks; returns monthly revenue."""
    for svc in (YELLOW, GREEN):
        backfill(spark, svc, src_root, cleaned_path(out, svc.name))
    clean_zones_snapshot(spark, src_root, cleaned_path(out, "zones"))
    register_cleaned(spark, out)
    build_marts(spark, out, "prod", fail_on_error)
    return read_mart(spark, out, "fact_trips_monthly")


def quarantine_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Write every cleaned row that misses the fact, with its reason, partitioned by month and service."""
    m = _cleaned_models(spark, out)
    classified = diagnostics.classify_rows(m.cleaned_yellow, YELLOW, m.dim_zones).unionByName(diagnostics.classify_rows(m.cleaned_green, GREEN, m.dim_zones))
    # Rows with few and with many copies are expanded apart; both read the rejects from here.
    rejects = sinks.write_and_read(classified.where(F.col("reason") != "kept").select(*diagnostics.REJECT_COLUMNS, "reason", "copies"), fresh_dir(spark, "rejects"))
    with releases.Release(spark, f"{out}/quarantine") as release:
        return release.write(diagnostics.rejected_rows(rejects), "rejected_trips", ["year", "month", "service_type"])


# --- queries: (spark, root) entry points that run a job into a fresh folder ---------------------


def clean_all_landed(spark: SparkSession, src_root: str, out: str) -> None:
    """Clean every landed month of both services, whatever months those are, into the new folder ``out``."""
    require_landed(spark, src_root, YELLOW, GREEN)
    for svc in (YELLOW, GREEN):
        sinks.overwrite_months(clean_service(spark, src_root, svc), cleaned_path(out, svc.name), [], grouped=True)


def _prepared(spark: SparkSession, root: str, purpose: str) -> str:
    """A fresh output folder holding the cleaned datasets of ``root``."""
    out = fresh_dir(spark, purpose)
    clean_all_landed(spark, root, out)
    clean_zones_snapshot(spark, root, cleaned_path(out, "zones"))
    return out


def clean_yellow_month(spark: SparkSession, root: str, month: str = DEFAULT_FIRST) -> DataFrame:
    """Clean one month of yellow trips into a fresh dataset and return the month's rows."""
    return clean_month(spark, YELLOW, root, cleaned_path(fresh_dir(spark, "clean_yellow_month"), "yellow"), month)


def clean_green_month(spark: SparkSession, root: str, month: str = DEFAULT_FIRST) -> DataFrame:
    """Clean one month of green trips into a fresh dataset and return the month's rows."""
    return clean_month(spark, GREEN, root, cleaned_path(fresh_dir(spark, "clean_green_month"), "green"), month)


def clean_zones(spark: SparkSession, root: str) -> DataFrame:
    """Clean the zone lookup into a one-file snapshot and return it."""
    return clean_zones_snapshot(spark, root, cleaned_path(fresh_dir(spark, "clean_zones"), "zones"))


def backfill_yellow(spark: SparkSession, root: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Clean every yellow month in a range, across both layouts, into one dataset."""
    return backfill(spark, YELLOW, root, cleaned_path(fresh_dir(spark, "backfill_yellow"), "yellow"), first, last)


def backfill_green(spark: SparkSession, root: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Clean every green month in a range into one dataset."""
    return backfill(spark, GREEN, root, cleaned_path(fresh_dir(spark, "backfill_green"), "green"), first, last)


def register_cleaned_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean everything, register the three external tables and report their rows and months."""
    return register_cleaned(spark, _prepared(spark, root, "register_cleaned_tables"))


def publish_trips_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Clean everything, publish copies partitioned by pickup date and report rows per date."""
    return publish_by_day(spark, _prepared(spark, root, "publish_trips_by_day"))


def build_marts_report(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """Clean everything, build and publish the marts, and return the check report, failed checks included."""
    return build_marts(spark, _prepared(spark, root, "build_marts"), target, fail_on_error=False)


def build_both_targets(spark: SparkSession, root: str) -> DataFrame:
    """Clean everything, build the marts for production and for development, and count what each target's tables hold."""
    out = _prepared(spark, root, "build_both_targets")
    models = _cleaned_models(spark, out)
    for target in ("prod", "dev"):
        build_marts(spark, out, target, fail_on_error=False, models=models)
    return target_counts(spark, out)


def target_counts(spark: SparkSession, out: str, targets: tuple[str, ...] = ("prod", "dev")) -> DataFrame:
    """Rows of each mart of each target: target, table_name, row_count."""
    counts = [
        spark.table(catalog_name(spark, out, name, target)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(target).alias("target"), F.lit(name).alias("table_name"), "row_count"
        )
        for target in targets
        for name in ("dim_zones", "fact_trips", "fact_trips_monthly")
    ]
    return reduce(DataFrame.unionByName, counts)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Build the zone dimension into a table of its own and return it."""
    return _mart(spark, "dim_zones", TripModels(spark, root).dim_zones)


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Build the trip fact into a table partitioned by year and month and return it."""
    return _mart(spark, "fact_trips", TripModels(spark, root).fact, ["year", "month"])


def fact_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Build monthly revenue per pickup zone name and service into a table and return it."""
    return _mart(spark, "fact_trips_monthly", TripModels(spark, root).monthly)


def _mart(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table of the namespace ``farebox`` by ``df``."""
    out = fresh_dir(spark, name)
    with releases.Release(spark, out) as release:
        written = release.write(df, name, partition_by, grouped=True)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS farebox")
    releases.register_tables(spark, out, {name: f"farebox.{name}"})
    return written


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end rebuild into a fresh folder; returns the published monthly revenue."""
    return full_rebuild_job(spark, root, fresh_dir(spark, "full_rebuild"))


def run_month(spark: SparkSession, root: str, month: str = DEFAULT_FIRST) -> DataFrame:
    """Monthly run for one landed month into a fresh folder; returns that month's monthly revenue."""
    return run_month_job(spark, root, fresh_dir(spark, "run_month"), month)


def refresh_marts_months(spark: SparkSession, root: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Clean everything, then rebuild the fact and monthly table for a month range; returns its fact rows."""
    return refresh_months(spark, _prepared(spark, root, "refresh_marts_months"), first, last)


def rejected_trips_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean everything and write the quarantine table of rejected rows; returns its rows."""
    return quarantine_rejects(spark, _prepared(spark, root, "rejected_trips"))


def dev_sample_staging(spark: SparkSession, root: str) -> DataFrame:
    """Development smoke run: the ten first staged rows per staging table by id, stored as tables of the development target."""
    out = fresh_dir(spark, "dev_sample_staging")
    with releases.Release(spark, marts_root(out, "dev")) as release:
        _sampled(TripModels(spark, root), release)
    _register(spark, out, marts_root(out, "dev"), STAGED, "dev")
    parts = []
    for name in STAGED:
        order = [F.col(c).asc_nulls_last() for c in (("id", "borough", "zone", "service_zone") if name == "staging_zones" else ("id",))]
        position = F.row_number().over(Window.orderBy(*order)).cast("int")  # over at most ten rows
        kept = spark.table(catalog_name(spark, out, name, "dev"))
        parts.append(kept.select(F.lit(name).alias("table_name"), position.alias("position"), F.col("id").cast("string").alias("row_id")))
    return reduce(DataFrame.unionByName, parts)
