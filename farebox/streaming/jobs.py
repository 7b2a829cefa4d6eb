"""Streaming jobs over arriving trip files.

Landed layouts are read as file streams under declared schemas; every stream
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off without losing or repeating a file. Sinks are idempotent per batch:
whole months that are written anew, folders named by batch id that a replayed
batch overwrites, or the file sink's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.keys import trip_id
from farebox.operators.cleaning import clean_trips, union_layouts
from farebox.plans import pipeline
from farebox.plans.models import TripModels
from farebox.services import GREEN, YELLOW, Service
from farebox.sources import releases, sinks
from farebox.sources.arrivals import PATH, arrived_months, keep_arrivals
from farebox.sources.raw import LAYOUT_SCHEMAS, table_path
from farebox.workspace import fresh_dir


def raw_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Arriving files of one layout under ``root``, under the layout's declared schema."""
    return spark.readStream.schema(LAYOUT_SCHEMAS[table]).parquet(table_path(root, table))


def cleaned_stream(spark: SparkSession, root: str, svc: Service, first: str | None = None, path_column: str | None = None) -> DataFrame:
    """Cleaned rows of every layout of a service as one stream, from file month ``first`` on; each row is stamped from its own file name.

    ``path_column`` names a further column for the path of each row's file.
    """
    wanted = F.lit(True) if first is None else F.col("source_file") >= svc.file_name(first)
    paths = {} if path_column is None else {path_column: F.col("_metadata.file_path")}
    raw = {table: raw_stream(spark, root, table).withColumns(paths).where(wanted) for table in svc.tables if table in LAYOUT_SCHEMAS}
    return union_layouts([clean_trips(rows, svc, source=f"{root}/{table}") for table, rows in raw.items()], svc)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean(spark: SparkSession, root: str, svc: Service, dest: str, checkpoint: str, first: str | None = None) -> DataFrame:
    """Keep the year/month-partitioned dataset up to date with arriving files; returns the dataset.

    The stream tells which file months have new rows. Those months are then
    written from all their files, as a monthly run does, so batch jobs and
    streams can share a dataset, and a replayed batch changes nothing. Arrived
    rows are also kept beside the dataset, so a file may be archived once the
    stream has seen it, even if more files of its month are to come.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keep_arrivals(batch.where("year IS NOT NULL AND month IS NOT NULL"), dest, batch_id)
        months = arrived_months(batch.sparkSession, dest, batch_id)
        if months:
            pipeline.replace_months(batch.sparkSession, root, svc, dest, months)

    arriving = cleaned_stream(spark, root, svc, first, PATH)
    _run(arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return sinks.read_dataset(spark, dest, svc.cleaned_columns)


def cleaned_table_stream(spark: SparkSession, path: str, svc: Service, schema) -> DataFrame:
    """A cleaned dataset read back as a stream of its files (partition columns included)."""
    return spark.readStream.schema(schema).parquet(path)


DEDUPE_COLUMNS = (
    "service_type", "id", "vendorid", "pickup_datetime", "dropoff_datetime", "pickup_locationid",
    "dropoff_locationid", "year", "month", "total_amount",
)


def _dedupe_input(df: DataFrame, svc: Service) -> DataFrame:
    return df.where(F.col("VendorID").isNotNull()).select(
        F.lit(svc.label).alias("service_type"),
        trip_id(F.col("VendorID"), F.col(svc.pickup)).alias("id"),
        F.col("VendorID").alias("vendorid"),
        F.col(svc.pickup).alias("pickup_datetime"),
        F.col(svc.dropoff).alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_locationid"),
        F.col("DOLocationID").alias("dropoff_locationid"),
        "year",
        "month",
        F.col("total_amount").cast("double").alias("total_amount"),
    )


# Salt buckets for the NULL-pickup key of a vendor, which can hold a large share of all rows.
NULL_PICKUP_SALTS = 64
DEDUPE_STREAM_KEYS = ["service_type", "vendorid", "pickup_datetime"]


def first_seen(rows: DataFrame) -> DataFrame:
    """Each key's first arriving row, with seen keys kept in the checkpointed state store.

    Keys with a pickup time are naturally spread. All NULL-pickup rows of a
    vendor share one key, so they are first deduplicated per salt bucket
    (spreading that key over many tasks, at most ``NULL_PICKUP_SALTS`` rows
    each), and only the survivors meet in the final per-key deduplication.
    """
    timed = rows.where(F.col("pickup_datetime").isNotNull()).dropDuplicates(DEDUPE_STREAM_KEYS)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(NULL_PICKUP_SALTS))
    untimed = (
        rows.where(F.col("pickup_datetime").isNull())
        .withColumn("_salt", salt)
        .dropDuplicates([*DEDUPE_STREAM_KEYS, "_salt"])
        .drop("_salt")
        .dropDuplicates(DEDUPE_STREAM_KEYS)
    )
    return timed.unionByName(untimed)


def stream_dedupe(spark: SparkSession, cleaned: dict[Service, DataFrame], dest: str, checkpoint: str) -> DataFrame:
    """Emit each (service, vendor, pickup) key once, the first time it is seen; seen keys live in state."""
    parts = [_dedupe_input(df, svc) for svc, df in cleaned.items()]
    rows = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    query = (
        first_seen(rows)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(dest)
    )
    _run(query)
    return spark.read.parquet(dest).select(*DEDUPE_COLUMNS)


def _hourly_rows(df: DataFrame, svc: Service) -> DataFrame:
    return df.where(F.col(svc.pickup).isNotNull()).select(
        F.col(svc.pickup).alias("pickup_datetime"),
        F.lit(svc.label).alias("service_type"),
        F.col("PULocationID").alias("pickup_locationid"),
    )


def stream_hourly_counts(spark: SparkSession, cleaned: dict[Service, DataFrame], dest: str, checkpoint: str) -> DataFrame:
    """Trips per hourly pickup window, service and pickup zone, late rows included (no watermark).

    The aggregation runs in update mode; each batch's changed windows are
    written to a folder named by its batch id (a replay overwrites it), and the
    table is the latest count per window, service and zone.
    """
    parts = [_hourly_rows(df, svc) for svc, df in cleaned.items()]
    rows = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    counts = rows.groupBy(F.window("pickup_datetime", "1 hour"), "service_type", "pickup_locationid").agg(
        F.count(F.lit(1)).alias("trips")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "service_type",
            "pickup_locationid",
            "trips",
        ).write.mode("overwrite").parquet(f"{dest}/changes/batch={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return latest_counts(spark, dest)


def latest_counts(spark: SparkSession, dest: str) -> DataFrame:
    """Current table of the hourly counts: the newest batch's value per key."""
    changes = spark.read.parquet(f"{dest}/changes")
    keys = ["window_start", "service_type", "pickup_locationid"]
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())  # one row per batch that changed the key
    latest = changes.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
    return latest.select("window_start", "window_end", "service_type", "pickup_locationid", F.col("trips").cast("bigint"))


def stream_monthly_revenue_job(spark: SparkSession, root: str, out: str, checkpoint: str) -> DataFrame:
    """Keep the monthly revenue table equal to a batch build over the files seen so far.

    Each batch appends its cleaned rows to a store partitioned by service and
    file month (one folder per batch id, so a replay overwrites it), then
    rebuilds only the months the batch touched: a month's fact rows depend
    only on rows filed in that month, since in-month rows win their key.
    """
    zones_path = pipeline.cleaned_path(out, "zones")
    pipeline.clean_zones_snapshot(spark, root, zones_path)
    store = f"{out}/stream_store"

    def stream_for(svc: Service) -> DataFrame:
        return cleaned_stream(spark, root, svc).withColumn("_service", F.lit(svc.name))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()  # read once per service and once for the months
        for svc in (YELLOW, GREEN):
            rows = batch.where(F.col("_service") == svc.name).select(*svc.cleaned_columns)
            with sinks.partitions_side_by_side(session):
                rows.write.mode("overwrite").option("compression", sinks.COMPRESSION).partitionBy("year", "month").parquet(f"{store}/{svc.name}/batch={batch_id}")
        touched = sorted((r["year"], r["month"]) for r in batch.select("year", "month").distinct().collect())  # months, not rows
        batch.unpersist()
        if not touched:
            return
        seen = []
        for svc in (YELLOW, GREEN):
            if sinks.files_exist(session, f"{store}/{svc.name}/batch=*/year=*"):
                rows = session.read.parquet(f"{store}/{svc.name}").select(*svc.cleaned_columns)
            else:  # no batch has carried this service yet
                rows = batch.where("false").select(*svc.cleaned_columns)
            seen.append(rows.where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in touched])))
        models = TripModels.from_cleaned(session, *seen, session.read.parquet(zones_path))
        with releases.Release(session, pipeline.marts_root(out)) as release:
            release.write(models.monthly, "fact_trips_monthly", ["year", "month"], touched)

    union = stream_for(YELLOW).unionByName(stream_for(GREEN), allowMissingColumns=True)
    query = union.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(query)
    return pipeline.read_mart(spark, out, "fact_trips_monthly")


# --- (spark, root) entry points ------------------------------------------------------------


def stream_clean_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow files as they arrive into a fresh dataset; returns the dataset."""
    out = fresh_dir(spark, "stream_clean_yellow")
    return stream_clean(spark, root, YELLOW, f"{out}/cleaned/yellow", f"{out}/_checkpoints/clean_yellow")


def stream_clean_green(spark: SparkSession, root: str) -> DataFrame:
    """Clean green files as they arrive into a fresh dataset; returns the dataset."""
    out = fresh_dir(spark, "stream_clean_green")
    return stream_clean(spark, root, GREEN, f"{out}/cleaned/green", f"{out}/_checkpoints/clean_green")


def cleaned_dataset_streams(spark: SparkSession, root: str, out: str) -> dict[Service, DataFrame]:
    """Clean all landed files of both services into ``out``, then read the cleaned datasets back as streams."""
    pipeline.clean_all_landed(spark, root, out)
    streams = {}
    for svc in (YELLOW, GREEN):
        path = pipeline.cleaned_path(out, svc.name)
        columns = pipeline.read_cleaned(spark, out, svc).columns
        streams[svc] = cleaned_table_stream(spark, path, svc, spark.read.parquet(path).schema).select(*columns)
    return streams


def stream_dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate streamed cleaned trips per service, vendor and pickup time."""
    out = fresh_dir(spark, "stream_dedupe_trips")
    return stream_dedupe(spark, cleaned_dataset_streams(spark, root, out), f"{out}/deduped", f"{out}/_checkpoints/dedupe")


def stream_hourly_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup counts per zone and service over streamed cleaned trips."""
    out = fresh_dir(spark, "stream_hourly_zone_counts")
    return stream_hourly_counts(spark, cleaned_dataset_streams(spark, root, out), f"{out}/hourly", f"{out}/_checkpoints/hourly")


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue kept current while raw trip files arrive."""
    out = fresh_dir(spark, "stream_monthly_revenue")
    return stream_monthly_revenue_job(spark, root, out, f"{out}/_checkpoints/monthly")
