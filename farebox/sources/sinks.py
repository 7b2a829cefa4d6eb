"""Writers: month-partitioned datasets, single-file snapshots and external tables.

Month replacement writes first, with dynamic partition overwrite, and empties
only afterwards those months of the range that received no rows. A snapshot is
written beside the old one and then renamed over it. A write that fails
therefore leaves what was there. Tables that are rebuilt together are in
``farebox.sources.releases``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.raw import parse_month

# Rows per output file: keeps files a manageable size without a global shuffle.
MAX_RECORDS_PER_FILE = 5_000_000

# Partitions that one task writes side by side; the rows of any further ones are sorted first.
OPEN_PARTITIONS = 64
COMPRESSION = "zstd"  # trip ids are random hex digits, which other codecs keep at full length


def month_parts(months: list[str]) -> list[tuple[int, int]]:
    """(year, month) of months given as YYYY-MM."""
    return [(d.year, d.month) for d in map(parse_month, months)]


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that fit a pattern, without hidden ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [p for p in (status.getPath().toString() for status in found) if not p.rsplit("/", 1)[1].startswith(("_", "."))]


def files_exist(spark: SparkSession, pattern: str) -> bool:
    return bool(list_files(spark, pattern))


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def month_files(spark: SparkSession, path: str) -> dict[tuple[int, int], set[str]]:
    """The names in each (year, month) partition folder, listed without reading any data."""
    found: dict[tuple[int, int], set[str]] = {}
    for file in list_files(spark, f"{path}/year=*/month=*/*"):
        year, month, name = file.rsplit("/", 3)[1:]
        if year.partition("=")[2].isdigit() and month.partition("=")[2].isdigit():
            found.setdefault((int(year[5:]), int(month[6:])), set()).add(name)
    return found


def stored_months(spark: SparkSession, path: str) -> set[str]:
    """The months (YYYY-MM) that a year/month-partitioned dataset holds."""
    return {f"{year:04d}-{month:02d}" for year, month in month_files(spark, path)}


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a snapshot stands at ``path``."""
    return files_exist(spark, f"{path}/*")


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """While this holds, a task writes its partitions as their rows come.

    It would otherwise sort all its rows by partition first, in memory that
    grows with the rows of a task, and on disk beyond that.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to the new folder ``path``."""
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_no_rows(df: DataFrame, path: str) -> None:
    """A file without rows, so that ``path`` can be read under ``df``'s columns."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def _empty_month(df: DataFrame, path: str, year: int, month: int) -> None:
    write_no_rows(df.drop("year", "month"), f"{path}/year={year}/month={month}")


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without it every task writes a file into every partition it touches
    (tasks x months small files). Adaptive execution sizes the rebalanced
    partitions and splits a hot one (such as a busy month) across tasks.
    """
    return df.hint("rebalance", *columns)


def overwrite_months(df: DataFrame, path: str, months: list[str], grouped: bool = False) -> None:
    """Replace exactly the given months of a year/month-partitioned dataset with ``df``'s rows.

    Months outside the list are never touched; months in the list without
    rows end up empty. An empty list stands for whatever months ``df`` has.
    ``grouped`` says that each task's rows belong to few months already, as
    landed rows do, which lie together by file: they need no shuffle.
    """
    spark = df.sparkSession
    # One month is one partition value: rows are then spread without a key.
    rows = df if grouped else rebalanced(df, [] if len(months) == 1 else ["year", "month"])
    before = month_files(spark, path)
    with partitions_side_by_side(spark):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("compression", COMPRESSION)
            .partitionBy("year", "month")
            .parquet(path)
        )
    after = month_files(spark, path)
    parts = month_parts(months)
    for part in parts:
        if part in before and after.get(part) == before[part]:  # the write brought no file
            _empty_month(df, path, *part)
    if not after:  # so that an empty dataset can be read under its columns
        _empty_month(df, path, *(parts[0] if parts else (1970, 1)))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file another name, taking the place of a file that has it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(hadoop.Path(source).toUri(), spark._jsc.hadoopConfiguration())
    context.rename(hadoop.Path(source), hadoop.Path(target), options)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` by one Parquet file in ``df``'s order; for small tables only.

    The file is written in full before it takes the old one's place and name.
    """
    spark = df.sparkSession
    old = list_files(spark, f"{path}/*")
    if len(old) > 1:
        raise ValueError(f"{path} holds {len(old)} files, so it is no snapshot")
    beside = f"{path}/_next-{uuid.uuid4().hex}"  # readers pass over names with an underscore
    df.coalesce(1).write.parquet(beside)
    move_file(spark, list_files(spark, f"{beside}/part-*")[0], old[0] if old else f"{path}/snapshot.parquet")
    rest = spark._jvm.org.apache.hadoop.fs.Path(beside)
    rest.getFileSystem(spark._jsc.hadoopConfiguration()).delete(rest, True)


def read_dataset(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned dataset back in its declared column order (partition columns come last on read)."""
    df = spark.read.parquet(path)
    return df.select(*[c for c in columns if c in df.columns], *[c for c in df.columns if c not in columns])


def register_external(spark: SparkSession, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Expose files to SQL as an unmanaged table without copying, discovering every partition folder.

    A table that is already there is changed in place, so that readers never
    miss it: it gets the new location, partitions and further columns. A
    managed table of that name is refused, as its files are its own.
    """
    columns = spark.read.parquet(path).schema
    declared = [f"`{f.name}` {f.dataType.simpleString()}" for f in columns]
    if not spark.catalog.tableExists(name):
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({', '.join(declared)}) USING parquet{parts} LOCATION '{path}'")
    elif spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; drop or rename it before registering files under its name")
    else:
        known = {c.name.lower() for c in spark.catalog.listColumns(name)}
        added = [d for f, d in zip(columns, declared) if f.name.lower() not in known]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect() if partition_by else []:
            values = [part.partition("=") for part in row[0].split("/")]
            part = ", ".join(f"{key}='{value}'" for key, _, value in values)
            spark.sql(f"ALTER TABLE {name} PARTITION ({part}) SET LOCATION '{path}/{row[0]}'")
    refresh_external(spark, name, partitioned=bool(partition_by))


def refresh_external(spark: SparkSession, name: str, partitioned: bool) -> None:
    """Pick up partition folders added since the table was registered, and let go of those that are no more."""
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")


def scan_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All files of a cleaned dataset as one table, with year/month partition folders discovered."""
    return spark.read.parquet(root)


def count_rows_months(df: DataFrame) -> DataFrame:
    """Rows and distinct (year, month) pairs of a table; months is 0 without those columns."""
    if "year" in df.columns and "month" in df.columns:
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("year", "month").alias("months"))
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("bigint").alias("months"))
