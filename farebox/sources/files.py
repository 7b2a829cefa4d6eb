"""Landed monthly files: what has arrived, in which state, and with which columns.

A service's files are named ``<service>_tripdata_<YYYY-MM>.parquet`` and lie in
the landing folder itself or in its subfolder ``<service>_tripdata``. Their
column types can conflict (an id that is bigint in one month and double in the
next), so no single schema fits a read of the folder. Files are grouped by
their own schema, and each group is one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.services import Service

ZONE_CSV = "taxi+_zone_lookup.csv"
ZONE_FOLDER = "taxi_zone"
FOOTERS_AT_ONCE = 16  # files whose schemas are read side by side


@dataclass(frozen=True)
class LandedFile:
    """One file as it lies in the landing area; a new delivery changes its size or time."""

    name: str
    path: str
    size: int
    modified: int

    @property
    def month(self) -> str:
        """YYYY-MM of a monthly file."""
        return self.name[-15:-8]


@dataclass(frozen=True)
class Damage:
    """Why a file was set aside: ``unreadable``, or ``missing_column`` with the column's name."""

    status: str
    missing_column: str | None = None


def _files(spark: SparkSession, folder: str, subfolder: str, pattern: str) -> dict[str, LandedFile]:
    """Files by name whose names fit ``pattern``, in ``folder`` or its ``subfolder``; of two with one name, the later."""
    found = []
    for place in (folder, f"{folder}/{subfolder}"):
        path = spark._jvm.org.apache.hadoop.fs.Path(place)
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if system.exists(path):
            found += [LandedFile(s.getPath().getName(), s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in system.listStatus(path)]
    return {file.name: file for file in sorted(found, key=lambda f: f.modified) if re.fullmatch(pattern, file.name)}


def monthly_files(spark: SparkSession, landing: str, svc: Service) -> dict[str, LandedFile]:
    """A service's landed monthly files by month (YYYY-MM)."""
    files = _files(spark, landing.rstrip("/"), f"{svc.name}_tripdata", rf"{svc.name}_tripdata_\d{{4}}-\d{{2}}\.parquet")
    return {file.month: file for _, file in sorted(files.items())}


def zone_file(spark: SparkSession, landing: str) -> LandedFile | None:
    """The landed zone lookup CSV, if there is one."""
    return _files(spark, landing.rstrip("/"), ZONE_FOLDER, re.escape(ZONE_CSV)).get(ZONE_CSV)


def _schema(spark: SparkSession, path: str) -> StructType | None:
    """The columns that a file's footer tells; None if it can't be read."""
    try:
        return spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError):
        return None


def schemas(spark: SparkSession, paths: Iterable[str]) -> dict[str, StructType | None]:
    """Each file's own columns, from its footer alone; None for unreadable files."""
    paths = list(paths)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as readers:
        return dict(zip(paths, readers.map(lambda path: _schema(spark, path), paths)))


def inspect(spark: SparkSession, svc: Service, files: Iterable[LandedFile]) -> dict[str, Damage]:
    """The files (by name) that can't be cleaned, and why."""
    files = list(files)
    found = schemas(spark, [file.path for file in files])
    damaged = {}
    for file in files:
        columns = found[file.path]
        if columns is None:
            damaged[file.name] = Damage("unreadable")
            continue
        names = {name.lower() for name in columns.names}
        missing = next((column for column, _ in svc.raw_columns if column.lower() not in names), None)
        if missing:
            damaged[file.name] = Damage("missing_column", missing)
    return damaged


def scan_files(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """The files as one frame per distinct schema, each row with its file's name in ``source_file``."""
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in schemas(spark, paths).items():
        if schema is None:
            raise OSError(f"{path} is no readable Parquet file")
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return [spark.read.schema(schema).parquet(*same).withColumn("source_file", F.col("_metadata.file_name")) for schema, same in groups.values()]
