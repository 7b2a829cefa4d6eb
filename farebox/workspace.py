"""Where jobs write their tables when the caller names no destination.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder; each
run takes a fresh subfolder so that it only ever replaces what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/farebox/{purpose}-{uuid.uuid4().hex[:12]}"
