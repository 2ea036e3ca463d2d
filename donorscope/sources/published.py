"""Publishing result tables as immutable versions.

A table lives in ``<base>/<name>/`` as one sub-folder per run, named by a sortable run id.
Spark writes ``_SUCCESS`` only when a write job commits, so readers take the greatest
version that has it: a rerun replaces a table atomically, a failed or interrupted write
is never visible, and nothing is deleted (old versions can be vacuumed separately).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_run_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1e6) % 1_000_000:06d}"
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, root = _fs(spark, f"{base}/{name}")
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/_SUCCESS")):
                versions.append(child.getName())
    return sorted(versions)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has ended well."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def latest_version(spark: SparkSession, base: str, name: str, before: str | None = None) -> str | None:
    """The greatest committed version name of a table, or the greatest below ``before``; None without one.

    Versions are looked at from the newest on, so only those that failed cost a second look.
    """
    fs, root = _fs(spark, f"{base}/{name}")
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)), reverse=True) if fs.exists(root) else []
    return next((v for v in names if (before is None or v < before) and is_committed(spark, f"{base}/{name}/{v}")), None)


def publish(df: DataFrame, base: str, name: str, run_id: str | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its path.

    ``partition_by`` lays the version out in folders per value, so filters on those
    columns skip whole folders when the table is read. Rows are brought together by those
    values first, large ones in several parts, so that a folder gets few files.
    """
    path = f"{base}/{name}/{run_id or new_run_id()}"
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def publish_table(df: DataFrame, base: str, name: str, run_id: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the rows of exactly that version, whatever other runs publish meanwhile."""
    path = publish(df, base, name, run_id, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_published(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The latest committed version of table ``name``.

    With ``schema`` (the written one) partition columns keep their type and the columns
    come back in the written order.
    """
    versions = committed_versions(spark, base, name)
    if not versions:
        raise FileNotFoundError(f"no committed version of {name} under {base}")
    path = f"{base}/{name}/{versions[-1]}"
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
