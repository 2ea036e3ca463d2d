"""Reading the stored input tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full address of a path in its file system, the same from every working directory."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def path_tag(spark: SparkSession, path: str) -> str:
    """A short name for a path, to keep what was derived from it apart."""
    return hashlib.sha1(qualified_path(spark, path).encode()).hexdigest()[:12]


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever the files of a stored table do (their names, sizes or times)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{name}.parquet")
    rows = files.select("path", "length", "modificationTime").selectExpr("count(*)", "sum(length)", "max(modificationTime)", "bit_xor(xxhash64(path))")
    return str(tuple(rows.first()))
