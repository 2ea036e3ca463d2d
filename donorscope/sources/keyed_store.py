"""A stored table with one row per key, split by a hash of the key into parts that are replaced one by one.

A merge touches only the parts that its rows fall into: those are read, merged and written as new
folders, and a small list then names the current folder of every part. Readers follow the newest
committed list, so a merge appears at once or not at all, and a repeated one changes nothing.
Replaced folders stay where they are until someone clears them away. The number of parts is fixed
when a store is begun; choose it so that one part fits a task well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorscope.operators.dedup import latest_per_key
from donorscope.sources.published import latest_version, new_run_id


class KeyedStore:
    """The rows with the greatest ``order`` per ``key`` of everything merged so far, kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType, key: str, order: str, parts: int = 32):
        self.spark, self.base, self.schema, self.key, self.order, self.parts = spark, base, schema, key, order, parts

    def current_parts(self, before: str | None = None) -> dict[int, str]:
        """Where each part that has rows lies, as of the newest merge (older than ``before``, if given)."""
        version = latest_version(self.spark, self.base, "lists", before)
        if version is None:
            return {}
        rows = self.spark.read.schema("part int, folder string").parquet(f"{self.base}/lists/{version}").collect()
        return {row["part"]: row["folder"] for row in rows}

    def read(self, before: str | None = None, only: set[int] | None = None) -> DataFrame:
        """The stored rows, of all parts or of some."""
        folders = [folder for part, folder in self.current_parts(before).items() if only is None or part in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.base}/{folder}" for folder in folders])

    def part(self) -> F.Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The parts that some rows fall into."""
        return {row[0] for row in rows.select(self.part()).distinct().collect()}

    def merge(self, rows: DataFrame, version: str | None = None) -> str:
        """Merge rows into the parts they fall into; returns the name of the merge.

        A merge given a name sees only the merges with lesser names, so repeating it after a failure
        gives the same table. Of equally late rows of a key, which must be alike, one stays.
        """
        version = version or new_run_id()
        touched = self.touched(rows)
        parts = self.current_parts(version)
        both = latest_per_key(rows.select(*self.schema.names), self.key, self.order).unionByName(self.read(version, touched))
        merged = latest_per_key(both.withColumn("part", self.part()).repartition("part"), ["part", self.key], self.order)
        if touched:
            # An attempt that failed left at most files that no list names.
            folder = f"parts/{version}/{new_run_id()}"
            merged.write.partitionBy("part").parquet(f"{self.base}/{folder}")
            parts |= {part: f"{folder}/part={part}" for part in touched}
        listed = self.spark.createDataFrame(sorted(parts.items()), "part int, folder string")
        listed.coalesce(1).write.mode("append").parquet(f"{self.base}/lists/{version}")
        return version
