"""Running a streaming query to the end of the available input, with exactly-once output.

Output is written by ``foreachBatch`` into one folder per micro-batch id; a batch that
is replayed after a failure finds its folder already committed and is skipped, so each
batch's rows land exactly once. Progress and operator state live in the query's
checkpoint folder, so a stopped query restarts where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from donorscope.sources.published import is_committed, latest_version


def batch_name(batch_id: int) -> str:
    """The folder of a micro-batch; names sort like their numbers."""
    return f"batch={batch_id:012d}"


def batch_sink(spark: SparkSession, out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch once to ``out/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        if is_committed(spark, f"{out}/{name}"):
            return
        rows = transform(batch, batch_id) if transform else batch
        # Append into the batch folder: an earlier failed attempt left only hidden
        # uncommitted files there, and a committed attempt was skipped above.
        rows.write.mode("append").parquet(f"{out}/{name}")
    return write


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store.

    Per-form state grows with the number of forms; RocksDB keeps it off the JVM heap on
    local disk and checkpoints only the changes, where the default store holds every key
    in executor memory. The provider is recorded in each query's checkpoint.
    """
    default = spark.conf.get(STATE_STORE_KEY, None)
    if not default or default.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_until_available(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append",
                        query_name: str | None = None) -> None:
    """Process everything available now, then stop (``trigger(availableNow=True)``)."""
    use_rocksdb_state(stream.sparkSession)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
              .foreachBatch(sink).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs (with their ``batch`` number)."""
    if latest_version(spark, *out.rsplit("/", 1)) is None:
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.schema(schema + ", batch long").parquet(out)


def read_latest(spark: SparkSession, out: str) -> DataFrame | None:
    """The latest committed batch version under ``out`` (None before the first batch)."""
    version = latest_version(spark, *out.rsplit("/", 1))
    return spark.read.parquet(f"{out}/{version}") if version else None
