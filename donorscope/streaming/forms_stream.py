"""Streaming jobs over the form-delivery stream.

Deliveries are keyed by form_id; the latest ``received_at`` wins, so repeats and older
deliveries arriving late change nothing and no delivery is dropped for being late.

The last values of every form lie in a store split by form number. A micro-batch is joined
with the stored rows of its own forms only: a form that changes takes its old values out of
the running totals (-1) and puts its new ones in (+1), so a correction moves it between days
or statuses and nothing is counted twice. Everything runs as joins and aggregates, without
Python per form. Store and totals are versioned by micro-batch, so a batch that is replayed
after a failure starts from the same state and leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorscope.operators.dedup import latest_per_key
from donorscope.plans.forms import CLEAN_FORMS_SQL, clean_deliveries, featured_cte
from donorscope.sources.keyed_store import KeyedStore
from donorscope.sources.published import is_committed, latest_version, new_run_id
from donorscope.streaming.runner import batch_name, read_latest, run_until_available


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw deliveries read as a stream from a Parquet file or folder.

    By default all waiting files make one micro-batch, as every batch merges with what is stored
    and pays for its own jobs: a backlog then costs in proportion to its rows, not to its files.
    A single file is addressed through a one-file glob, since a file stream needs a folder.
    """
    schema = spark.read.parquet(source).schema
    path = source[:-1] + f"[{source[-1]}]" if source.endswith(".parquet") else source
    limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**limit).parquet(path)


def _last_values(spark: SparkSession, location: str, schema: StructType) -> KeyedStore:
    return KeyedStore(spark, f"{location}/forms", schema, "form_id", "received_at")


def ingest_forms(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Stream deliveries into the store of clean forms; returns the current clean forms."""
    deliveries = delivery_stream(spark, source)
    store = _last_values(spark, location, clean_deliveries(deliveries).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(spark, f"{store.base}/lists/{batch_name(batch_id)}"):
            # Cleaned here, so that finding the parts that a batch touches reads form numbers only.
            store.merge(clean_deliveries(batch), batch_name(batch_id))

    run_until_available(deliveries, f"{location}/checkpoint", write)
    return store.read()


def running_totals(spark: SparkSession, source: str, location: str, group: str, values: dict[str, Column]) -> DataFrame | None:
    """Per value of ``group``: forms (``n``) and the sum of each other value, over every form's latest delivery.

    ``values`` are expressions over clean deliveries. None before the first delivery.
    """
    measures = [name for name in values if name != group]
    latest = clean_deliveries(delivery_stream(spark, source)).select(
        "form_id", "received_at", *[expr.alias(name) for name, expr in values.items()])
    store, totals = _last_values(spark, location, latest.schema), f"{location}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        if is_committed(spark, f"{store.base}/lists/{name}"):
            return
        new = latest_per_key(batch, "form_id", "received_at").persist()
        old = store.read(name, store.touched(new)).select("form_id", *[F.col(c).alias(f"_{c}") for c in latest.columns[1:]])
        changed = new.join(old, "form_id", "left").where(F.col("_received_at").isNull() | (F.col("received_at") > F.col("_received_at"))).persist()
        signed = lambda sign, mark: [F.lit(sign).alias("n"), *[(F.col(mark + m).cast("long") * sign).alias(m) for m in measures]]
        moves = changed.select(group, *signed(1, "")).unionByName(
            changed.where(F.col("_received_at").isNotNull()).select(F.col(f"_{group}").alias(group), *signed(-1, "_")))
        earlier = latest_version(spark, location, "totals", name)
        if earlier:
            moves = spark.read.parquet(f"{totals}/{earlier}").unionByName(moves)
        sums = moves.where(F.col(group).isNotNull()).groupBy(group).agg(*[F.sum(m).cast("long").alias(m) for m in ["n", *measures]])
        # Each attempt has a folder of its own, as files of a failed one would be counted too.
        sums.write.parquet(f"{totals}/{name}-{new_run_id()}")
        store.merge(changed.select(*latest.columns), name)
        changed.unpersist()
        new.unpersist()

    run_until_available(latest, f"{location}/checkpoint", write)
    sums = read_latest(spark, totals)
    return None if sums is None else sums.where(F.col("n") > 0)


def daily_form_counts(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Forms per form date, each form counted once on the date of its latest delivery."""
    totals = running_totals(spark, source, location, "form_date", {"form_date": F.to_date("form_ts")})
    return spark.createDataFrame([], "form_date date, n bigint") if totals is None else totals


def campaign_kpis(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Per campaign: forms, eligible rate and retention rate from each form's latest delivery."""
    totals = running_totals(spark, source, location, "campaign", {
        "campaign": F.col("campaign"), "eligible_n": (F.col("eligibility") == "Eligible").cast("int"),
        "returning_n": (F.col("previous_donation") == "Yes").cast("int")})
    if totals is None:
        return spark.createDataFrame([], "campaign string, n bigint, eligible_rate double, retention_rate double")
    return totals.select("campaign", "n", (100.0 * F.col("eligible_n") / F.col("n")).alias("eligible_rate"),
                         (100.0 * F.col("returning_n") / F.col("n")).alias("retention_rate"))


# DuckDB statements stating the final results of the streams.


def _final_sql() -> tuple[str, str, str]:
    ingest = (f"WITH c AS ({CLEAN_FORMS_SQL}) SELECT c.form_id, r.received_at, c.donor_id, c.form_ts, "
              "c.eligibility, c.previous_donation, c.campaign FROM c JOIN (SELECT form_id, max(received_at) "
              "AS received_at FROM screening_forms GROUP BY form_id) r USING (form_id)")
    daily = featured_cte("SELECT form_date, count(*) AS n FROM featured WHERE form_date IS NOT NULL GROUP BY form_date")
    kpis = featured_cte("""
SELECT campaign, count(*) AS n, 100.0 * count(*) FILTER (eligibility = 'Eligible') / count(*) AS eligible_rate,
  100.0 * count(*) FILTER (previous_donation = 'Yes') / count(*) AS retention_rate
FROM featured WHERE campaign IS NOT NULL GROUP BY campaign""")
    return ingest, daily, kpis


STREAM_INGEST_FORMS_SQL, STREAM_DAILY_FORM_COUNTS_SQL, STREAM_CAMPAIGN_KPIS_SQL = _final_sql()
