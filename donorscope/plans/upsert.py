"""Merging form deliveries into a stored clean-forms table, batch by batch.

Pending deliveries are those later than the stored row of their form, so one that arrives for
an old period is found like any other. They are applied in batches of ascending
``received_at`` (calendar periods of ``batch_months`` months). Each batch is cleaned and merged
into the parts of the store that its forms fall into, keeping the row with the latest
received_at. Merging is idempotent (re-applying a batch changes nothing), and a restart goes
on with what is still pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.plans.forms import CLEAN_FORMS_SQL, clean_deliveries
from donorscope.sources.keyed_store import KeyedStore


def batch_key(batch_months: int) -> F.Column:
    """Batch number of a delivery: months since year 0 of received_at, divided by batch_months."""
    return F.floor((F.year("received_at") * 12 + F.month("received_at") - 1) / batch_months).cast("long")


def batch_keys(raw: DataFrame, batch_months: int = 6) -> list[int]:
    """Sorted batch numbers present (one per calendar period, so bounded by the time span)."""
    return [r[0] for r in raw.select(batch_key(batch_months).alias("b")).distinct().orderBy("b").collect()]


def forms_store(spark: SparkSession, base: str, raw: DataFrame) -> KeyedStore:
    """The store of clean forms under ``base``, with the columns that ``raw`` deliveries give."""
    return KeyedStore(spark, base, clean_deliveries(raw).schema, "form_id", "received_at")


def pending_deliveries(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The deliveries of ``raw`` that the stored table lacks: new forms and later versions."""
    applied = stored.select(F.col("form_id").alias("_form"), F.col("received_at").alias("_applied"))
    return (raw.join(applied, F.col("form_id") == F.col("_form"), "left")
            .where(F.col("_applied").isNull() | (F.col("received_at") > F.col("_applied"))).drop("_form", "_applied"))


def upsert_in_batches(spark: SparkSession, raw: DataFrame, base: str, batch_months: int = 6,
                      stop_after: int | None = None) -> DataFrame:
    """Apply all pending batches to the store under ``base``; returns the stored forms.

    ``stop_after`` applies at most that many batches (to stop and resume later).
    """
    store = forms_store(spark, base, raw)
    pending = pending_deliveries(store.read(), raw)
    for b in batch_keys(pending, batch_months)[:stop_after]:
        store.merge(clean_deliveries(pending.where(batch_key(batch_months) == b)))
    return store.read()


# DuckDB statement: the stored table after the last batch.
UPSERT_CLEAN_FORMS_SQL = (
    f"WITH c AS ({CLEAN_FORMS_SQL}) SELECT c.*, r.received_at FROM c JOIN "
    "(SELECT form_id, max(received_at) AS received_at FROM screening_forms GROUP BY form_id) r USING (form_id)")
