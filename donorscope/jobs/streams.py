"""Entry points for the streaming jobs.

Each job keeps its checkpoint and output under the shared work folder, in a location
derived from the source path and the version of its state layout, so running it again on
the same source resumes from its checkpoint instead of starting over, while a release that
changes a job's state or cleaning rules starts a fresh checkpoint rather than resuming an
incompatible one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from donorscope.jobs.models import trained_model
from donorscope.session import job_dir
from donorscope.sources.tables import path_tag
from donorscope.streaming import forms_stream, requests_stream


# Version of the streams' state layout and cleaning rules; bump it when either changes.
STATE_VERSION = "6"


def _location(spark: SparkSession, name: str, data_dir: str) -> str:
    return job_dir(spark, "streams", f"{name}-v{STATE_VERSION}", path_tag(spark, data_dir))


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_ingest_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert deliveries into the clean forms; returns the current table."""
    forms = forms_stream.ingest_forms(spark, _source(data_dir, "screening_forms"),
                                      _location(spark, "ingest_forms", data_dir))
    return forms.select("form_id", "received_at", "donor_id", "form_ts", "eligibility", "previous_donation",
                        "campaign")


def stream_daily_form_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day form counts maintained from the delivery stream."""
    return forms_stream.daily_form_counts(spark, _source(data_dir, "screening_forms"),
                                          _location(spark, "daily_form_counts", data_dir))


def stream_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-campaign form count, eligible rate and retention rate from the delivery stream."""
    return forms_stream.campaign_kpis(spark, _source(data_dir, "screening_forms"),
                                      _location(spark, "campaign_kpis", data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive with the saved random forest."""
    _, path = trained_model(spark, data_dir, "rf")
    model = hashlib.sha1(path.encode()).hexdigest()[:12]
    return requests_stream.score_requests(spark, _source(data_dir, "eligibility_requests"), path,
                                          _location(spark, f"score_requests-{model}", data_dir))


def stream_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per request hour and channel from the request stream."""
    return requests_stream.hourly_requests(spark, _source(data_dir, "eligibility_requests"),
                                           _location(spark, "hourly_requests", data_dir))
