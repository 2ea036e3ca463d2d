"""Streaming jobs over the self-screening request stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.functions.dates import hour_start
from donorscope.ml import classification, screening
from donorscope.streaming.forms_stream import delivery_stream
from donorscope.streaming.runner import batch_sink, read_batches, run_until_available

SCORED_SCHEMA = ("request_id bigint, category int, probability double, decided_by string, reason string, "
                 "wait_months int, max_wait_months int, next_step string")


def score_requests(spark: SparkSession, source: str, model_path: str, location: str) -> DataFrame:
    """Score each request once as it arrives: rules first, the saved model otherwise.

    Resubmissions are identical rows and are dropped by request_id. There is no watermark,
    as files may arrive in any order and a late request must not be lost; the state store
    keeps one id per request.
    """
    model = PipelineModel.load(model_path)
    requests = delivery_stream(spark, source).dropDuplicates(["request_id"])
    scored = classification.score(model, screening.request_features(requests, dedupe=False))
    decisions = screening.combine_rules_and_model(scored)
    out = f"{location}/scored"
    run_until_available(decisions, f"{location}/checkpoint", batch_sink(spark, out))
    return read_batches(spark, out, SCORED_SCHEMA).drop("batch").dropDuplicates(["request_id"])


def hourly_requests(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Distinct requests per hour of request time and channel, late arrivals included.

    Each (hour, channel, request_id) is logged once, when it is first seen, and the final
    count is the number of logged keys per hour and channel. There is no watermark, so
    requests count however late and in whatever order their files arrive.
    """
    keys = (delivery_stream(spark, source)
            .select(hour_start(F.col("requested_at")).alias("window_start"), "channel", "request_id").dropDuplicates())
    out = f"{location}/keys"
    run_until_available(keys, f"{location}/checkpoint", batch_sink(spark, out))
    log = read_batches(spark, out, "window_start timestamp_ntz, channel string, request_id bigint")
    return (log.select("window_start", "channel", "request_id").distinct()
            .groupBy("window_start", "channel").agg(F.count(F.lit(1)).alias("n")))


# DuckDB statement stating the final hourly counts.
STREAM_HOURLY_REQUESTS_SQL = """
SELECT date_trunc('hour', requested_at) AS window_start, channel, count(DISTINCT request_id) AS n
FROM eligibility_requests GROUP BY 1, 2"""
