"""Every report with a DuckDB statement is compared with DuckDB over the stored tables."""

import pytest
from donorscope.jobs import loads, streams
from donorscope.plans import approx, drift, standard_reports
from donorscope.streaming import forms_stream, requests_stream
from oracle import assert_same_rows, sf_dir
STREAM_CASES = [
    ("stream_ingest_forms", streams.stream_ingest_forms, forms_stream.STREAM_INGEST_FORMS_SQL),
    ("stream_daily_form_counts", streams.stream_daily_form_counts, forms_stream.STREAM_DAILY_FORM_COUNTS_SQL),
    ("stream_campaign_kpis", streams.stream_campaign_kpis, forms_stream.STREAM_CAMPAIGN_KPIS_SQL),
    ("stream_hourly_requests", streams.stream_hourly_requests, requests_stream.STREAM_HOURLY_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_match_duckdb(spark, name, job, sql):
    data_dir = sf_dir("odd")
    assert_same_rows(job(spark, data_dir), sql, data_dir)
