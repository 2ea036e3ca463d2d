"""Results do not depend on the session time zone (the data's timestamps carry none)."""

import pytest

from donorscope.jobs import reports, streams
from donorscope.plans import overview, trends
from donorscope.streaming import forms_stream, requests_stream
from oracle import assert_same_rows, sf_dir


@pytest.fixture(scope="module")
def new_york(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.mark.parametrize("name,job,sql", [
    ("data_period", reports.data_period, overview.DATA_PERIOD_SQL),
    ("monthly_donations", reports.monthly_donations, trends.MONTHLY_DONATIONS_SQL),
    ("peak_weekday", reports.peak_weekday, trends.PEAK_WEEKDAY_SQL),
    ("stream_hourly_requests", streams.stream_hourly_requests, requests_stream.STREAM_HOURLY_REQUESTS_SQL),
    ("stream_daily_form_counts", streams.stream_daily_form_counts, forms_stream.STREAM_DAILY_FORM_COUNTS_SQL),
])
def test_same_results_in_another_zone(new_york, name, job, sql):
    data_dir = sf_dir("sf0.001")
    assert_same_rows(job(new_york, data_dir), sql, data_dir)
