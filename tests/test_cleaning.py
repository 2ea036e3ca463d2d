import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope.ml import screening
from donorscope.plans import forms, health, overview, retention, trends
from edge_rows import EDGE_ROWS, frame, raw_row


@pytest.fixture(scope="module")
def featured(spark):
    return forms.featured_screening_forms(frame(spark, EDGE_ROWS)).orderBy("form_id").cache()


def column(df, name):
    return [r[name] for r in df.orderBy("form_id").select(name).collect()]


def test_edge_row_features(featured):
    assert column(featured, "gender") == ["Male", "Female", None, "Female", None, "Male", "Female", "Male"]
    assert column(featured, "age") == [18, 17, 25, None, 65, 100, -64, 35]
    assert column(featured, "age_group") == ["18-24", "<18", "25-34", None, "65+", None, None, "35-44"]
    assert column(featured, "eligibility") == ["Eligible", "Eligible", "Ineligible", "Ineligible", "Ineligible",
                                               "Eligible", "Eligible", "Eligible"]
    assert column(featured, "previous_donation") == ["Yes", "No", "Yes", "Unknown", "No", "Unknown", "Yes", "No"]
    assert column(featured, "district") == ["Douala 3", "Non prcis", "Unknown", "Douala 5", "da", "", "Douala 3",
                                            "Douala 3"]
    assert column(featured, "rhesus") == ["Positive", "Negative", "Negative", "Positive", "Negative", "Negative",
                                          "Positive", "Positive"]
    assert column(featured, "abo_group") == ["O", "AB", "Unknown", "A", "B", "O", "A", "O"]
    assert column(featured, "health_risk_score") == [0, 1, 2, 0, 2, 0, 1, 0]


def test_clamped_age(spark, featured):
    clipped = featured.select("form_id", fx.clamp_age(F.col("age")).alias("a")).orderBy("form_id")
    assert [r.a for r in clipped.collect()] == [18, 17, 25, -1, 65, 100, 15, 35]


def test_deferral_rules(featured):
    rules = {r.form_id: r for r in screening.deferral_rules(featured).collect()}
    assert (rules[2].category, rules[2].reason, rules[2].wait_months) == (1, "tattoo", 4)
    assert (rules[3].category, rules[3].reason, rules[3].permanent) == (0, "carrier", True)
    assert (rules[5].category, rules[5].reason, rules[5].wait_months, rules[5].max_wait_months) == (1, "tattoo", 4, 12)
    assert (rules[7].category, rules[7].reason) == (0, "sickle_cell")
    assert rules[1].category is None and rules[1].max_wait_months is None


def test_relative_risk_of_tattoo(featured):
    rr = {r.condition: r for r in health.relative_risk(featured).collect()}
    assert rr["tattoo"].rr == pytest.approx(0.75)
    assert rr["asthma"].n_with == 0 and rr["asthma"].rr is None


def test_correlation_is_null_for_constant_flags(featured):
    corr = {(r.flag_a, r.flag_b): r.correlation for r in health.condition_correlation(featured).collect()}
    assert len(corr) == 100
    assert corr[("asthma", "tattoo")] is None and corr[("asthma", "asthma")] is None
    assert corr[("tattoo", "tattoo")] == pytest.approx(1.0)
    assert corr[("tattoo", "transfusion")] == pytest.approx(corr[("transfusion", "tattoo")])


def test_engagement_and_lifetime_value(featured):
    cells = {r.segment: r.n for r in retention.engagement_matrix(featured).collect()}
    assert cells == {"loyal": 2, "potential_reactivation": 1, "new_qualified": 2, "lost_opportunity": 1}
    rates = retention.engagement_rates(featured).first()
    assert (rates.loyalty, rates.qualification, rates.reactivation) == pytest.approx((66.6667, 66.6667, 33.3333),
                                                                                     abs=1e-3)
    steps = [r.value for r in retention.lifetime_value(featured).orderBy("step_order").collect()]
    assert steps == pytest.approx([12.5, -4.6875, -8.33333, -0.52083], abs=1e-4)


def test_dates_accept_only_the_listed_patterns(spark):
    texts = ["2020-01-02 03:04:05", "2020-01-02 03:04", "2020-01-02", "01/02/2020 03:04", "05/03/2020",
             "13/03/2020", "2020-02-30", "2020-01-01 24:00:00", "2020-01-01 10:00:60", "2020-1-2", " 2020-01-02 ",
             "inconnu", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(fx.parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4), dt.datetime(2020, 1, 2),
                   dt.datetime(2020, 1, 2, 3, 4), dt.datetime(2020, 5, 3), None, None, None, None, None,
                   dt.datetime(2020, 1, 2), None, None, None]


def test_latest_delivery_wins_and_repeats_collapse(spark):
    early = dt.datetime(2021, 1, 1)
    late = dt.datetime(2021, 6, 1)
    rows = [raw_row(1, "Homme", received=early, elig="Non"), raw_row(1, "Homme", received=late, elig="Oui"),
            raw_row(1, "Homme", received=late, elig="Oui"), raw_row(2, "F", received=early)]
    clean = forms.clean_screening_forms(frame(spark, rows)).orderBy("form_id").collect()
    assert [(r.form_id, r.eligibility) for r in clean] == [(1, "Eligible"), (2, "Ineligible")]


def test_year_over_year_and_phenotypes(spark):
    rows = [raw_row(i, form_date="2019-05-01") for i in range(4)] + \
           [raw_row(10 + i, form_date="2021-05-01", phenotype="+C, +c,,+C" if i == 0 else None) for i in range(5)]
    featured = forms.featured_screening_forms(frame(spark, rows))
    growth = trends.year_over_year_growth(featured).first()
    assert (growth.last_year, growth.prev_year, growth.growth_pct) == (2021, 2019, pytest.approx(25.0))
    tokens = {r.token: r.n for r in trends.top_phenotypes(featured).collect()}
    assert tokens == {"+C": 2, "+c": 1}


def test_reports_on_an_empty_table(spark):
    featured = forms.featured_screening_forms(frame(spark, []))
    assert overview.overview_kpis(featured).first().total_forms == 0
    assert overview.age_histogram(featured).count() == 0
    assert trends.peak_month(featured).count() == 0
    assert [r.n for r in retention.engagement_matrix(featured).collect()] == [0, 0, 0, 0]
    growth = trends.year_over_year_growth(featured).first()
    assert growth.total_forms == 0 and growth.last_year is None
    assert health.condition_impact(featured).count() == 0


@pytest.mark.parametrize("text", ["\t oui\n", " OUI ", "\x1cYes\x1f", "　True\u0085"])
def test_flags_ignore_white_space_and_case(spark, text):
    row = spark.createDataFrame([(text, f"x{text}", None)], "a string, b string, c string").select(
        *[fx.flag_true(F.col(c)).alias(c) for c in "abc"], fx.strip_unicode(F.col("a")).alias("stripped")).first()
    assert (row.a, row.b, row.c, row.stripped) == (True, False, False, text.strip())


def test_cleaning_is_small_enough_for_the_jvm_to_compile(spark, capsys):
    # The JVM only interprets methods of over 8,000 bytes, which makes cleaning several times slower.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        forms.featured_screening_forms(frame(spark, EDGE_ROWS)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
