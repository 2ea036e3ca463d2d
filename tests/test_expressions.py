"""Column expressions against plain-Python versions of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema

PATTERNS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%m/%d/%Y %H:%M", "%m/%d/%Y"]
SHAPES = [r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", r"\d{4}-\d{2}-\d{2}",
          r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", r"\d{2}/\d{2}/\d{4}"]


def python_timestamp(text):
    if text is None:
        return None
    text = text.strip()
    for pattern, shape in zip(PATTERNS, SHAPES):
        if re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, pattern)
            except ValueError:
                return None
    return None


def python_location(text):
    if text is None:
        return "Unknown"
    return re.sub(r"[^a-zA-Z0-9\s]", "", text).strip()


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_like = st.builds(lambda y, m, d, h, mi, s, form: form.format(y=y, m=m, d=d, h=h, mi=mi, s=s),
                      st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                      st.integers(0, 61), st.integers(0, 61),
                      st.sampled_from(["{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
                                       "{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}", "{y:04d}-{m:02d}-{d:02d}",
                                       "{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}", "{m:02d}/{d:02d}/{y:04d}",
                                       " {y:04d}-{m:02d}-{d:02d} ", "{d}/{m}/{y}", "{y}-{m}-{d}"]))
texts = st.one_of(st.none(), date_like, st.text(max_size=12), digits)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=60))
def test_timestamps_follow_the_pattern_list(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(fx.parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [python_timestamp(v) for v in values]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=15),
                          st.sampled_from(["Kessaro 3ème", " Non précisé ", "Kessaro (5)", "???", "Éboundja"])),
                min_size=1, max_size=40))
def test_locations_follow_the_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.c for r in df.select(fx.clean_location(F.col("t")).alias("c")).collect()]
    assert got == [python_location(v) for v in values]


answers = st.one_of(st.none(), st.sampled_from(["Oui", " oui ", "OUI", "yes", "YES", "Yes", "No", "non", "NON",
                                               "TRUE", "true", "1", "0", "", "peut-être", "Homme", "homme",
                                               " Homme", "F", "M", "H", "?", "Eligible", "eligible",
                                               "ELIGIBLE", "Temporairement Non-eligible"]), st.text(max_size=6))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(answers, min_size=1, max_size=40))
def test_answers_follow_the_token_lists(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    rows = df.select(fx.gender(F.col("a")).alias("g"), fx.eligibility(F.col("a")).alias("e"),
                     fx.previous_donation(F.col("a")).alias("p"), fx.flag_true(F.col("a")).alias("f"),
                     fx.analysis_flag_code(F.col("a")).alias("c")).collect()
    for v, r in zip(values, rows):
        s = v.strip() if v is not None else None
        assert r.g == ("Male" if v in schema.MALE_TOKENS else "Female" if v in schema.FEMALE_TOKENS else None)
        assert r.e == ("Eligible" if s in schema.ELIGIBLE_TOKENS else "Ineligible")
        assert r.p == ("Yes" if s in schema.PREVIOUS_YES_TOKENS else "No" if s in schema.PREVIOUS_NO_TOKENS
                       else "Unknown")
        assert r.f == (s is not None and s.lower() in schema.FLAG_TRUE_TOKENS)
        assert r.c == (1 if v in schema.ANALYSIS_TRUE_TOKENS else 0)
