"""Shared operators against pandas / numpy versions on generated tables."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from donorscope.operators.stats import box_summary, share
from donorscope.plans.overview import age_histogram

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", "z"]),
                          st.integers(-20, 120)), min_size=1, max_size=80)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_share_matches_a_crosstab(spark, data):
    df = spark.createDataFrame(data, "k string, v string, age int")
    got = {(r.k, r.v): (r.n, r.pct) for r in share(df, ["k"], "v").collect()}
    pdf = pd.DataFrame(data, columns=["k", "v", "age"])
    table = pd.crosstab(pdf.k, pdf.v)
    want = {(k, v): (int(table.loc[k, v]), 100.0 * table.loc[k, v] / table.loc[k].sum())
            for k in table.index for v in table.columns}
    assert got.keys() == want.keys()
    for key, (n, pct) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(pct)


@SETTINGS
@given(rows)
def test_box_summary_matches_numpy(spark, data):
    df = spark.createDataFrame(data, "k string, v string, age int")
    got = {r.k: r for r in box_summary(df, "k", "age").collect()}
    pdf = pd.DataFrame(data, columns=["k", "v", "age"])
    for k, group in pdf.groupby("k"):
        ages = np.sort(group.age.to_numpy(dtype=float))
        q1, med, q3 = np.percentile(ages, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = ages[(ages >= lo) & (ages <= hi)]
        r = got[k]
        assert (r.m, r.q1, r.median, r.q3) == (len(ages), pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
        assert (r.lower_whisker, r.upper_whisker) == (inside.min(), inside.max())
        assert r.outliers == len(ages) - len(inside)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-30, 130)), min_size=0, max_size=60))
def test_histogram_matches_numpy(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = sorted((r.bin, r.bin_start, r.bin_end, r.n) for r in age_histogram(df).collect())
    known = np.array([a for a in ages if a is not None], dtype=float)
    if len(known) == 0:
        assert got == []
        return
    lo, hi = known.min(), known.max()
    if lo == hi:
        assert got == [(0, lo, lo, len(known))]
        return
    width = (hi - lo) / 20
    bins = np.minimum(np.floor((known - lo) / width), 19).astype(int)
    assert [g[0] for g in got] == list(range(20))
    assert [g[3] for g in got] == [int((bins == b).sum()) for b in range(20)]
    assert got[0][1] == pytest.approx(lo) and got[-1][2] == pytest.approx(hi)


def test_spread_only_repartitions_small_inputs(spark):
    from donorscope.operators.stats import spread
    parallelism = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == parallelism
    many = spark.range(100).repartition(parallelism + 3)
    assert spread(many).rdd.getNumPartitions() == parallelism + 3
    assert sorted(r.id for r in spread(one).collect()) == list(range(100))


def test_small_side_broadcasts_only_below_the_bound(spark):
    from donorscope.operators.stats import small_side

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(small_side(spark.range(10), max_rows=100))
    assert not hinted(small_side(spark.range(1000), max_rows=100))
