import math

from pyspark.sql import functions as F

from donorscope.__main__ import find_job, main
from donorscope.jobs import reports
from donorscope.jobs.inputs import featured_forms
from oracle import sf_dir


def test_distinct_donor_estimates_within_allowance(spark):
    data_dir = sf_dir("sf0.1")
    est = {r.campaign: r.donors_estimate for r in reports.approx_distinct_donors_by_campaign(spark, data_dir).collect()}
    exact = {r.campaign: r.d for r in featured_forms(spark, data_dir)
             .where(F.col("campaign").isNotNull() & F.col("donor_id").isNotNull())
             .groupBy("campaign").agg(F.count_distinct("donor_id").alias("d")).collect()}
    assert set(est) == set(exact)
    for campaign, d in exact.items():
        allowed = 0.05 * d if d >= 1000 else max(0.05 * d, 20)
        assert abs(est[campaign] - d) <= allowed


def test_age_quartiles_within_rank_tolerance(spark):
    data_dir = sf_dir("sf0.1")
    approx = {r.district: r for r in reports.approx_age_quartiles_by_district(spark, data_dir).collect()}
    ages = (featured_forms(spark, data_dir).where(F.col("age").isNotNull())
            .groupBy("district").agg(F.sort_array(F.collect_list("age")).alias("a")).collect())
    for row in ages:
        values = row.a
        m = len(values)
        got = approx[row.district]
        assert got.m == m
        for p, q in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
            assert q in values
            ranks = [i for i, v in enumerate(values) if v == q]
            tolerance = max(1.0, 0.01 * m)
            assert min(abs(r - p * m) for r in ranks + [ranks[-1] + 1]) <= tolerance + 1


def test_top_neighborhoods_cover_the_clear_leaders(spark):
    data_dir = sf_dir("sf0.1")
    got = reports.approx_top_neighborhoods(spark, data_dir).collect()
    counts = sorted(((r.neighborhood, r.n) for r in featured_forms(spark, data_dir)
                     .groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n")).collect()),
                    key=lambda kv: (-kv[1], kv[0]))
    total = sum(n for _, n in counts)
    tenth = counts[9][1]
    must = {name for name, n in counts if n > tenth + 0.002 * total}
    names = {r.neighborhood for r in got}
    assert must <= names and len(got) <= 10
    exact = dict(counts)
    assert all(math.isclose(r.n_estimate, exact[r.neighborhood], abs_tol=0.001 * total) for r in got)


def test_command_line_runs_a_job(capsys):
    assert find_job("overview_kpis") is reports.overview_kpis
    main(["overview_kpis", sf_dir("sf0.001"), "--show", "1", "--partitions", "8"])
    assert "total_forms" in capsys.readouterr().out


def test_command_line_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "refresh_report_tables" in names and "stream_ingest_forms" in names and "trained_model" not in names
