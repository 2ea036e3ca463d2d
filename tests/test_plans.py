"""Physical-plan checks: built-in expressions only, pruned scans, partial aggregation."""

import pytest

from donorscope.jobs import reports
from oracle import sf_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = sorted(name for name, fn in vars(reports).items()
                 if callable(fn) and getattr(fn, "__module__", "") == reports.__name__)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_reports_are_listed():
    assert len(REPORTS) >= 50


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, name):
    plan = plan_text(getattr(reports, name)(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(reports.overview_kpis(spark, sf_dir("sf0.001")))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("phenotype", "autres_raisons", "groupe_sanguin", "quartier"):
        assert unused not in read_schema
    assert "WindowGroupLimit" in plan or "Window" in plan
    assert "partial_count" in plan


def test_reports_read_exported_lines(spark):
    from donorscope.plans import forms, health
    from donorscope.sources.form_exports import check_export_lines, parsed_rows

    # Lines made up for this test.
    lines = ["ID,Sexe,Date de naissance,ELIGIBILITE", "7,Homme,1990-05-01,Eligible", "8,Femme,1985-02-03,Eligible",
             "9,Femme,,Temporairement Non-eligible", "broken"]
    parsed = parsed_rows(check_export_lines(spark.createDataFrame(
        [("a.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")), "declares_age")
    featured = forms.featured_form_exports(parsed)
    assert sorted((r.donor_id, r.gender) for r in featured.collect()) == [("7", "Male"), ("8", "Female"), ("9", "Female")]
    counts = {r.eligibility: r.n for r in health.eligibility_distribution(featured).collect()}
    assert counts["Eligible"] == 2 and sum(counts.values()) == 3


def test_reports_follow_a_selection(spark):
    from donorscope.jobs import inputs, reports
    from oracle import sf_dir

    rows = [r for r in inputs.featured_forms(spark, sf_dir("sf0.001")).collect()
            if r.gender == "Female" and r.form_date is not None and r.form_date.year == 2020 and r.age_group is not None]
    got = reports.selection_eligibility(spark, sf_dir("sf0.001")).collect()
    assert rows and sum(r.n for r in got) == len(rows)


def test_forms_without_an_age_have_no_segment(spark):
    from donorscope.jobs import segments
    from oracle import sf_dir

    rows = segments.forms_with_segments(spark, sf_dir("sf0.001"), n_init=1).collect()
    assert len({r.form_id for r in rows}) == len(rows)
    assert all((r.segment is None) == (r.age is None) for r in rows)
    assert {r.segment for r in rows if r.age is not None} == {0, 1, 2, 3}
