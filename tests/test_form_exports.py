"""From CSV export lines to featured forms and reports."""

import pytest
from pyspark.sql import functions as F

from donorscope.jobs import loads
from donorscope.plans import  standard_reports
from donorscope.plans.forms import FEATURED_FORM_EXPORTS_SQL, featured_form_exports
from donorscope.sources.form_exports import check_export_lines, parsed_rows
from oracle import assert_same_rows, sf_dir

# Two export files made up for this test: only the first has an age column.
LINES = {
    "ages.csv": ["N° fiche,ID,Age,Date de naissance,Genre", "F1,DN-1, 34 ,1990-05-01,Homme", "F2,DN-2,,1985-02-03,Femme",
                 "F3,DN-3,about 30,1980-01-01,Femme", "F4,DN-4,99999999999,1980-01-01,Femme", "broken", "", "F5,DN-5,-1,,Homme\r"],
    "births.csv": ["Genre,Date de naissance,ID,N° fiche", "Femme,1990-05-01,DN-1,F1", "Homme,unknown,DN-2,F1"],
}


@pytest.fixture(scope="module")
def export_lines(spark):
    rows = [(name, i + 1, line) for name, lines in LINES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_a_file_with_an_age_column_decides_its_ages(export_lines):
    featured = featured_form_exports(parsed_rows(check_export_lines(export_lines), "declares_age"))
    ages = {(r.file_name, r.line_no): (r.age, r.age_group) for r in featured.collect()}
    assert ages == {("ages.csv", 2): (34, "25-34"), ("ages.csv", 3): (None, None), ("ages.csv", 4): (None, None),
                    ("ages.csv", 5): (None, None), ("ages.csv", 8): (-1, None), ("births.csv", 2): (35, "35-44"),
                    ("births.csv", 3): (None, None)}


def test_columns_that_a_file_lacks_count_as_unanswered(export_lines):
    row = featured_form_exports(parsed_rows(check_export_lines(export_lines), "declares_age")).where("file_name = 'births.csv'").first()
    assert (row.eligibility, row.previous_donation, row.district, row.campaign, row.health_risk_score) == ("Ineligible", "Unknown", "Unknown", None, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_featured_exports_match_duckdb(spark, tmp_path, scale):
    lines = spark.read.parquet(f"{sf_dir(scale)}/form_export_lines.parquet")
    # The fact about each file's header is found here in another way than by the parser.
    aged = lines.where("line_no = 1").select("file_name", F.expr("exists(split(line, ','), c -> trim(c) = 'Age')").alias("declares_age"))
    loads.ingest_form_exports(spark, sf_dir(scale)).join(aged, "file_name").write.parquet(str(tmp_path / "parsed_exports.parquet"))
    assert assert_same_rows(loads.featured_form_exports(spark, sf_dir(scale)), FEATURED_FORM_EXPORTS_SQL, str(tmp_path)) > 0


def test_reports_over_no_forms_show_zeros(spark, export_lines):
    none = featured_form_exports(parsed_rows(check_export_lines(export_lines), "declares_age")).limit(0)
    rows = standard_reports.standard_reports(none).collect()
    assert {r.report for r in rows} == {"overview_kpis", "eligibility_by_condition", "engagement_matrix"}
    assert len(rows) == 4 + 20 + 8 and all(r.value == 0 for r in rows)


def test_reports_on_a_selection_read_the_forms_once(spark):
    from donorscope.jobs.reports import report_selection

    plan = report_selection(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
