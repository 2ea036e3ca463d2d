"""Entry points that load data: export ingestion, batch upsert and the report refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscope.jobs.forms import tables_dir
from donorscope.jobs.inputs import places, raw_forms
from donorscope.plans import campaigns, forms, geography, health, overview, retention, standard_reports, trends, upsert
from donorscope.session import job_dir
from donorscope.sources.form_exports import check_export_lines, parsed_rows
from donorscope.sources.published import new_run_id, publish_table
from donorscope.sources.tables import path_tag, read_table


def ingest_form_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export lines into raw forms, quarantining malformed lines; returns the forms.

    One pass publishes the table ``export_lines`` partitioned by outcome: its ``parsed``
    folder is the raw forms table and its ``quarantined`` folder keeps each rejected line
    with file name, line number and reason (``quarantined_lines`` reads it).
    """
    return parsed_rows(_checked_lines(spark, data_dir))


def _checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = check_export_lines(read_table(spark, data_dir, "form_export_lines"))
    return publish_table(checked, tables_dir(spark), "export_lines", partition_by=["outcome"])


def featured_form_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports all the way to featured forms, quarantining malformed lines; publishes both tables.

    The result has the columns of the featured forms, with file, line and export number in
    place of the form number, so every report runs on it.
    """
    featured = forms.featured_form_exports(parsed_rows(_checked_lines(spark, data_dir), "declares_age"))
    return publish_table(featured, tables_dir(spark), "featured_form_exports", partition_by=["year"])


def report_form_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard reports straight from CSV exports, each row counting as one form."""
    featured = forms.featured_form_exports(parsed_rows(_checked_lines(spark, data_dir), "declares_age"))
    return standard_reports.standard_reports(featured)


def exported_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage per eligibility status over the forms in CSV export lines."""
    parsed = parsed_rows(check_export_lines(read_table(spark, data_dir, "form_export_lines")), "declares_age")
    return health.eligibility_distribution(forms.featured_form_exports(parsed))


# Version of the stored clean-forms layout and cleaning rules; bump it when either changes.
STORE_VERSION = "3"


def upsert_clean_forms(spark: SparkSession, data_dir: str, batch_months: int = 6) -> DataFrame:
    """Merge the deliveries into the stored clean forms, resuming after the last applied batch.

    The store lives under a path naming the source, the batch length and the store
    version, so a rerun resumes its own batches and never mixes layouts.
    """
    raw = raw_forms(spark, data_dir)
    base = job_dir(spark, "stores", f"v{STORE_VERSION}", path_tag(spark, data_dir), f"months{batch_months}")
    return upsert.upsert_in_batches(spark, raw, base, batch_months)


REPORTS = {
    "overview_kpis": overview.overview_kpis,
    "data_period": overview.data_period,
    "gender_distribution": overview.gender_distribution,
    "eligibility_by_age_group": health.eligibility_by_age_group,
    "eligibility_by_condition": health.eligibility_by_condition,
    "daily_donations": trends.daily_donations,
    "blood_type_distribution": trends.blood_type_distribution,
    "campaign_eligibility": campaigns.campaign_eligibility,
    "retention_overview": retention.retention_overview,
    "engagement_matrix": retention.engagement_matrix,
}


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw forms, publish the featured table, then publish every report from it.

    The reports read the stored featured table, not the raw deliveries, so cleaning runs
    once and each report's plan starts from a Parquet scan with column pruning. Each
    table is published as a new committed version (atomic per table).
    """
    base = tables_dir(spark)
    run = new_run_id()
    built = forms.featured_screening_forms(raw_forms(spark, data_dir))
    featured = publish_table(built, base, "featured_screening_forms", run, partition_by=["year"])
    counts = [("featured_screening_forms", featured.count())]
    outputs = {name: report(featured) for name, report in REPORTS.items()}
    outputs["donor_map_points"] = geography.donor_map_points(raw_forms(spark, data_dir), places(spark, data_dir))
    for name, table in outputs.items():
        counts.append((name, publish_table(table, base, name, run).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _count_sql(name: str, statement: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({statement})"


# DuckDB statement: the row count of every table the refresh writes.
REFRESH_REPORT_TABLES_SQL = "\nUNION ALL\n".join(
    [_count_sql("featured_screening_forms", forms.FEATURED_FORMS_SQL)]
    + [_count_sql(name, getattr(module, name.upper() + "_SQL")) for name, module in [
        ("overview_kpis", overview), ("data_period", overview), ("gender_distribution", overview),
        ("eligibility_by_age_group", health), ("eligibility_by_condition", health),
        ("daily_donations", trends), ("blood_type_distribution", trends), ("campaign_eligibility", campaigns),
        ("retention_overview", retention), ("engagement_matrix", retention), ("donor_map_points", geography)]])
