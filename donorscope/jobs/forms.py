"""Entry points for cleaning, quality, geography and filter jobs over the raw forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscope.jobs.inputs import featured_forms, places, raw_forms
from donorscope.plans import forms, geography, history, selection
from donorscope.session import job_dir
from donorscope.sources.csv_files import read_exported_csv, write_csv
from donorscope.sources.published import new_run_id, publish_table
from donorscope.sources.tables import read_table


def tables_dir(spark: SparkSession) -> str:
    """Where jobs publish their tables, below the shared work folder."""
    return job_dir(spark, "tables")


def clean_screening_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean forms table (latest delivery per form) and return it."""
    return publish_table(forms.clean_screening_forms(raw_forms(spark, data_dir)), tables_dir(spark), "clean_screening_forms")


def featured_screening_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the featured forms table, partitioned by form year, and return it."""
    return publish_table(featured_forms(spark, data_dir), tables_dir(spark), "featured_screening_forms", partition_by=["year"])


def form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each form with the time in which it was current, and return the table."""
    run, tables = new_run_id(), tables_dir(spark)
    changes = publish_table(history.form_changes(raw_forms(spark, data_dir)), tables, "form_changes", run)
    return publish_table(history.form_history(changes), tables, "form_history", run)


def normalize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical answers of every delivery."""
    return forms.normalize_answers(raw_forms(spark, data_dir))


def parse_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed form and birth dates of every delivery."""
    return forms.parse_form_dates(raw_forms(spark, data_dir))


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned district and neighborhood of every delivery."""
    return forms.clean_locations(raw_forms(spark, data_dir))


def binarize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 health codes per form with the analysis token set."""
    return forms.binarize_flags(raw_forms(spark, data_dir))


def ml_encoded_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric encoding of the featured forms."""
    return forms.ml_encoded_forms(featured_forms(spark, data_dir))


def validate_screening_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report over the raw deliveries."""
    return forms.validate_screening_forms(raw_forms(spark, data_dir))


def geocode_residence_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode residence entries, export them as CSV and return the exported table."""
    result = geography.geocode_residence_areas(read_table(spark, data_dir, "geocode_input"), places(spark, data_dir))
    path = write_csv(result, job_dir(spark, "exports", "geocoded_residence_areas", new_run_id()))
    return read_exported_csv(spark, path, result.schema)


def donor_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct donors per map point."""
    return geography.donor_map_points(raw_forms(spark, data_dir), places(spark, data_dir))


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female donors aged 25-34 (the other choices unset)."""
    return selection.filter_segment(featured_forms(spark, data_dir), gender="Female", age_group="25-34")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms dated from 1 March to 30 June 2020."""
    return selection.filter_date_range(featured_forms(spark, data_dir), "2020-03-01", "2020-06-30")


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values offered for each categorical filter."""
    return selection.filter_choices(featured_forms(spark, data_dir))


def default_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms of the first three districts, the default location comparison."""
    return selection.default_comparison(featured_forms(spark, data_dir), "district", 3)


def default_campaign_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms of the first five campaigns, the default campaign comparison."""
    return selection.default_comparison(featured_forms(spark, data_dir), "campaign", 5)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and median of age and risk score."""
    return selection.feature_ranges(featured_forms(spark, data_dir))


def export_filtered_forms(spark: SparkSession, data_dir: str, districts: list[str] | None = None,
                          neighborhoods: list[str] | None = None,
                          statuses: list[str] | None = None) -> DataFrame:
    """Export the featured forms of chosen districts, neighborhoods and statuses as CSV.

    Defaults select eligible forms of 'Kessaro 1' and 'Kessaro 3'. Returns the exported
    rows read back from the CSV files.
    """
    chosen = selection.filter_members(featured_forms(spark, data_dir), {
        "district": ["Kessaro 1", "Kessaro 3"] if districts is None else districts,
        "neighborhood": neighborhoods or [],
        "eligibility": ["Eligible"] if statuses is None else statuses,
    })
    path = write_csv(chosen, job_dir(spark, "exports", "filtered_forms", new_run_id()))
    return read_exported_csv(spark, path, chosen.schema)
