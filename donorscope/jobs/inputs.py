"""Loading the inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscope.plans import forms
from donorscope.sources.tables import read_table


def raw_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw screening-form deliveries."""
    return read_table(spark, data_dir, "screening_forms")


def featured_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The featured forms (one per form_id, latest delivery), computed from the raw table."""
    return forms.featured_screening_forms(raw_forms(spark, data_dir))


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place-coordinates lookup."""
    return read_table(spark, data_dir, "place_coordinates")


def segmented_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved segmentation table."""
    return read_table(spark, data_dir, "segmented_donors")


def eligibility_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The self-screening requests."""
    return read_table(spark, data_dir, "eligibility_requests")
