"""Row selections behind the dashboard filters, and the filtered export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.operators.stats import unpivot_columns
from donorscope.plans.forms import featured_cte

SEGMENT_COLUMNS = ["gender", "age_group", "previous_donation", "eligibility"]
CHOICE_COLUMNS = ["gender", "age_group", "previous_donation", "eligibility", "district", "neighborhood",
                  "campaign", "campaign_type"]


def filter_segment(featured: DataFrame, gender: str | None = None, age_group: str | None = None,
                   previous_donation: str | None = None, eligibility: str | None = None) -> DataFrame:
    """Forms equal to every chosen value; an unset choice (None) matches all."""
    chosen = {"gender": gender, "age_group": age_group, "previous_donation": previous_donation,
              "eligibility": eligibility}
    rows = filter_members(featured, {column: [value] for column, value in chosen.items() if value is not None})
    return rows.select("form_id", *SEGMENT_COLUMNS)


def filter_members(featured: DataFrame, selections: dict[str, list[str]]) -> DataFrame:
    """Forms whose columns are in the chosen value lists; an empty list imposes nothing."""
    rows = featured
    for column, values in selections.items():
        if values:
            rows = rows.where(F.col(column).isin(list(values)))
    return rows


def within_dates(featured: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Forms whose form date lies in [start, end], both days whole, with all columns; NULL dates drop out.

    Missing bounds default to the smallest and largest form date (scalar subqueries).
    """
    lo = F.lit(start).cast("date") if start is not None else featured.agg(F.min("form_date")).scalar()
    hi = F.lit(end).cast("date") if end is not None else featured.agg(F.max("form_date")).scalar()
    in_range = (F.col("form_date") >= lo) & (F.col("form_date") <= hi)
    if "year" in featured.columns and start is not None and end is not None:
        # Implied by the date bounds; stated so a table stored by year skips other years.
        in_range = in_range & F.col("year").between(F.year(lo), F.year(hi))
    return featured.where(in_range)


def filter_date_range(featured: DataFrame, start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
    """Number and time of the forms ``within_dates``."""
    return within_dates(featured, start, end).select("form_id", "form_ts")


def filter_choices(featured: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values of each categorical column, as (column_name, value)."""
    long = unpivot_columns(featured, [], columns or CHOICE_COLUMNS, "column_name", "value", "string")
    return long.where(F.col("value").isNotNull()).distinct()


def default_comparison(featured: DataFrame, key: str = "district", n: int = 3) -> DataFrame:
    """Forms whose ``key`` is among the first n distinct values sorted by code point.

    The first n values come from a ``TakeOrderedAndProject`` over the distinct values and
    are joined back with a left-semi join on a side of at most n rows.
    """
    firsts = (featured.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value")).distinct()
              .orderBy("key_value").limit(n))
    return (featured.select("form_id", F.col(key).alias("key_value"))
            .join(F.broadcast(firsts), on="key_value", how="left_semi")
            .select("form_id", "key_value"))


def feature_ranges(featured: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Minimum, maximum and exact median of each numeric model feature; NULL for one without values."""
    long = unpivot_columns(featured, [], features or ["age", "health_risk_score"], "feature", "value", "double")
    return (long.groupBy("feature")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.median("value").alias("median_value")))


# DuckDB statements stating the same results over the raw tables.

FILTER_SEGMENT_SQL = featured_cte("""
SELECT form_id, gender, age_group, previous_donation, eligibility FROM featured
WHERE gender = 'Female' AND age_group = '25-34'""")

FILTER_DATE_RANGE_SQL = featured_cte("""
SELECT form_id, form_ts FROM featured WHERE form_date BETWEEN DATE '2020-03-01' AND DATE '2020-06-30'""")

FILTER_CHOICES_SQL = featured_cte("SELECT DISTINCT column_name, value FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM featured" for c in CHOICE_COLUMNS)
    + ") WHERE value IS NOT NULL")

DEFAULT_COMPARISON_SQL = featured_cte("""
, firsts AS (SELECT DISTINCT district FROM featured WHERE district IS NOT NULL ORDER BY district LIMIT 3)
SELECT form_id, district AS key_value FROM featured WHERE district IN (SELECT district FROM firsts)""")

FEATURE_RANGES_SQL = featured_cte("""
SELECT 'age' AS feature, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value,
  quantile_cont(CAST(age AS DOUBLE), 0.5) AS median_value FROM featured WHERE age IS NOT NULL
UNION ALL
SELECT 'health_risk_score', CAST(min(health_risk_score) AS DOUBLE), CAST(max(health_risk_score) AS DOUBLE),
  quantile_cont(CAST(health_risk_score AS DOUBLE), 0.5) FROM featured WHERE health_risk_score IS NOT NULL""")

EXPORT_FILTERED_FORMS_SQL = featured_cte("""
SELECT * FROM featured WHERE district IN ('Kessaro 1', 'Kessaro 3') AND eligibility IN ('Eligible')""")

DEFAULT_CAMPAIGN_COMPARISON_SQL = featured_cte("""
, firsts AS (SELECT DISTINCT campaign FROM featured WHERE campaign IS NOT NULL ORDER BY campaign LIMIT 5)
SELECT form_id, campaign AS key_value FROM featured WHERE campaign IN (SELECT campaign FROM firsts)""")
