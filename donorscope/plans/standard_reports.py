"""The standard dashboard reports over any set of forms, in one pass and one long table.

A user filters the forms and sees every report change with them. Computing the reports one by
one would read and clean the forms once per report, so they share one aggregate over grouping
sets: all forms, per campaign, per month and per age group. Each task reduces its rows to one
row per group before anything is shuffled, and every measure follows from the counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.operators.stats import pct
from donorscope.plans.forms import featured_cte, sql_list

GROUPINGS = ["campaign", "year_month", "age_group"]
ENGAGEMENT = {"loyal": ("Yes", "Eligible"), "potential_reactivation": ("Yes", "Ineligible"),
              "new_qualified": ("No", "Eligible"), "lost_opportunity": ("No", "Ineligible")}


def select_forms(featured: DataFrame, values: dict[str, str | None], start: dt.date | str | None = None,
                 end: dt.date | str | None = None) -> DataFrame:
    """Forms that equal every set value and lie within the set dates; NULL never meets a set choice."""
    rows = featured
    for column, value in values.items():
        if value is not None:
            rows = rows.where(F.col(column) == value)
    if start is not None:
        rows = rows.where(F.col("form_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("form_date") <= F.lit(end).cast("date"))
    return rows


def _counts() -> dict[str, Column]:
    """What is counted in every group."""
    eligible = F.col("eligibility") == "Eligible"
    counts = {"n": F.lit(True), "eligible": eligible, "returning": F.col("previous_donation") == "Yes",
              "male": F.col("gender") == "Male", "female": F.col("gender") == "Female"}
    for segment, (history, status) in ENGAGEMENT.items():
        counts[segment] = (F.col("previous_donation") == history) & (F.col("eligibility") == status)
    for flag in schema.FLAGS:
        counts[f"{flag}_cases"] = F.col(flag)
        counts[f"{flag}_eligible"] = F.col(flag) & eligible
    return counts


def _rows(report: str, item: Column, measures: dict[str, Column]) -> list[Column]:
    return [F.struct(F.lit(report).alias("report"), item.alias("item"), F.lit(name).alias("measure"),
                     value.cast("double").alias("value")) for name, value in measures.items()]


def _overall_rows() -> list[Column]:
    """The reports that need only the counts over all forms."""
    n, known = F.col("n"), F.col("male") + F.col("female")
    rows = _rows("overview_kpis", F.lit(""), {
        "total_forms": n, "eligible_rate": pct(F.col("eligible"), n), "male_rate": pct(F.col("male"), n),
        "repeat_rate": pct(F.col("returning"), n)})
    for gender, count in (("Male", F.col("male")), ("Female", F.col("female"))):
        rows += [F.when(count > 0, row) for row in _rows("gender_distribution", F.lit(gender), {"n": count, "pct": pct(count, known)})]
    for flag in schema.FLAGS:
        cases = F.col(f"{flag}_cases")
        rows += _rows("eligibility_by_condition", F.lit(flag), {"cases": cases, "eligible_rate": pct(F.col(f"{flag}_eligible"), cases)})
    for segment in ENGAGEMENT:
        rows += _rows("engagement_matrix", F.lit(segment), {"n": F.col(segment), "pct": pct(F.col(segment), n)})
    return rows


def standard_reports(forms: DataFrame) -> DataFrame:
    """(report, item, measure, value): every number of the standard reports over ``forms``.

    Reports: overview_kpis, gender_distribution, eligibility_by_condition, campaign_eligibility,
    monthly_conversion, retention_by_age_group and engagement_matrix. ``item`` is the gender,
    condition, campaign, month, age group or segment, and empty for the overview. Without forms,
    the reports that always have rows show zeros.
    """
    counts = _counts()
    grouped = (forms.groupingSets([[], *([c] for c in GROUPINGS)], *GROUPINGS)
               .agg(F.grouping_id().alias("_set"), *[F.count_if(c).alias(name) for name, c in counts.items()])
               .select("_set", F.coalesce(*GROUPINGS).alias("_item"), *counts))
    # The bits of a grouping id tell which columns were summed over.
    every = 2 ** len(GROUPINGS) - 1
    per = {c: every - 2 ** (len(GROUPINGS) - 1 - i) for i, c in enumerate(GROUPINGS)}
    nothing = forms.sparkSession.range(1).select(
        F.lit(every).cast("long").alias("_set"), F.lit(None).cast("string").alias("_item"), *[F.lit(0).cast("long").alias(c) for c in counts])
    totals = grouped.unionByName(nothing).groupBy("_set", "_item").agg(*[F.sum(c).alias(c) for c in counts])
    n, item = F.col("n"), F.col("_item")
    eligible, returning = pct(F.col("eligible"), n), pct(F.col("returning"), n)
    rows = (F.when(F.col("_set") == every, F.filter(F.array(*_overall_rows()), lambda row: row.isNotNull()))
            .when(item.isNull(), None)
            .when(F.col("_set") == per["campaign"], F.array(*_rows("campaign_eligibility", item, {"n": n, "eligible_rate": eligible})))
            .when(F.col("_set") == per["year_month"], F.array(*_rows(
                "monthly_conversion", item, {"n": n, "eligible_rate": eligible, "return_rate": returning})))
            .otherwise(F.array(*_rows("retention_by_age_group", item, {"n": n, "retention_rate": returning}))))
    return totals.select(F.inline(rows))


# DuckDB statement stating the same results report by report, over forms named ``chosen``.

def _long_sql(report: str, item: str, measures: dict[str, str], tail: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{report}' AS report, {item} AS item, '{name}' AS measure, CAST(coalesce({value}, 0) AS DOUBLE) AS value FROM chosen {tail}"
        for name, value in measures.items())


_ELIGIBLE_SQL = "100.0 * count(*) FILTER (eligibility = 'Eligible') / nullif(count(*), 0)"
_RETURNING_SQL = "100.0 * count(*) FILTER (previous_donation = 'Yes') / nullif(count(*), 0)"

STANDARD_REPORTS_SQL = "\nUNION ALL\n".join([
    _long_sql("overview_kpis", "''", {
        "total_forms": "count(*)", "eligible_rate": _ELIGIBLE_SQL, "repeat_rate": _RETURNING_SQL,
        "male_rate": "100.0 * count(*) FILTER (gender = 'Male') / nullif(count(*), 0)"}, ""),
    _long_sql("gender_distribution", "gender", {"n": "count(*)", "pct": "100.0 * count(*) / (SELECT count(gender) FROM chosen)"},
              "WHERE gender IS NOT NULL GROUP BY gender"),
    *[_long_sql("eligibility_by_condition", f"'{flag}'", {"cases": "count(*)", "eligible_rate": _ELIGIBLE_SQL}, f"WHERE {flag}")
      for flag in schema.FLAGS],
    _long_sql("campaign_eligibility", "campaign", {"n": "count(*)", "eligible_rate": _ELIGIBLE_SQL}, "WHERE campaign IS NOT NULL GROUP BY campaign"),
    _long_sql("monthly_conversion", "year_month", {"n": "count(*)", "eligible_rate": _ELIGIBLE_SQL, "return_rate": _RETURNING_SQL},
              "WHERE year_month IS NOT NULL GROUP BY year_month"),
    _long_sql("retention_by_age_group", "age_group", {"n": "count(*)", "retention_rate": _RETURNING_SQL},
              "WHERE age_group IS NOT NULL GROUP BY age_group"),
    *[_long_sql("engagement_matrix", f"'{segment}'", {"n": "count(*)", "pct": "100.0 * count(*) / nullif((SELECT count(*) FROM chosen), 0)"},
                f"WHERE (previous_donation, eligibility) = ({sql_list(list(pair))})") for segment, pair in ENGAGEMENT.items()],
])

REPORT_SELECTION_SQL = featured_cte(f""", chosen AS (
  SELECT * FROM featured WHERE gender = 'Female' AND form_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31')
{STANDARD_REPORTS_SQL}""")
