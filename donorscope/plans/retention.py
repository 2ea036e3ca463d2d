"""Donor retention and engagement reports.

"Retention" is the share of forms whose donor has given before (previous_donation
'Yes'); forms with unknown history stay in the denominator. It is a share of forms, not
a cohort measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.operators.stats import grouped_rate, pct, rank_rows, share, top_rows
from donorscope.plans.forms import featured_cte


def _returning() -> F.Column:
    return F.col("previous_donation") == "Yes"


def _new() -> F.Column:
    return F.col("previous_donation") == "No"


def _eligible() -> F.Column:
    return F.col("eligibility") == "Eligible"


def _ineligible() -> F.Column:
    return F.col("eligibility") == "Ineligible"


def _retention(df: DataFrame, keys: list[str]) -> DataFrame:
    return grouped_rate(df, keys, _returning(), "retention_rate")


def retention_overview(featured: DataFrame) -> DataFrame:
    """Total forms, returning and new counts and their shares."""
    row = featured.agg(F.count(F.lit(1)).alias("total"), F.count_if(_returning()).alias("returning"),
                       F.count_if(_new()).alias("new"))
    return row.select("total", "returning", "new", pct(F.col("returning"), F.col("total")).alias("returning_pct"),
                      pct(F.col("new"), F.col("total")).alias("new_pct"))


def returning_vs_new(featured: DataFrame) -> DataFrame:
    """Split between returning and new donors, unknown history left out; needs both."""
    rows = featured.where(F.col("previous_donation").isin("Yes", "No"))
    split = share(rows, [], "previous_donation", zero_fill=False)
    present = F.count(F.lit(1)).over(Window.partitionBy())
    return split.withColumn("_present", present).where(F.col("_present") == 2) \
        .select("previous_donation", "n", "pct")


def retention_by_campaign_type(featured: DataFrame) -> DataFrame:
    """Retention per campaign type."""
    return _retention(featured.where(F.col("campaign_type").isNotNull()), ["campaign_type"]) \
        .select("campaign_type", "n", "retention_rate")


def retention_by_year(featured: DataFrame, target: float = 50.0) -> DataFrame:
    """Retention per form year against a target."""
    return (_retention(featured.where(F.col("year").isNotNull()), ["year"])
            .withColumn("meets_target", F.col("retention_rate") >= F.lit(float(target)))
            .select("year", "n", "retention_rate", "meets_target"))


def retention_by_eligibility(featured: DataFrame) -> DataFrame:
    """Retention per status and the eligible-minus-ineligible gap when both exist."""
    rates = _retention(featured, ["eligibility"])
    everywhere = Window.partitionBy()
    eligible = F.max(F.when(F.col("eligibility") == "Eligible", F.col("retention_rate"))).over(everywhere)
    ineligible = F.max(F.when(F.col("eligibility") == "Ineligible", F.col("retention_rate"))).over(everywhere)
    return rates.select("eligibility", "n", "retention_rate", (eligible - ineligible).alias("gap_points"))


def retention_benchmark(featured: DataFrame, benchmark: float = 45.0) -> DataFrame:
    """Overall retention against a benchmark, banded low (<30), average or high (>50)."""
    rate = retention_overview(featured).select(F.col("returning_pct").alias("retention_rate"))
    band = (F.when(F.col("retention_rate") < 30, "low").when(F.col("retention_rate") > 50, "high")
            .otherwise("average"))
    return rate.select("retention_rate", F.lit(float(benchmark)).alias("benchmark"),
                       (F.col("retention_rate") - float(benchmark)).alias("difference"), band.alias("band"))


def retention_by_age_group(featured: DataFrame) -> DataFrame:
    """Retention per age group, marking the best (ties to the younger group)."""
    rates = _retention(featured.where(F.col("age_group").isNotNull()), ["age_group", "age_group_order"])
    ranked = rank_rows(rates, [F.col("retention_rate").desc(), F.col("age_group_order").asc()], rank_name="_r")
    return ranked.select("age_group", "age_group_order", "n", "retention_rate", (F.col("_r") == 1).alias("is_best"))


def retention_by_gender(featured: DataFrame) -> DataFrame:
    """Retention per gender; with both genders, the absolute gap and the leader ('Female' on a tie)."""
    rates = _retention(featured.where(F.col("gender").isNotNull()), ["gender"])
    everywhere = Window.partitionBy()
    male = F.max(F.when(F.col("gender") == "Male", F.col("retention_rate"))).over(everywhere)
    female = F.max(F.when(F.col("gender") == "Female", F.col("retention_rate"))).over(everywhere)
    both = male.isNotNull() & female.isNotNull()
    return rates.select(
        "gender", "n", "retention_rate",
        F.when(both, F.abs(male - female)).alias("gap_points"),
        F.when(both, F.when(male > female, "Male").otherwise("Female")).alias("leader"))


def retention_by_education(featured: DataFrame) -> DataFrame:
    """Retention per education level (exact text)."""
    return _retention(featured.where(F.col("education").isNotNull()), ["education"]) \
        .select("education", "n", "retention_rate")


def retention_top_locations(featured: DataFrame, k: int = 10, level: str = "district") -> DataFrame:
    """Among the k largest locations, rank by retention (best first) and mark the best."""
    rates = _retention(featured.where(F.col(level).isNotNull()), [level])
    largest = rates.orderBy(F.col("n").desc(), F.col(level).asc()).limit(k)
    ranked = top_rows(largest, [F.col("retention_rate").desc(), F.col(level).asc()], k)
    return ranked.select(level, "n", "retention_rate", F.col("rank").cast("int"),
                         (F.col("rank") == 1).alias("is_best"))


def retention_two_factor(featured: DataFrame, a: str = "gender", b: str = "age_group") -> DataFrame:
    """Retention per (a, b) cell with an 'a - b' label, marking the highest and lowest cells."""
    rows = featured.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    rates = _retention(rows, [a, b]).withColumn("label", F.concat_ws(" - ", F.col(a), F.col(b)))
    hi = rank_rows(rates, [F.col("retention_rate").desc(), F.col("label").asc()], rank_name="_hi")
    both = rank_rows(hi, [F.col("retention_rate").asc(), F.col("label").asc()], rank_name="_lo")
    return both.select(a, b, "label", "n", "retention_rate", (F.col("_hi") == 1).alias("is_highest"),
                       (F.col("_lo") == 1).alias("is_lowest"))


def _engagement_counts(featured: DataFrame) -> DataFrame:
    return featured.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_returning()).alias("returning"), F.count_if(_new()).alias("new"),
        F.count_if(_returning() & _eligible()).alias("loyal"),
        F.count_if(_returning() & _ineligible()).alias("potential_reactivation"),
        F.count_if(_new() & _eligible()).alias("new_qualified"),
        F.count_if(_new() & _ineligible()).alias("lost_opportunity"))


def engagement_matrix(featured: DataFrame) -> DataFrame:
    """The four history x eligibility cells as shares of all forms (always four rows)."""
    row = _engagement_counts(featured)
    cells = [F.struct(F.lit(s).alias("segment"), F.col(s).alias("n"), pct(F.col(s), F.col("total")).alias("pct"))
             for s in ("loyal", "potential_reactivation", "new_qualified", "lost_opportunity")]
    return row.select(F.inline(F.array(*cells)))


def engagement_rates(featured: DataFrame) -> DataFrame:
    """Loyalty, qualification and reactivation rates."""
    row = _engagement_counts(featured)
    return row.select(pct(F.col("loyal"), F.col("returning")).alias("loyalty"),
                      pct(F.col("new_qualified"), F.col("new")).alias("qualification"),
                      pct(F.col("potential_reactivation"), F.col("returning")).alias("reactivation"))


def lifetime_value(featured: DataFrame, per_year: float = 2.5, unit: float = 1.0, years: float = 5.0) -> DataFrame:
    """Illustrative lifetime-value waterfall: base, retention and loyalty adjustments, total.

    The adjustments subtract the base scaled by retention and loyalty, so the total falls
    as retention rises and may be negative; the figure is illustrative, not a forecast.
    """
    base = per_year * unit * years
    row = _engagement_counts(featured).select(
        pct(F.col("returning"), F.col("total")).alias("retention"),
        pct(F.col("loyal"), F.col("returning")).alias("loyalty"))
    r_adj = -base * F.col("retention") / 100.0
    l_adj = -base * F.col("loyalty") / 100.0
    steps = [(1, "base", F.lit(base)), (2, "retention_adjustment", r_adj), (3, "loyalty_adjustment", l_adj),
             (4, "total", F.lit(base) + r_adj + l_adj)]
    cells = [F.struct(F.lit(order).alias("step_order"), F.lit(step).alias("step"),
                      value.cast("double").alias("value")) for order, step, value in steps]
    return row.select(F.inline(F.array(*cells)))


# DuckDB statements stating the same results over the raw tables.


def _retention_sql(keys: str, where: str = "TRUE") -> str:
    return f"""SELECT {keys}, count(*) AS n,
  100.0 * count(*) FILTER (previous_donation = 'Yes') / count(*) AS retention_rate
FROM featured WHERE {where} GROUP BY {keys}"""


RETENTION_OVERVIEW_SQL = featured_cte("""
SELECT count(*) AS total, count(*) FILTER (previous_donation = 'Yes') AS returning,
  count(*) FILTER (previous_donation = 'No') AS new,
  coalesce(100.0 * count(*) FILTER (previous_donation = 'Yes') / nullif(count(*), 0), 0) AS returning_pct,
  coalesce(100.0 * count(*) FILTER (previous_donation = 'No') / nullif(count(*), 0), 0) AS new_pct
FROM featured""")

RETURNING_VS_NEW_SQL = featured_cte("""
, r AS (SELECT previous_donation, count(*) AS n FROM featured WHERE previous_donation IN ('Yes', 'No') GROUP BY 1)
SELECT previous_donation, n, 100.0 * n / sum(n) OVER () AS pct FROM r WHERE (SELECT count(*) FROM r) = 2""")

RETENTION_BY_CAMPAIGN_TYPE_SQL = featured_cte(_retention_sql("campaign_type", "campaign_type IS NOT NULL"))

RETENTION_BY_YEAR_SQL = featured_cte(f"""
SELECT year, n, retention_rate, retention_rate >= 50 AS meets_target FROM ({_retention_sql("year", "year IS NOT NULL")})""")

RETENTION_BY_ELIGIBILITY_SQL = featured_cte(f"""
, r AS ({_retention_sql("eligibility")})
SELECT eligibility, n, retention_rate,
  (SELECT retention_rate FROM r WHERE eligibility = 'Eligible')
  - (SELECT retention_rate FROM r WHERE eligibility = 'Ineligible') AS gap_points FROM r""")

RETENTION_BENCHMARK_SQL = featured_cte("""
, r AS (SELECT coalesce(100.0 * count(*) FILTER (previous_donation = 'Yes') / nullif(count(*), 0), 0) AS retention_rate FROM featured)
SELECT retention_rate, 45.0 AS benchmark, retention_rate - 45.0 AS difference,
  CASE WHEN retention_rate < 30 THEN 'low' WHEN retention_rate > 50 THEN 'high' ELSE 'average' END AS band FROM r""")

RETENTION_BY_AGE_GROUP_SQL = featured_cte(f"""
, r AS ({_retention_sql("age_group, age_group_order", "age_group IS NOT NULL")})
SELECT age_group, age_group_order, n, retention_rate,
  row_number() OVER (ORDER BY retention_rate DESC, age_group_order) = 1 AS is_best FROM r""")

RETENTION_BY_GENDER_SQL = featured_cte(f"""
, r AS ({_retention_sql("gender", "gender IS NOT NULL")})
, m AS (SELECT (SELECT retention_rate FROM r WHERE gender = 'Male') AS male,
               (SELECT retention_rate FROM r WHERE gender = 'Female') AS female)
SELECT gender, n, retention_rate, abs(male - female) AS gap_points,
  CASE WHEN male IS NOT NULL AND female IS NOT NULL THEN CASE WHEN male > female THEN 'Male' ELSE 'Female' END END AS leader
FROM r, m""")

RETENTION_BY_EDUCATION_SQL = featured_cte(_retention_sql("education", "education IS NOT NULL"))

RETENTION_TOP_LOCATIONS_SQL = featured_cte(f"""
, r AS ({_retention_sql("district")})
, big AS (SELECT * FROM r ORDER BY n DESC, district LIMIT 10)
SELECT district, n, retention_rate, CAST(rk AS INTEGER) AS rank, rk = 1 AS is_best FROM (
  SELECT *, row_number() OVER (ORDER BY retention_rate DESC, district) AS rk FROM big)""")

RETENTION_TOP_NEIGHBORHOODS_SQL = featured_cte(f"""
, r AS ({_retention_sql("neighborhood")})
, big AS (SELECT * FROM r ORDER BY n DESC, neighborhood LIMIT 10)
SELECT neighborhood, n, retention_rate, CAST(rk AS INTEGER) AS rank, rk = 1 AS is_best FROM (
  SELECT *, row_number() OVER (ORDER BY retention_rate DESC, neighborhood) AS rk FROM big)""")

RETENTION_TWO_FACTOR_SQL = featured_cte(f"""
, r AS (SELECT *, gender || ' - ' || age_group AS label FROM ({_retention_sql("gender, age_group", "gender IS NOT NULL AND age_group IS NOT NULL")}))
SELECT gender, age_group, label, n, retention_rate,
  row_number() OVER (ORDER BY retention_rate DESC, label) = 1 AS is_highest,
  row_number() OVER (ORDER BY retention_rate ASC, label) = 1 AS is_lowest FROM r""")

_ENGAGEMENT_SQL = """
, c AS (SELECT count(*) AS total, count(*) FILTER (previous_donation = 'Yes') AS n_returning,
          count(*) FILTER (previous_donation = 'No') AS n_new,
          count(*) FILTER (previous_donation = 'Yes' AND eligibility = 'Eligible') AS loyal,
          count(*) FILTER (previous_donation = 'Yes' AND eligibility = 'Ineligible') AS potential_reactivation,
          count(*) FILTER (previous_donation = 'No' AND eligibility = 'Eligible') AS new_qualified,
          count(*) FILTER (previous_donation = 'No' AND eligibility = 'Ineligible') AS lost_opportunity
        FROM featured)"""

ENGAGEMENT_MATRIX_SQL = featured_cte(_ENGAGEMENT_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS segment, {s} AS n, coalesce(100.0 * {s} / nullif(total, 0), 0) AS pct FROM c"
    for s in ("loyal", "potential_reactivation", "new_qualified", "lost_opportunity")))

ENGAGEMENT_RATES_SQL = featured_cte(_ENGAGEMENT_SQL + """
SELECT coalesce(100.0 * loyal / nullif(n_returning, 0), 0) AS loyalty,
  coalesce(100.0 * new_qualified / nullif(n_new, 0), 0) AS qualification,
  coalesce(100.0 * potential_reactivation / nullif(n_returning, 0), 0) AS reactivation FROM c""")

LIFETIME_VALUE_SQL = featured_cte(_ENGAGEMENT_SQL + """
, v AS (SELECT coalesce(100.0 * n_returning / nullif(total, 0), 0) AS retention,
          coalesce(100.0 * loyal / nullif(n_returning, 0), 0) AS loyalty FROM c)
SELECT 1 AS step_order, 'base' AS step, 12.5 AS value FROM v
UNION ALL SELECT 2, 'retention_adjustment', -12.5 * retention / 100 FROM v
UNION ALL SELECT 3, 'loyalty_adjustment', -12.5 * loyalty / 100 FROM v
UNION ALL SELECT 4, 'total', 12.5 - 12.5 * retention / 100 - 12.5 * loyalty / 100 FROM v""")
