"""Time trends and blood-type reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope.operators.stats import top_k
from donorscope.plans.forms import featured_cte, sql_strip


def daily_donations(featured: DataFrame) -> DataFrame:
    """Forms per calendar day (days without forms have no row)."""
    return featured.where(F.col("form_date").isNotNull()).groupBy("form_date") \
        .agg(F.count(F.lit(1)).alias("n"))


def _month_name(month) -> F.Column:
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def monthly_donations(featured: DataFrame) -> DataFrame:
    """Forms per month of the year, all years pooled, with the English month name."""
    counts = featured.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month", _month_name(F.col("month")).alias("month_name"), "n")


def peak_month(featured: DataFrame) -> DataFrame:
    """The busiest month of the year; the earliest month wins a tie."""
    return monthly_donations(featured).orderBy(F.col("n").desc(), F.col("month").asc()).limit(1)


def peak_weekday(featured: DataFrame) -> DataFrame:
    """The busiest weekday; ties go to the earlier day, Monday first."""
    dated = featured.where(F.col("form_date").isNotNull())
    counts = dated.groupBy(F.dayofweek("form_date").alias("_dow")).agg(F.count(F.lit(1)).alias("n"))
    monday_first = (F.col("_dow") + 5) % 7
    return (counts.orderBy(F.col("n").desc(), monday_first.asc()).limit(1)
            .select(F.date_format(F.make_date(F.lit(2023), F.lit(1), F.col("_dow")), "EEEE").alias("weekday"), "n"))


def year_over_year_growth(featured: DataFrame) -> DataFrame:
    """Percent change in forms between the last two years present (adjacent or not)."""
    yearly = featured.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    ranked = yearly.withColumn("_r", F.row_number().over(Window.orderBy(F.col("year").desc())))
    row = ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_forms"),
        F.max(F.when(F.col("_r") == 1, F.col("year"))).alias("last_year"),
        F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("n_last"),
        F.max(F.when(F.col("_r") == 2, F.col("year"))).alias("prev_year"),
        F.max(F.when(F.col("_r") == 2, F.col("n"))).alias("n_prev"),
    )
    growth = F.try_divide(100.0 * (F.col("n_last") - F.col("n_prev")), F.col("n_prev").cast("double"))
    return row.withColumn("growth_pct", growth)


def blood_type_distribution(featured: DataFrame) -> DataFrame:
    """Forms per blood type ('Unknown' for NULL) with its rhesus and ABO group."""
    blood = F.coalesce(F.col("blood_type"), F.lit("Unknown"))
    counts = featured.groupBy(blood.alias("blood_type")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("blood_type", fx.rhesus(F.col("blood_type")).alias("rhesus"),
                         fx.abo_group(F.col("blood_type")).alias("abo_group"), "n")


def abo_distribution(featured: DataFrame) -> DataFrame:
    """Forms per ABO group."""
    return featured.groupBy("abo_group").agg(F.count(F.lit(1)).alias("n"))


def top_phenotypes(featured: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent phenotype antigen tokens, counting every occurrence."""
    tokens = (featured.where(F.col("phenotype").isNotNull())
              .select(F.explode(F.split(F.col("phenotype"), ",")).alias("_raw"))
              .select(fx.strip_unicode(F.col("_raw")).alias("token"))
              .where(F.col("token") != ""))
    return top_k(tokens, "token", k).select("token", "n", "rank")


# DuckDB statements stating the same results over the raw tables.

DAILY_DONATIONS_SQL = featured_cte("""
SELECT form_date, count(*) AS n FROM featured WHERE form_date IS NOT NULL GROUP BY form_date""")

MONTHLY_DONATIONS_SQL = featured_cte("""
SELECT month, strftime(make_date(2000, month, 1), '%B') AS month_name, count(*) AS n
FROM featured WHERE month IS NOT NULL GROUP BY month""")

PEAK_MONTH_SQL = featured_cte("""
SELECT month, strftime(make_date(2000, month, 1), '%B') AS month_name, count(*) AS n
FROM featured WHERE month IS NOT NULL GROUP BY month ORDER BY n DESC, month LIMIT 1""")

PEAK_WEEKDAY_SQL = featured_cte("""
SELECT dayname(form_date) AS weekday, count(*) AS n FROM featured WHERE form_date IS NOT NULL
GROUP BY weekday, isodow(form_date) ORDER BY n DESC, isodow(form_date) LIMIT 1""")

YEAR_OVER_YEAR_GROWTH_SQL = featured_cte("""
, y AS (SELECT year, count(*) AS n FROM featured WHERE year IS NOT NULL GROUP BY year)
, r AS (SELECT *, row_number() OVER (ORDER BY year DESC) AS rk FROM y)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_forms,
  max(year) FILTER (rk = 1) AS last_year, max(n) FILTER (rk = 1) AS n_last,
  max(year) FILTER (rk = 2) AS prev_year, max(n) FILTER (rk = 2) AS n_prev,
  100.0 * (max(n) FILTER (rk = 1) - max(n) FILTER (rk = 2)) / max(n) FILTER (rk = 2) AS growth_pct
FROM r""")

BLOOD_TYPE_DISTRIBUTION_SQL = featured_cte("""
SELECT coalesce(blood_type, 'Unknown') AS blood_type, min(rhesus) AS rhesus, min(abo_group) AS abo_group,
  count(*) AS n FROM featured GROUP BY 1""")

ABO_DISTRIBUTION_SQL = featured_cte("SELECT abo_group, count(*) AS n FROM featured GROUP BY abo_group")

TOP_PHENOTYPES_SQL = featured_cte(f"""
, t AS (SELECT {sql_strip("tok")} AS token
        FROM featured, unnest(string_split(phenotype, ',')) AS u(tok) WHERE phenotype IS NOT NULL)
SELECT token, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT token, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, token) AS rank
  FROM t WHERE token <> '' GROUP BY token)
WHERE rank <= 10""")
