"""Overview and demographic reports over the featured forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.operators.stats import pct, share, top_k
from donorscope.plans.forms import featured_cte


def overview_kpis(featured: DataFrame) -> DataFrame:
    """Form count and the eligible, male and repeat-donor rates over all forms."""
    n = F.count(F.lit(1))
    return featured.agg(
        n.alias("total_forms"),
        pct(F.count_if(F.col("eligibility") == "Eligible"), n).alias("eligible_rate"),
        pct(F.count_if(F.col("gender") == "Male"), n).alias("male_rate"),
        pct(F.count_if(F.col("previous_donation") == "Yes"), n).alias("repeat_rate"),
    )


def data_period(featured: DataFrame) -> DataFrame:
    """Earliest and latest form time with 'Mon YYYY' labels (all NULL without dates)."""
    bounds = featured.agg(F.min("form_ts").alias("first_form_ts"), F.max("form_ts").alias("last_form_ts"))
    return bounds.select(
        "first_form_ts", "last_form_ts",
        F.date_format("first_form_ts", "MMM yyyy").alias("first_label"),
        F.date_format("last_form_ts", "MMM yyyy").alias("last_label"),
    )


def age_histogram(featured: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-NULL ages in ``bins`` equal-width bins between the minimum and maximum.

    The maximum falls in the last bin; when all ages are equal there is one bin holding
    every row. The rows are read once, into counts per distinct age; the bounds, the
    binning and the empty bins are worked out on that small table.
    """
    per_age = (featured.where(F.col("age").isNotNull())
               .groupBy(F.col("age").cast("double").alias("age")).agg(F.count(F.lit(1)).alias("_c")))
    everywhere = Window.partitionBy()
    bounded = per_age.withColumn("lo", F.min("age").over(everywhere)).withColumn("hi", F.max("age").over(everywhere))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("age") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counts = bounded.groupBy(bin_of.alias("bin"), "lo", "hi").agg(F.sum("_c").alias("n"))
    grid = (counts.select("lo", "hi").distinct()
            .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.when(F.col("hi") == F.col("lo"), 0)
                                                       .otherwise(bins - 1))).alias("bin")))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (grid.join(counts.select("bin", "n"), on="bin", how="left")
            .select(F.col("bin"),
                    (F.col("lo") + F.col("bin") * step).alias("bin_start"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + F.col("bin") * step + step).alias("bin_end"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def gender_distribution(featured: DataFrame) -> DataFrame:
    """Count and share of each known gender."""
    return share(featured.where(F.col("gender").isNotNull()), [], "gender", zero_fill=False) \
        .select("gender", "n", "pct")


def age_gender_counts(featured: DataFrame) -> DataFrame:
    """Counts per age group and gender, zero-filled over the observed values."""
    rows = featured.where(F.col("age_group").isNotNull() & F.col("gender").isNotNull())
    return (share(rows, ["age_group", "age_group_order"], "gender")
            .select("age_group", "age_group_order", "gender", "n"))


def top_education(featured: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent education levels (exact text)."""
    return top_k(featured, "education", k).select("education", "n", "rank")


def top_professions(featured: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent professions (exact text)."""
    return top_k(featured, "profession", k).select("profession", "n", "rank")


# DuckDB statements stating the same results over the raw tables.

OVERVIEW_KPIS_SQL = featured_cte("""
SELECT count(*) AS total_forms,
  coalesce(100.0 * count(*) FILTER (eligibility = 'Eligible') / nullif(count(*), 0), 0) AS eligible_rate,
  coalesce(100.0 * count(*) FILTER (gender = 'Male') / nullif(count(*), 0), 0) AS male_rate,
  coalesce(100.0 * count(*) FILTER (previous_donation = 'Yes') / nullif(count(*), 0), 0) AS repeat_rate
FROM featured""")

DATA_PERIOD_SQL = featured_cte("""
SELECT min(form_ts) AS first_form_ts, max(form_ts) AS last_form_ts,
  strftime(min(form_ts), '%b %Y') AS first_label, strftime(max(form_ts), '%b %Y') AS last_label
FROM featured""")

AGE_HISTOGRAM_SQL = featured_cte("""
, ages AS (SELECT CAST(age AS DOUBLE) AS age FROM featured WHERE age IS NOT NULL)
, b AS (SELECT min(age) AS lo, max(age) AS hi FROM ages)
, binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE CAST(least(floor((age - b.lo) / ((b.hi - b.lo) / 20.0)), 19) AS INTEGER) END AS bin
  FROM ages, b)
, counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
  b.lo + g.bin * ((b.hi - b.lo) / 20.0) AS bin_start,
  CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + g.bin * ((b.hi - b.lo) / 20.0) + (b.hi - b.lo) / 20.0 END AS bin_end,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM b, (SELECT unnest(range(0, 20)) AS bin) g
LEFT JOIN counts c ON c.bin = g.bin
WHERE b.lo IS NOT NULL AND (b.hi <> b.lo OR g.bin = 0)""")

GENDER_DISTRIBUTION_SQL = featured_cte("""
SELECT gender, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM featured WHERE gender IS NOT NULL GROUP BY gender""")

AGE_GENDER_COUNTS_SQL = featured_cte("""
, rows AS (SELECT * FROM featured WHERE age_group IS NOT NULL AND gender IS NOT NULL)
, groups AS (SELECT DISTINCT age_group, age_group_order FROM rows)
, genders AS (SELECT DISTINCT gender FROM rows)
SELECT g.age_group, g.age_group_order, s.gender,
  CAST((SELECT count(*) FROM rows r WHERE r.age_group = g.age_group AND r.gender = s.gender) AS BIGINT) AS n
FROM groups g, genders s""")


def _top_sql(column: str, k: int = 10) -> str:
    return featured_cte(f"""
SELECT {column}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {column}, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {column} ASC) AS rank
  FROM featured WHERE {column} IS NOT NULL GROUP BY {column})
WHERE rank <= {k}""")


TOP_EDUCATION_SQL = _top_sql("education")
TOP_PROFESSIONS_SQL = _top_sql("profession")
