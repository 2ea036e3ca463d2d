"""Donor-level reports: visit frequency, yearly cohort retention and the way from first to second donation.

The form-level retention reports count forms whose donor says they gave before; these
follow donor ids across forms instead. A donor with very many forms is harmless: forms
are first reduced to distinct (donor, year) pairs by a partial/final aggregate, so each
donor carries at most one row per year into the per-donor steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.operators.stats import pct
from donorscope.plans.forms import featured_cte, sql_strip
from donorscope.plans.registry import donor_forms


def donor_visit_frequency(featured: DataFrame) -> DataFrame:
    """How many donors filled 1, 2, 3, ... forms, and their share of known donors."""
    per_donor = (featured.where(F.col("donor_id").isNotNull()).groupBy("donor_id")
                 .agg(F.count(F.lit(1)).alias("forms")))
    counts = per_donor.groupBy(F.col("forms").cast("long").alias("forms")).agg(F.count(F.lit(1)).alias("donors"))
    return counts.withColumn("pct", pct(F.col("donors"), F.sum("donors").over(Window.partitionBy())))


def cohort_retention(featured: DataFrame) -> DataFrame:
    """Per first year of a donor: donors, those with a form the next year, and their share.

    The share is NULL for the last year in the data, whose next year is still to come.
    """
    years = featured.where(F.col("donor_id").isNotNull() & F.col("year").isNotNull()) \
        .select("donor_id", "year").distinct()
    first = years.groupBy("donor_id").agg(F.min("year").alias("cohort_year"), F.max("year").alias("_last_year"))
    returned = (years.join(first.drop("_last_year"), "donor_id")
                .where(F.col("year") == F.col("cohort_year") + 1).select("donor_id").distinct()
                .withColumn("_returned", F.lit(1)))
    flagged = first.join(returned, "donor_id", "left")
    return (flagged.groupBy("cohort_year")
            .agg(F.count(F.lit(1)).alias("donors"), F.count(F.col("_returned")).alias("returned_next_year"),
                 F.max("_last_year").alias("_last_year"))
            .withColumn("_last_year", F.max("_last_year").over(Window.partitionBy()))
            .withColumn("return_rate", F.when(F.col("cohort_year") < F.col("_last_year"), pct(F.col("returned_next_year"), F.col("donors"))))
            .drop("_last_year"))


def first_to_second_donation(featured: DataFrame, days: int = 365) -> DataFrame:
    """Per campaign: the new donors it won, and how many of them donated again within ``days``, where and how soon.

    A new donor's first form is cleared and says that they never gave before. Only donors won at
    least ``days`` before the last form are followed, as the others could still return in time.
    Forms are first reduced to one row per donor and day.
    """
    dated = donor_forms(featured).where(F.col("form_date").isNotNull())
    form = F.struct("form_ts", "form_id", "form_date", "campaign", "previous_donation", "eligibility")
    visits = dated.groupBy("donor_id", "form_date").agg(
        F.min(form).alias("form"), F.min(F.when(F.col("eligibility") == "Eligible", form)).alias("donation"))
    visits = visits.withColumn("first", F.min("form").over(Window.partitionBy("donor_id")))
    donors = visits.groupBy("donor_id").agg(
        F.min("first").alias("first"), F.min(F.when(F.col("form_date") > F.col("first.form_date"), F.col("donation"))).alias("second"))
    new = donors.where((F.col("first.previous_donation") == "No") & (F.col("first.eligibility") == "Eligible"))
    last_day = dated.agg(F.max("form_date")).scalar()
    wait = F.date_diff("second.form_date", "first.form_date")
    new = (new.select(F.col("first.campaign").alias("campaign"), F.col("second.campaign").alias("second_campaign"), wait.alias("wait"),
                      (F.date_diff(last_day, F.col("first.form_date")) >= days).alias("followed"))
           .withColumn("returned", F.col("followed") & F.coalesce(F.col("wait") <= days, F.lit(False))))
    return (new.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("new_donors"), F.count_if("followed").alias("followed"), F.count_if("returned").alias("returned"),
        F.count_if(F.col("returned") & (F.col("second_campaign") == F.col("campaign"))).alias("returned_here"),
        F.median(F.when(F.col("returned"), F.col("wait"))).alias("median_days"))
        .select("campaign", "new_donors", "followed", "returned", "returned_here",
                pct(F.col("returned"), F.col("followed")).alias("return_rate"), "median_days"))


# DuckDB statements stating the same results over the raw tables.

DONOR_VISIT_FREQUENCY_SQL = featured_cte("""
, d AS (SELECT donor_id, count(*) AS forms FROM featured WHERE donor_id IS NOT NULL GROUP BY donor_id)
SELECT forms, count(*) AS donors, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM d GROUP BY forms""")

COHORT_RETENTION_SQL = featured_cte("""
, y AS (SELECT DISTINCT donor_id, year FROM featured WHERE donor_id IS NOT NULL AND year IS NOT NULL)
, f AS (SELECT donor_id, min(year) AS cohort_year FROM y GROUP BY donor_id)
SELECT f.cohort_year, count(*) AS donors,
  count(*) FILTER (EXISTS (SELECT 1 FROM y WHERE y.donor_id = f.donor_id AND y.year = f.cohort_year + 1))
    AS returned_next_year,
  CASE WHEN f.cohort_year < (SELECT max(year) FROM y) THEN 100.0 * count(*) FILTER (EXISTS (SELECT 1 FROM y WHERE y.donor_id = f.donor_id AND y.year = f.cohort_year + 1))
    / count(*) END AS return_rate
FROM f GROUP BY f.cohort_year""")

FIRST_TO_SECOND_DONATION_SQL = featured_cte(f"""
, d AS (SELECT * REPLACE ({sql_strip('donor_id')} AS donor_id) FROM featured WHERE form_date IS NOT NULL AND {sql_strip('donor_id')} <> '')
, f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY form_ts, form_id) = 1)
, s AS (SELECT d.* FROM d JOIN f USING (donor_id) WHERE d.eligibility = 'Eligible' AND d.form_date > f.form_date
        QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY d.form_ts, d.form_id) = 1)
, n AS (SELECT f.campaign, s.campaign AS again_at, s.form_date - f.form_date AS wait, (SELECT max(form_date) FROM d) - f.form_date >= 365 AS followed
        FROM f LEFT JOIN s USING (donor_id) WHERE f.previous_donation = 'No' AND f.eligibility = 'Eligible')
SELECT campaign, count(*) AS new_donors, count(*) FILTER (followed) AS followed, count(*) FILTER (followed AND wait <= 365) AS returned,
  count(*) FILTER (followed AND wait <= 365 AND again_at = campaign) AS returned_here,
  coalesce(100.0 * count(*) FILTER (followed AND wait <= 365) / nullif(count(*) FILTER (followed), 0), 0) AS return_rate,
  median(wait) FILTER (followed AND wait <= 365) AS median_days
FROM n GROUP BY campaign""")
