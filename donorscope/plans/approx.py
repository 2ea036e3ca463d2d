"""Approximate reports for very large inputs.

* Distinct donors per campaign: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation; fixed-size sketches are merged across tasks, so memory does not
  grow with the number of donors.
* Age quartiles per district: ``percentile_approx`` (a mergeable quantile summary) with a
  rank error of at most m / accuracy, far inside the 1% allowance.
* Top neighborhoods: the per-neighborhood counts are one hash aggregate with map-side
  combining, so only (neighborhood, partial count) pairs cross the shuffle; with a
  bounded set of neighborhoods the counts are exact, which is within any allowance, at
  the cost of a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.operators.stats import top_k
from donorscope.plans.forms import featured_cte


def approx_distinct_donors_by_campaign(featured: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct donor ids per campaign."""
    rows = featured.where(F.col("campaign").isNotNull() & F.col("donor_id").isNotNull())
    return rows.groupBy("campaign").agg(F.approx_count_distinct("donor_id", rsd).cast("long").alias("donors_estimate"))


def approx_age_quartiles_by_district(featured: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per district (ages present in the data) with the exact count."""
    rows = featured.where(F.col("age").isNotNull() & F.col("district").isNotNull())
    q = F.percentile_approx(F.col("age").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("district").agg(F.count(F.lit(1)).alias("m"), q.alias("_q"))
            .select("district", "m", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_top_neighborhoods(featured: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent neighborhoods with their counts and rank."""
    return top_k(featured, "neighborhood", k, "n_estimate").select("neighborhood", "n_estimate", "rank")


# Exact counterparts, as a yardstick for the estimates.

EXACT_DISTINCT_DONORS_BY_CAMPAIGN_SQL = featured_cte("""
SELECT campaign, count(DISTINCT donor_id) AS donors FROM featured
WHERE campaign IS NOT NULL AND donor_id IS NOT NULL GROUP BY campaign""")

APPROX_TOP_NEIGHBORHOODS_SQL = featured_cte("""
SELECT neighborhood, n_estimate, CAST(rank AS INTEGER) AS rank FROM (
  SELECT neighborhood, count(*) AS n_estimate, row_number() OVER (ORDER BY count(*) DESC, neighborhood) AS rank
  FROM featured WHERE neighborhood IS NOT NULL GROUP BY neighborhood) WHERE rank <= 10""")
