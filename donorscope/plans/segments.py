"""Reports over a labelled segmentation table (one row per record, ``cluster`` given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.ml.segmentation import CATEGORY_FEATURES, MEAN_FEATURES
from donorscope.operators.stats import share, unpivot_columns


def cluster_sizes(segmented: DataFrame) -> DataFrame:
    """Records per cluster and their share of all records."""
    return share(segmented, [], "cluster", zero_fill=False).select("cluster", "n", "pct")


def cluster_profiles(segmented: DataFrame) -> DataFrame:
    """Per cluster and feature: mean of numeric/boolean features, mode of the others."""
    aggs = [F.avg(F.col(c).cast("int").cast("double") if c in schema.FLAGS else F.col(c).cast("double")).alias(c)
            for c in MEAN_FEATURES]
    aggs += [F.mode(F.col(c), True).alias(c) for c in CATEGORY_FEATURES]
    row = segmented.groupBy("cluster").agg(*aggs)
    means = unpivot_columns(row, ["cluster"], MEAN_FEATURES, "feature", "mean_value", "double") \
        .withColumn("mode_value", F.lit(None).cast("string"))
    modes = unpivot_columns(row, ["cluster"], CATEGORY_FEATURES, "feature", "mode_value", "string") \
        .withColumn("mean_value", F.lit(None).cast("double"))
    return means.unionByName(modes).select("cluster", "feature", "mean_value", "mode_value")


def cluster_numeric_stats(segmented: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and exact median per cluster of each numeric feature (display coordinates excluded)."""
    long = unpivot_columns(segmented, ["cluster"], features or ["age", "health_risk_score"], "feature", "value", "double")
    return (long.groupBy("cluster", "feature")
            .agg(F.avg("value").alias("mean"), F.median("value").alias("median")))


def cluster_category_shares(segmented: DataFrame) -> DataFrame:
    """Percentage of each non-NULL value of each categorical and flag feature within each cluster."""
    features = CATEGORY_FEATURES + schema.FLAGS
    long = unpivot_columns(segmented, ["cluster"], features, "feature", "value", "string") \
        .where(F.col("value").isNotNull())
    return share(long, ["cluster", "feature"], "value", zero_fill=False) \
        .select("cluster", "feature", "value", "n", "pct")


def cluster_outcome_rates(segmented: DataFrame) -> DataFrame:
    """Eligibility and donation-history percentages per cluster, zero-filled over observed values.

    Both outcomes are read in one pass (unpivoted), each with its own observed values.
    """
    long = unpivot_columns(segmented, ["cluster"], ["eligibility", "previous_donation"], "outcome", "value",
                           "string").where(F.col("value").isNotNull())
    return share(long, ["cluster", "outcome"], "value", domain_by=["outcome"]) \
        .select("cluster", "outcome", "value", "n", "pct")


def cluster_vs_overall(segmented: DataFrame) -> DataFrame:
    """Eligibility mix of every cluster beside the overall mix (each row counted under both labels)."""
    labels = F.array(F.concat(F.lit("Cluster "), F.col("cluster").cast("string")), F.lit("Overall"))
    rows = (segmented.where(F.col("eligibility").isNotNull())
            .select(F.explode(labels).alias("group_label"), "eligibility"))
    return share(rows, ["group_label"], "eligibility").select("group_label", "eligibility", "n", "pct")


def cluster_feature_means(segmented: DataFrame) -> DataFrame:
    """Long-form means per cluster of age, risk score and the 0/1 encoded columns."""
    encoded = segmented.select(
        "cluster", F.col("age").cast("double").alias("age"),
        F.col("health_risk_score").cast("double").alias("health_risk_score"),
        F.when(F.col("gender") == "Male", 1.0).when(F.col("gender") == "Female", 0.0).alias("gender_male"),
        *[F.col(f).cast("int").cast("double").alias(f) for f in schema.FLAGS],
        F.when(F.col("previous_donation") == "Yes", 1.0).when(F.col("previous_donation") == "No", 0.0)
        .alias("previous_donation"),
        F.when(F.col("eligibility") == "Eligible", 1.0).otherwise(0.0).alias("eligible"))
    features = ["age", "health_risk_score", "gender_male", *schema.FLAGS, "previous_donation", "eligible"]
    row = encoded.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in features])
    return unpivot_columns(row, ["cluster"], features, "feature", "mean", "double")


def cluster_samples(segmented: DataFrame, n: int = 5, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Up to n records per cluster: those with the smallest seeded hash of their key.

    ``row_number() <= n`` over the cluster window becomes a partial ``WindowGroupLimit``
    before the shuffle, so a large cluster sends at most n rows per task onwards.
    """
    window = Window.partitionBy("cluster").orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
    return (segmented.select(key, "cluster").withColumn("_r", F.row_number().over(window))
            .where(F.col("_r") <= n).select(key, "cluster"))


# DuckDB statements stating the same results over segmented_donors.


def _flag_num(f: str) -> str:
    return f"CAST(CAST({f} AS INTEGER) AS DOUBLE)"


CLUSTER_SIZES_SQL = """
SELECT cluster, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM segmented_donors GROUP BY cluster"""

CLUSTER_PROFILES_SQL = "\nUNION ALL\n".join(
    [f"""SELECT cluster, '{c}' AS feature, avg({_flag_num(c) if c in schema.FLAGS else f"CAST({c} AS DOUBLE)"}) AS mean_value,
  CAST(NULL AS VARCHAR) AS mode_value FROM segmented_donors GROUP BY cluster""" for c in MEAN_FEATURES]
    + [f"""SELECT s.cluster, '{c}', CAST(NULL AS DOUBLE),
  (SELECT {c} FROM segmented_donors t WHERE t.cluster = s.cluster AND {c} IS NOT NULL
   GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
FROM (SELECT DISTINCT cluster FROM segmented_donors) s""" for c in CATEGORY_FEATURES])

CLUSTER_NUMERIC_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT cluster, '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean,
  quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median FROM segmented_donors GROUP BY cluster"""
    for c in ["age", "health_risk_score"])

CLUSTER_CATEGORY_SHARES_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT cluster, '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM segmented_donors"
    for c in CATEGORY_FEATURES + schema.FLAGS) + """)
SELECT cluster, feature, value, count(*) AS n,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cluster, feature) AS pct
FROM long WHERE value IS NOT NULL GROUP BY cluster, feature, value"""

CLUSTER_OUTCOME_RATES_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH c AS (SELECT DISTINCT cluster FROM segmented_donors WHERE {o} IS NOT NULL),
       v AS (SELECT DISTINCT {o} AS value FROM segmented_donors WHERE {o} IS NOT NULL),
       k AS (SELECT cluster, {o} AS value, count(*) AS n FROM segmented_donors WHERE {o} IS NOT NULL GROUP BY ALL),
       g AS (SELECT c.cluster, '{o}' AS outcome, v.value, CAST(coalesce(k.n, 0) AS BIGINT) AS n
             FROM c CROSS JOIN v LEFT JOIN k ON k.cluster = c.cluster AND k.value = v.value)
  SELECT cluster, outcome, value, n, 100.0 * n / sum(n) OVER (PARTITION BY cluster) AS pct FROM g)"""
    for o in ("eligibility", "previous_donation"))

CLUSTER_VS_OVERALL_SQL = """
WITH r AS (SELECT 'Cluster ' || CAST(cluster AS VARCHAR) AS group_label, eligibility FROM segmented_donors
           UNION ALL SELECT 'Overall', eligibility FROM segmented_donors),
g AS (SELECT DISTINCT group_label FROM r WHERE eligibility IS NOT NULL),
v AS (SELECT DISTINCT eligibility FROM r WHERE eligibility IS NOT NULL),
k AS (SELECT group_label, eligibility, count(*) AS n FROM r WHERE eligibility IS NOT NULL GROUP BY ALL),
x AS (SELECT g.group_label, v.eligibility, CAST(coalesce(k.n, 0) AS BIGINT) AS n
      FROM g CROSS JOIN v LEFT JOIN k ON k.group_label = g.group_label AND k.eligibility = v.eligibility)
SELECT group_label, eligibility, n, 100.0 * n / sum(n) OVER (PARTITION BY group_label) AS pct FROM x"""

_ENCODED = {
    "age": "CAST(age AS DOUBLE)", "health_risk_score": "CAST(health_risk_score AS DOUBLE)",
    "gender_male": "CASE gender WHEN 'Male' THEN 1.0 WHEN 'Female' THEN 0.0 END",
    **{f: _flag_num(f) for f in schema.FLAGS},
    "previous_donation": "CASE previous_donation WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END",
    "eligible": "CASE WHEN eligibility = 'Eligible' THEN 1.0 ELSE 0.0 END",
}

CLUSTER_FEATURE_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT cluster, '{name}' AS feature, avg({expr}) AS mean FROM segmented_donors GROUP BY cluster"
    for name, expr in _ENCODED.items())

# Exact mean silhouette over all pairs, in the saved display coordinates.
SILHOUETTE_SCORE_SQL = """
WITH p AS (SELECT record_id, pca_1 AS x, pca_2 AS y, pca_3 AS z, cluster AS c FROM segmented_donors),
sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
sums AS (
  SELECT a.record_id, a.c AS own, b.c AS other,
         sum(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS s
  FROM p a JOIN p b ON a.record_id <> b.record_id GROUP BY a.record_id, a.c, b.c),
per_point AS (
  SELECT p.record_id, p.c,
    (SELECT n FROM sizes WHERE sizes.c = p.c) AS n_own,
    coalesce((SELECT s FROM sums WHERE sums.record_id = p.record_id AND sums.other = p.c), 0) AS s_own,
    (SELECT min(sums.s / sizes.n) FROM sums JOIN sizes ON sizes.c = sums.other
     WHERE sums.record_id = p.record_id AND sums.other <> p.c) AS b
  FROM p),
scored AS (
  SELECT CASE WHEN n_own <= 1 OR b IS NULL THEN 0.0
              WHEN greatest(s_own / (n_own - 1), b) = 0 THEN 0.0
              ELSE (b - s_own / (n_own - 1)) / greatest(s_own / (n_own - 1), b) END AS s
  FROM per_point)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN 0.0 ELSE (SELECT avg(s) FROM scored) END AS silhouette,
  (SELECT count(*) FROM p) AS n_rows, CAST((SELECT count(*) FROM sizes) AS INTEGER) AS n_clusters
"""
