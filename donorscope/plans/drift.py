"""How far the people who ask for self-screening differ from the forms that the eligibility model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.ml.screening import request_features
from donorscope.plans.forms import featured_cte, sql_list, sql_strip

COMPARED = ["gender", "age_group", "previous_donation", *schema.FLAGS]


def _value_shares(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, feature, value): its share of the rows with these keys, a missing value as ''.

    Rows are first counted by the combination of all their values. There are at most some ten
    thousand combinations, so taking them apart by feature costs little however many rows there are.
    """
    combinations = rows.groupBy(*keys, *COMPARED).agg(F.count(F.lit(1)).alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value")) for c in COMPARED])
    counts = combinations.select(*keys, "n", F.inline(values)).groupBy(*keys, "feature", "value").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys, "feature"))
    return counts.select(*keys, "feature", "value", total.alias("total"), (F.col("n") / total).alias("share"))


def request_drift(requests: DataFrame, featured: DataFrame) -> DataFrame:
    """Per month of requests and feature, the share of requests that would have to change to look like the forms.

    That is half the sum of the absolute differences of all shares, or the sum of what the
    requests have in excess. NULL without forms to compare with. What the forms look like is
    one row per feature, so it is broadcast.
    """
    asked = request_features(requests, keep=["requested_at"]).select(
        F.date_format("requested_at", "yyyy-MM").alias("month"), "gender", "age_group", "previous_donation",
        *[F.col(f"{f}_flag").alias(f) for f in schema.FLAGS])
    shares = _value_shares(asked, ["month"])
    learned = _value_shares(featured, []).groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "share"))).alias("learned"))
    excess = F.greatest(F.col("share") - F.coalesce(F.try_element_at("learned", F.col("value")), F.lit(0.0)), F.lit(0.0))
    return (shares.join(F.broadcast(learned), "feature", "left").groupBy("month", "feature")
            .agg(F.max("total").alias("n_requests"), F.sum(F.when(F.col("learned").isNotNull(), excess)).alias("drift")))


# A DuckDB statement stating the same result over the raw tables.

_BANDS_SQL = " ".join(f"WHEN age >= {low} AND age < {high} THEN '{label}'"
                      for low, high, label in zip(schema.AGE_EDGES, schema.AGE_EDGES[1:], schema.AGE_LABELS))


def _values_sql(table: str, keys: str) -> str:
    return " UNION ALL ".join(f"SELECT {keys}'{c}' AS feature, coalesce(CAST({c} AS VARCHAR), '') AS value FROM {table}" for c in COMPARED)


REQUEST_DRIFT_SQL = featured_cte(f""", q AS (
  SELECT DISTINCT request_id, strftime(requested_at, '%Y-%m') AS month,
    CASE WHEN sexe IN ({sql_list(schema.MALE_TOKENS)}) THEN 'Male' WHEN sexe IN ({sql_list(schema.FEMALE_TOKENS)}) THEN 'Female' END AS gender,
    CASE {_BANDS_SQL} END AS age_group,
    CASE WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_YES_TOKENS)}) THEN 'Yes'
         WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_NO_TOKENS)}) THEN 'No' ELSE 'Unknown' END AS previous_donation,
    {", ".join(f"coalesce({raw} IN ({sql_list(schema.REQUEST_TRUE_TOKENS)}), false) AS {flag}" for flag, raw in schema.HEALTH_FLAGS.items())}
  FROM eligibility_requests),
qv AS ({_values_sql('q', 'month, ')}), fv AS ({_values_sql('featured', '')}),
months AS (SELECT month, count(*) AS n FROM q GROUP BY month),
known AS (SELECT feature, value FROM qv UNION SELECT feature, value FROM fv),
qc AS (SELECT month, feature, value, count(*) AS c FROM qv GROUP BY ALL), fc AS (SELECT feature, value, count(*) AS c FROM fv GROUP BY ALL)
SELECT m.month, k.feature, m.n AS n_requests,
  sum(abs(coalesce(qc.c, 0) / m.n - coalesce(fc.c, 0) / nullif((SELECT count(*) FROM featured), 0))) / 2 AS drift
FROM months m CROSS JOIN known k LEFT JOIN qc ON qc.month = m.month AND qc.feature = k.feature AND qc.value = k.value
LEFT JOIN fc ON fc.feature = k.feature AND fc.value = k.value
GROUP BY m.month, k.feature, m.n""")
