"""Health conditions and eligibility reports.

The per-condition reports read all ten flags in one aggregate (two ``count_if`` per flag)
and reshape the single result row into one row per condition, instead of one pass per
condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.operators.stats import grouped_rate, pct, rank_rows, share
from donorscope.plans.forms import featured_cte
from donorscope.plans.geography import share_sql


def _eligible() -> F.Column:
    return F.col("eligibility") == "Eligible"


def _per_condition(row: DataFrame, fields: list[str]) -> DataFrame:
    """Reshape a one-row aggregate with columns ``<field>__<flag>`` into rows per condition."""
    structs = [
        F.struct(F.lit(flag).alias("condition"),
                 *[F.col(f"{field}__{flag}").alias(field) for field in fields])
        for flag in schema.FLAGS
    ]
    return row.select(F.inline(F.array(*structs)))


def _condition_counts(featured: DataFrame) -> DataFrame:
    """n_with, n_without, eligible_with, eligible_without per condition (one row each)."""
    aggs: list[Column] = []
    for flag in schema.FLAGS:
        has = F.col(flag)
        aggs += [F.count_if(has).alias(f"n_with__{flag}"),
                 F.count_if(~has).alias(f"n_without__{flag}"),
                 F.count_if(has & _eligible()).alias(f"eligible_with__{flag}"),
                 F.count_if(~has & _eligible()).alias(f"eligible_without__{flag}")]
    row = featured.agg(*aggs)
    return _per_condition(row, ["n_with", "n_without", "eligible_with", "eligible_without"])


def eligibility_distribution(featured: DataFrame) -> DataFrame:
    """Count and percentage of forms per eligibility status."""
    return share(featured, [], "eligibility", zero_fill=False).select("eligibility", "n", "pct")


def eligibility_by_demographic(featured: DataFrame, dim: str) -> DataFrame:
    """Eligibility percentages within each value of ``dim`` (gender or age group)."""
    keys = [dim, "age_group_order"] if dim == "age_group" else [dim]
    rows = featured.where(F.col(dim).isNotNull())
    return share(rows, keys, "eligibility").select(*keys, "eligibility", "n", "pct")


def eligibility_by_age_group(featured: DataFrame) -> DataFrame:
    """Eligible and ineligible shares within each age group."""
    return eligibility_by_demographic(featured, "age_group")


def eligibility_by_gender(featured: DataFrame) -> DataFrame:
    """Eligible and ineligible shares within each gender."""
    return eligibility_by_demographic(featured, "gender")


def eligibility_by_condition(featured: DataFrame) -> DataFrame:
    """Cases and eligible rate per condition, ranked from the lowest rate."""
    counts = _condition_counts(featured)
    rates = counts.select(F.col("condition"), F.col("n_with").alias("cases"),
                          pct(F.col("eligible_with"), F.col("n_with")).alias("eligible_rate"))
    return rank_rows(rates, [F.col("eligible_rate").asc(), F.col("condition").asc()]) \
        .withColumn("rank", F.col("rank").cast("int"))


def eligibility_by_risk_score(featured: DataFrame) -> DataFrame:
    """Eligible rate per health risk score."""
    return grouped_rate(featured, ["health_risk_score"], _eligible(), "eligible_rate") \
        .select("health_risk_score", "n", "eligible_rate")


def condition_crosstab(featured: DataFrame) -> DataFrame:
    """Eligibility percentages with and without each condition.

    Grouping by eligibility (a handful of values) with two counts per flag gives every
    observed status for every (condition, has_condition) cell, zeros included.
    """
    aggs = []
    for flag in schema.FLAGS:
        aggs += [F.count_if(F.col(flag)).alias(f"{flag}__true"), F.count_if(~F.col(flag)).alias(f"{flag}__false")]
    by_status = featured.groupBy("eligibility").agg(*aggs)
    cells = [F.struct(F.lit(flag).alias("condition"), F.lit(has).alias("has_condition"),
                      F.col(f"{flag}__{str(has).lower()}").alias("n"))
             for flag in schema.FLAGS for has in (True, False)]
    long = by_status.select("eligibility", F.inline(F.array(*cells)))
    total = F.sum("n").over(Window.partitionBy("condition", "has_condition"))
    return (long.withColumn("_group_n", total).where(F.col("_group_n") > 0)
            .select("condition", "has_condition", "eligibility", F.col("n").cast("long").alias("n"),
                    pct(F.col("n"), F.col("_group_n")).alias("pct")))


def relative_risk(featured: DataFrame) -> DataFrame:
    """Eligible rate with each condition over the rate without it.

    rr is +Infinity when the rate without is 0 (both groups non-empty) and NULL when
    either group is empty; pct_change = (rr - 1) * 100 with the same special values.
    """
    counts = _condition_counts(featured)
    rate_with = F.when(F.col("n_with") > 0, 100.0 * F.col("eligible_with") / F.col("n_with"))
    rate_without = F.when(F.col("n_without") > 0, 100.0 * F.col("eligible_without") / F.col("n_without"))
    both = (F.col("n_with") > 0) & (F.col("n_without") > 0)
    rr = (F.when(~both, F.lit(None).cast("double"))
          .when(F.col("rate_without") == 0, F.lit(float("inf")))
          .otherwise(F.col("rate_with") / F.col("rate_without")))
    return (counts.select("condition", "n_with", "n_without",
                          rate_with.alias("rate_with"), rate_without.alias("rate_without"))
            .withColumn("rr", rr)
            .withColumn("pct_change", (F.col("rr") - 1.0) * 100.0))


def condition_correlation(featured: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of 0/1 flags (NULL for a constant flag).

    For 0/1 variables the correlation follows from the row count, the number of true
    values of each flag and of each pair, so one aggregate of 1 + 10 + 45 counts is
    enough; the 100 pairs are built from that single row.
    """
    flags = schema.FLAGS
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(f)).alias(f"s__{f}") for f in flags]
    aggs += [F.count_if(F.col(a) & F.col(b)).alias(f"p__{a}__{b}")
             for i, a in enumerate(flags) for b in flags[i + 1:]]
    row = featured.agg(*aggs)
    cells = []
    for i, a in enumerate(flags):
        for j, b in enumerate(flags):
            both = f"s__{a}" if a == b else (f"p__{a}__{b}" if i < j else f"p__{b}__{a}")
            cells.append(F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"),
                                  F.col(f"s__{a}").alias("sa"), F.col(f"s__{b}").alias("sb"),
                                  F.col(both).alias("sab")))
    long = row.select(F.col("n").cast("double").alias("n"), F.inline(F.array(*cells)))
    n, sa, sb, sab = (F.col(c).cast("double") for c in ("n", "sa", "sb", "sab"))
    var_a = n * sa - sa * sa
    var_b = n * sb - sb * sb
    corr = F.when((n > 0) & (var_a > 0) & (var_b > 0),
                  (n * sab - sa * sb) / F.sqrt(var_a * var_b))
    return long.select("flag_a", "flag_b", corr.alias("correlation"))


def condition_impact(featured: DataFrame, min_rows: int = 10) -> DataFrame:
    """Rates with and without each condition, their ratio and display-clamped copies.

    Fewer than ``min_rows`` forms give no rows. Empty groups have rate 0; the ratio is 1
    when the rate without is 0. Ranked from the lowest clamped ratio.
    """
    counts = _condition_counts(featured)
    # Flags are never NULL, so every condition's two groups together hold all forms.
    total = F.col("n_with") + F.col("n_without")
    rate_with = pct(F.col("eligible_with"), F.col("n_with"))
    rate_without = pct(F.col("eligible_without"), F.col("n_without"))
    rows = (counts.where(total >= min_rows)
            .select("condition", "n_with", "n_without", rate_with.alias("rate_with"),
                    rate_without.alias("rate_without"))
            .withColumn("ratio", F.when(F.col("rate_without") == 0, F.lit(1.0))
                        .otherwise(F.col("rate_with") / F.col("rate_without")))
            .withColumn("rate_with_shown", F.least(F.lit(95.0), F.greatest(F.lit(5.0), F.col("rate_with"))))
            .withColumn("rate_without_shown", F.least(F.lit(95.0), F.greatest(F.lit(5.0), F.col("rate_without"))))
            .withColumn("ratio_shown", F.least(F.lit(2.5), F.greatest(F.lit(0.4), F.col("ratio")))))
    return rank_rows(rows, [F.col("ratio_shown").asc(), F.col("condition").asc()]) \
        .withColumn("rank", F.col("rank").cast("int"))


# DuckDB statements stating the same results over the raw tables.


def _flag_union(select_for_flag) -> str:
    return "\nUNION ALL\n".join(select_for_flag(f) for f in schema.FLAGS)


ELIGIBILITY_DISTRIBUTION_SQL = featured_cte("""
SELECT eligibility, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM featured GROUP BY eligibility""")

_COND_COUNTS = _flag_union(lambda f: f"""SELECT '{f}' AS condition,
  count(*) FILTER ({f}) AS n_with, count(*) FILTER (NOT {f}) AS n_without,
  count(*) FILTER ({f} AND eligibility = 'Eligible') AS eligible_with,
  count(*) FILTER (NOT {f} AND eligibility = 'Eligible') AS eligible_without FROM featured""")

ELIGIBILITY_BY_CONDITION_SQL = featured_cte(f"""
, c AS ({_COND_COUNTS})
, r AS (SELECT condition, n_with AS cases,
          coalesce(100.0 * eligible_with / nullif(n_with, 0), 0) AS eligible_rate FROM c)
SELECT condition, cases, eligible_rate,
  CAST(row_number() OVER (ORDER BY eligible_rate, condition) AS INTEGER) AS rank FROM r""")

ELIGIBILITY_BY_RISK_SCORE_SQL = featured_cte("""
SELECT health_risk_score, count(*) AS n,
  100.0 * count(*) FILTER (eligibility = 'Eligible') / count(*) AS eligible_rate
FROM featured GROUP BY health_risk_score""")

CONDITION_CROSSTAB_SQL = featured_cte(f"""
, statuses AS (SELECT DISTINCT eligibility FROM featured)
, cells AS ({_flag_union(lambda f: f"SELECT '{f}' AS condition, {f} AS has_condition, eligibility FROM featured")})
, groups AS (SELECT condition, has_condition, count(*) AS g FROM cells GROUP BY ALL)
, counts AS (SELECT condition, has_condition, eligibility, count(*) AS n FROM cells GROUP BY ALL)
SELECT g.condition, g.has_condition, s.eligibility, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
  100.0 * coalesce(c.n, 0) / g.g AS pct
FROM groups g CROSS JOIN statuses s
LEFT JOIN counts c ON c.condition = g.condition AND c.has_condition = g.has_condition
  AND c.eligibility = s.eligibility""")

RELATIVE_RISK_SQL = featured_cte(f"""
, c AS ({_COND_COUNTS})
, r AS (SELECT condition, n_with, n_without,
          CASE WHEN n_with > 0 THEN 100.0 * eligible_with / n_with END AS rate_with,
          CASE WHEN n_without > 0 THEN 100.0 * eligible_without / n_without END AS rate_without FROM c)
, q AS (SELECT *, CASE WHEN n_with = 0 OR n_without = 0 THEN NULL
                       WHEN rate_without = 0 THEN CAST('inf' AS DOUBLE)
                       ELSE rate_with / rate_without END AS rr FROM r)
SELECT condition, n_with, n_without, rate_with, rate_without, rr, (rr - 1) * 100 AS pct_change FROM q""")

CONDITION_CORRELATION_SQL = featured_cte(f"""
, pairs AS ({"UNION ALL".join(
    f" SELECT '{a}' AS flag_a, '{b}' AS flag_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM featured "
    for a in schema.FLAGS for b in schema.FLAGS)})
SELECT flag_a, flag_b,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY flag_a, flag_b""")

CONDITION_IMPACT_SQL = featured_cte(f"""
, c AS ({_COND_COUNTS})
, r AS (SELECT condition, n_with, n_without,
          coalesce(100.0 * eligible_with / nullif(n_with, 0), 0) AS rate_with,
          coalesce(100.0 * eligible_without / nullif(n_without, 0), 0) AS rate_without FROM c
        WHERE (SELECT count(*) FROM featured) >= 10)
, q AS (SELECT *, CASE WHEN rate_without = 0 THEN 1.0 ELSE rate_with / rate_without END AS ratio FROM r)
, s AS (SELECT *, least(95.0, greatest(5.0, rate_with)) AS rate_with_shown,
          least(95.0, greatest(5.0, rate_without)) AS rate_without_shown,
          least(2.5, greatest(0.4, ratio)) AS ratio_shown FROM q)
SELECT *, CAST(row_number() OVER (ORDER BY ratio_shown, condition) AS INTEGER) AS rank FROM s""")

ELIGIBILITY_BY_AGE_GROUP_SQL = share_sql(["age_group", "age_group_order"], "eligibility", "age_group IS NOT NULL")

ELIGIBILITY_BY_GENDER_SQL = share_sql(["gender"], "eligibility", "gender IS NOT NULL")
