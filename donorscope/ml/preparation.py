"""Preparing the featured forms for modelling.

Statistics that a transformation needs (medians, modes, means, deviations, category
lists) are computed by one distributed aggregate and collected as a single row of
model-sized values, the way MLlib estimators fit; the transformation itself is a
projection with those values as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema
from donorscope.operators.stats import small_side
from donorscope.plans.forms import add_features, clean_columns, featured_cte, latest_deliveries

NUMERIC_FEATURES = ["age", "health_risk_score"]
CATEGORICAL_FEATURES = ["gender", "previous_donation", "age_group"]
MODEL_FEATURES = NUMERIC_FEATURES + schema.FLAGS + CATEGORICAL_FEATURES


def eligibility_target() -> Column:
    """1 for a form cleared as eligible, else 0."""
    return F.when(F.col("eligibility") == "Eligible", 1).otherwise(0)


def modeling_table(featured: DataFrame, min_rows: int = 10, target: Column | None = None) -> DataFrame:
    """Features and the target (by default 0/1 eligibility) per form; no rows below ``min_rows`` forms.

    Counting the forms reads them once more; with ``min_rows`` 0 it is left out.
    """
    enough = featured.where(featured.agg(F.count(F.lit(1))).scalar() >= min_rows) if min_rows else featured
    return enough.select(
        "form_id", "age", "health_risk_score",
        *[F.col(flag).cast("int").alias(flag) for flag in schema.FLAGS],
        "gender", "previous_donation", "age_group",
        (eligibility_target() if target is None else target).alias("target"),
    )


# Eligibility categories: definitely and temporarily ineligible, eligible.
CATEGORIES = [0, 1, 2]


def category_table(raw: DataFrame) -> DataFrame:
    """Features and eligibility category of each form whose raw answer names one.

    An answer such as 'Non' doesn't say for how long a donor is deferred, so its form is left out.
    """
    answer = F.lower(fx.strip_unicode(F.col("eligibilite")))
    category = (F.when(F.col("eligibility") == "Eligible", 2).when(answer.startswith("temporairement"), 1)
                .when(answer.startswith("définitivement"), 0))
    featured = add_features(latest_deliveries(raw).select(*clean_columns(), "eligibilite"))
    return modeling_table(featured, min_rows=0, target=category).where(F.col("target").isNotNull())


def fit_fill_values(df: DataFrame, numeric: list[str], categorical: list[str], weight: str | None = None) -> dict[str, object]:
    """Median of each numeric column and mode of each categorical one (non-NULL values).

    The mode is the smallest value on a tie, and 'Unknown' when a column is all NULL;
    a numeric column with no values keeps NULLs. Column ``weight`` says how many equal rows a row stands for.
    """
    aggs: list[Column] = [F.percentile(F.col(c).cast("double"), 0.5, F.col(weight) if weight else 1).alias(c) for c in numeric]
    if not weight:
        aggs += [F.mode(F.col(c), True).alias(c) for c in categorical]
    row = df.agg(*aggs).first().asDict() if aggs else {}
    if weight and categorical:
        counts = (df.select(weight, *categorical).unpivot([weight], categorical, "feature", "value").where(F.col("value").isNotNull())
                  .groupBy("feature", "value").agg(F.sum(weight).alias("n")))
        row |= dict.fromkeys(categorical) | dict(counts.groupBy("feature").agg(F.min_by("value", F.struct(-F.col("n"), "value"))).collect())
    return {c: (row[c] if c in numeric or row[c] is not None else "Unknown") for c in numeric + categorical}


def apply_fill_values(df: DataFrame, fills: dict[str, object], numeric: list[str]) -> DataFrame:
    """Replace NULLs with the fitted values; numeric columns become doubles."""
    out = df
    for c, value in fills.items():
        column = F.col(c).cast("double") if c in numeric else F.col(c)
        out = out.withColumn(c, F.coalesce(column, F.lit(value)) if value is not None else column)
    return out


def impute_features(featured: DataFrame, numeric: list[str] | None = None,
                    categorical: list[str] | None = None) -> DataFrame:
    """Fill missing model features: median for numbers, most frequent value for categories."""
    numeric = numeric or NUMERIC_FEATURES
    categorical = categorical or ["gender", "previous_donation", "age_group", "education"]
    fills = fit_fill_values(featured, numeric, categorical)
    return apply_fill_values(featured.select("form_id", *numeric, *categorical), fills, numeric)


def fit_standardizer(df: DataFrame, columns: list[str], weight: str | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column; ``weight`` says how many equal rows a row stands for."""
    if weight:
        mean_of = lambda c, value: (F.sum(F.when(F.col(c).isNotNull(), F.col(weight)) * value) / F.sum(F.when(F.col(c).isNotNull(), F.col(weight)))).alias(c)
        means = df.agg(*[mean_of(c, F.col(c).cast("double")) for c in columns]).first()
        # Squares are summed around the mean, so that a constant column has no deviation at all.
        squares = df.agg(*[mean_of(c, (F.col(c).cast("double") - F.lit(means[c])) ** 2) for c in columns]).first()
        return {c: (means[c], None if squares[c] is None else squares[c] ** 0.5) for c in columns}
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd")]
    row = df.agg(*aggs).first().asDict()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}


def standardize_column(col: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, or 0 for a constant (or empty) column."""
    if mean is None or sd is None or sd == 0.0:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(sd)


def standardize_features(imputed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """z-scores of the numeric features with the population standard deviation."""
    columns = columns or NUMERIC_FEATURES
    stats = fit_standardizer(imputed, columns)
    return imputed.select("form_id", *[standardize_column(c, *stats[c]).alias(f"{c}_z") for c in columns])


def categories(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, category): the distinct non-NULL values of each column, found in one pass."""
    return (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], columns, "feature", "category").where(F.col("category").isNotNull()).distinct())


def category_lists(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each column, one per feature of a model."""
    lists: dict[str, list[str]] = {c: [] for c in columns}
    for row in sorted(categories(df, columns).collect()):
        lists[row["feature"]].append(row["category"])
    return lists


def one_hot_features(imputed: DataFrame, columns: list[str] | None = None, turns: int = 64) -> DataFrame:
    """Long-form one-hot encoding: one row per form, feature and category, none dropped.

    Forms meet the categories in ``turns`` parts, so that a join with many categories does not
    bring all forms to one task per feature.
    """
    columns = columns or CATEGORICAL_FEATURES
    known = categories(imputed, columns).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    values = (imputed.select("form_id", *[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot("form_id", columns, "feature", "value").withColumn("turn", F.pmod(F.xxhash64("form_id"), F.lit(turns)).cast("int")))
    return values.join(small_side(known), ["feature", "turn"]).select(
        "form_id", "feature", "category", F.concat_ws("_", "feature", "category").alias("column_name"),
        (F.col("value") == F.col("category")).cast("int").alias("indicator"))


def stratified_split(df: DataFrame, label: str = "target", key: str = "form_id", test_size: float = 0.2,
                     seed: int = 42, bucket_bits: int = 16) -> DataFrame:
    """Exact stratified train/test split, fixed by the seed and independent of partitioning.

    Each row gets a seeded 64-bit hash of its key. Within each class the rows with the
    smallest hashes (ties by key) go to test, round(test_size * class size) of them. To
    find that cut without sorting a class in one task, rows are counted per (class,
    hash bucket) on the top ``bucket_bits`` bits; bucket offsets come from a running sum
    over that small table; only the one bucket that straddles the cut is ranked row by
    row, in its own window partition.
    """
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    hashed = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed))) \
               .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    per_bucket = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    class_window = Window.partitionBy(label)
    ordered = class_window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plan = (per_bucket
            .withColumn("_cum", F.sum("_c").over(ordered))
            .withColumn("_k", F.floor(F.sum("_c").over(class_window) * F.lit(test_size) + F.lit(0.5)))
            .withColumn("_before", F.col("_cum") - F.col("_c"))
            .withColumn("_decision", F.when(F.col("_cum") <= F.col("_k"), F.lit("test"))
                        .when(F.col("_before") >= F.col("_k"), F.lit("train")).otherwise(F.lit("cut")))
            .select(label, "_bucket", "_decision", (F.col("_k") - F.col("_before")).alias("_take")))
    joined = hashed.join(F.broadcast(plan), on=[label, "_bucket"])
    decided = joined.where(F.col("_decision") != "cut").withColumn("split", F.col("_decision"))
    cut = joined.where(F.col("_decision") == "cut")
    ranked = cut.withColumn("_r", F.row_number().over(
        Window.partitionBy(label, "_bucket").orderBy("_h", key)))
    cut = ranked.withColumn("split", F.when(F.col("_r") <= F.col("_take"), "test").otherwise("train")).drop("_r")
    cols = [c for c in df.columns] + ["split"]
    return decided.select(*cols).unionByName(cut.select(*cols))


# DuckDB statements stating the same results over the raw tables.

MODELING_TABLE_SQL = featured_cte(f"""
SELECT form_id, age, health_risk_score, {", ".join(f"CAST({f} AS INTEGER) AS {f}" for f in schema.FLAGS)},
  gender, previous_donation, age_group, CASE WHEN eligibility = 'Eligible' THEN 1 ELSE 0 END AS target
FROM featured WHERE (SELECT count(*) FROM featured) >= 10""")

_MODE_SQL = ("coalesce((SELECT {c} FROM featured WHERE {c} IS NOT NULL GROUP BY {c} "
             "ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown')")

IMPUTE_FEATURES_SQL = featured_cte(f"""
SELECT form_id,
  coalesce(CAST(age AS DOUBLE), (SELECT quantile_cont(CAST(age AS DOUBLE), 0.5) FROM featured)) AS age,
  coalesce(CAST(health_risk_score AS DOUBLE),
           (SELECT quantile_cont(CAST(health_risk_score AS DOUBLE), 0.5) FROM featured)) AS health_risk_score,
  {", ".join(f"coalesce({c}, {_MODE_SQL.format(c=c)}) AS {c}" for c in ["gender", "previous_donation", "age_group", "education"])}
FROM featured""")

STANDARDIZE_FEATURES_SQL = f"WITH imputed AS ({IMPUTE_FEATURES_SQL})\n" + """
SELECT form_id,
  CASE WHEN stddev_pop(age) OVER () > 0 THEN (age - avg(age) OVER ()) / stddev_pop(age) OVER () ELSE 0.0 END AS age_z,
  CASE WHEN stddev_pop(health_risk_score) OVER () > 0
       THEN (health_risk_score - avg(health_risk_score) OVER ()) / stddev_pop(health_risk_score) OVER ()
       ELSE 0.0 END AS health_risk_score_z
FROM imputed"""

ONE_HOT_FEATURES_SQL = f"WITH imputed AS ({IMPUTE_FEATURES_SQL})\n" + "\nUNION ALL\n".join(f"""
SELECT i.form_id, '{c}' AS feature, v.category, '{c}_' || v.category AS column_name,
  CAST(i.{c} = v.category AS INTEGER) AS indicator
FROM imputed i CROSS JOIN (SELECT DISTINCT {c} AS category FROM imputed WHERE {c} IS NOT NULL) v"""
    for c in CATEGORICAL_FEATURES)
