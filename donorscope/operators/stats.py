"""Grouped rates, shares, top-k and box summaries shared by the reports.

Conventions: rates and percentages are 0-100 doubles; a zero denominator gives 0;
grouping drops NULL keys unless a report says otherwise. Every helper is a single
partial/final aggregate, so only per-group partial results cross the shuffle however
skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")),
                      F.lit(0.0))


def rate_of(condition: Column) -> tuple[Column, Column]:
    """(count of rows, count of rows meeting the condition) aggregate expressions."""
    return F.count(F.lit(1)), F.count_if(condition)


def grouped_rate(df: DataFrame, keys: list[str], condition: Column, rate_name: str,
                 n_name: str = "n") -> DataFrame:
    """Per group: n rows and ``rate_name`` = 100 * rows meeting the condition / n."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(n_name), F.count_if(condition).alias("_hits"))
            .withColumn(rate_name, pct(F.col("_hits"), F.col(n_name)))
            .drop("_hits"))


def share(df: DataFrame, keys: list[str], value: str, zero_fill: bool = True,
          domain_by: list[str] | None = None) -> DataFrame:
    """Per (keys, value): n and pct = 100 * n / rows of the keys' group.

    With ``zero_fill`` every value observed anywhere appears in every group, with n 0 for
    absent pairs (a crosstab in long form). The source is read once, into counts per
    (keys, value); the observed values, each group's counts (a map with one entry per
    value) and the zero rows are then built on that small table, with no join and no
    second pass. ``domain_by`` (a subset of ``keys``) gives each of its values its own
    set of observed values, for several crosstabs stacked in one table. Rows with a NULL
    key or value are expected to be filtered by the caller.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    if zero_fill and keys:
        observed = F.array_sort(F.collect_set(value).over(Window.partitionBy(*(domain_by or []))))
        per_group = (counts.withColumn("_values", observed).groupBy(*keys)
                     .agg(F.first("_values").alias("_values"),
                          F.map_from_entries(F.collect_list(F.struct(value, "n"))).alias("_counts")))
        counts = per_group.select(*keys, F.explode("_values").alias(value), "_counts").select(
            *keys, value, F.coalesce(F.try_element_at("_counts", F.col(value)), F.lit(0)).cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys)) if keys else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", pct(F.col("n"), total))


def top_k(df: DataFrame, key: str, k: int, n_name: str = "n") -> DataFrame:
    """The k most frequent non-NULL values of ``key`` with their count and rank.

    Ties are broken by the value ascending. The count is one hash aggregate; the cut is a
    ``TakeOrderedAndProject`` (per-partition top k, then a merge of k rows per partition),
    so no step gathers the groups in one task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(n_name))
    return top_rows(counts, [F.col(n_name).desc(), F.col(key).asc()], k)


def top_rows(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` numbered 1..k (a limit first, then ranking k rows)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def rank_rows(df: DataFrame, order: list[Column], partition: list[str] | None = None,
              rank_name: str = "rank") -> DataFrame:
    """Number the rows of an aggregated table 1.. by ``order`` (within ``partition``).

    Meant for tables with one row per group (campaigns, districts, conditions), never for
    raw rows.
    """
    window = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster's default parallelism before CPU-heavy row work.

    A large input already arrives in many splits and is returned unchanged; a small one
    (a single file split, say) would otherwise be parsed by one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def gather(df: DataFrame, rows_each: int = 4096) -> DataFrame:
    """Bring a cached table into fewer partitions of about ``rows_each`` rows.

    Fits that pass over a small table hundreds of times mostly wait for tasks to start.
    """
    return df.coalesce(max(1, -(-df.count() // rows_each)))


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap even on a large table;
    a larger side is left to the planner's shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def box_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Box-plot summary per key of a numeric column (NULL values ignored).

    Quartiles are exact linear-interpolation percentiles (position (m - 1) * p, 0-based);
    whiskers are the most extreme values within 1.5 IQR of the quartiles; outliers are
    counted. The rows are read once, into counts per (key, value); everything else works
    on that table, whose size is the number of distinct values per key (ages: about a
    hundred), not the number of rows.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("_v"))
    counts = rows.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("m", F.sum("_c").over(Window.partitionBy(key))))

    def quantile(p: float) -> Column:
        pos = (F.col("m") - 1) * p
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.max(F.when(F.col("_before") <= lo, F.col("_v")))
        v_hi = F.max(F.when(F.col("_before") <= hi, F.col("_v")))
        frac = F.first(pos - lo)
        return v_lo + frac * (v_hi - v_lo)

    quartiles = placed.groupBy(key).agg(F.first("m").alias("m"), quantile(0.25).alias("q1"),
                                        quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
    fences = quartiles.select(key, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                              (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = (counts.join(fences, key).groupBy(key)
                .agg(F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
                     F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers")))
    return quartiles.join(whiskers, key).select(
        key, F.col("m").cast("long").alias("m"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str,
                    value: str, value_type: str | None = None) -> DataFrame:
    """Long form of ``columns``: one row per input row and column (``DataFrame.unpivot``)."""
    cols = [F.col(c).cast(value_type) if value_type else F.col(c) for c in columns]
    wide = df.select(*ids, *[c.alias(n) for c, n in zip(cols, columns)])
    return wide.unpivot(ids, columns, name, value)
