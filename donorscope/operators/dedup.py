"""Keeping the latest delivery of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (ties must be identical rows).

    Written as ``row_number() = 1`` so that Spark plans a partial ``WindowGroupLimit``
    before the shuffle (map-side de-duplication) and prunes unused columns down to the
    scan; only the kept delivery's columns travel through the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_delivery_rank", F.row_number().over(window))
            .where(F.col("_delivery_rank") == 1)
            .drop("_delivery_rank"))
