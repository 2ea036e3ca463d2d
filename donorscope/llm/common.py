"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.session import shared_work_dir

#: A word: a run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own below the shared work folder and return the stored table.

    This cuts the lineage: what follows restarts from the written files when executors are
    lost. The folders lie under ``llm/<application id>``, which can be removed once the
    application has ended.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/llm/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """A prefix that no column name of ``df`` starts with, for temporary columns."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def filled_text(name: str = "text") -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` that meet a condition on costly computed columns.

    Spark moves a filter below the projections that compute its columns and repeats their
    expressions there, array functions within array functions. It leaves a filter above a
    projection that numbers rows.
    """
    row = free_prefix(df) + "row"
    return df.withColumn(row, F.monotonically_increasing_id()).where(condition & (F.col(row) >= 0)).drop(row)
