"""CSV import and export with a header line and no index column.

Exports keep text exactly: no trimming, an empty string is written as ``""`` and a NULL
as an empty field, and ``read_exported_csv`` tells the two apart again, so an export
reads back to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Stand-in for a quoted empty field while reading; it cannot occur in UTF-8 text data.
_EMPTY_MARK = "\u0000empty\u0000"


def _exact(io):
    return (io.option("header", True).option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", _TS_FORMAT).option("dateFormat", "yyyy-MM-dd"))


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load headed CSV files with every field as a string; failures raise."""
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", multiline).option("inferSchema", False)
            .option("mode", "FAILFAST").csv(path))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files, each with one header line, to a new folder ``path``."""
    _exact(df.write.mode("errorifexists")).csv(path)
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with their schema; empty strings and line breaks are kept."""
    raw = _exact(spark.read.schema(schema)).option("emptyValue", _EMPTY_MARK).option("multiLine", True).option("mode", "FAILFAST").csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])
