"""Derived feature expressions: age, age band and blood-group parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorscope import schema


def age_from_birth(birth_date: Column, as_of_year: int = schema.AS_OF_YEAR) -> Column:
    """Age as the difference of years, birthdays ignored; negative and >100 values are kept."""
    return (F.lit(as_of_year) - F.year(birth_date)).cast("int")


def clamp_age(age: Column, lo: int = 15, hi: int = 100, missing: int = -1) -> Column:
    """Clip an age into [lo, hi]; a missing age becomes ``missing`` (tested before clipping)."""
    return (F.when(age.isNull(), F.lit(missing))
            .otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), age))).cast("int"))


def _band(age: Column, values: list) -> Column:
    edges = schema.AGE_EDGES
    expr = F.when(age < edges[0], F.lit(None))
    for upper, value in zip(edges[1:], values):
        expr = expr.when(age < upper, F.lit(value))
    return expr


def age_group_order(age: Column) -> Column:
    """1-7 for the left-closed bands on 0, 18, 25, 35, 45, 55, 65, 100; NULL outside."""
    return _band(age, list(range(1, len(schema.AGE_LABELS) + 1)))


def age_group(age: Column) -> Column:
    """Band label ('<18' .. '65+') of an age; NULL for NULL, negative or >= 100."""
    return _band(age, schema.AGE_LABELS)


def rhesus(blood_type: Column) -> Column:
    """'Positive' when the text contains '+', else 'Negative' (including 'Unknown')."""
    return F.when(blood_type.contains("+"), F.lit("Positive")).otherwise(F.lit("Negative"))


def abo_group(blood_type: Column) -> Column:
    """The blood-type text with every '+' and '-' removed, nothing trimmed."""
    return F.translate(F.coalesce(blood_type, F.lit("Unknown")), "+-", "")
