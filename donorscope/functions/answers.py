"""Mapping of raw bilingual answers to canonical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.functions.text import strip_unicode


def _looked_up(col: Column, answers: dict[str, list[str]]) -> Column:
    """The canonical answer that lists this token, else NULL."""
    return F.element_at(F.create_map(*[F.lit(x) for answer, tokens in answers.items() for token in tokens for x in (token, answer)]), col)


def gender(col: Column) -> Column:
    """'Male' / 'Female' from an exact (untrimmed) token, else NULL."""
    return _looked_up(col, {"Male": schema.MALE_TOKENS, "Female": schema.FEMALE_TOKENS})


def eligibility(col: Column) -> Column:
    """'Eligible' for a trimmed eligible token; everything else, NULL included, 'Ineligible'."""
    return (F.when(strip_unicode(col).isin(schema.ELIGIBLE_TOKENS), F.lit("Eligible"))
            .otherwise(F.lit("Ineligible")))


def previous_donation(col: Column) -> Column:
    """'Yes' / 'No' from trimmed tokens, else 'Unknown'."""
    known = _looked_up(strip_unicode(col), {"Yes": schema.PREVIOUS_YES_TOKENS, "No": schema.PREVIOUS_NO_TOKENS})
    return F.coalesce(known, F.lit("Unknown"))


def flag_true(col: Column) -> Column:
    """True iff the trimmed, lower-cased answer is yes, oui or true; never NULL."""
    return F.coalesce(strip_unicode(col).rlike(f"(?i)^({'|'.join(schema.FLAG_TRUE_TOKENS)})$"), F.lit(False))


def analysis_flag_code(col: Column, tokens: list[str] | None = None) -> Column:
    """1 when the raw answer is exactly one of the truthy tokens, else 0 (NULL included)."""
    return F.coalesce(col.isin(tokens or schema.ANALYSIS_TRUE_TOKENS), F.lit(False)).cast("int")


def request_flag(col: Column) -> Column:
    """A self-screening answer sets a flag only when it is exactly 'Oui' or 'Yes'."""
    return F.coalesce(col.isin(schema.REQUEST_TRUE_TOKENS), F.lit(False))
