"""Donor-level records: everything that a donor's forms say, taken together.

A donor is known by donor_id without the white space around it; forms without one belong to
nobody here. Newer means a later form time, then a larger form number; forms without a readable
time are the oldest. Every step is a partial/final aggregate, so a donor with very many forms
leaves one row per task and no task gathers them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema
from donorscope.ml.screening import DEFERRAL_RULES, rule_columns
from donorscope.plans.forms import featured_cte, sql_strip

PERMANENT_FLAGS = [flag for flag, _, permanent, _ in DEFERRAL_RULES if permanent]
TEMPORARY_WAITS = {flag: wait for flag, _, permanent, wait in DEFERRAL_RULES if not permanent}


def donor_forms(featured: DataFrame) -> DataFrame:
    """The forms that name their donor, with the donor number trimmed."""
    return featured.withColumn("donor_id", fx.strip_unicode(F.col("donor_id"))).where(F.col("donor_id") != "")


def form_order() -> Column:
    """Orders a donor's forms from oldest to newest."""
    return F.struct("form_ts", "form_id")


def donor_registry(featured: DataFrame) -> DataFrame:
    """One record per donor: the newest known value of each field, and the fields that contradict each other.

    Gender, birth date and blood type contradict when forms give different values, the donation
    history when a newer form says 'No' after an older one said 'Yes'.
    """
    newest = lambda c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), form_order()))
    last = lambda answer: F.max(F.when(F.col("previous_donation") == answer, form_order()))
    told = ["gender", "birth_date", "blood_type"]
    donors = donor_forms(featured).groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("n_forms"), F.min("form_date").alias("first_form"), F.max("form_date").alias("last_form"),
        *[newest(c).alias(c) for c in told], F.max_by("eligibility", form_order()).alias("eligibility"),
        F.coalesce(F.bool_or(F.col("previous_donation") == "Yes"), F.lit(False)).alias("has_donated"),
        *[(F.min(c) != F.max(c)).alias(f"_{c}") for c in told], (last("No") > last("Yes")).alias("_previous_donation"))
    names = F.array(*[F.when(F.col(f"_{c}"), c) for c in sorted([*told, "previous_donation"])])
    return donors.select("donor_id", "n_forms", "first_form", "last_form", *told, "eligibility", "has_donated",
                         F.array_compact(names).alias("contradictions"))


def deferred_donor_recall(featured: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Donors whose last dated form defers them for a time, with the day from which they may return.

    A permanent deferral on any form, dated or not, takes a donor off the list.
    """
    state = F.struct("form_id", "form_date", *schema.FLAGS)
    donors = donor_forms(featured).groupBy("donor_id").agg(
        F.max_by(state, F.when(F.col("form_ts").isNotNull(), form_order())).alias("last"),
        F.bool_or(F.greatest(*PERMANENT_FLAGS)).alias("_permanent"))
    ruled = donors.where(~F.col("_permanent")).select("donor_id", "last.*").select("donor_id", "form_id", "form_date", *rule_columns())
    back = F.add_months("form_date", F.col("max_wait_months"))
    return ruled.where(F.col("category") == 1).select(
        "donor_id", "form_id", "reason", F.col("form_date").alias("deferred_on"), back.alias("return_on"),
        (back <= F.lit(as_of).cast("date")).alias("due"))


def unsafe_clearances(featured: DataFrame) -> DataFrame:
    """Forms cleared as eligible although the donor's forms, taken together, show a deferral.

    A permanent condition counts from any form of the donor, a temporary one from the form itself
    or from an earlier or same-day form whose wait had not ended. As waits are equally long, only
    the latest day on which a condition was declared matters, found among the donor's days. A form
    without a donor number stands alone.
    """
    lone = F.concat(F.lit(" "), F.col("form_id"))
    forms = featured.select(
        "form_id", F.nullif(fx.strip_unicode(F.col("donor_id")), F.lit("")).alias("donor_id"), "form_date", "campaign",
        "eligibility", *PERMANENT_FLAGS, *TEMPORARY_WAITS).withColumn("_donor", F.coalesce("donor_id", lone))
    ever = forms.groupBy("_donor").agg(*[F.bool_or(f).alias(f"_ever_{f}") for f in PERMANENT_FLAGS])
    days = forms.where(F.col("form_date").isNotNull()).groupBy("_donor", "form_date").agg(*[F.bool_or(f).alias(f) for f in TEMPORARY_WAITS])
    so_far = Window.partitionBy("_donor").orderBy("form_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    declared = lambda f: F.last(F.when(F.col(f), F.col("form_date")), ignorenulls=True).over(so_far)
    waiting = days.select("_donor", "form_date", *[
        (F.add_months(declared(f), F.lit(wait)) > F.col("form_date")).alias(f"_waits_{f}") for f, wait in TEMPORARY_WAITS.items()])
    cleared = forms.where(F.col("eligibility") == "Eligible").join(ever, "_donor").join(waiting, ["_donor", "form_date"], "left")
    holds = {**{f: F.col(f"_ever_{f}") for f in PERMANENT_FLAGS},
             **{f: F.col(f) | F.coalesce(F.col(f"_waits_{f}"), F.lit(False)) for f in TEMPORARY_WAITS}}
    reasons = F.array_compact(F.array(*[F.when(hold, F.lit(f)) for f, hold in holds.items()]))
    return cleared.select("form_id", "donor_id", "form_date", "campaign", reasons.alias("reasons"),
                          F.greatest(*holds).alias("on_form")).where(F.size("reasons") > 0)


# DuckDB statements stating the same results over the raw tables.

_DONOR_FORMS_SQL = f""", d AS (
  SELECT * REPLACE ({sql_strip('donor_id')} AS donor_id), row_number() OVER (
    PARTITION BY {sql_strip('donor_id')} ORDER BY form_ts DESC NULLS LAST, form_id DESC) AS age_rank
  FROM featured WHERE {sql_strip('donor_id')} <> '')"""

DONOR_REGISTRY_SQL = featured_cte(_DONOR_FORMS_SQL + """
SELECT donor_id, count(*) AS n_forms, min(form_date) AS first_form, max(form_date) AS last_form,
  arg_min(gender, age_rank) FILTER (gender IS NOT NULL) AS gender,
  arg_min(birth_date, age_rank) FILTER (birth_date IS NOT NULL) AS birth_date,
  arg_min(blood_type, age_rank) FILTER (blood_type IS NOT NULL) AS blood_type,
  arg_min(eligibility, age_rank) AS eligibility, bool_or(previous_donation = 'Yes') AS has_donated,
  list_filter([CASE WHEN count(DISTINCT birth_date) > 1 THEN 'birth_date' END, CASE WHEN count(DISTINCT blood_type) > 1 THEN 'blood_type' END,
    CASE WHEN count(DISTINCT gender) > 1 THEN 'gender' END,
    CASE WHEN min(age_rank) FILTER (previous_donation = 'No') < min(age_rank) FILTER (previous_donation = 'Yes') THEN 'previous_donation' END],
    lambda x: x IS NOT NULL) AS contradictions
FROM d GROUP BY donor_id""")

_WAIT_SQL = "greatest(CASE WHEN tattoo THEN 4 END, CASE WHEN surgery THEN 6 END, CASE WHEN transfusion THEN 12 END)"

DEFERRED_DONOR_RECALL_SQL = featured_cte(_DONOR_FORMS_SQL + f"""
SELECT donor_id, form_id, CASE WHEN tattoo THEN 'tattoo' WHEN surgery THEN 'surgery' ELSE 'transfusion' END AS reason,
  form_date AS deferred_on, CAST(form_date + to_months({_WAIT_SQL}) AS DATE) AS return_on,
  form_date + to_months({_WAIT_SQL}) <= DATE '2022-03-31' AS due
FROM d WHERE age_rank = 1 AND form_ts IS NOT NULL AND (tattoo OR surgery OR transfusion)
  AND donor_id NOT IN (SELECT donor_id FROM d WHERE carrier OR sickle_cell)""")

_HOLDS_SQL = ", ".join(
    [f"CASE WHEN f.{flag} OR EXISTS (SELECT 1 FROM k WHERE k.donor = f.donor AND k.{flag}) THEN '{flag}' END" for flag in PERMANENT_FLAGS]
    + [f"CASE WHEN f.{flag} OR EXISTS (SELECT 1 FROM k WHERE k.donor = f.donor AND k.{flag} AND k.form_date <= f.form_date "
       f"AND k.form_date + to_months({wait}) > f.form_date) THEN '{flag}' END" for flag, wait in TEMPORARY_WAITS.items()])

UNSAFE_CLEARANCES_SQL = featured_cte(f""", k AS (SELECT *, nullif({sql_strip('donor_id')}, '') AS donor FROM featured)
SELECT * FROM (
  SELECT form_id, donor AS donor_id, form_date, campaign, list_filter([{_HOLDS_SQL}], lambda x: x IS NOT NULL) AS reasons,
    {" OR ".join([*PERMANENT_FLAGS, *TEMPORARY_WAITS])} AS on_form
  FROM k f WHERE eligibility = 'Eligible')
WHERE len(reasons) > 0""")
