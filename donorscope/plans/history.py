"""Every version of each form, with the time in which it was current.

A correction is compared with the delivery before it. A form with very many deliveries must not
end up in one task, so deliveries are compared within one day of one form, and only the last
delivery of a day is handed on to the form's next day, if there is one. A form's days are few
however often it is delivered, and most forms have a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.operators.dedup import latest_per_key
from donorscope.plans.forms import clean_deliveries, sql_clean_select

ANSWERS = schema.CLEAN_COLUMNS[1:]
VERSION_COLUMNS = ["form_id", "version", "valid_from", "valid_to", "changed", *ANSWERS]

_DAY = ["form_id", "received_on"]


def form_changes(raw: DataFrame) -> DataFrame:
    """The first delivery of each form and those that differ from the one before, with the columns that differ.

    A delivery exported twice equals the one before it and so leaves no row; one without a form number
    has no history, and one without a time of arrival counts as the form's earliest.
    """
    # No day and no form number is missing here, so both joins below share one shuffle of the answers.
    day = F.coalesce(F.to_date("received_at"), F.expr("date'0001-01-01'"))
    deliveries = (clean_deliveries(raw).where(F.col("form_id").isNotNull())
                  .select("form_id", day.alias("received_on"), "received_at", F.struct(*ANSWERS).alias("now")))
    next_day = F.lead("received_on").over(Window.partitionBy("form_id").orderBy("received_on"))
    followed = deliveries.select(*_DAY).distinct().withColumn("next_day", next_day).where(F.col("next_day").isNotNull())
    day_before = (latest_per_key(deliveries.join(followed, _DAY), _DAY, "received_at")
                  .select("form_id", F.col("next_day").alias("received_on"), F.col("now").alias("day_before")))
    before = F.lag("now").over(Window.partitionBy(*_DAY).orderBy("received_at"))
    compared = (deliveries.withColumn("before", before).join(day_before, _DAY, "left")
                .withColumn("before", F.coalesce("before", "day_before")))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(ANSWERS)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return (compared.withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
            .select("form_id", F.to_date("received_at").alias("received_on"), "received_at", "changed", "now.*"))


def form_history(changes: DataFrame) -> DataFrame:
    """Number the changes of each form from 1 and close each version where the next one begins.

    ``changes`` is read twice, so store the result of ``form_changes`` first.
    """
    days = changes.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("opens"))
    in_order = Window.partitionBy("form_id").orderBy("received_on")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_DAY, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"),
                       F.lead("opens").over(in_order).alias("next_day_opens"))
    within_day = Window.partitionBy(*_DAY).orderBy("received_at")
    return changes.join(days, _DAY).select(
        "form_id", (F.col("versions_before") + F.row_number().over(within_day)).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(within_day), F.col("next_day_opens")).alias("valid_to"), "changed", *ANSWERS)


# A DuckDB statement stating the same table over the raw deliveries.

FORM_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT form_id, received_at, {sql_clean_select()} FROM screening_forms),
l AS (SELECT *, row_number() OVER w AS delivery, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in ANSWERS)}
  FROM d WINDOW w AS (PARTITION BY form_id ORDER BY received_at)),
k AS (SELECT *, list_filter([{", ".join(f"CASE WHEN delivery > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in sorted(ANSWERS))}],
  lambda x: x IS NOT NULL) AS changed FROM l)
SELECT form_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  changed, {", ".join(ANSWERS)}
FROM k WHERE delivery = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY form_id ORDER BY received_at)"""
