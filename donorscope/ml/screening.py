"""Fixed medical deferral rules, request scoring, explanations and next steps.

Rules, first match wins: carrier, then sickle cell, defer permanently (category 0);
then tattoo (4 months), surgery (6) and transfusion (12) defer temporarily (category 1).
``max_wait_months`` is the longest wait among all set temporary flags, since the first
matching rule alone can understate it. Rows no rule decides are scored by the model:
category 2 when it predicts eligible, else 0. The rule set is a screening aid, not a
medical decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema
from donorscope.plans.forms import featured_cte

# Deferral rules in priority order: (flag, category, permanent, wait in months).
DEFERRAL_RULES = [
    ("carrier", 0, True, None),
    ("sickle_cell", 0, True, None),
    ("tattoo", 1, False, 4),
    ("surgery", 1, False, 6),
    ("transfusion", 1, False, 12),
]


def _first_rule(pick) -> Column:
    expr = None
    for flag, category, permanent, wait in DEFERRAL_RULES:
        value = F.lit(pick(flag, category, permanent, wait))
        expr = F.when(F.col(flag), value) if expr is None else expr.when(F.col(flag), value)
    return expr


def rule_columns() -> list[Column]:
    """category, reason, permanent, wait_months and max_wait_months from boolean flags."""
    temporary = [(flag, wait) for flag, _, permanent, wait in DEFERRAL_RULES if not permanent]
    longest = F.greatest(*[F.when(F.col(flag), F.lit(wait)) for flag, wait in temporary])
    category = _first_rule(lambda flag, category, permanent, wait: category).cast("int")
    return [
        category.alias("category"),
        _first_rule(lambda flag, category, permanent, wait: flag).alias("reason"),
        _first_rule(lambda flag, category, permanent, wait: permanent).alias("permanent"),
        _first_rule(lambda flag, category, permanent, wait: wait).cast("int").alias("wait_months"),
        F.when(category == 1, longest).cast("int").alias("max_wait_months"),
    ]


def deferral_rules(featured: DataFrame) -> DataFrame:
    """The deferral decision of every form (all NULL when no rule applies)."""
    return featured.select("form_id", *rule_columns())


def request_features(requests: DataFrame, dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Model features of each distinct request; a flag is set only by exactly 'Oui' or 'Yes'.

    Resubmissions are identical rows; ``dedupe`` keeps one per request_id (a stream
    de-duplicates upstream instead). Columns named in ``keep`` are carried along at the end.
    """
    keep = keep or []
    flags = [fx.request_flag(F.col(raw)).alias(flag) for flag, raw in schema.HEALTH_FLAGS.items()]
    distinct = requests.dropDuplicates(["request_id"]) if dedupe else requests
    base = distinct.select(
        "request_id", F.col("age").cast("int").alias("age"),
        fx.gender(F.col("sexe")).alias("gender"),
        fx.previous_donation(F.col("deja_donne")).alias("previous_donation"), *flags, *keep)
    risk = sum((F.col(f).cast("int") for f in schema.FLAGS), F.lit(0))
    return (base.withColumn("health_risk_score", risk.cast("int"))
            .withColumn("age_group", fx.age_group(F.col("age")))
            .select("request_id", "age", "health_risk_score", *[F.col(f).cast("int").alias(f) for f in schema.FLAGS],
                    *[F.col(f).alias(f"{f}_flag") for f in schema.FLAGS], "gender", "previous_donation", "age_group", *keep))


def next_step(category: Column) -> Column:
    """Advice per category: schedule (2), return after the wait (1), other support (0)."""
    return (F.when(category == 2, "schedule").when(category == 1, "return_after_wait")
            .when(category == 0, "other_support"))


def combine_rules_and_model(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rule decision first, model decision otherwise, with reason, waits and next step.

    ``scored`` holds request_id, the ``<flag>_flag`` booleans, ``probability_eligible``
    and ``prediction``; columns named in ``keep`` are carried along after the decision.
    """
    keep = keep or []
    renamed = scored.select("request_id", "probability_eligible", "prediction",
                            *[F.col(f"{f}_flag").alias(f) for f in schema.FLAGS],
                            *[F.col(c).alias(f"_keep_{c}") for c in keep])
    ruled = renamed.select("request_id", "probability_eligible", "prediction", *rule_columns(),
                           *[f"_keep_{c}" for c in keep])
    by_rule = F.col("category").isNotNull()
    category = F.when(by_rule, F.col("category")).when(F.col("prediction") == 1, 2).otherwise(0).cast("int")
    return ruled.select(
        "request_id", category.alias("category"),
        F.when(by_rule, F.lit(0.0)).otherwise(F.col("probability_eligible")).alias("probability"),
        F.when(by_rule, "rule").otherwise("model").alias("decided_by"),
        "reason", "wait_months", "max_wait_months", next_step(category).alias("next_step"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep])


def explain(decisions: DataFrame, top_features: list[str]) -> DataFrame:
    """Verdict, confidence and factors per request.

    ``decisions`` is ``combine_rules_and_model`` output that kept the request's input
    columns. Model decisions list the globally most important features in rank order as
    'feature=value' with the request's own value (for a one-hot feature, the request's
    category of that column); rule decisions give the rule's reason and its wait.
    """
    verdict = (F.when(F.col("category") == 2, "eligible").when(F.col("category") == 1, "temporarily_deferred")
               .otherwise("not_eligible"))
    confidence = (F.when(F.col("decided_by") == "rule", F.lit(None).cast("double"))
                  .when(F.col("category") == 2, F.col("probability")).otherwise(1.0 - F.col("probability")))

    def shown(feature: str) -> Column:
        base = next((c for c in ("gender", "previous_donation", "age_group") if feature.startswith(c + "_")), feature)
        return F.concat(F.lit(f"{feature}="), F.coalesce(F.col(base).cast("string"), F.lit("NULL")))

    model_factors = F.array(*[shown(f) for f in top_features]) if top_features else F.array().cast("array<string>")
    rule_factor = F.array(F.when(F.col("wait_months").isNotNull(),
                                 F.concat(F.col("reason"), F.lit(", "), F.col("wait_months").cast("string"),
                                          F.lit(" months"))).otherwise(F.col("reason")))
    return decisions.select("request_id", verdict.alias("verdict"), confidence.alias("confidence"),
                         F.when(F.col("decided_by") == "rule", rule_factor).otherwise(model_factors).alias("factors"))


def _rule_sql(pick) -> str:
    whens = " ".join(f"WHEN {flag} THEN {pick(flag, category, permanent, wait)}"
                     for flag, category, permanent, wait in DEFERRAL_RULES)
    return f"CASE {whens} END"


DEFERRAL_RULES_SQL = featured_cte(f"""
SELECT form_id,
  CAST({_rule_sql(lambda f, c, p, w: c)} AS INTEGER) AS category,
  {_rule_sql(lambda f, c, p, w: "'" + f + "'")} AS reason,
  {_rule_sql(lambda f, c, p, w: "true" if p else "false")} AS permanent,
  CAST({_rule_sql(lambda f, c, p, w: "NULL" if w is None else w)} AS INTEGER) AS wait_months,
  CAST(CASE WHEN {_rule_sql(lambda f, c, p, w: c)} = 1 THEN greatest(
    {", ".join(f"CASE WHEN {f} THEN {w} END" for f, c, p, w in DEFERRAL_RULES if not p)}) END AS INTEGER)
    AS max_wait_months
FROM featured""")
