"""From raw screening-form deliveries to the clean and featured forms tables.

Raw deliveries may repeat a form (corrections and double exports). The clean table keeps,
per ``form_id``, the delivery with the latest ``received_at`` and maps its raw answers to
canonical values; the featured table adds age, age band, blood-group parts, the health
risk score and calendar parts. Both are single projections over one de-duplication, so
Catalyst prunes every column a report does not read down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope import functions as fx
from donorscope import schema
from donorscope.operators.dedup import latest_per_key
from donorscope.operators.stats import unpivot_columns


def normalize_answers(raw: DataFrame) -> DataFrame:
    """Canonical gender, eligibility, donated-before and the ten boolean flags per delivery."""
    return raw.select(
        "form_id", "received_at",
        fx.gender(F.col("sexe")).alias("gender"),
        fx.eligibility(F.col("eligibilite")).alias("eligibility"),
        fx.previous_donation(F.col("deja_donne")).alias("previous_donation"),
        *[fx.flag_true(F.col(raw_col)).alias(flag) for flag, raw_col in schema.HEALTH_FLAGS.items()],
    )


def parse_form_dates(raw: DataFrame) -> DataFrame:
    """Form date-time and birth date parsed per delivery; unreadable text is NULL."""
    return raw.select(
        "form_id", "received_at",
        fx.parse_timestamp(F.col("date_remplissage")).alias("form_ts"),
        fx.parse_date(F.col("date_naissance")).alias("birth_date"),
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """District and neighborhood text with non-ASCII and punctuation removed."""
    return raw.select(
        "form_id", "received_at",
        fx.clean_location(F.col("arrondissement")).alias("district"),
        fx.clean_location(F.col("quartier")).alias("neighborhood"),
    )


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One raw delivery per form_id: the one received last."""
    return latest_per_key(raw, "form_id", "received_at")


def binarize_flags(raw: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """0/1 health codes of each form's latest delivery with the analysis token set."""
    latest = latest_deliveries(raw)
    return latest.select(
        "form_id",
        *[fx.analysis_flag_code(F.col(raw_col), tokens).alias(flag)
          for flag, raw_col in schema.HEALTH_FLAGS.items()],
    )


def clean_columns() -> list:
    """Expressions turning a raw delivery into a clean form row."""
    return [F.col("form_id"), *clean_answers()]


def clean_answers() -> list:
    """Expressions turning raw answers into clean ones, without the form's number."""
    return [
        F.col("donor_id"),
        fx.parse_timestamp(F.col("date_remplissage")).alias("form_ts"),
        fx.parse_date(F.col("date_naissance")).alias("birth_date"),
        fx.gender(F.col("sexe")).alias("gender"),
        fx.eligibility(F.col("eligibilite")).alias("eligibility"),
        fx.previous_donation(F.col("deja_donne")).alias("previous_donation"),
        *[fx.flag_true(F.col(raw_col)).alias(flag) for flag, raw_col in schema.HEALTH_FLAGS.items()],
        fx.clean_location(F.col("arrondissement")).alias("district"),
        fx.clean_location(F.col("quartier")).alias("neighborhood"),
        F.col("groupe_sanguin").alias("blood_type"),
        F.col("phenotype"),
        F.col("niveau_etude").alias("education"),
        F.col("profession"),
        F.col("centre").alias("campaign"),
        F.col("campaign_type"),
    ]


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Clean every delivery (no de-duplication), keeping ``received_at``."""
    return raw.select(*clean_columns(), F.col("received_at"))


def clean_screening_forms(raw: DataFrame) -> DataFrame:
    """One clean row per form_id from its latest delivery."""
    return latest_deliveries(raw).select(*clean_columns())


def add_features(clean: DataFrame, as_of_year: int = schema.AS_OF_YEAR, age: F.Column | None = None) -> DataFrame:
    """Append age (from the birth date unless given), age band, blood-group parts, risk score and calendar parts."""
    age = fx.age_from_birth(F.col("birth_date"), as_of_year) if age is None else age
    risk = sum((F.col(flag).cast("int") for flag in schema.FLAGS), F.lit(0))
    return (clean
            .withColumn("age", age)
            .withColumn("age_group", fx.age_group(F.col("age")))
            .withColumn("age_group_order", fx.age_group_order(F.col("age")))
            .withColumn("rhesus", fx.rhesus(F.col("blood_type")))
            .withColumn("abo_group", fx.abo_group(F.col("blood_type")))
            .withColumn("health_risk_score", risk.cast("int"))
            .withColumn("form_date", F.to_date(F.col("form_ts")))
            .withColumn("year", F.year(F.col("form_ts")))
            .withColumn("month", F.month(F.col("form_ts")))
            .withColumn("year_month", F.date_format(F.col("form_ts"), "yyyy-MM")))


def featured_screening_forms(raw: DataFrame, as_of_year: int = schema.AS_OF_YEAR) -> DataFrame:
    """The featured forms table: clean forms plus derived features."""
    return add_features(clean_screening_forms(raw), as_of_year).select(*schema.FEATURED_COLUMNS)


EXPORT_KEY = ["file_name", "line_no", "export_no"]


def featured_form_exports(parsed: DataFrame, as_of_year: int = schema.AS_OF_YEAR) -> DataFrame:
    """Featured forms from parsed export rows, known by file and line, so that every report can read exports.

    A file with an age column states the ages of its forms: its birth dates are not used, and an
    age that is missing or no whole number stays unknown. In all other files the age follows from
    the birth date. ``parsed`` says which is which in ``declares_age``.
    """
    text = fx.strip_unicode(F.col("age"))
    stated = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    clean = parsed.select(*EXPORT_KEY, *clean_answers(), stated.alias("_stated"), "declares_age")
    age = F.when(F.col("declares_age"), F.col("_stated")).otherwise(fx.age_from_birth(F.col("birth_date"), as_of_year))
    return add_features(clean, as_of_year, age).select(*EXPORT_KEY, *schema.FEATURED_COLUMNS[1:])


def ml_encoded_forms(featured: DataFrame) -> DataFrame:
    """Numeric encoding for modelling: 0/1 codes, NULL for unknown gender or history."""
    return featured.select(
        "form_id", "age",
        F.when(F.col("gender") == "Male", 1).when(F.col("gender") == "Female", 0).alias("gender_male"),
        *[F.col(flag).cast("int").alias(flag) for flag in schema.FLAGS],
        F.when(F.col("previous_donation") == "Yes", 1).when(F.col("previous_donation") == "No", 0)
        .alias("previous_donation"),
        F.when(F.col("eligibility") == "Eligible", 1).otherwise(0).alias("eligible"),
    )


QUALITY_CHECKS = [
    "form_date_unreadable", "birth_date_unreadable", "age_out_of_range", "gender_unrecognized",
    "history_unknown", "donor_id_missing", "exact_duplicate", "redelivered",
]


def validate_screening_forms(raw: DataFrame, as_of_year: int = schema.AS_OF_YEAR) -> DataFrame:
    """Number of raw deliveries failing each data-quality check; all checks always listed.

    One scan: deliveries are grouped by form_id, received_at and two independent 64-bit
    hashes of the whole row (identical rows share all four, and only 32 bytes per row
    cross the shuffle), with the row-level checks counted per group; a second, smaller
    aggregate per form_id gives the re-deliveries. Both are partial/final aggregates, so
    a form with very many deliveries is never gathered in one task.
    """
    form_ts = fx.parse_timestamp(F.col("date_remplissage"))
    birth = fx.parse_date(F.col("date_naissance"))
    age = fx.age_from_birth(birth, as_of_year)

    def unreadable(text: str, parsed) -> F.Column:
        return F.col(text).isNotNull() & (fx.strip_unicode(F.col(text)) != "") & parsed.isNull()

    row_checks = {
        "form_date_unreadable": unreadable("date_remplissage", form_ts),
        "birth_date_unreadable": unreadable("date_naissance", birth),
        "age_out_of_range": birth.isNotNull() & ((age < 0) | (age >= 100)),
        "gender_unrecognized": F.col("sexe").isNotNull() & fx.gender(F.col("sexe")).isNull(),
        "history_unknown": fx.previous_donation(F.col("deja_donne")) == "Unknown",
        "donor_id_missing": F.col("donor_id").isNull(),
    }
    row_hashes = [F.xxhash64(*[F.col(c) for c in raw.columns], F.lit(seed)) for seed in (17, 29)]
    deliveries = (raw.groupBy(F.col("form_id"), F.col("received_at"), row_hashes[0].alias("_h1"),
                              row_hashes[1].alias("_h2"))
                  .agg(F.count(F.lit(1)).alias("_c"), *[F.count_if(cond).alias(name) for name, cond in row_checks.items()]))
    per_form = deliveries.groupBy("form_id").agg(
        F.sum("_c").alias("_c"), F.count_distinct("received_at").alias("_arrivals"),
        F.sum(F.col("_c") - 1).alias("exact_duplicate"), *[F.sum(name).alias(name) for name in row_checks])
    totals = per_form.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in [*row_checks, "exact_duplicate"]],
        F.coalesce(F.sum(F.when(F.col("_arrivals") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("redelivered"))
    return unpivot_columns(totals, [], QUALITY_CHECKS, "check_name", "n_rows", "long")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same tables, used by the tests as an independent check.

_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO_SQL = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$"
_US_SQL = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}))?$"


def sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_int(text: str, pattern: str, group: int) -> str:
    return f"CAST(coalesce(nullif(regexp_extract({text}, '{pattern}', {group}), ''), '0') AS BIGINT)"


def sql_timestamp(expr: str) -> str:
    t = sql_strip(expr)

    def i(group: int) -> str:
        return _sql_int(t, _ISO_SQL, group)

    def u(group: int) -> str:
        return _sql_int(t, _US_SQL, group)

    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO_SQL}') THEN CASE WHEN {i(4)} <= 23 AND {i(5)} <= 59 AND {i(6)} <= 59 "
        f"THEN try(make_timestamp({i(1)}, {i(2)}, {i(3)}, {i(4)}, {i(5)}, CAST({i(6)} AS DOUBLE))) END "
        f"WHEN regexp_full_match({t}, '{_US_SQL}') THEN CASE WHEN {u(4)} <= 23 AND {u(5)} <= 59 "
        f"THEN try(make_timestamp({u(3)}, {u(1)}, {u(2)}, {u(4)}, {u(5)}, 0.0)) END END"
    )


def sql_location(expr: str) -> str:
    inner = f"regexp_replace({expr}, '[^a-zA-Z0-9{_WS[1:-1]}]', '', 'g')"
    return f"coalesce({sql_strip(inner)}, 'Unknown')"


def sql_clean_select() -> str:
    flags = ",\n    ".join(
        f"coalesce(lower({sql_strip(raw)}) IN ({sql_list(schema.FLAG_TRUE_TOKENS)}), false) AS {flag}"
        for flag, raw in schema.HEALTH_FLAGS.items())
    return f"""
    donor_id,
    {sql_timestamp('date_remplissage')} AS form_ts,
    CAST({sql_timestamp('date_naissance')} AS DATE) AS birth_date,
    CASE WHEN sexe IN ({sql_list(schema.MALE_TOKENS)}) THEN 'Male'
         WHEN sexe IN ({sql_list(schema.FEMALE_TOKENS)}) THEN 'Female' END AS gender,
    CASE WHEN {sql_strip('eligibilite')} IN ({sql_list(schema.ELIGIBLE_TOKENS)}) THEN 'Eligible'
         ELSE 'Ineligible' END AS eligibility,
    CASE WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_YES_TOKENS)}) THEN 'Yes'
         WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_NO_TOKENS)}) THEN 'No'
         ELSE 'Unknown' END AS previous_donation,
    {flags},
    {sql_location('arrondissement')} AS district,
    {sql_location('quartier')} AS neighborhood,
    groupe_sanguin AS blood_type, phenotype, niveau_etude AS education, profession,
    centre AS campaign, campaign_type"""


CLEAN_FORMS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY received_at DESC) AS _rn
  FROM screening_forms
)
SELECT form_id, {sql_clean_select()}
FROM ranked WHERE _rn = 1
"""

_RISK_SQL = " + ".join(f"CAST({f} AS INTEGER)" for f in schema.FLAGS)

_BIRTH_AGE_SQL = f"CAST({schema.AS_OF_YEAR} - year(birth_date) AS INTEGER)"


def _sql_features(aged: str) -> str:
    return f"""
WITH aged AS ({aged})
SELECT *,
  CASE WHEN age >= 0 AND age < 18 THEN '<18' WHEN age >= 18 AND age < 25 THEN '18-24'
       WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 35 AND age < 45 THEN '35-44'
       WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 55 AND age < 65 THEN '55-64'
       WHEN age >= 65 AND age < 100 THEN '65+' END AS age_group,
  CASE WHEN age >= 0 AND age < 18 THEN 1 WHEN age >= 18 AND age < 25 THEN 2
       WHEN age >= 25 AND age < 35 THEN 3 WHEN age >= 35 AND age < 45 THEN 4
       WHEN age >= 45 AND age < 55 THEN 5 WHEN age >= 55 AND age < 65 THEN 6
       WHEN age >= 65 AND age < 100 THEN 7 END AS age_group_order,
  CASE WHEN contains(coalesce(blood_type, 'Unknown'), '+') THEN 'Positive' ELSE 'Negative' END AS rhesus,
  replace(replace(coalesce(blood_type, 'Unknown'), '+', ''), '-', '') AS abo_group,
  CAST({_RISK_SQL} AS INTEGER) AS health_risk_score,
  CAST(form_ts AS DATE) AS form_date,
  CAST(year(form_ts) AS INTEGER) AS year,
  CAST(month(form_ts) AS INTEGER) AS month,
  strftime(form_ts, '%Y-%m') AS year_month
FROM aged
"""


FEATURED_FORMS_SQL = _sql_features(f"SELECT *, {_BIRTH_AGE_SQL} AS age FROM ({CLEAN_FORMS_SQL})")

# Over the rows of ``parsed_exports``, with the fact whether their file declares ages.
FEATURED_FORM_EXPORTS_SQL = _sql_features(f"""
SELECT file_name, line_no, export_no, {sql_clean_select()},
  CASE WHEN NOT declares_age THEN {_BIRTH_AGE_SQL}
       WHEN regexp_full_match({sql_strip('age')}, '[+-]?[0-9]+') THEN TRY_CAST({sql_strip('age')} AS INTEGER) END AS age
FROM parsed_exports""")


def featured_cte(body: str) -> str:
    """A DuckDB statement over the featured forms, available as ``featured``."""
    return f"WITH featured AS ({FEATURED_FORMS_SQL})\n{body}"

NORMALIZE_ANSWERS_SQL = f"""
SELECT form_id, received_at,
  CASE WHEN sexe IN ({sql_list(schema.MALE_TOKENS)}) THEN 'Male'
       WHEN sexe IN ({sql_list(schema.FEMALE_TOKENS)}) THEN 'Female' END AS gender,
  CASE WHEN {sql_strip('eligibilite')} IN ({sql_list(schema.ELIGIBLE_TOKENS)}) THEN 'Eligible' ELSE 'Ineligible' END AS eligibility,
  CASE WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_YES_TOKENS)}) THEN 'Yes'
       WHEN {sql_strip('deja_donne')} IN ({sql_list(schema.PREVIOUS_NO_TOKENS)}) THEN 'No' ELSE 'Unknown' END AS previous_donation,
  {", ".join(f"coalesce(lower({sql_strip(raw)}) IN ({sql_list(schema.FLAG_TRUE_TOKENS)}), false) AS {flag}"
             for flag, raw in schema.HEALTH_FLAGS.items())}
FROM screening_forms"""

PARSE_FORM_DATES_SQL = f"""
SELECT form_id, received_at, {sql_timestamp('date_remplissage')} AS form_ts,
  CAST({sql_timestamp('date_naissance')} AS DATE) AS birth_date
FROM screening_forms"""

CLEAN_LOCATIONS_SQL = f"""
SELECT form_id, received_at, {sql_location('arrondissement')} AS district,
  {sql_location('quartier')} AS neighborhood
FROM screening_forms"""

BINARIZE_FLAGS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY received_at DESC) AS _rn FROM screening_forms)
SELECT form_id, {", ".join(f"CAST(coalesce({raw} IN ({sql_list(schema.ANALYSIS_TRUE_TOKENS)}), false) AS INTEGER) AS {flag}"
                           for flag, raw in schema.HEALTH_FLAGS.items())}
FROM ranked WHERE _rn = 1"""

ML_ENCODED_FORMS_SQL = featured_cte(f"""
SELECT form_id, age, CASE gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS gender_male,
  {", ".join(f"CAST({flag} AS INTEGER) AS {flag}" for flag in schema.FLAGS)},
  CASE previous_donation WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS previous_donation,
  CASE WHEN eligibility = 'Eligible' THEN 1 ELSE 0 END AS eligible
FROM featured""")

_PARSED_SQL = f"""
WITH p AS (
  SELECT *, {sql_timestamp('date_remplissage')} AS form_ts,
    CAST({sql_timestamp('date_naissance')} AS DATE) AS birth_date FROM screening_forms)"""

VALIDATE_SCREENING_FORMS_SQL = _PARSED_SQL + f"""
SELECT 'form_date_unreadable' AS check_name,
  count(*) FILTER (date_remplissage IS NOT NULL AND {sql_strip('date_remplissage')} <> '' AND form_ts IS NULL) AS n_rows FROM p
UNION ALL SELECT 'birth_date_unreadable',
  count(*) FILTER (date_naissance IS NOT NULL AND {sql_strip('date_naissance')} <> '' AND birth_date IS NULL) FROM p
UNION ALL SELECT 'age_out_of_range',
  count(*) FILTER (birth_date IS NOT NULL AND ({schema.AS_OF_YEAR} - year(birth_date) < 0
                   OR {schema.AS_OF_YEAR} - year(birth_date) >= 100)) FROM p
UNION ALL SELECT 'gender_unrecognized', count(*) FILTER (sexe IS NOT NULL
  AND sexe NOT IN ({sql_list(schema.MALE_TOKENS + schema.FEMALE_TOKENS)})) FROM p
UNION ALL SELECT 'history_unknown', count(*) FILTER (coalesce({sql_strip('deja_donne')} NOT IN
  ({sql_list(schema.PREVIOUS_YES_TOKENS + schema.PREVIOUS_NO_TOKENS)}), true)) FROM p
UNION ALL SELECT 'donor_id_missing', count(*) FILTER (donor_id IS NULL) FROM p
UNION ALL SELECT 'exact_duplicate', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM screening_forms GROUP BY {", ".join(schema.RAW_FORM_COLUMNS)})
UNION ALL SELECT 'redelivered', CAST(coalesce(sum(c) FILTER (d > 1), 0) AS BIGINT)
  FROM (SELECT form_id, count(*) AS c, count(DISTINCT received_at) AS d FROM screening_forms GROUP BY form_id)"""
