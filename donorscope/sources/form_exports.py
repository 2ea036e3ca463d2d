"""Parsing raw CSV export lines into screening-form rows.

Exports arrive as text lines (file name, line number, line). Line 1 of each file is its
header, spelled in one of several ways; every other line is a record. The whole parse is
built-in column work: Spark's CSV parser applied per line (``from_csv``), a header
table (one row per file) that says at which place each canonical column stands, joined back
to its lines, and a look at that place for every column. Empty lines, lines whose field count
differs from their header's, and lines of files without a header are quarantined with
their file name, line number and reason instead of being output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope import schema
from donorscope.functions.text import strip_unicode
from donorscope.operators.stats import small_side, spread

# Output columns after file_name and line_no, in order.
EXPORT_COLUMNS = [
    "export_no", "donor_id", "date_remplissage", "date_naissance", "sexe", "niveau_etude", "profession",
    "arrondissement", "quartier", "deja_donne", *schema.HEALTH_FLAGS.values(), "eligibilite",
    "groupe_sanguin", "phenotype", "centre", "campaign_type", "age",
]

# Header spellings (trimmed, underscores read as spaces) and the column each one feeds.
HEADER_ALIASES = {
    "N° fiche": "export_no",
    "ID": "donor_id",
    "Date de remplissage de la fiche": "date_remplissage",
    "Donation Date": "date_remplissage",
    "Date de naissance": "date_naissance",
    "Sexe": "sexe", "SEXE": "sexe", "Genre": "sexe",
    "Niveau d'etude": "niveau_etude", "Niveau d'étude": "niveau_etude", "Education": "niveau_etude",
    "Profession": "profession", "PROFESSION": "profession", "Métier": "profession",
    "Arrondissement de résidence": "arrondissement",
    "Quartier de Résidence": "quartier",
    "A-t-il (elle) déjà donné le sang": "deja_donne", "DEJA DONNE": "deja_donne",
    "Antécédent de transfusion": "antecedent_transfusion",
    "Porteur(HIV,hbs,hcv)": "porteur_hiv_hbs_hcv",
    "Opéré": "opere",
    "Drepanocytaire": "drepanocytaire",
    "Diabétique": "diabetique",
    "Hypertendus": "hypertendu",
    "Asthmatiques": "asthmatique",
    "Cardiaque": "cardiaque",
    "Tatoué": "tatoue",
    "Scarifié": "scarifie",
    "ÉLIGIBILITÉ AU DON.": "eligibilite", "Eligibilité": "eligibilite", "ELIGIBILITE": "eligibilite",
    "Centre": "centre", "Center": "centre", "Campaign Name": "centre",
    "Phenotype": "phenotype",
    "Campaign Type": "campaign_type",
    "Age": "age",
}
# Header fragments that identify the blood-group column wherever they appear.
BLOOD_TYPE_MARKERS = ["Groupe Sanguin", "Blood Type"]

# Quoted sections of a CSV line: a double quote, then anything but quotes or doubled
# quotes, then a closing quote.
_QUOTED = '"(?:[^"]|"")*"'

def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside quotes, plus one (linear-time regex)."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, ""), ",", -1))


def _csv_options() -> dict[str, str]:
    return {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def with_fields(df: DataFrame, line: str, width: int, out: str = "_fields", only: Column | None = None) -> DataFrame:
    """Add the CSV fields of column ``line`` as an array (quotes removed; empty -> NULL).

    Spark's CSV parser (``from_csv`` on a wide all-string schema) runs once per line in
    its own projection, and only on rows meeting ``only`` when given; the others have NULL in
    every place. ``width`` is the greatest number of fields, and the size of the array.
    """
    csv = F.from_csv(F.col(line), ", ".join(f"f{i} string" for i in range(width)), _csv_options())
    parsed = df.withColumn("_csv", csv if only is None else F.when(only, csv))
    return parsed.withColumn(out, F.array(*[F.col(f"_csv.f{i}") for i in range(width)])).drop("_csv")


def _canonical_header(cell: Column) -> Column:
    name = strip_unicode(cell)
    spaced = F.regexp_replace(name, "_", " ")
    lookup = F.create_map(*[F.lit(x) for kv in HEADER_ALIASES.items() for x in kv])
    blood = None
    for marker in BLOOD_TYPE_MARKERS:
        hit = name.contains(marker)
        blood = hit if blood is None else (blood | hit)
    return F.coalesce(F.element_at(lookup, name), F.element_at(lookup, spaced),
                      F.when(blood, F.lit("groupe_sanguin")))


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Every record line with its outcome: 'parsed' with the export columns filled, or
    'quarantined' with the raw line and the reason.

    The header table has one row per file and is joined to the record lines on
    file_name (a broadcast when it is small, a shuffle join otherwise). Each line is
    parsed at most once, so both outcomes come from a single pass. ``declares_age`` says
    whether the line's file has an age column at all.
    """
    lines = spread(lines)
    header_lines = lines.where(F.col("line_no") == 1).select("file_name", _without_cr(F.col("line")).alias("_h"))
    # Only lines as wide as their header are parsed, so the widest header sets the width.
    width = header_lines.agg(F.max(field_count(F.col("_h")))).first()[0] or 1
    cells = F.slice("_cells", 1, F.least(field_count(F.col("_h")), F.lit(width)))
    names = with_fields(header_lines, "_h", width, "_cells").select("file_name", F.transform(cells, _canonical_header).alias("_names"))
    # The place of each column is found once per file; a column that the file lacks has none.
    headers = small_side(names.select("file_name", F.size("_names").alias("_width"), F.struct(
        *[F.nullif(F.array_position("_names", c), F.lit(0)).cast("int").alias(c) for c in EXPORT_COLUMNS]).alias("_place"),
        F.array_contains("_names", "age").alias("_ages")))
    records = (lines.where(F.col("line_no") > 1)
               .select("file_name", "line_no", "line", _without_cr(F.col("line")).alias("_text")))
    joined = records.join(headers, "file_name", "left")
    counted = joined.withColumn("_count", field_count(F.col("_text")))
    reason = (F.when(F.col("_width").isNull(), F.lit("no_header"))
              .when(F.col("_text") == "", F.lit("empty_line"))
              .when(F.col("_count") != F.col("_width"), F.lit("field_count")))
    checked = counted.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    with_values = with_fields(checked, "_text", width, only=ok)
    picked = [F.get("_fields", F.col(f"_place.{c}") - 1).alias(c) for c in EXPORT_COLUMNS]
    return with_values.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        F.when(ok, F.lit("parsed")).otherwise(F.lit("quarantined")).alias("outcome"),
        F.col("_reason").alias("reason"), F.when(~ok, F.col("line")).alias("line"), *picked,
        F.coalesce("_ages", F.lit(False)).alias("declares_age"))


def parsed_rows(checked: DataFrame, *file_facts: str) -> DataFrame:
    """The parsed rows of ``check_export_lines`` output, with chosen facts about their file (``declares_age``)."""
    return checked.where(F.col("outcome") == "parsed").select("file_name", "line_no", *EXPORT_COLUMNS, *file_facts)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """The quarantined lines of ``check_export_lines`` output, with their reason."""
    return checked.where(F.col("outcome") == "quarantined").select("file_name", "line_no", "line", "reason")


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) from raw export lines."""
    checked = check_export_lines(lines)
    return parsed_rows(checked), quarantined_lines(checked)


def resolve_form_headers(df: DataFrame) -> DataFrame:
    """Rename the columns of a forms CSV read with its own header to the stored raw names.

    Headers are matched as in the export files (trimmed, underscores read as spaces,
    blood-group markers anywhere); when several headers map to one name the last one
    wins; unknown headers keep their names. Renaming is positional, so headers with dots,
    commas or case-only differences are safe.
    """
    names = []
    for header in df.columns:
        cell = header.strip()
        target = HEADER_ALIASES.get(cell) or HEADER_ALIASES.get(cell.replace("_", " "))
        if target is None and any(marker in cell for marker in BLOOD_TYPE_MARKERS):
            target = "groupe_sanguin"
        names.append(target or header)
    last = {name: i for i, name in enumerate(names)}
    renamed = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return renamed.select(*[F.col(f"_c{i}").alias(name) for name, i in last.items()])
