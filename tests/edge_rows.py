"""Small raw screening-form tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from donorscope import schema

RAW_COLUMNS = schema.RAW_FORM_COLUMNS


def raw_row(form_id, sexe=None, birth=None, elig=None, prev=None, district=None, blood=None, flags=None,
            form_date="2021-03-02 10:00:00", received=None, donor="DN-000000001", centre="Centre A",
            phenotype=None, education=None, quartier=None, campaign_type="Fixe", profession=None):
    values = {raw: "Non" for raw in schema.HEALTH_FLAGS.values()}
    for flag, token in (flags or {}).items():
        values[schema.HEALTH_FLAGS[flag]] = token
    return {
        "form_id": form_id, "received_at": received or dt.datetime(2021, 3, 3, 9, 0, 0), "donor_id": donor,
        "date_remplissage": form_date, "date_naissance": birth, "sexe": sexe, "niveau_etude": education,
        "profession": profession, "arrondissement": district, "quartier": quartier, "deja_donne": prev,
        **values, "eligibilite": elig, "groupe_sanguin": blood, "phenotype": phenotype, "centre": centre,
        "campaign_type": campaign_type, "autres_raisons": None,
    }


RAW_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'form_id' else 'timestamp_ntz' if c == 'received_at' else 'string'}" for c in RAW_COLUMNS)

# Eight hand-made forms with awkward answers, accents, missing values and impossible dates.
EDGE_ROWS = [
    raw_row(1, "Homme", "2007-12-31", "Eligible", "Oui", "Douala 3", "O+"),
    raw_row(2, "FEMME", "2008-01-01", " oui ", "NON", "Non précisé", "AB-", {"tattoo": "Oui"}),
    raw_row(3, " Homme", "2000-06-15", "YES", "YES", None, None, {"carrier": "TRUE", "surgery": " oui"}),
    raw_row(4, "F", "inconnu", None, None, "Douala (5)", "A+", {"diabetes": "1"}),
    raw_row(5, "m", "1960-06-15", "Temporairement Non-eligible", "no", "Édéa", "B-",
            {"tattoo": "yes", "transfusion": "Oui"}),
    raw_row(6, "Male", "1925-06-15", "Yes", "peut-être", "???", "O-"),
    raw_row(7, "femme", "2089-06-15", "eligible", "yes", "Douala 3", "A+", {"sickle_cell": "Oui"}),
    raw_row(8, "M", "1990-06-15", "OUI", "Non", "Douala 3", "O+"),
]


def frame(spark, rows):
    return spark.createDataFrame([[r[c] for c in RAW_COLUMNS] for r in rows], RAW_SCHEMA)
