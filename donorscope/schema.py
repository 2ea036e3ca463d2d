"""Canonical column names and the fixed value lists of the screening domain."""

from __future__ import annotations

# The ten health questions: canonical flag name -> raw screening-form column, in form order.
HEALTH_FLAGS: dict[str, str] = {
    "transfusion": "antecedent_transfusion",
    "carrier": "porteur_hiv_hbs_hcv",
    "surgery": "opere",
    "sickle_cell": "drepanocytaire",
    "diabetes": "diabetique",
    "hypertension": "hypertendu",
    "asthma": "asthmatique",
    "heart_disease": "cardiaque",
    "tattoo": "tatoue",
    "scarification": "scarifie",
}
FLAGS: list[str] = list(HEALTH_FLAGS)

# Gender tokens, matched exactly (no trimming).
MALE_TOKENS = ["Homme", "homme", "HOMME", "Male", "male", "M"]
FEMALE_TOKENS = ["Femme", "femme", "FEMME", "Female", "female", "F"]

# Eligibility tokens, matched after trimming; everything else is Ineligible.
ELIGIBLE_TOKENS = ["Eligible", "eligible", "OUI", "Oui", "oui", "Yes", "yes"]

# Donated-before tokens, matched after trimming; everything else is Unknown.
PREVIOUS_YES_TOKENS = ["Yes", "YES", "yes", "Oui", "OUI", "oui"]
PREVIOUS_NO_TOKENS = ["No", "NO", "no", "Non", "NON", "non"]

# Health answers that count as true after trimming and lower-casing.
FLAG_TRUE_TOKENS = ["yes", "oui", "true"]

# Truthy raw answers for the 0/1 analysis encoding (untrimmed, case-sensitive).
ANALYSIS_TRUE_TOKENS = ["1", "Yes", "yes", "Y", "y", "Oui", "oui", "O", "o", "True"]

# Raw answers that set a flag on a self-screening request.
REQUEST_TRUE_TOKENS = ["Oui", "Yes"]

# Age bands: left-closed bins on 0, 18, 25, 35, 45, 55, 65, 100 with their labels.
AGE_EDGES = [0, 18, 25, 35, 45, 55, 65, 100]
AGE_LABELS = ["<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"]

# Year at which ages are computed: age = AS_OF_YEAR - birth year, birthdays ignored.
AS_OF_YEAR = 2025

# Place that stands for the city centre; unknown residence areas are put there.
DEFAULT_PLACE = "Non précisé"

# Columns of the clean forms table, in order.
CLEAN_COLUMNS = [
    "form_id", "donor_id", "form_ts", "birth_date", "gender", "eligibility",
    "previous_donation", *FLAGS, "district", "neighborhood", "blood_type",
    "phenotype", "education", "profession", "campaign", "campaign_type",
]

# Columns the featured table adds to the clean forms.
FEATURE_COLUMNS = [
    "age", "age_group", "age_group_order", "rhesus", "abo_group",
    "health_risk_score", "form_date", "year", "month", "year_month",
]
FEATURED_COLUMNS = CLEAN_COLUMNS + FEATURE_COLUMNS

# Columns of a raw screening-form delivery, in stored order.
RAW_FORM_COLUMNS = [
    "form_id", "received_at", "donor_id", "date_remplissage", "date_naissance", "sexe", "niveau_etude",
    "profession", "arrondissement", "quartier", "deja_donne", *HEALTH_FLAGS.values(), "eligibilite",
    "groupe_sanguin", "phenotype", "centre", "campaign_type", "autres_raisons",
]
