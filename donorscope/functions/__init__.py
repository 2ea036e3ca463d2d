"""Column expressions: pure functions from Columns to Columns, all JVM-side built-ins."""

from donorscope.functions.answers import (
    analysis_flag_code, eligibility, flag_true, gender, previous_donation, request_flag,
)
from donorscope.functions.dates import hour_start, parse_date, parse_timestamp
from donorscope.functions.features import (
    abo_group, age_from_birth, age_group, age_group_order, clamp_age, rhesus,
)
from donorscope.functions.text import clean_location, strip_unicode

__all__ = [
    "abo_group", "age_from_birth", "age_group", "age_group_order", "analysis_flag_code",
    "clamp_age", "clean_location", "eligibility", "flag_true", "gender", "hour_start", "parse_date",
    "parse_timestamp", "previous_donation", "request_flag", "rhesus", "strip_unicode",
]
