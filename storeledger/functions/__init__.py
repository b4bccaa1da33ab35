"""Column expressions used across the package."""

from storeledger.functions.dates import (
    day_start_micros,
    month_start,
    utc_date,
    utc_hour,
    week_start,
    weekday_number,
)
from storeledger.functions.numbers import has_integer_form, parse_reason, strict_long
from storeledger.functions.text import canonical_code, gender_code, promotion_code, strip_space

__all__ = [
    "canonical_code",
    "day_start_micros",
    "gender_code",
    "has_integer_form",
    "month_start",
    "parse_reason",
    "promotion_code",
    "strict_long",
    "strip_space",
    "utc_date",
    "utc_hour",
    "week_start",
    "weekday_number",
]
