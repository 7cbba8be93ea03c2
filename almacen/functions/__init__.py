"""Column expressions: numeric and timestamp parsing, calendar attributes, text keys."""

from almacen.functions.numbers import parse_decimal, parse_int, parse_long, strip_outer_space
from almacen.functions.text import carrier_key, email_key, phone_key, squeeze_spaces, strip_accents
from almacen.functions.timestamps import (
    date_key,
    day_of_week,
    is_weekend,
    parse_timestamp_text,
    spanish_month_name,
    timestamp_form,
    timestamp_of,
    year_month,
)

__all__ = [
    "carrier_key",
    "date_key",
    "day_of_week",
    "email_key",
    "is_weekend",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_timestamp_text",
    "phone_key",
    "spanish_month_name",
    "squeeze_spaces",
    "strip_accents",
    "strip_outer_space",
    "timestamp_form",
    "timestamp_of",
    "year_month",
]
