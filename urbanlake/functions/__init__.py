"""Column expressions shared by every job."""

from urbanlake.functions.bands import band, flag, priority_rank
from urbanlake.functions.money import convert_amount, exact_decimal, parse_datetime, parse_integer
from urbanlake.functions.audit import add_audit_columns
from urbanlake.functions.text import clean_strings, clean_text, fill_unknown_member, trim_strings
from urbanlake.functions.time import (
    date_key,
    day_of_week,
    day_period,
    hour_in,
    hour_of,
    minute_of,
    time_key,
)
from urbanlake.functions.numbers import age_years, format_measure, percent, round_half_up

__all__ = [
    "add_audit_columns", "fill_unknown_member", "trim_strings",
    "age_years", "band", "clean_strings", "clean_text", "convert_amount", "date_key",
    "day_of_week", "day_period", "exact_decimal", "flag", "format_measure", "hour_in",
    "hour_of", "minute_of", "parse_datetime", "parse_integer", "percent", "priority_rank",
    "round_half_up", "time_key",
]
