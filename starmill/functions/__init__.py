"""Column expressions shared by the operators.

These reproduce the warehouse's SQL semantics exactly (truncating integer
division, calendar-boundary month differences, NULL-as-empty concatenation,
half-away-from-zero rounding) using only built-in Spark functions, so every
expression stays inside whole-stage code generation.
"""

from starmill.functions.dates import date_to_int, month_start, months_between_boundaries, parse_int_date, year_start
from starmill.functions.numbers import decimal2, int_div, percent_label, ratio_hundredths, safe_int
from starmill.functions.text import (
    full_name,
    join_key,
    map_aliases,
    map_codes,
    normalize_key,
    strip_marker,
    trim_spaces,
)

__all__ = [
    "date_to_int",
    "decimal2",
    "full_name",
    "int_div",
    "join_key",
    "map_aliases",
    "map_codes",
    "month_start",
    "months_between_boundaries",
    "normalize_key",
    "parse_int_date",
    "percent_label",
    "ratio_hundredths",
    "safe_int",
    "strip_marker",
    "trim_spaces",
    "year_start",
]
