"""Column expressions shared by the operators."""

from pitframe.functions.columns import (
    SENTINEL_END,
    add_years,
    iso_date,
    lenient_double,
    lenient_long,
    nan_to_null,
    ny_date,
    shortest_decimal_text,
    usable_number,
    utc_date,
)

__all__ = [
    "SENTINEL_END",
    "add_years",
    "iso_date",
    "lenient_double",
    "lenient_long",
    "nan_to_null",
    "ny_date",
    "shortest_decimal_text",
    "usable_number",
    "utc_date",
]
