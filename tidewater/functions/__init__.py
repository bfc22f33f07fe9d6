"""Column expressions shared by the sources, operators and plans."""

from tidewater.functions.parsing import (
    date_literal,
    decimal_text,
    is_decimal_text,
    iso_text,
    leading_date,
    nan_to_null,
    ntz_literal,
    session_timestamp,
    truncate_to_long,
    truncated_text,
    wall_clock_timestamp,
)
from tidewater.functions.symbols import normalize_symbol, symbol_list

__all__ = [
    "date_literal",
    "decimal_text",
    "is_decimal_text",
    "iso_text",
    "leading_date",
    "nan_to_null",
    "normalize_symbol",
    "ntz_literal",
    "session_timestamp",
    "symbol_list",
    "truncate_to_long",
    "truncated_text",
    "wall_clock_timestamp",
]
