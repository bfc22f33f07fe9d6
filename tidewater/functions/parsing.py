"""Lenient parsing of numbers, dates and timestamps delivered as text.

All functions return Spark columns and use ``try_cast`` so that they never raise
under ANSI mode: text that does not read becomes null.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent. NaN, Infinity
# and words such as "n/a", "-" or "None" are not numbers.
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# A written date-time: a date, then optionally 'T' or a space and a time with an
# optional fraction, then an optional zone offset which is ignored.
_DATE_TIME = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)\d*)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)

# Session start times as landed in CSV files: 'YYYY-MM-DD HH:MM:SS' plus an optional fraction.
_SESSION_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

_LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})"


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null; Spark keeps NaN as a value, unlike pandas."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_decimal_text(text: Column) -> Column:
    """True when the text reads as a decimal number (null text is not a number)."""
    return F.coalesce(text.rlike(_DECIMAL), F.lit(False))


def decimal_text(text: Column) -> Column:
    """Read text as a double; anything that is not a decimal number becomes null."""
    return F.when(is_decimal_text(text), F.trim(text).try_cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero into a bigint; NaN, null and overflow give null."""
    return nan_to_null(value.cast("double")).try_cast("bigint")


def truncated_text(text: Column) -> Column:
    """Truncate a written decimal number toward zero into a bigint, exact for all 19 digits."""
    exact = F.when(is_decimal_text(text), F.trim(text).try_cast("decimal(38,18)")).try_cast("bigint")
    return F.coalesce(exact, truncate_to_long(decimal_text(text)))


def wall_clock_timestamp(text: Column) -> Column:
    """Parse a written date-time into ``timestamp_ntz`` keeping its wall-clock time.

    ``2025-09-02 23:00:00-04:00`` gives ``2025-09-02 23:00:00``: the offset is never
    applied, so the date stays the written one. Going through a zoned ``timestamp``
    would shift it. Impossible dates (``2025-02-30``, month 13) give null.
    """
    date_part = F.regexp_extract(text, _DATE_TIME, 1)
    time_part = F.regexp_extract(text, _DATE_TIME, 2)
    written = F.concat_ws(" ", date_part, F.when(time_part != "", time_part).otherwise(F.lit("00:00:00")))
    return F.when(text.rlike(_DATE_TIME), written.try_cast("timestamp_ntz"))


def leading_date(text: Column) -> Column:
    """The calendar date a text begins with (``2024-01-02 ...``), null if not a real date."""
    return F.when(text.rlike(_LEADING_DATE), F.regexp_extract(text, _LEADING_DATE, 1).try_cast("date"))


def session_timestamp(text: Column) -> Column:
    """Read a landed session time 'YYYY-MM-DD HH:MM:SS[.fff]'; null when it does not read."""
    return F.when(text.rlike(_SESSION_TS), text.try_cast("timestamp_ntz"))


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` constant. A bare ``lit`` of a Python datetime is a zoned
    timestamp that shifts with the session time zone; going through text does not."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    """A ``date`` constant from a date or ISO text."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")


def iso_text(value: Column, with_time: bool = True) -> Column:
    """ISO-8601 text of a date or timestamp (``2025-09-02T23:00:00`` or ``2025-09-02``)."""
    return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss" if with_time else "yyyy-MM-dd")
