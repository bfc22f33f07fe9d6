"""Ticker normalization and symbol-list parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for white space at either end: spaces, tabs and line breaks.
_OUTER_SPACE = r"^\s+|\s+$"


def normalize_symbol(raw: Column) -> Column:
    """Upper-case a raw ticker and strip white space (tabs included) at both ends.

    ``trim`` only removes spaces, and feed symbols arrive with trailing tabs, so the
    ends are stripped with a regular expression. Inner characters such as ``.`` stay.
    """
    return F.upper(F.regexp_replace(raw.cast("string"), _OUTER_SPACE, ""))


def symbol_list(text: Column) -> Column:
    """Parse a watchlist's symbol text into a de-duplicated ``array<string>``.

    The text is either a JSON array of strings (``["ZQLM", " qxa"]``) or comma
    separated (``zqlm, QXA, ,``). Entries are normalized with
    :func:`normalize_symbol`, blanks are dropped and each symbol is kept once.
    An empty JSON array gives an empty array.
    """
    as_json = F.from_json(text, "array<string>")
    entries = F.when(as_json.isNotNull(), as_json).otherwise(F.split(text, ","))
    cleaned = F.transform(entries, normalize_symbol)
    return F.array_distinct(F.filter(cleaned, lambda s: s.isNotNull() & (F.length(s) > 0)))
