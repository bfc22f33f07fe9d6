"""Per-ticker daily bars as landed from feed fetches.

One landed row is one delivered line of one fetch. Lines can be delivered twice
within their fetch, symbols arrive in raw form, bar times are text with a zone
offset, and prices can be NaN. These helpers give the cleaned views every feed
job starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import nan_to_null, normalize_symbol, truncate_to_long, wall_clock_timestamp

LINE_KEY = ["fetch_id", "line_no"]
VALUES = ["close", "open", "high", "low", "volume"]


def copy_order() -> Column:
    """Order among copies of one line that differ: the greatest counts, by price first; a missing value
    or NaN is least."""
    return F.struct(*[nan_to_null(F.col(c)).alias(c) for c in VALUES], "symbol", "bar_time")


def unique_lines(feed: DataFrame) -> DataFrame:
    """Each (fetch_id, line_no) once: a line delivered twice counts once.

    Drop invalid lines first, so that a line is valid if any of its copies is. ``max_by`` is a partial
    aggregate, and when the feed is stored bucketed by fetch the exchange disappears.
    """
    others = [c for c in feed.columns if c not in LINE_KEY]
    return feed.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*others), copy_order()).alias("_copy")) \
        .select(*LINE_KEY, "_copy.*").select(*feed.columns)


def with_bar_time(feed: DataFrame) -> DataFrame:
    """Add ``symbol_norm``, ``bar_ts`` (wall-clock, zone ignored) and ``trade_date``."""
    bar_ts = wall_clock_timestamp(F.col("bar_time"))
    return feed.withColumns(
        {
            "symbol_norm": normalize_symbol(F.col("symbol")),
            "bar_ts": bar_ts,
            "trade_date": F.to_date(bar_ts),
        }
    )


def has_usable_close() -> Column:
    return F.col("close").isNotNull() & ~F.isnan(F.col("close"))


def valid_bars(feed: DataFrame) -> DataFrame:
    """Lines with a real bar time and a close that is neither null nor NaN."""
    return with_bar_time(feed).where(F.col("bar_ts").isNotNull() & has_usable_close())


def newest_first_order() -> Column:
    """Delivery order of a line: later fetch time, then later fetch, then later line, then the copy that counts."""
    return F.struct("fetched_at", "fetch_id", "line_no", *[nan_to_null(F.col(c)).alias(c) for c in VALUES])


def newest_bar_per_day(lines: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) the valid line with the latest delivery order.

    Copies of a line need no removal first: they tie, and the greatest counts, in batches and streams
    alike. ``max`` is a partial aggregate: each task reduces its own lines before the shuffle, so a ticker
    holding a large share of the feed does not load one task.
    """
    newest = valid_bars(lines).groupBy(F.col("symbol_norm").alias("symbol"), "trade_date").agg(F.max(newest_first_order()).alias("w"))
    return newest.select(
        "symbol", "trade_date", "w.open", "w.high", "w.low", "w.close", truncate_to_long(F.col("w.volume")).alias("volume"),
        "w.fetched_at", "w.fetch_id", "w.line_no",
    )


def feed_keys(feed: DataFrame) -> DataFrame:
    """Distinct (symbol, trade_date) keys of feed lines with a real bar time."""
    return (
        with_bar_time(feed)
        .where(F.col("bar_ts").isNotNull())
        .select(F.col("symbol_norm").alias("symbol"), "trade_date")
        .distinct()
    )


def symbol_bars(lines: DataFrame, symbols: DataFrame, as_of, days: int) -> DataFrame:
    """Valid feed bars of the requested tickers within ``days`` calendar days before
    ``as_of`` (inclusive); tickers without any line simply have no rows.

    ``symbols`` is a small one-column frame of normalized tickers; the semi join is
    planned as a broadcast from its size estimate.
    """
    start = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    bars = valid_bars(lines).where((F.col("trade_date") >= start) & (F.col("trade_date") <= F.lit(str(as_of)).cast("date")))
    return bars.join(symbols.select(F.col("symbol").alias("symbol_norm")), "symbol_norm", "left_semi")
