"""Watchlists: symbol lists with per-list forecast settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import symbol_list

DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_HORIZON_DAYS = 14


def symbols_table(watchlists: DataFrame) -> DataFrame:
    """One row per (watchlist_id, symbol), symbols normalized and listed once per list.

    ``watchlist_id`` identifies a list (one row per id) and :func:`symbol_list`
    already drops repeats within a list, so no shuffle is needed here.
    """
    return watchlists.select("watchlist_id", F.explode(symbol_list(F.col("symbols"))).alias("symbol"))


def watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Distinct symbols named in any watchlist: the filter side of the forecast joins.

    Its size is bounded by the watchlist table, a small configuration table, so the
    joins that use it are planned as broadcast joins from Spark's size estimate, or
    switched to one at run time by adaptive execution.
    """
    return watchlists.select(F.explode(symbol_list(F.col("symbols"))).alias("symbol")).distinct()


def watchlist_settings(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, lookback_days, horizon_days) with the defaults filled in."""
    return watchlists.select(
        "watchlist_id",
        F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).alias("lookback_days"),
        F.coalesce(F.col("horizon_days"), F.lit(DEFAULT_HORIZON_DAYS)).alias("horizon_days"),
    )


def watchlist_symbols_with_settings(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, symbol, lookback_days, horizon_days) in one pass over the lists."""
    return watchlists.select(
        "watchlist_id",
        F.explode(symbol_list(F.col("symbols"))).alias("symbol"),
        F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).alias("lookback_days"),
        F.coalesce(F.col("horizon_days"), F.lit(DEFAULT_HORIZON_DAYS)).alias("horizon_days"),
    )
