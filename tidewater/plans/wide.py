"""Wide multi-ticker fetches: reshape to long bars and upsert them into the price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import ntz_literal
from tidewater.operators import relational
from tidewater.plans.settings import LOOKBACK_DAYS, RUN_DATE, RUN_TS
from tidewater.sources import wide_bars
from tidewater.operators import maintenance
from tidewater.sinks.monthly_table import job_monthly_table
from tidewater.sources.tables import PRICE_COLUMNS, PRICES_SCHEMA, read_table, table_path
from tidewater.sources.watchlists import watched_symbols

KEY = ["symbol", "trade_date"]


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_bars")


def long_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fetch row and ticker with the six measures."""
    return wide_bars.wide_to_long(wide(spark, data_dir)).select(
        "fetch_id", "row_no", "trade_date", "symbol", *wide_bars.MEASURES
    )


def filled_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted close filled from close for tickers whose fetch has none at all."""
    rows = wide_bars.wide_to_long(wide_bars.adj_close_fallback(wide(spark, data_dir)), ["close", "adj_close"])
    return rows.select("fetch_id", "row_no", "symbol", "close", "adj_close")


def cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned long batch of every wide fetch, as the upsert inserts it."""
    return wide_bars.clean_wide_batch(wide(spark, data_dir)).drop("row_no")


def apply_wide_fetches(price_rows: DataFrame, wide_rows: DataFrame, run_ts=RUN_TS) -> tuple[DataFrame, DataFrame]:
    """The price table after upserting every fetch in ascending fetch_id, and a report.

    Each run deletes the rows of its batch's keys and inserts the batch, so after all
    runs a key touched by any fetch holds the row of the greatest fetch that carried
    it, and untouched rows (repeats included) stay. That net effect is one anti join
    plus one partial ``max_by`` per key; rerunning a fetch changes nothing.
    """
    batch = wide_bars.clean_wide_batch(wide_rows)
    newest = relational.keep_last(
        batch.select("symbol", "trade_date", "fetch_id", "open", "high", "low", "close", "adj_close", "volume"),
        KEY,
        F.col("fetch_id"),
    ).withColumn("load_ts", ntz_literal(run_ts))
    kept = price_rows.select(*PRICE_COLUMNS).join(batch.select(*KEY), KEY, "left_anti").select(*PRICE_COLUMNS)
    table = kept.unionByName(newest.select(*PRICE_COLUMNS))
    report = batch.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows_written"))
    read = wide_rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows_read"))
    return table, read.join(report, "fetch_id", "left").fillna(0, ["rows_written"])


def newest_wide_rows(wide_rows: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """Per (symbol, trade_date), the cleaned row of the greatest fetch, stamped with run_ts."""
    batch = wide_bars.clean_wide_batch(wide_rows)
    newest = relational.keep_last(
        batch.select("symbol", "trade_date", "fetch_id", "open", "high", "low", "close", "adj_close", "volume"),
        KEY,
        F.col("fetch_id"),
    ).withColumn("load_ts", ntz_literal(run_ts))
    return newest.select(*PRICE_COLUMNS)


def wide_bars_upsert(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Upsert every wide fetch into the price table, rewriting only the touched months.

    The price table is adopted in place; each touched month becomes visible in one
    step when its manifest entry is appended.
    """
    table = job_monthly_table(spark, "wide_bars_upsert", "prices", "trade_date", PRICES_SCHEMA,
                              table_path(data_dir, "prices"), tables)
    batch = newest_wide_rows(wide(spark, data_dir), run_ts)
    table.upsert(batch, lambda current, rows: maintenance.upsert_delete_insert(current, rows, KEY))
    return table.read()


def watched_fetch_window(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """Long bars of the watched tickers that the wide fetches carry, over the
    ``days`` calendar days before as_of (end exclusive): the window a daily
    multi-ticker load reads."""
    watched = [r.symbol for r in watched_symbols(read_table(spark, data_dir, "watchlists")).collect()]
    w = wide(spark, data_dir)
    carried = [s for s in sorted(watched) if f"{s.lower().replace('.', '_')}_close" in w.columns]
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    window = wide_bars.fetch_window(w, carried, start, as_of)
    return window.select("fetch_id", "row_no", "trade_date", "symbol", *wide_bars.MEASURES)


def wide_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wide fetch: rows read and long rows written by its upsert run."""
    _, report = apply_wide_fetches(read_table(spark, data_dir, "prices"), wide(spark, data_dir))
    return report.select("fetch_id", "rows_read", "rows_written")


# ---------------------------------------------------------------- reference SQL
# What long_bars returns, as plain SQL over the stored table (run on DuckDB by the
# tests), for the eight hot tickers whose column sets the wide fetches carry.
HOT_TICKERS = ["ZQLM", "QXA", "XVQT", "JQZR", "QWYX", "VZQK", "XQPB.B", "KQXZ"]


def _unpivot_sets() -> str:
    sets = []
    for ticker in HOT_TICKERS:
        p = ticker.lower().replace(".", "_")
        sets.append(f"({p}_open, {p}_high, {p}_low, {p}_close, {p}_adj_close, {p}_volume) AS '{ticker}'")
    return ",\n    ".join(sets)


def _no_nan(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END AS {c}"


LONG_BARS_SQL = r"""
WITH dated AS (
  SELECT *, TRY_CAST(regexp_extract(bar_date, '^(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS trade_date FROM wide_bars),
valid AS (SELECT * EXCLUDE (bar_date) FROM dated WHERE trade_date IS NOT NULL)
SELECT fetch_id, row_no, trade_date, symbol, """ + ", ".join(
    _no_nan(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]) + """
FROM valid UNPIVOT INCLUDE NULLS ((open, high, low, close, adj_close, volume) FOR symbol IN (
    """ + _unpivot_sets() + """))
"""
