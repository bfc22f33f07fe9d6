"""Jobs over the stored daily price table, keyed by (symbol, trade_date) but not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import date_literal, nan_to_null, normalize_symbol
from tidewater.operators import maintenance, quality, relational, sketches
from tidewater.plans.settings import LOOKBACK_DAYS, RECENT_BARS, RUN_DATE
from tidewater.sinks import job_store
from tidewater.sources.tables import PRICE_COLUMNS, read_table
from tidewater.sources.watchlists import watched_symbols

KEY = ["symbol", "trade_date"]


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def repeated_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, trade_date) keys on more than one price row, with the count."""
    return relational.count_having(prices(spark, data_dir), KEY, 2, "rows")


def recent_trading_days(spark: SparkSession, data_dir: str, n: int = RECENT_BARS) -> DataFrame:
    """Each symbol's rows on its ``n`` latest distinct trading days."""
    return relational.last_n_per_key(prices(spark, data_dir), "symbol", "trade_date", n)


def within_lookback(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Price rows on or after as_of minus the lookback; the filter reaches the scan."""
    return prices(spark, data_dir).where(F.col("trade_date") >= F.date_sub(date_literal(as_of), lookback_days))


def latest_close(price_rows: DataFrame) -> DataFrame:
    """Per symbol: its latest date with a close, that date's close and its row count.

    The close comes from the row with the latest load_ts (null lowest), ties to the
    greatest close. Two partial aggregates, per (symbol, date) then per symbol.
    """
    rows = price_rows.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    with_close = F.col("close").isNotNull()
    load_rank = F.struct(F.col("load_ts").isNotNull(), F.col("load_ts"), F.col("close"))
    per_day = rows.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("rows_on_date"),
        F.max_by(F.col("close"), F.when(with_close, load_rank)).alias("close"),
        F.count_if(with_close).alias("_closes"),
    )
    best = per_day.where(F.col("_closes") > 0).groupBy("symbol").agg(
        F.max_by(F.struct("trade_date", "close", "rows_on_date"), "trade_date").alias("b")
    )
    return best.select("symbol", "b.trade_date", "b.close", "b.rows_on_date")


def latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent close in the price table."""
    return latest_close(prices(spark, data_dir))


def price_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the price table's required columns and its (symbol, trade_date) key."""
    return quality.contract_violations(prices(spark, data_dir), not_null=["trade_date", "symbol"], key=KEY)


def watched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows of symbols named in any watchlist; a symbol listed twice does not
    multiply rows (semi join on the distinct watched symbols)."""
    symbols = watched_symbols(read_table(spark, data_dir, "watchlists"))
    return relational.semi_join(prices(spark, data_dir), symbols, ["symbol"])


def close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of close per symbol."""
    return sketches.approx_quantiles(
        prices(spark, data_dir), ["symbol"], "close", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def one_row_per_day(price_rows: DataFrame) -> DataFrame:
    """One stored row, whole, for each (symbol, trade_date): one with a close if there is any, then the latest
    loaded, then the greatest values. ``max`` reduces the rows of a key inside each task first."""
    order = ["load_ts", "close", "open", "high", "low", "adj_close", "volume"]
    has_close = nan_to_null(F.col("close")).isNotNull().alias("has_close")
    return price_rows.groupBy(normalize_symbol(F.col("symbol")).alias("symbol"), "trade_date") \
        .agg(F.max(F.struct(has_close, *order)).alias("row")).select("symbol", "trade_date", "row.*").select(*PRICE_COLUMNS)


def repaired_price_table(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Rebuild the price table so that its key holds, sorted by symbol and date.

    The key is checked on what was written, before it replaces the table in one step. ``repair_report``
    keeps the rows removed and the table's total.
    """
    store = job_store(spark, "price_table_repair", tables)
    before = prices(spark, data_dir)

    def key_holds(written: DataFrame) -> dict | None:
        row = relational.count_having(written, KEY, 2, "rows").first()
        return row and row.asDict()

    table = store.replace("prices", maintenance.sorted_for_reading(one_row_per_day(before), KEY), [("unique key", key_holds)])
    total = table.count()
    report = [("rows_removed", before.count() - total), ("price_rows", total)]
    store.replace("repair_report", spark.createDataFrame(report, "measure string, value long"))
    return table


def replace_price_rows(target: DataFrame, batch: DataFrame, tables: str | None = None) -> DataFrame:
    """Delete the rows of every (symbol, trade_date) in the batch, insert the batch, and show the new table in one step."""
    store = job_store(target.sparkSession, "price_rows", tables)
    return store.replace("prices", maintenance.upsert_delete_insert(target, batch, KEY))


# ---------------------------------------------------------------- reference SQL
# What the jobs above return, as plain SQL over the stored tables (run on DuckDB
# by the tests). WATCHED_SYMBOLS_CTE expands the watchlists' symbol text.

WATCHED_SYMBOLS_CTE = r"""
watch_entries AS (
  SELECT watchlist_id, unnest(CASE WHEN json_valid(symbols) AND json_type(symbols) = 'ARRAY'
                              THEN CAST(json(symbols) AS VARCHAR[]) ELSE string_split(symbols, ',') END) AS raw
  FROM watchlists),
watch_symbols AS (
  SELECT DISTINCT watchlist_id, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS symbol FROM watch_entries
  WHERE upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) <> ''),
watched AS (SELECT DISTINCT symbol FROM watch_symbols)
"""

REPEATED_PRICE_KEYS_SQL = """
SELECT symbol, trade_date, count(*) AS rows FROM prices GROUP BY symbol, trade_date HAVING count(*) > 1
"""

RECENT_TRADING_DAYS_SQL = """
SELECT trade_date, symbol, open, high, low, close, adj_close, volume, load_ts FROM (
  SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS r
  FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL) WHERE r <= 180
"""

WITHIN_LOOKBACK_SQL = """
SELECT * FROM prices WHERE trade_date >= DATE '2026-07-01' - INTERVAL 365 DAY
"""

LATEST_BAR_SQL = """
WITH p AS (SELECT * FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL),
d AS (SELECT symbol, max(trade_date) AS trade_date FROM p WHERE close IS NOT NULL GROUP BY symbol),
c AS (SELECT p.symbol, p.trade_date, p.close,
             row_number() OVER (PARTITION BY p.symbol ORDER BY p.load_ts DESC NULLS LAST, p.close DESC) AS r
      FROM p JOIN d USING (symbol, trade_date) WHERE p.close IS NOT NULL)
SELECT c.symbol, c.trade_date, c.close,
       (SELECT count(*) FROM p WHERE p.symbol = c.symbol AND p.trade_date = c.trade_date) AS rows_on_date
FROM c WHERE r = 1
"""

PRICE_TABLE_CONTRACT_SQL = """
SELECT 'trade_date_null' AS rule, count(*) FILTER (WHERE trade_date IS NULL) AS violations FROM prices
UNION ALL SELECT 'symbol_null', count(*) FILTER (WHERE symbol IS NULL) FROM prices
UNION ALL SELECT 'key_repeated', count(*) FROM (SELECT symbol, trade_date FROM prices
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
"""

WATCHED_PRICES_SQL = "WITH " + WATCHED_SYMBOLS_CTE + """
SELECT * FROM prices WHERE symbol IN (SELECT symbol FROM watched)
"""

PRICE_TABLE_REPAIR_SQL = r"""
SELECT trade_date, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, open, high, low, close, adj_close, volume, load_ts FROM prices
QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), trade_date
  ORDER BY close IS NOT NULL AND CAST(close AS VARCHAR) <> 'nan' DESC, load_ts DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1
"""
