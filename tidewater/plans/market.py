"""What the stored closes say: one agreed close of all sources, indicators per symbol, and how watchlists perform."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import normalize_symbol
from tidewater.operators import relational
from tidewater.plans.payloads import payloads
from tidewater.plans.prices import KEY, WATCHED_SYMBOLS_CTE, prices
from tidewater.sinks import job_store
from tidewater.sources import series_json
from tidewater.sources.tables import read_table
from tidewater.sources.watchlists import symbols_table, watched_symbols

INDICATORS_SCHEMA = "symbol string, trade_date date, close double, sma_20 double, sma_50 double, rsi_14 double"


def finite(value: Column) -> Column:
    """True for numbers: Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def latest_loaded(condition: Column | None = None) -> Column:
    """The close of the row loaded last (without a load time counts as earliest), ties to the greater close."""
    row = F.struct("load_ts", "close")
    return F.max(row if condition is None else F.when(condition, row)).getField("close")


def daily_closes(price_rows: DataFrame) -> DataFrame:
    """One finite close for each (symbol, trade_date)."""
    return price_rows.where(finite(F.col("close"))).groupBy(*KEY).agg(latest_loaded().alias("close"))


def agreed_closes(sources: list[DataFrame]) -> DataFrame:
    """The median close of several sources per symbol and day, how many sources have it and how far they differ.

    Each source gives (symbol, trade_date, close, load_ts) and counts once a day. All of them go through one
    aggregation, which reduces repeated rows inside each task before the shuffle.
    """
    rows = None
    for number, source in enumerate(sources):
        part = source.select(normalize_symbol(F.col("symbol")).alias("symbol"), "trade_date", "close", "load_ts", F.lit(number).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    each = F.array(*[latest_loaded(F.col("source") == number) for number in range(len(sources))])
    closes = rows.where(finite(F.col("close")) & F.col("trade_date").isNotNull()).groupBy(*KEY) \
        .agg(F.array_sort(F.array_compact(each)).alias("closes"))
    n = F.size("closes")
    middle = (F.get("closes", F.floor((n - 1) / 2).cast("int")) + F.get("closes", F.floor(n / 2).cast("int"))) / 2
    return closes.select(*KEY, middle.alias("close"), n.cast("long").alias("sources"),
                         (F.array_max("closes") - F.array_min("closes")).alias("spread"))


def consolidated_prices(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Bring the price table, the recent bars and the landed responses together into one close per symbol and day.

    The consolidated table is replaced in one step. Responses that could not be used are kept as
    ``consolidated_prices_invalid``.
    """
    responses = payloads(spark, data_dir)
    bars = read_table(spark, data_dir, "recent_bars").withColumn("trade_date", F.to_date("trade_datetime"))
    series = series_json.refresh_bars(responses) \
        .select("symbol", F.col("date").alias("trade_date"), "close", F.lit(None).cast("timestamp_ntz").alias("load_ts"))
    store = job_store(spark, "consolidated_prices", tables)
    store.replace("consolidated_prices_invalid", series_json.invalid_payloads(responses))
    return store.replace("consolidated_prices", agreed_closes([prices(spark, data_dir), bars, series]))


def _indicators(rows: pd.DataFrame) -> pd.DataFrame:
    """Averages and relative strength of one symbol, which has one row a day at most."""
    rows = rows.sort_values("trade_date", ignore_index=True)
    change = rows["close"].diff()

    def average(moves: pd.Series) -> pd.Series:
        """The mean of the first 14 moves, then 13 parts of the last average to one part of the new move."""
        seeded = moves[14:].copy()
        seeded.iloc[:1] = moves[1:15].mean()
        return seeded.ewm(alpha=1 / 14, adjust=False).mean()

    gain, loss = average(change.clip(lower=0)), average(-change.clip(upper=0))
    moved = gain + loss
    return rows.assign(sma_20=rows["close"].rolling(20).mean(), sma_50=rows["close"].rolling(50).mean(),
                       rsi_14=100 * gain / moved.where(moved > 0))


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages over 20 and 50 rows and the 14-row relative strength index (Wilder) of every close.

    The index depends on all rows before it, which window functions can't state, so each symbol is worked
    through in pandas. Its closes are reduced to one a day first.
    """
    found = daily_closes(prices(spark, data_dir)).groupBy("symbol").applyInPandas(_indicators, INDICATORS_SCHEMA)
    return found.select("symbol", "trade_date", "close", *[F.nanvl(c, F.lit(None)).alias(c) for c in ["sma_20", "sma_50", "rsi_14"]])


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist's performance: the mean return of its symbols day by day, and their product from 100 on.

    Only watched symbols are shuffled. Returns are reduced per watchlist and day inside each task, so a symbol
    on very many lists doesn't carry its rows there.
    """
    lists = read_table(spark, data_dir, "watchlists")
    watched = relational.semi_join(prices(spark, data_dir), watched_symbols(lists), ["symbol"])
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = daily_closes(watched.where("close > 0")).withColumn("growth", F.col("close") / before).where("growth is not null")
    days = returns.join(symbols_table(lists), "symbol").groupBy("watchlist_id", "trade_date") \
        .agg(F.count("*").alias("members"), F.avg("growth").alias("growth"))
    upto = Window.partitionBy("watchlist_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("watchlist_id", "trade_date", "members", (F.col("growth") - 1).alias("day_return"),
                       (100 * F.exp(F.sum(F.ln("growth")).over(upto))).alias("index_value"))


# ---------------------------------------------------------------- reference SQL

_CLOSES = """closes AS (SELECT symbol, trade_date, close FROM prices WHERE isfinite(close)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC) = 1)"""

CONSOLIDATED_PRICES_SQL = r"""
WITH bodies AS (SELECT DISTINCT payload_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, requested_at,
                       CASE WHEN json_valid(body) THEN json_extract(body, '$."Time Series (Daily)"') END AS series FROM series_payloads),
latest AS (SELECT * FROM bodies WHERE json_type(series) = 'OBJECT'
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, payload_id DESC) = 1),
keys AS (SELECT symbol, series, unnest(json_keys(series)) AS day FROM latest),
rows AS (
  SELECT 1 AS source, symbol, trade_date, close, load_ts FROM prices
  UNION ALL SELECT 2, symbol, CAST(trade_datetime AS DATE), close, load_ts FROM recent_bars
  UNION ALL SELECT 3, symbol, try_cast(day AS DATE), try_cast(json_extract_string(series, '$."' || day || '"."4. close"') AS DOUBLE), NULL
            FROM keys WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}')),
each AS (SELECT source, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS name, trade_date, close FROM rows
         WHERE isfinite(close) AND trade_date IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY source, name, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC) = 1)
SELECT name AS symbol, trade_date, median(close) AS close, count(*) AS sources, max(close) - min(close) AS spread FROM each GROUP BY name, trade_date
"""

# Wilder's average after row 15 is a sum of moves, each weighing 14/13 times the one before; the scale cancels out.
PRICE_INDICATORS_SQL = "WITH " + _CLOSES + """,
moves AS (SELECT *, row_number() OVER w AS n, close - lag(close) OVER w AS move FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
sums AS (SELECT *, sum(greatest(move, 0) * pow(14 / 13, greatest(n - 15, 0))) OVER w AS gain,
                sum(greatest(-move, 0) * pow(14 / 13, greatest(n - 15, 0))) OVER w AS loss FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, close,
       CASE WHEN n >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN n >= 15 AND gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14
FROM sums
"""

WATCHLIST_INDEX_SQL = "WITH " + WATCHED_SYMBOLS_CTE + ", " + _CLOSES.replace("isfinite(close)", "isfinite(close) AND close > 0") + """,
returns AS (SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM closes),
days AS (SELECT watchlist_id, trade_date, count(*) AS members, avg(r) AS day_return
         FROM returns JOIN watch_symbols USING (symbol) WHERE r IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(1 + day_return) OVER (PARTITION BY watchlist_id ORDER BY trade_date) AS index_value FROM days
"""
