"""Jobs over the landed bar feed: parsing reports, de-duplication, revisions,
reconciliation with the price table, and the two ways of applying the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import normalize_symbol, ntz_literal, truncate_to_long
from tidewater.operators import maintenance, relational
from tidewater.plans.prices import WATCHED_SYMBOLS_CTE
from tidewater.plans.settings import FETCH_DAYS, RECENT_BARS, RUN_DATE, RUN_TS
from tidewater.sinks import job_store
from tidewater.sources import bar_feed
from tidewater.sinks.monthly_table import MonthlyTable, job_monthly_table
from tidewater.sources.tables import PRICE_COLUMNS, PRICES_SCHEMA, read_table, table_path
from tidewater.sources.watchlists import watched_symbols


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def parsed_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line once with its bar time as a zone-less wall-clock timestamp: the earliest that a copy gives."""
    return bar_feed.with_bar_time(feed(spark, data_dir)).groupBy("fetch_id", "line_no").agg(F.min("bar_ts").alias("bar_ts"))


def quarantined_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines of which no copy has a real bar time."""
    parsed = bar_feed.with_bar_time(feed(spark, data_dir)).groupBy("fetch_id", "line_no")
    return parsed.agg(F.min("bar_time").alias("bar_time"), F.max("bar_ts").alias("bar_ts")).where("bar_ts is null").drop("bar_ts")


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw symbol text in the feeds with its normalized ticker."""
    raw = feed(spark, data_dir).select(F.col("symbol").alias("raw_symbol")).unionByName(
        read_table(spark, data_dir, "series_payloads").select(F.col("symbol").alias("raw_symbol"))
    )
    return raw.where(F.col("raw_symbol").isNotNull()).distinct().select(
        "raw_symbol", normalize_symbol(F.col("raw_symbol")).alias("symbol")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once within a fetch, and whether the copies agree.

    Copies agree when they hash alike in every column: the least and greatest hash of
    a line are then equal, a plain partial aggregate with no distinct count. As
    ``xxhash64`` passes over nulls, the hash also takes which columns are null.
    """
    f = feed(spark, data_dir)
    row_hash = F.xxhash64(*[F.col(c) for c in f.columns], *[F.col(c).isNull() for c in f.columns])
    return (
        f.groupBy("fetch_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row_hash).alias("_lo"), F.max(row_hash).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("fetch_id", "line_no", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))
    )


def first_bar_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed as one batch: the first valid bar per symbol and day in input
    order (fetch_id, then line_no)."""
    bars = bar_feed.valid_bars(feed(spark, data_dir)).select(
        F.col("symbol_norm").alias("symbol"), "trade_date", "fetch_id", "line_no", "close"
    )
    return relational.keep_first(bars, ["symbol", "trade_date"], F.struct("fetch_id", "line_no", -F.col("close")))


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: distinct lines, distinct valid lines, and the valid date range.

    A line delivered in differing copies is valid if any copy is.
    """
    parsed = bar_feed.with_bar_time(feed(spark, data_dir))
    valid_date = F.when(F.col("bar_ts").isNotNull() & bar_feed.has_usable_close(), F.col("trade_date"))
    per_line = parsed.groupBy("fetch_id", "line_no").agg(F.min(valid_date).alias("first"), F.max(valid_date).alias("last"))
    return per_line.groupBy("fetch_id").agg(
        F.count("line_no").alias("lines"),
        F.count(F.when(F.col("first").isNotNull(), F.col("line_no"))).alias("valid_lines"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days whose close differs between deliveries: spread and newest value."""
    bars = bar_feed.valid_bars(feed(spark, data_dir))
    per_day = bars.groupBy(F.col("symbol_norm").alias("symbol"), "trade_date").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max_by("close", bar_feed.newest_first_order()).alias("latest_close"),
    )
    # Two or more distinct closes is exactly min != max.
    return per_day.where(F.col("min_close") != F.col("max_close"))


def feed_price_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days where the newest feed close differs from a stored close."""
    newest = bar_feed.newest_bar_per_day(feed(spark, data_dir)).select(
        "symbol", "trade_date", F.col("close").alias("feed_close")
    )
    stored = (
        read_table(spark, data_dir, "prices")
        .where(F.col("close").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(F.min("close").alias("prices_min_close"), F.max("close").alias("prices_max_close"))
    )
    joined = newest.join(stored, ["symbol", "trade_date"], "inner")
    differs = (F.col("prices_min_close") != F.col("feed_close")) | (F.col("prices_max_close") != F.col("feed_close"))
    return joined.where(differs)


def prices_without_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows whose (symbol, trade_date) has no bar in the feed."""
    keys = bar_feed.feed_keys(feed(spark, data_dir))
    return relational.anti_join(read_table(spark, data_dir, "prices"), keys, ["symbol", "trade_date"])


def price_feed_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol-day key: in both the price table and the feed, or in one only."""
    target = (
        read_table(spark, data_dir, "prices")
        .where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
        .select("symbol", "trade_date")
    )
    return relational.match_keys(target, bar_feed.feed_keys(feed(spark, data_dir)), ["symbol", "trade_date"])


# ---------------------------------------------------------------- applying the feed


def feed_merge_batch(feed_rows: DataFrame) -> DataFrame:
    """The merge batch: the newest valid bar per symbol-day."""
    return bar_feed.newest_bar_per_day(feed_rows).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume"
    )


def merge_bars(price_rows: DataFrame, batch: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """MERGE a bar batch into price rows on (symbol, trade_date).

    Matched rows take open, high, low, close and volume (NaN is null and
    overwrites) and keep adj_close; new keys are inserted with a null adj_close;
    every written row gets ``load_ts = run_ts``. Rerunning gives the same table.
    """
    merged = maintenance.merge_upsert(
        price_rows.select(*PRICE_COLUMNS),
        batch,
        ["symbol", "trade_date"],
        ["open", "high", "low", "close", "volume"],
        {"load_ts": ntz_literal(run_ts)},
    )
    return merged.select(*PRICE_COLUMNS)


def merge_newest_bars(price_rows: DataFrame, feed_rows: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """The whole price table after merging the feed's newest bars (see :func:`merge_bars`)."""
    return merge_bars(price_rows, feed_merge_batch(feed_rows), run_ts)


def feed_merge_prices(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Merge the feed into the price table, rewriting only the months the feed touches."""
    table = job_monthly_table(spark, "feed_merge_prices", "prices", "trade_date", PRICES_SCHEMA,
                              table_path(data_dir, "prices"), tables)
    table.upsert(feed_merge_batch(feed(spark, data_dir)), lambda current, batch: merge_bars(current, batch, run_ts))
    return table.read()


def recent_fetch_batches(feed_rows: DataFrame, keep: int = RECENT_BARS) -> tuple[DataFrame, DataFrame]:
    """Per fetch, the latest ``keep`` bars after cleaning, and the rejected fetches.

    In a fetch, lines count once, invalid bar times drop, the ``keep`` latest bar
    times stay, then rows with a null or NaN price or volume drop. A fetch left with
    one (symbol, bar time) twice is rejected. The top-``keep`` window is planned with
    a partial limit before its exchange, so even a very large fetch reaches the
    final window as at most ``keep`` rows per task; the later windows work on those
    few rows and reuse the same partitioning.
    """
    dated = bar_feed.with_bar_time(feed_rows).where("bar_ts is not null")
    lines = bar_feed.unique_lines(dated).withColumns({"symbol": F.col("symbol_norm"), "trade_datetime": F.col("bar_ts")})
    latest = Window.partitionBy("fetch_id").orderBy(F.desc("trade_datetime"), F.desc("line_no"))
    kept = lines.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= keep)
    prices_ok = F.lit(True)
    for c in ["open", "high", "low", "close", "volume"]:
        prices_ok = prices_ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    usable = kept.where(prices_ok)
    same_key = Window.partitionBy("fetch_id", "symbol", "trade_datetime")
    flagged = usable.withColumn("_dupe", F.count(F.lit(1)).over(same_key) > 1)
    per_fetch = Window.partitionBy("fetch_id")
    flagged = flagged.withColumn("_rejected", F.max("_dupe").over(per_fetch))
    runs = feed_rows.groupBy("fetch_id").agg(F.max("fetched_at").alias("run_at"))
    batch = flagged.where(~F.col("_rejected")).join(runs, "fetch_id").select(
        "fetch_id",
        "run_at",
        "symbol",
        "trade_datetime",
        "open",
        "high",
        "low",
        "close",
        truncate_to_long(F.col("volume")).alias("volume"),
    )
    rejected = flagged.where(F.col("_rejected")).groupBy("fetch_id").agg(
        F.count_if("_dupe").alias("repeated_rows")
    )
    return batch, rejected


def replay_recent_fetches(feed_rows: DataFrame, run_ts=RUN_TS, keep: int = RECENT_BARS) -> DataFrame:
    """The bar table after merging every accepted fetch, in the order of their latest fetched_at, then fetch_id.

    Each merge overwrites matched keys and inserts new ones with ``load_ts = run_ts``,
    so after all runs a key holds the values of the last accepted fetch that carried
    it. That is one partial ``max_by`` per key instead of a loop of merges, and it
    gives the same table on every rerun.
    """
    batch, _ = recent_fetch_batches(feed_rows, keep)
    last = relational.keep_last(
        batch.select("symbol", "trade_datetime", "open", "high", "low", "close", "volume", "run_at", "fetch_id"),
        ["symbol", "trade_datetime"],
        F.struct("run_at", "fetch_id"),
    )
    return last.select(
        "symbol", "trade_datetime", "open", "high", "low", "close", "volume",
        ntz_literal(run_ts).alias("load_ts"),
    )


def recent_bars_merge(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Replay per-ticker fetches into the recent-bars table and publish it.

    Fetches that were rejected are kept beside it, as ``rejected_fetches``.
    """
    store = job_store(spark, "recent_bars", tables)
    store.replace("rejected_fetches", recent_fetch_batches(feed(spark, data_dir))[1])
    return store.replace("recent_bars", replay_recent_fetches(feed(spark, data_dir), run_ts))


def watched_symbol_bars(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                        days: int = FETCH_DAYS) -> DataFrame:
    """Valid feed bars of the watched tickers over the last ``days`` calendar days,
    each line once: what a per-ticker daily download reads before keeping its
    latest bars. Tickers with no line are skipped."""
    symbols = watched_symbols(read_table(spark, data_dir, "watchlists"))
    bars = bar_feed.symbol_bars(feed(spark, data_dir), symbols, as_of, days)
    return bar_feed.unique_lines(bars).select(
        F.col("symbol_norm").alias("symbol"), F.col("bar_ts").alias("trade_datetime"), "open", "high", "low",
        "close", "volume", "fetch_id", "line_no", "fetched_at",
    )


# ---------------------------------------------------------------- reference SQL
# What the jobs above return, as plain SQL over the stored tables (run on DuckDB
# by the tests). FEED_CTES parse the feed: normalized symbol, the wall-clock bar
# time, the valid bars and the newest valid line per symbol-day. _COPY_ORDER picks
# one of several copies of a line that differ.

_COPY_ORDER = ", ".join(f"CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN {c} END DESC NULLS LAST" for c in bar_feed.VALUES)

FEED_CTES = r"""
parsed AS (
  SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS sym,
         CASE WHEN regexp_matches(bar_time, '^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$')
              THEN TRY_CAST(replace(regexp_extract(bar_time, '^\s*(\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ')
                            AS TIMESTAMP) END AS bar_ts
  FROM bar_feed),
valid AS (SELECT *, CAST(bar_ts AS DATE) AS trade_date FROM parsed
          WHERE bar_ts IS NOT NULL AND close IS NOT NULL AND NOT (CAST(close AS VARCHAR) = 'nan')),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sym, trade_date
                                   ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC, {COPY_ORDER}) AS r FROM valid) WHERE r = 1)
""".replace("{COPY_ORDER}", _COPY_ORDER)

PARSED_BAR_TIMES_SQL = "WITH " + FEED_CTES + " SELECT fetch_id, line_no, min(bar_ts) AS bar_ts FROM parsed GROUP BY ALL"

QUARANTINED_BAR_TIMES_SQL = "WITH " + FEED_CTES + """
SELECT fetch_id, line_no, min(bar_time) AS bar_time FROM parsed GROUP BY ALL HAVING max(bar_ts) IS NULL
"""

SYMBOL_SPELLINGS_SQL = r"""
SELECT raw_symbol, upper(regexp_replace(raw_symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM (
  SELECT symbol AS raw_symbol FROM bar_feed UNION SELECT symbol FROM series_payloads) WHERE raw_symbol IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT fetch_id, line_no, count(*) AS copies,
       count(DISTINCT row(symbol, bar_time, open, high, low, close, volume, fetched_at)) = 1 AS identical
FROM bar_feed GROUP BY fetch_id, line_no HAVING count(*) > 1
"""

FIRST_BAR_PER_DAY_SQL = "WITH " + FEED_CTES + """
SELECT sym AS symbol, trade_date, fetch_id, line_no, close FROM (
  SELECT *, row_number() OVER (PARTITION BY sym, trade_date ORDER BY fetch_id, line_no, close DESC) AS k FROM valid) WHERE k = 1
"""

FETCH_COUNTS_SQL = "WITH " + FEED_CTES + """
SELECT p.fetch_id, count(DISTINCT p.line_no) AS lines, coalesce(any_value(v.valid_lines), 0) AS valid_lines,
       any_value(v.first_date) AS first_date, any_value(v.last_date) AS last_date
FROM parsed p LEFT JOIN (SELECT fetch_id, count(DISTINCT line_no) AS valid_lines, min(trade_date) AS first_date,
                                max(trade_date) AS last_date FROM valid GROUP BY fetch_id) v USING (fetch_id)
GROUP BY p.fetch_id
"""

CLOSE_REVISIONS_SQL = "WITH " + FEED_CTES + """
SELECT v.sym AS symbol, v.trade_date, count(DISTINCT v.fetch_id) AS fetches, min(v.close) AS min_close,
       max(v.close) AS max_close, any_value(n.close) AS latest_close
FROM valid v JOIN newest n ON v.sym = n.sym AND v.trade_date = n.trade_date
GROUP BY v.sym, v.trade_date HAVING count(DISTINCT v.close) > 1
"""

FEED_PRICE_DISAGREEMENTS_SQL = "WITH " + FEED_CTES + """,
stored AS (SELECT symbol, trade_date, min(close) AS lo, max(close) AS hi FROM prices WHERE close IS NOT NULL GROUP BY 1, 2)
SELECT n.sym AS symbol, n.trade_date, n.close AS feed_close, s.lo AS prices_min_close, s.hi AS prices_max_close
FROM newest n JOIN stored s ON s.symbol = n.sym AND s.trade_date = n.trade_date
WHERE s.lo <> n.close OR s.hi <> n.close
"""

_FEED_KEYS_CTE = "feed_keys AS (SELECT DISTINCT sym AS symbol, CAST(bar_ts AS DATE) AS trade_date FROM parsed WHERE bar_ts IS NOT NULL)"

PRICES_WITHOUT_FEED_SQL = "WITH " + FEED_CTES + ", " + _FEED_KEYS_CTE + """
SELECT p.* FROM prices p WHERE NOT EXISTS (
  SELECT 1 FROM feed_keys k WHERE k.symbol = p.symbol AND k.trade_date = p.trade_date)
"""

PRICE_FEED_KEY_STATUS_SQL = "WITH " + FEED_CTES + ", " + _FEED_KEYS_CTE + """,
target AS (SELECT DISTINCT symbol, trade_date FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
SELECT coalesce(t.symbol, k.symbol) AS symbol, coalesce(t.trade_date, k.trade_date) AS trade_date,
       CASE WHEN t.symbol IS NOT NULL AND k.symbol IS NOT NULL THEN 'matched'
            WHEN k.symbol IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS status
FROM target t FULL OUTER JOIN feed_keys k ON t.symbol = k.symbol AND t.trade_date = k.trade_date
"""

_NEWEST_TYPED = """
typed AS (SELECT sym AS symbol, trade_date,
                 CASE WHEN (CAST(open AS VARCHAR) = 'nan') THEN NULL ELSE open END AS open,
                 CASE WHEN (CAST(high AS VARCHAR) = 'nan') THEN NULL ELSE high END AS high,
                 CASE WHEN (CAST(low AS VARCHAR) = 'nan') THEN NULL ELSE low END AS low, close,
                 CASE WHEN (CAST(volume AS VARCHAR) = 'nan') THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
                 fetched_at, fetch_id FROM newest)
"""

FEED_MERGE_PRICES_SQL = "WITH " + FEED_CTES + ", " + _NEWEST_TYPED + """
SELECT p.trade_date, p.symbol,
       CASE WHEN t.symbol IS NULL THEN p.open ELSE t.open END AS open,
       CASE WHEN t.symbol IS NULL THEN p.high ELSE t.high END AS high,
       CASE WHEN t.symbol IS NULL THEN p.low ELSE t.low END AS low,
       CASE WHEN t.symbol IS NULL THEN p.close ELSE t.close END AS close,
       p.adj_close,
       CASE WHEN t.symbol IS NULL THEN p.volume ELSE t.volume END AS volume,
       CASE WHEN t.symbol IS NULL THEN p.load_ts ELSE TIMESTAMP '2026-07-01 00:00:00' END AS load_ts
FROM prices p LEFT JOIN typed t ON p.symbol = t.symbol AND p.trade_date = t.trade_date
UNION ALL
SELECT t.trade_date, t.symbol, t.open, t.high, t.low, t.close, NULL, t.volume, TIMESTAMP '2026-07-01 00:00:00'
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.symbol = t.symbol AND p.trade_date = t.trade_date)
"""

NEWEST_BAR_TABLE_SQL = "WITH " + FEED_CTES + ", " + _NEWEST_TYPED + " SELECT * FROM typed"

RECENT_BARS_SQL = "WITH " + FEED_CTES + """,
bars AS (SELECT fetch_id, (SELECT max(fetched_at) FROM bar_feed f WHERE f.fetch_id = p.fetch_id) AS fetched_at, line_no,
                sym AS symbol, bar_ts AS trade_datetime, open, high, low, close, volume FROM parsed p WHERE bar_ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY fetch_id, line_no ORDER BY """ + _COPY_ORDER + """, symbol DESC, bar_time DESC) = 1),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY trade_datetime DESC, line_no DESC) AS k
                       FROM bars) WHERE k <= 180),
usable AS (SELECT * FROM top WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) = 'nan') AND high IS NOT NULL AND NOT (CAST(high AS VARCHAR) = 'nan')
           AND low IS NOT NULL AND NOT (CAST(low AS VARCHAR) = 'nan') AND close IS NOT NULL AND NOT (CAST(close AS VARCHAR) = 'nan')
           AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) = 'nan')),
rejected AS (SELECT DISTINCT fetch_id FROM usable GROUP BY fetch_id, symbol, trade_datetime HAVING count(*) > 1),
accepted AS (SELECT * FROM usable WHERE fetch_id NOT IN (SELECT fetch_id FROM rejected)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_datetime
                                                     ORDER BY fetched_at DESC, fetch_id DESC) AS j FROM accepted) WHERE j = 1)
SELECT symbol, trade_datetime, open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume,
       TIMESTAMP '2026-07-01 00:00:00' AS load_ts FROM last
"""

WATCHED_SYMBOL_BARS_SQL = "WITH " + FEED_CTES + ", " + WATCHED_SYMBOLS_CTE + """
SELECT sym AS symbol, bar_ts AS trade_datetime, open, high, low, close, volume, fetch_id, line_no, fetched_at
FROM valid WHERE sym IN (SELECT symbol FROM watched)
  AND trade_date >= DATE '2026-07-01' - INTERVAL 420 DAY AND trade_date <= DATE '2026-07-01'
QUALIFY row_number() OVER (PARTITION BY fetch_id, line_no ORDER BY """ + _COPY_ORDER + """, symbol DESC, bar_time DESC) = 1
"""


def rejected_recent_fetches(spark: SparkSession, data_dir: str, keep: int = RECENT_BARS) -> DataFrame:
    """Per-ticker fetches the recent-bars merge rejects because, after keeping their
    latest bars and dropping incomplete ones, a (symbol, bar time) occurs twice."""
    _, rejected = recent_fetch_batches(feed(spark, data_dir), keep)
    return rejected.select("fetch_id", "repeated_rows")


def merge_fetches_into(table: MonthlyTable, feed_rows: DataFrame, run_ts=RUN_TS, keep: int = RECENT_BARS) -> list[str]:
    """The daily path of the recent-bars merge: apply newly landed fetches to an
    existing bar table, rewriting only the months their bars fall in.

    Fetches must arrive after those already applied (in fetched_at order); then the
    table equals replaying every fetch at once. Returns the rewritten months.
    """
    batch = replay_recent_fetches(feed_rows, run_ts, keep)
    return table.upsert(batch, lambda current, rows: maintenance.upsert_delete_insert(
        current, rows, ["symbol", "trade_datetime"]))
