"""Keeping the stored table of recent bars: the evening's merge, its report, and what is missing.

Every fetch is one run on the table. Its latest 180 bars replace those with the same symbol and bar
time; a fetch that holds one of them twice is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import nan_to_null
from tidewater.plans import feed
from tidewater.plans.settings import RUN_TS
from tidewater.sinks import job_store
from tidewater.sinks.monthly_table import job_monthly_table
from tidewater.sources.tables import RECENT_BARS_SCHEMA, read_table, table_path

KEY = ["symbol", "trade_datetime"]


def load_report(fetches: DataFrame, stored: DataFrame) -> DataFrame:
    """What each fetch does to the ``stored`` bars: lines, status, rows updated and inserted, and the table's rows after it.

    A key is inserted by the first accepted fetch that brings it, and updated by all later ones. The
    running total orders one row per fetch.
    """
    batch, rejected = feed.recent_fetch_batches(fetches)
    run = F.struct("run_at", "fetch_id")
    first = batch.groupBy(*KEY).agg(F.min(run).alias("first")).join(stored.select(*KEY), KEY, "left_anti")
    merged = batch.join(first, KEY, "left").groupBy("fetch_id").agg(
        F.count_if(F.coalesce(run != F.col("first"), F.lit(True))).alias("updated"), F.count_if(run == F.col("first")).alias("inserted"))
    runs = fetches.groupBy("fetch_id").agg(F.max("fetched_at").alias("run_at"), F.count_distinct("line_no").alias("lines"))
    status = F.when(F.col("repeated_rows").isNotNull(), "rejected").when(F.col("updated").isNull(), "empty").otherwise("merged")
    before = stored.count()     # from the files' footers
    upto = Window.orderBy("run_at", "fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    return runs.join(merged, "fetch_id", "left").join(rejected, "fetch_id", "left").withColumn("status", status) \
        .fillna(0, ["updated", "inserted"]) \
        .select("fetch_id", "status", "lines", "updated", "inserted", (before + F.sum("inserted").over(upto)).alias("table_rows"))


def recent_bars_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the evening's fetches does to the stored recent bars."""
    return load_report(read_table(spark, data_dir, "daily_fetches"), read_table(spark, data_dir, "recent_bars"))


def recent_bars_daily_merge(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS, tables: str | None = None) -> DataFrame:
    """Merge the evening's fetches into the stored recent bars, rewriting only the months they touch.

    The report of every fetch is stored first, as ``recent_bars_report``. A rerun leaves the same bars.
    """
    table = job_monthly_table(spark, "recent_bars_daily", "recent_bars", "trade_datetime", RECENT_BARS_SCHEMA,
                              table_path(data_dir, "recent_bars"), tables)
    fetches = read_table(spark, data_dir, "daily_fetches")
    job_store(spark, "recent_bars_reports", tables).replace("recent_bars_report", load_report(fetches, table.read()))
    feed.merge_fetches_into(table, fetches, run_ts)
    return table.read()


def recent_bars_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of trading days that a symbol lacks between two days it has.

    The trading calendar, one row per day that any symbol has, is numbered once. A gap is then a jump in
    a symbol's day numbers, so no table of every symbol on every day is made.
    """
    days = read_table(spark, data_dir, "recent_bars").where(nan_to_null(F.col("close")).isNotNull()) \
        .select("symbol", F.to_date("trade_datetime").alias("day")).where("day is not null").distinct()
    order = Window.orderBy("day")
    calendar = days.select("day").distinct().select(
        "day", F.row_number().over(order).alias("number"), F.lag("day").over(order).alias("before"), F.lead("day").over(order).alias("after"))
    line = Window.partitionBy("symbol").orderBy("day")
    jumps = days.join(calendar, "day").select(
        "symbol", F.lag("after").over(line).alias("gap_start"), F.col("before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(line) - 1).cast("long").alias("missing_days"))
    return jumps.where("missing_days > 0")


# ---------------------------------------------------------------- reference SQL

_FETCHES = "WITH " + feed.FEED_CTES.replace("FROM bar_feed", "FROM daily_fetches") + """,
runs AS (SELECT fetch_id, max(fetched_at) AS run_at, count(DISTINCT line_no) AS lines FROM daily_fetches GROUP BY fetch_id),
top AS (SELECT * FROM (SELECT DISTINCT fetch_id, line_no, sym AS symbol, bar_ts AS trade_datetime, open, high, low, close, volume
                       FROM parsed WHERE bar_ts IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY trade_datetime DESC, line_no DESC) <= 180),
usable AS (SELECT * FROM top WHERE open + high + low + close + volume IS NOT NULL AND CAST(open + high + low + close + volume AS VARCHAR) <> 'nan'),
rejected AS (SELECT DISTINCT fetch_id FROM usable GROUP BY fetch_id, symbol, trade_datetime HAVING count(*) > 1),
accepted AS (SELECT * FROM usable JOIN runs USING (fetch_id) WHERE fetch_id NOT IN (SELECT fetch_id FROM rejected))"""

RECENT_BARS_DAILY_MERGE_SQL = _FETCHES + """,
last AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY symbol, trade_datetime ORDER BY run_at DESC, fetch_id DESC) = 1)
SELECT r.* FROM recent_bars r WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.symbol = r.symbol AND l.trade_datetime = r.trade_datetime)
UNION ALL
SELECT symbol, trade_datetime, open, high, low, close, CAST(trunc(volume) AS BIGINT), TIMESTAMP '2026-07-01 00:00:00' FROM last
"""

RECENT_BARS_LOAD_REPORT_SQL = _FETCHES + """,
numbered AS (SELECT a.*, r.symbol IS NULL AND row_number() OVER (PARTITION BY a.symbol, a.trade_datetime ORDER BY run_at, fetch_id) = 1 AS is_new
             FROM accepted a LEFT JOIN recent_bars r ON r.symbol = a.symbol AND r.trade_datetime = a.trade_datetime),
counts AS (SELECT fetch_id, count(*) FILTER (WHERE NOT is_new) AS updated, count(*) FILTER (WHERE is_new) AS inserted FROM numbered GROUP BY 1)
SELECT fetch_id, CASE WHEN fetch_id IN (SELECT fetch_id FROM rejected) THEN 'rejected' WHEN updated IS NULL THEN 'empty' ELSE 'merged' END AS status,
       lines, coalesce(updated, 0) AS updated, coalesce(inserted, 0) AS inserted,
       ((SELECT count(*) FROM recent_bars) + sum(coalesce(inserted, 0)) OVER (ORDER BY run_at, fetch_id))::BIGINT AS table_rows
FROM runs LEFT JOIN counts USING (fetch_id)
"""

RECENT_BARS_GAPS_SQL = """
WITH has AS (SELECT DISTINCT symbol, CAST(trade_datetime AS DATE) AS day FROM recent_bars WHERE close IS NOT NULL AND CAST(close AS VARCHAR) <> 'nan'),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM has)),
spans AS (SELECT symbol, min(day) AS first, max(day) AS last FROM has GROUP BY symbol),
missed AS (SELECT s.symbol, d.day, d.n - row_number() OVER (PARTITION BY s.symbol ORDER BY d.day) AS run
           FROM spans s JOIN days d ON d.day > s.first AND d.day < s.last
           WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.symbol = s.symbol AND h.day = d.day))
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days FROM missed GROUP BY symbol, run
"""
