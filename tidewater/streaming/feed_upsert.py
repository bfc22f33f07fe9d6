"""Keep the newest bar per symbol and day from the feed as it streams in.

The stream's state holds, per (symbol, trade_date), the line with the greatest
(fetched_at, fetch_id, line_no) seen so far; a late line that wins replaces it,
and nothing is dropped as late (so there is no watermark and the state grows
with the number of symbol-days, spread over the state store's partitions). Each
micro-batch appends only the keys it changed to a batch log; the table is the
newest entry per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import relational
from tidewater.sources import bar_feed
from tidewater.sources.tables import BAR_FEED_SCHEMA, table_path
from tidewater.streaming.common import BatchLog, run_available, stream_parquet
from tidewater.workspace import new_run_folder

COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "fetched_at", "fetch_id"]
_LOG_SCHEMA = (
    "symbol string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, fetched_at timestamp_ntz, fetch_id bigint, line_no int"
)


def newest_entries(entries: DataFrame) -> DataFrame:
    """The log's view, also its compaction: the newest entry per symbol-day."""
    return relational.keep_last(entries, ["symbol", "trade_date"], bar_feed.newest_first_order())


def current_table(log: BatchLog) -> DataFrame:
    return newest_entries(log.read(_LOG_SCHEMA).drop("batch_id")).select(*COLUMNS)


def compact_log(spark: SparkSession, folder: str) -> None:
    """Fold the update log of a feed-upsert stream into one folder."""
    BatchLog(spark, f"{folder}/newest_bars").compact(_LOG_SCHEMA, newest_entries)


def run_feed_upsert(spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = None):
    """Process every landed feed file; return the table after the last micro-batch."""
    log = BatchLog(spark, f"{folder}/newest_bars")
    updates = bar_feed.newest_bar_per_day(stream_parquet(spark, source_path, BAR_FEED_SCHEMA, max_files_per_trigger))
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    run_available(writer, f"{folder}/_checkpoint")
    return current_table(log)


def feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar feed and return the newest bar per symbol and day."""
    folder = new_run_folder(spark, "feed_stream_upsert")
    return run_feed_upsert(spark, table_path(data_dir, "bar_feed"), folder)
