"""Scanning the stored tables by name.

Tables are Parquet, one dataset per name under a data folder. Reading through
``spark.read.parquet`` keeps projection and filter push-down: later ``select`` and
``where`` calls reach the scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared types of the raw tables the jobs maintain.
PRICES_SCHEMA = (
    "trade_date date, symbol string, open double, high double, low double, close double, "
    "adj_close double, volume bigint, load_ts timestamp_ntz"
)
RECENT_BARS_SCHEMA = (
    "symbol string, trade_datetime timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, load_ts timestamp_ntz"
)
FORECASTS_SCHEMA = (
    "symbol string, ts date, predicted_close double, model_name string, "
    "trained_at timestamp_ntz, horizon_d int, load_ts timestamp_ntz"
)
SESSION_CHANNEL_SCHEMA = "userid bigint, sessionid string, channel string"
SESSION_TIME_SCHEMA = "sessionid string, ts timestamp_ntz"

# Landed tables that the streaming jobs read as files arrive.
BAR_FEED_SCHEMA = (
    "fetch_id bigint, line_no int, symbol string, bar_time string, open double, high double, low double, "
    "close double, volume double, fetched_at timestamp_ntz"
)
SERIES_PAYLOADS_SCHEMA = (
    "payload_id bigint, symbol string, requested_at timestamp_ntz, output_size string, body string"
)
LANDED_CSV_SCHEMA = "file_path string, line_no bigint, line string"

PRICE_COLUMNS = ["trade_date", "symbol", "open", "high", "low", "close", "adj_close", "volume", "load_ts"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
