"""Keep, per symbol, the bars of its newest usable daily-series response as
responses stream in, in any order.

Each micro-batch writes two log entries under its batch id: the unusable
responses with their reason (quarantine), and per symbol the batch's best usable
response with its bars already typed. The table is the newest entry per symbol
over the log, by (requested_at, payload_id), so a winner that arrives late still
replaces an older one and the loser's bars disappear. One query with one
checkpoint reads each landed file once; after a restart, applied files are not
read again and a replayed batch rewrites its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import decimal_text, leading_date, normalize_symbol, truncated_text
from tidewater.operators import relational
from tidewater.sources import series_json
from tidewater.sources.tables import SERIES_PAYLOADS_SCHEMA, table_path
from tidewater.streaming.common import BatchLog, run_available, stream_parquet
from tidewater.workspace import new_run_folder

COLUMNS = ["symbol", "date", "open", "close", "high", "low", "volume", "payload_id"]
_WINNER_SCHEMA = (
    "symbol string, requested_at timestamp_ntz, payload_id bigint, "
    "bars array<struct<date: date, open: double, high: double, low: double, close: double, volume: bigint>>"
)
_QUARANTINE_SCHEMA = "payload_id bigint, symbol string, reason string, message string"


def _typed_bars(series):
    """The usable response's date entries as an array of typed bars (real dates only)."""
    entries = F.map_entries(series)

    def bar(e):
        return F.struct(
            leading_date(e["key"]).alias("date"),
            decimal_text(series_json.field_text(e["value"], "open")).alias("open"),
            decimal_text(series_json.field_text(e["value"], "high")).alias("high"),
            decimal_text(series_json.field_text(e["value"], "low")).alias("low"),
            decimal_text(series_json.field_text(e["value"], "close")).alias("close"),
            truncated_text(series_json.field_text(e["value"], "volume")).alias("volume"),
        )

    real = F.filter(entries, lambda e: leading_date(e["key"]).isNotNull() & (F.length(e["key"]) == 10))
    return F.transform(real, bar)


def run_payload_refresh(spark: SparkSession, source_path: str, folder: str,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Process every landed payload file; return (bar table, quarantined payloads)."""
    winners = BatchLog(spark, f"{folder}/winners")
    quarantine = BatchLog(spark, f"{folder}/quarantine")
    newest = F.struct("requested_at", "payload_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = series_json.parse_payloads(batch.dropDuplicates(["payload_id"])).persist()
        bad = parsed.where(~F.col("valid")).select(
            "payload_id",
            "symbol",
            F.when(~F.col("is_object"), F.lit("not_json")).otherwise(F.lit("no_series")).alias("reason"),
            "message",
        )
        quarantine.write(bad, batch_id)
        best = parsed.where(F.col("valid")).groupBy(normalize_symbol(F.col("symbol")).alias("symbol")).agg(
            F.max_by(F.struct("requested_at", "payload_id", "series"), newest).alias("w")
        )
        winners.write(best.select("symbol", "w.requested_at", "w.payload_id",
                                  _typed_bars(F.col("w.series")).alias("bars")), batch_id)
        parsed.unpersist()

    stream = stream_parquet(spark, source_path, SERIES_PAYLOADS_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(apply), f"{folder}/_checkpoint")
    latest = relational.keep_last(winners.read(_WINNER_SCHEMA).drop("batch_id"), ["symbol"], newest)
    table = latest.select("symbol", "payload_id", F.inline("bars")).select(*COLUMNS)
    # A payload delivered again in a later batch is quarantined once.
    return table, quarantine.read(_QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(["payload_id"])


def payload_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses; per symbol, the bars of its newest usable one."""
    folder = new_run_folder(spark, "payload_stream_refresh")
    table, _ = run_payload_refresh(spark, table_path(data_dir, "series_payloads"), folder)
    return table


def compact_log(spark: SparkSession, folder: str) -> None:
    """Fold the winner log of a payload-refresh stream into one folder (newest per symbol)."""
    BatchLog(spark, f"{folder}/winners").compact(
        _WINNER_SCHEMA, lambda entries: relational.keep_last(entries, ["symbol"], F.struct("requested_at", "payload_id"))
    )
