"""Sessions started per hour, counted from the session time stream.

Distinct counts are not incremental, so the stream keeps a row count per
(hour, sessionid) in its state and logs the keys each micro-batch changed; the
hourly table sums the latest counts and counts the non-null sessions. No row is
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import SESSION_TIME_SCHEMA, table_path
from tidewater.streaming.common import BatchLog, run_available, stream_parquet
from tidewater.workspace import new_run_folder

_LOG_SCHEMA = "hour_start timestamp_ntz, sessionid string, rows bigint"


def hourly_counts(log: BatchLog) -> DataFrame:
    latest = latest_counts(log.read(_LOG_SCHEMA).drop("batch_id"))
    return latest.groupBy("hour_start").agg(
        F.sum("rows").alias("rows"), F.count("sessionid").alias("sessions")
    )


def run_hourly_counts(spark: SparkSession, source_path: str, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{folder}/hour_sessions")
    times = stream_parquet(spark, source_path, SESSION_TIME_SCHEMA, max_files_per_trigger).where(
        F.col("ts").isNotNull()
    )
    per_session = times.groupBy(
        F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour_start"), "sessionid"
    ).agg(F.count(F.lit(1)).alias("rows"))
    writer = per_session.writeStream.outputMode("update").foreachBatch(lambda df, i: log.write(df, i))
    run_available(writer, f"{folder}/_checkpoint")
    return hourly_counts(log)


def session_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct sessions per hour of session start."""
    folder = new_run_folder(spark, "session_counts_hourly")
    return run_hourly_counts(spark, table_path(data_dir, "session_times"), folder)


# What the job returns, as plain SQL over the stored table (run on DuckDB by the tests).
HOURLY_SESSIONS_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS rows, count(DISTINCT sessionid) AS sessions
FROM session_times WHERE ts IS NOT NULL GROUP BY 1
"""


def latest_counts(entries: DataFrame) -> DataFrame:
    """The log's reduce, also its compaction: the latest count per (hour, session)."""
    return entries.groupBy("hour_start", "sessionid").agg(F.max("rows").alias("rows"))


def compact_log(spark: SparkSession, folder: str) -> None:
    """Fold the count log of an hourly-sessions stream into one folder."""
    BatchLog(spark, f"{folder}/hour_sessions").compact(_LOG_SCHEMA, latest_counts)
