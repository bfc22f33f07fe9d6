"""Join session times and session channels as both stream in.

A stream-stream inner join on sessionid. Without a watermark nothing is dropped
as late, whatever the arrival order, so both sides stay in the join state
(partitioned by sessionid across the state store). Output goes to a Parquet file
sink, whose commit log makes each row appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import SESSION_CHANNEL_SCHEMA, SESSION_TIME_SCHEMA, table_path
from tidewater.streaming.common import run_available, stream_parquet
from tidewater.workspace import new_run_folder


def run_session_join(spark: SparkSession, channels_path: str, times_path: str, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    channels = stream_parquet(spark, channels_path, SESSION_CHANNEL_SCHEMA, max_files_per_trigger).where(
        F.col("sessionid").isNotNull()
    )
    times = stream_parquet(spark, times_path, SESSION_TIME_SCHEMA, max_files_per_trigger).where(
        F.col("sessionid").isNotNull()
    )
    joined = channels.select("userid", "sessionid", "channel").join(
        times.select(F.col("sessionid").alias("t_sessionid"), "ts"), F.col("sessionid") == F.col("t_sessionid")
    ).select("userid", "sessionid", "channel", "ts")
    out = f"{folder}/summary"
    writer = joined.writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(writer, f"{folder}/_checkpoint")
    return spark.read.schema("userid bigint, sessionid string, channel string, ts timestamp_ntz").parquet(out)


def session_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows from streaming session times joined with streaming channels."""
    folder = new_run_folder(spark, "session_stream_join")
    return run_session_join(
        spark, table_path(data_dir, "session_channels"), table_path(data_dir, "session_times"), folder
    )
