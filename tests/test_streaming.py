"""Streaming jobs fed in several landed files and restarted midway give the batch result."""

import datetime as dt
import subprocess
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import assert_same, duck, rows_of_spark
from tidewater.plans import feed, sessions
from tidewater.sources.tables import BAR_FEED_SCHEMA
from tidewater.streaming import feed_upsert, hourly_sessions, payload_refresh, session_join


def scratch() -> str:
    return subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()


def land(table_path: str, folder: str, parts: int, first: int, last: int) -> str:
    """Write slices ``first..last-1`` of the table (cut in ``parts``) as landed files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    data = pq.read_table(table_path)
    step = -(-data.num_rows // parts)
    for i in range(first, last):
        pq.write_table(data.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def run_in_two_goes(spark, runner, table_path, parts=4, **kw):
    """Land half of the files, run, land the rest, run again on the same checkpoint."""
    root = scratch()
    src = land(table_path, f"{root}/landing", parts, 0, parts // 2)
    runner(spark, src, f"{root}/job", max_files_per_trigger=1, **kw)
    land(table_path, src, parts, parts // 2, parts)
    return runner(spark, src, f"{root}/job", max_files_per_trigger=1, **kw)


def test_feed_stream_upsert(spark, sf_dir):
    table = run_in_two_goes(spark, feed_upsert.run_feed_upsert, f"{sf_dir}/bar_feed.parquet")
    assert_same(table, duck(sf_dir), feed.NEWEST_BAR_TABLE_SQL)


def test_feed_stream_rerun_adds_nothing(spark, sf_dir):
    root = scratch()
    src = land(f"{sf_dir}/bar_feed.parquet", f"{root}/landing", 2, 0, 2)
    first = rows_of_spark(feed_upsert.run_feed_upsert(spark, src, f"{root}/job"))
    again = rows_of_spark(feed_upsert.run_feed_upsert(spark, src, f"{root}/job"))
    assert first == again


def test_feed_stream_keeps_one_copy_in_any_order(spark):
    """Copies of one feed line that differ, made up for the test, landed one after the other."""
    at = dt.datetime(2026, 1, 3)
    kept = set()
    for closes in ((5.0, 7.0), (7.0, 5.0)):
        root = scratch()
        for close in closes:
            line = (1, 1, "A", "2026-01-02", 1.0, 9.0, 1.0, close, 10.0, at)
            spark.createDataFrame([line], BAR_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            table = feed_upsert.run_feed_upsert(spark, f"{root}/landing", f"{root}/job")
        kept.add(tuple(r.close for r in table.collect()))
    assert len(kept) == 1 and len(kept.pop()) == 1


def test_session_counts_hourly(spark, sf_dir):
    table = run_in_two_goes(spark, hourly_sessions.run_hourly_counts, f"{sf_dir}/session_times.parquet")
    assert_same(table, duck(sf_dir), hourly_sessions.HOURLY_SESSIONS_SQL)


def test_payload_stream_refresh(spark, sf_dir):
    table, quarantine = run_in_two_goes(spark, payload_refresh.run_payload_refresh,
                                        f"{sf_dir}/series_payloads.parquet", parts=3)
    want = rows_of_spark(spark.createDataFrame(brute.refresh(sf_dir), payload_refresh.COLUMNS))
    assert rows_of_spark(table) == want
    bad = {r.payload_id for r in quarantine.collect()}
    p = brute.table(sf_dir, "series_payloads")
    assert bad == {r.payload_id for r in p.itertuples() if brute.payload_series(r.body)[0]}


def land_csv_files(table_path: str, folder: str, first_half: bool) -> str:
    """Land half of the CSV files, each file's lines together in one landed file."""
    import pyarrow.compute as pc

    Path(folder).mkdir(parents=True, exist_ok=True)
    data = pq.read_table(table_path)
    paths = sorted(set(data.column("file_path").to_pylist()))
    half = paths[: len(paths) // 2] if first_half else paths[len(paths) // 2:]
    for i, path in enumerate(half):
        rows = data.filter(pc.equal(data.column("file_path"), path))
        pq.write_table(rows, f"{folder}/{'a' if first_half else 'b'}-{i:04d}.parquet")
    return folder


def test_session_stream_join(spark, sf_dir):
    root = scratch()
    channels = land(f"{sf_dir}/session_channels.parquet", f"{root}/channels", 3, 0, 3)
    times = land(f"{sf_dir}/session_times.parquet", f"{root}/times", 3, 0, 3)
    table = session_join.run_session_join(spark, channels, times, f"{root}/job", max_files_per_trigger=1)
    assert_same(table, duck(sf_dir), sessions.SESSION_SUMMARY_SQL)


def test_feed_log_compaction_keeps_the_table(spark, sf_dir):
    root = scratch()
    src = land(f"{sf_dir}/bar_feed.parquet", f"{root}/landing", 4, 0, 2)
    feed_upsert.run_feed_upsert(spark, src, f"{root}/job", max_files_per_trigger=1)
    feed_upsert.compact_log(spark, f"{root}/job")
    land(f"{sf_dir}/bar_feed.parquet", src, 4, 2, 4)
    table = feed_upsert.run_feed_upsert(spark, src, f"{root}/job", max_files_per_trigger=1)
    assert_same(table, duck(sf_dir), feed.NEWEST_BAR_TABLE_SQL)
