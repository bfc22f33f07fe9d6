"""Operators on small hand-built rows, including the awkward ones.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions import  normalize_symbol, symbol_list, wall_clock_timestamp
from tidewater.operators import forecast, history, maintenance, quality, relational
from tidewater.operators.quality import CheckFailed
from tidewater.plans import feed, forecasting, sessions
from tidewater.sinks import TableStore
from tidewater.sources import  wide_bars
from tidewater.workspace import new_run_folder

D = dt.date
T = dt.datetime


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_differing_copies_of_a_feed_line(spark, tmp_path):
    """A line counts as valid if any of its copies is; copies with nulls in different columns differ."""
    at = T(2026, 1, 3)
    lines = [(1, 1, "A", "junk", 10.0, None, at), (1, 1, "A", "2026-01-02", None, 10.0, at), (1, 2, "A", None, 1.0, 1.0, at)]
    spark.createDataFrame(lines, "fetch_id bigint, line_no bigint, symbol string, bar_time string, open double, close double, "
                                 "fetched_at timestamp_ntz").write.parquet(str(tmp_path / "bar_feed.parquet"))
    assert rows(feed.fetch_counts(spark, str(tmp_path))) == [(1, 2, 1, D(2026, 1, 2), D(2026, 1, 2))]
    assert rows(feed.duplicate_deliveries(spark, str(tmp_path))) == [(1, 1, 2, False)]


def landed(spark, lines):
    return spark.createDataFrame(lines, "file_path string, line_no bigint, line string")


def test_missing_channel_column_gets_default_but_explicit_null_stays(spark):
    target = spark.createDataFrame([(1, "a", None)], "userid bigint, sessionid string, channel string")
    batch = spark.createDataFrame([(2, "b")], "userid bigint, sessionid string")
    out = maintenance.append_rows(target, batch, "userid bigint, sessionid string, channel string", {"channel": "direct"})
    assert sorted(rows(out)) == [(1, "a", None), (2, "b", "direct")]


def payloads(spark, bodies):
    data = [(i, "aaa", T(2026, 1, 1, 0, 0, i), "compact", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "payload_id bigint, symbol string, requested_at timestamp_ntz, "
                                       "output_size string, body string")


def test_symbol_lists(spark):
    df = spark.createDataFrame([('[" aapl", "AAPL"]',), ("aapl, ,msft",), ("[]",), ("zqlm\t",)], "s string")
    assert [r.l for r in df.select(symbol_list(F.col("s")).alias("l")).collect()] == [
        ["AAPL"], ["AAPL", "MSFT"], [], ["ZQLM"]]
    raw = spark.createDataFrame([(" xqpb.b\t",)], "s string")
    assert raw.select(normalize_symbol(F.col("s"))).first()[0] == "XQPB.B"


def test_wall_clock_time_ignores_the_offset(spark):
    df = spark.createDataFrame([("2025-09-02T23:00:00-04:00",), ("2025-09-02 00:00:00-05:00",), ("2025-02-30 00:00:00-05:00",),
                                ("n/a",), ("",), (None,), ("2025-13-01T00:00:00-05:00",)], "s string")
    got = [r.t for r in df.select(wall_clock_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [T(2025, 9, 2, 23), T(2025, 9, 2), None, None, None, None, None]


def wide(spark, rows_, extra_cols=""):
    schema = ("fetch_id bigint, row_no int, bar_date string, a_open double, a_high double, a_low double, "
              "a_close double, a_adj_close double, a_volume double" + extra_cols)
    return spark.createDataFrame(rows_, schema)


def test_adjusted_close_fallback_and_order_of_steps(spark):
    nan = float("nan")
    w = wide(spark, [
        (1, 0, "2024-01-02", 1.0, 1.0, 1.0, 1.0, None, 10.5), (1, 1, "2024-01-03", 2.0, 2.0, 2.0, 2.0, nan, 20.0),
        (2, 0, "2024-01-02", 1.0, 1.0, 1.0, None, 9.0, 1.0), (2, 1, "2024-01-03", 2.0, 2.0, 2.0, 2.0, None, 1.0),
        (2, 2, "2024-02-30", 3.0, 3.0, 3.0, 3.0, 3.0, 1.0),
    ])
    out = sorted(rows(wide_bars.clean_wide_batch(w).select("fetch_id", "trade_date", "close", "adj_close", "volume")))
    assert out == [(1, D(2024, 1, 2), 1.0, 1.0, 10), (1, D(2024, 1, 3), 2.0, 2.0, 20), (2, D(2024, 1, 3), 2.0, None, 1)]


def test_keep_first_in_input_order(spark):
    df = spark.createDataFrame([("K", 1, None), ("K", 2, 7.0), ("K", 3, 8.0)], "k string, seq int, close double")
    out = relational.keep_first(df.where(F.col("close").isNotNull()), ["k"], F.col("seq"))
    assert rows(out) == [("K", 2, 7.0)]


def feed_rows(spark, rows_):
    schema = ("fetch_id bigint, line_no int, symbol string, bar_time string, open double, high double, "
              "low double, close double, volume double, fetched_at timestamp_ntz")
    return spark.createDataFrame(rows_, schema)


def test_recent_bars_cut_before_null_filter(spark):
    f = feed_rows(spark, [
        (1, 1, "aaa", "2024-01-01 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 1, 5)),
        (1, 2, "aaa", "2024-01-02 00:00:00-05:00", 2.0, 2.0, 2.0, 2.0, 2.0, T(2024, 1, 5)),
        (1, 3, "aaa", "2024-01-03 00:00:00-05:00", 3.0, 3.0, 3.0, 3.0, None, T(2024, 1, 5)),
    ])
    out = rows(feed.replay_recent_fetches(f, keep=2).select("symbol", "trade_datetime", "close"))
    assert out == [("AAA", T(2024, 1, 2), 2.0)]


def test_recent_bars_reject_fetch_with_repeated_key(spark):
    f = feed_rows(spark, [
        (1, 1, "aaa", "2024-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, T(2024, 1, 5)),
        (2, 1, "aaa", "2024-01-02 00:00:00-05:00", 5.0, 5.0, 5.0, 5.0, 5.0, T(2024, 1, 6)),
        (2, 2, "AAA ", "2024-01-02T00:00:00-05:00", 6.0, 6.0, 6.0, 6.0, 6.0, T(2024, 1, 6)),
    ])
    batch, rejected = feed.recent_fetch_batches(f)
    assert rows(rejected.select("fetch_id")) == [(2,)]
    assert rows(feed.replay_recent_fetches(f).select("close")) == [(1.0,)]


def test_lookback_is_inclusive(spark):
    p = spark.createDataFrame([("S", D(2024, 1, 20), 1.0), ("S", D(2024, 1, 21), 2.0)], "symbol string, trade_date date, close double")
    s = spark.createDataFrame([("S",)], "symbol string")
    out = rows(forecast.training_set(p, s, "2024-01-31", 10).select("trade_date"))
    assert out == [(D(2024, 1, 21),)]


def test_merge_null_overwrites_and_repeated_source_key_fails(spark):
    target = spark.createDataFrame([("k", 1.0, T(2020, 1, 1))], "k string, open double, load_ts timestamp_ntz")
    source = spark.createDataFrame([("k", None), ("n", 2.0)], "k string, open double")
    out = sorted(rows(maintenance.merge_upsert(target, source, ["k"], ["open"], {"load_ts": "2026-07-01 00:00:00"})))
    assert out == [("k", None, T(2026, 7, 1)), ("n", 2.0, T(2026, 7, 1))]
    with pytest.raises(CheckFailed):
        maintenance.require_unique_keys(source.unionByName(source), ["k"])


def test_key_checks_with_nulls(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "sessionid string")
    assert rows(quality.primary_key_audit(df, "sessionid")) == [(None, 2, False)]
    assert quality.unique_violations(df, "sessionid").count() == 0
    assert quality.not_null_violations(df, "sessionid").count() == 2
    empty = df.limit(0)
    assert rows(quality.primary_key_audit(empty, "sessionid")) == [(None, 0, False)]


def test_failed_audit_keeps_the_live_table(spark):
    store = TableStore(spark, new_run_folder(spark, "edge_audit"), fresh=True)
    schema = "userid bigint, sessionid string, channel string, ts timestamp_ntz"
    c1 = spark.createDataFrame([(1, "s1", "x")], "userid bigint, sessionid string, channel string")
    t1 = spark.createDataFrame([("s1", T(2026, 1, 1))], "sessionid string, ts timestamp_ntz")
    assert sessions.publish_session_summary(store, c1, t1).published
    c2 = c1.unionByName(c1)
    result = sessions.publish_session_summary(store, c2, t1)
    assert not result.published and result.failed_audit == "primary_key"
    assert result.candidate.count() == 2
    assert rows(store.read("session_summary")) == [(1, "s1", "x", T(2026, 1, 1))]
    empty = sessions.publish_session_summary(store, c1.limit(0), t1)
    assert empty.failed_audit == "not_empty"
    assert spark.createDataFrame([], schema).columns == store.read("session_summary").columns


def test_drift_and_trend_on_two_points(spark):
    p = spark.createDataFrame([("S", D(2024, 1, 1), 10.0), ("S", D(2024, 1, 3), 14.0), ("ONE", D(2024, 1, 2), 5.0)],
                              "symbol string, trade_date date, close double")
    s = spark.createDataFrame([("S",), ("ONE",)], "symbol string")
    stats = forecast.series_stats(forecast.training_set(p, s, "2024-01-10", 365))
    drift = sorted(rows(forecast.predict_drift(forecast.fit_drift(stats), 2)))
    assert drift == [("S", D(2024, 1, 4), 16.0, 2), ("S", D(2024, 1, 5), 18.0, 2)]
    trend = sorted(rows(forecast.predict_linear_trend(stats, 2).select("symbol", "ts", "predicted_close")))
    assert [(a, b, round(c, 9)) for a, b, c in trend] == [("S", D(2024, 1, 4), 16.0), ("S", D(2024, 1, 5), 18.0)]
    assert rows(forecast.skipped_series(stats)) == [("ONE", "too_few_dates")]


def test_actual_and_forecast_on_the_same_day(spark):
    prices = spark.createDataFrame([(D(2024, 1, 2), "S", 1.0)], "trade_date date, symbol string, close double")
    fc = spark.createDataFrame([("S", D(2024, 1, 2), 2.0, "drift")], "symbol string, ts date, predicted_close double, model_name string")
    s = spark.createDataFrame([("S",)], "symbol string")
    out = sorted(rows(forecasting.final_table(prices, fc, s).select("ts", "close", "source")))
    assert out == [(D(2024, 1, 2), 1.0, "ACTUAL"), (D(2024, 1, 2), 2.0, "FORECAST")]


def day(n):
    return T(2026, 1, 1) + dt.timedelta(days=n)


def test_three_run_history(spark):
    schema = "userid bigint, sessionid string, channel string, ts timestamp_ntz"
    runs = [
        (10, [(1, "a", "x", day(1)), (1, "b", "x", day(1)), (1, "c", "x", day(1))]),
        (20, [(1, "a", "y", day(15)), (1, "b", "y", day(1)), (1, "d", "x", day(12))]),
        (30, [(1, "a", "y", day(15)), (1, "b", "y", day(1)), (1, "d", "x", day(12)), (1, "c", "x", day(1))]),
    ]
    h = history.empty_history(spark)
    for i, (run_ts, src) in enumerate(runs, start=1):
        h = spark.createDataFrame(
            history.apply_snapshot_run(h, spark.createDataFrame(src, schema), day(run_ts), i).collect(), h.schema)
    got = sorted((r.sessionid, r.channel, r.valid_from, r.valid_to) for r in h.collect())
    assert got == [
        ("a", "x", day(1), day(15)), ("a", "y", day(15), None), ("b", "x", day(1), None),
        ("c", "x", day(1), day(20)), ("c", "x", day(20), None), ("d", "x", day(12), None),
    ]


def test_forecast_run_skips_without_training_rows(spark, sf_dir):
    from tidewater.sources.tables import read_table

    store = TableStore(spark, new_run_folder(spark, "skip_run"), fresh=True)
    run = forecasting.run_price_forecast(
        store, read_table(spark, sf_dir, "prices"), read_table(spark, sf_dir, "watchlists"),
        read_table(spark, sf_dir, "forecasts"), as_of="2040-01-01", run_ts="2040-01-01 00:00:00",
    )
    assert run.status == "skipped" and run.training_rows == 0 and run.published is None
    assert not store.exists("final_prices_forecast") and not store.exists("forecasts")


def test_failed_write_keeps_the_published_table(spark):
    store = TableStore(spark, new_run_folder(spark, "failed_write"), fresh=True)
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    store.replace("t", first)
    broken = first.withColumn("v", F.when(F.col("k") == 1, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        store.replace("t", broken)
    assert rows(store.read("t")) == [(1, "a")]
