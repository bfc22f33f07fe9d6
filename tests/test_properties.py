"""Properties the jobs keep: idempotent table changes, sound history, partition
independence, and plans that stay in the JVM with partitioned windows."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidewater.operators import history as history_ops
from tidewater.plans import feed, forecasting, history, prices, sessions, wide
from tidewater.sources import wide_bars
from tidewater.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


PLANNED = [
    feed.parsed_bar_times, feed.first_bar_per_day, feed.fetch_counts, feed.close_revisions,
    feed.feed_price_disagreements, feed.prices_without_feed, feed.price_feed_key_status,
    feed.duplicate_deliveries, prices.recent_trading_days, prices.latest_bar_per_symbol, prices.close_quantiles,
    prices.watched_prices, forecasting.drift_predictions, forecasting.linear_trend_predictions,
    forecasting.per_watchlist_forecasts, forecasting.training_readiness, forecasting.stored_forecast_accuracy,
    sessions.session_orphans, sessions.audit_channel_primary_key, sessions.session_summary_tests,
    sessions.strict_channel_scan, sessions.rejected_csv_files, wide.long_bars, wide.cleaned_batches,
    wide.filled_adjusted_close,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_in_the_jvm_with_partitioned_windows(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    physical = text.split("== Physical Plan ==")[1]
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", physical)
    for window in re.findall(r"Window \[.*", physical):
        assert "windowspecdefinition(" in window
        assert not re.search(r"\], \[\], \[", window), window


def test_wide_to_long_scans_once(spark, sf_dir):
    physical = plan_text(wide.long_bars(spark, sf_dir)).split("== Physical Plan ==")[1]
    assert physical.count("FileScan parquet") == 1
    assert "Generate inline" in physical


def test_filters_reach_the_scan(spark, sf_dir):
    physical = plan_text(prices.within_lookback(spark, sf_dir)).split("== Physical Plan ==")[1]
    assert "trade_date" in re.search(r"DataFilters: \[[^\]]*\]", physical).group(0)
    training = plan_text(forecasting.training_rows(spark, sf_dir)).split("== Physical Plan ==")[1]
    assert re.search(r"ReadSchema: struct<trade_date:date,symbol:string,close:double>", training)


def test_merge_and_upsert_are_idempotent(spark, sf_dir):
    price_rows = read_table(spark, sf_dir, "prices")
    f = read_table(spark, sf_dir, "bar_feed")
    once = feed.merge_newest_bars(price_rows, f)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = feed.merge_newest_bars(once, f)
    assert rows_of_spark(once) == rows_of_spark(twice)
    w = read_table(spark, sf_dir, "wide_bars")
    first, _ = wide.apply_wide_fetches(price_rows, w)
    first = spark.createDataFrame(first.collect(), first.schema)
    second, _ = wide.apply_wide_fetches(first, w)
    assert rows_of_spark(first) == rows_of_spark(second)


def test_history_invariants_and_rerun(spark, sf_dir):
    h = history.session_history(spark, sf_dir)
    open_versions = h.where(F.col("valid_to").isNull()).groupBy("sessionid").count()
    assert open_versions.where("count > 1").count() == 0
    pairs = h.alias("a").join(h.alias("b"), "sessionid").where(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("timestamp_ntz")) > F.col("b.valid_from"))
    )
    assert pairs.count() == 0
    runs = read_table(spark, sf_dir, "summary_runs")
    last = runs.agg(F.max("run_id")).first()[0]
    source = runs.where(F.col("run_id") == last).select("userid", "sessionid", "channel", "ts")
    run_ts = runs.where(F.col("run_id") == last).first().run_ts
    full = spark.createDataFrame(history.session_history(spark, sf_dir).collect(), h.schema)
    with_flag = full.withColumn("closed_by_run", F.lit(None).cast("bigint"))
    again = history_ops.apply_snapshot_run(with_flag, source, run_ts, last).drop("closed_by_run")
    assert rows_of_spark(again) == rows_of_spark(full)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    jobs = [feed.first_bar_per_day, feed.close_revisions, prices.latest_bar_per_symbol, forecasting.drift_predictions,
            wide.cleaned_batches]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = [rows_of_spark(j(spark, sf_dir)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = [rows_of_spark(j(spark, sf_dir)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == thirteen


def test_no_ticker_prefixes_gives_empty_long_frame(spark):
    df = spark.createDataFrame([(1, 0, "2024-01-02")], "fetch_id bigint, row_no int, bar_date string")
    assert wide_bars.wide_to_long(df).count() == 0


def test_history_replay_plan_has_keyed_windows(spark, sf_dir):
    runs = read_table(spark, sf_dir, "summary_runs")
    physical = plan_text(history_ops.replay_history(runs)).split("== Physical Plan ==")[1]
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", physical)
    windows = re.findall(r"Window \[.*", physical)
    assert windows and all("sessionid" in w.split("], [")[1] for w in windows)
