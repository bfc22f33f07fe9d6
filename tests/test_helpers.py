"""Reshaping helpers, table reset and the generic table contract. Rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import iso_text
from tidewater.operators import forecast, quality
from tidewater.sinks import TableStore
from tidewater.sources import bar_feed, wide_bars
from tidewater.workspace import new_run_folder

D = dt.date


def test_pick_column_prefers_existing_prefixed_column(spark):
    df = spark.createDataFrame([(None, 5.0)], "a_close double, close double")
    assert df.select(wide_bars.pick_column(df, ["a_close", "close"])).first()[0] is None
    assert df.select(wide_bars.pick_column(df, ["b_close"])).first()[0] is None


def test_fetch_window(spark):
    df = spark.createDataFrame(
        [(1, 0, "2024-01-02", 1.0, 2.0, 0.5, 1.5, None, 10.0, 9.0), (1, 1, "2024-01-05", 1.0, 2.0, 0.5, 1.7, 1.6, 11.0, 9.0)],
        "fetch_id bigint, row_no int, bar_date string, a_open double, a_high double, a_low double, a_close double, "
        "a_adj_close double, a_volume double, close double",
    )
    out = wide_bars.fetch_window(df, ["A"], "2024-01-01", "2024-01-05").select("trade_date", "symbol", "close").collect()
    assert [tuple(r) for r in out] == [(D(2024, 1, 2), "A", 1.5)]
    assert wide_bars.fetch_window(df, [], "2024-01-01", "2024-02-01").count() == 0
    bare = df.select("fetch_id", "row_no", "bar_date", "close")
    assert wide_bars.fetch_window(bare, ["A"], "2024-01-01", "2024-02-01").select("close").first()[0] == 9.0
    assert wide_bars.fetch_window(bare, ["A", "B"], "2024-01-01", "2024-02-01").select("close").first()[0] is None


def test_headers(spark):
    df = spark.createDataFrame([("2024-01-02", (1.0, 2.0))], "date string, AAPL struct<Close: double, Open: double>")
    assert wide_bars.flatten_headers(df).columns == ["date", "AAPL_Close", "AAPL_Open"]
    assert wide_bars.normalize_headers(spark.createDataFrame([(1.0,)], "`Adj Close` double")).columns == ["adj_close"]
    field_first = spark.createDataFrame([("2024-01-02", (1.0, 2.0))], "date string, Close struct<MSFT: double, GOOGL: double>")
    assert wide_bars.slice_symbol(field_first, "GOOGL", ["Close"]).first().close == 2.0


def test_symbol_bars(spark):
    lines = spark.createDataFrame(
        [(1, 1, " aaa", "2024-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 3)),
         (1, 2, "bbb", "2023-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2024, 1, 3))],
        "fetch_id bigint, line_no int, symbol string, bar_time string, open double, high double, low double, "
        "close double, volume double, fetched_at timestamp_ntz",
    )
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    out = bar_feed.symbol_bars(lines, symbols, "2024-01-10", 30).select("symbol_norm").collect()
    assert [r[0] for r in out] == ["AAA"]


def test_iso_text_and_reset(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 2, 23, 0),)], "t timestamp_ntz")
    assert df.select(iso_text(F.col("t"))).first()[0] == "2025-09-02T23:00:00"
    store = TableStore(spark, new_run_folder(spark, "reset"), fresh=True)
    store.replace("t", df)
    assert store.reset("t", "t timestamp_ntz").count() == 0 and store.read("t").count() == 0


def test_contract_violations(spark):
    df = spark.createDataFrame([("a", "x" * 65), ("a", None), (None, "y")], "k string, v string")
    got = {r.rule: r.violations for r in quality.contract_violations(df, ["k"], {"v": 64}, ["k"]).collect()}
    assert got == {"k_null": 1, "v_length": 1, "key_repeated": 1}
    none = quality.contract_violations(df.limit(0), ["k"], {"v": 64}, ["k"]).collect()
    assert {r.rule: r.violations for r in none} == dict.fromkeys(got, 0)


def test_longest_lookback_bounds_the_scan(spark, tmp_path):
    """Prices older than any watchlist looks back are left out before the join."""
    days = [(D(2020 + k, 1, 2), "AAA", 1.0) for k in range(5)]
    spark.createDataFrame(days, "trade_date date, symbol string, close double").write.parquet(f"{tmp_path}/prices")
    lists = spark.createDataFrame([(1, "AAA", 30), (2, "AAA", 400)], "watchlist_id long, symbol string, lookback_days int")
    found = forecast.training_set(spark.read.parquet(f"{tmp_path}/prices"), lists, "2024-01-10", 0, ["watchlist_id"])
    assert sorted((r.watchlist_id, r.trade_date.year) for r in found.collect()) == [(1, 2024), (2, 2023), (2, 2024)]
    scan = found._jdf.queryExecution().executedPlan().toString().split("Join")[-1]
    assert "trade_date" in scan and "ubquery" in scan
