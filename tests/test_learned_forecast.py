"""The model learned from all series: its error on held-out days, what it skips, and what it stores."""

import datetime as dt
import math

from tidewater.plans import backtest
from tidewater.sinks import job_store
from tidewater.sources.tables import PRICES_SCHEMA


def check(spark, data_dir, found, as_of="2025-07-01"):
    closes = {(r.symbol, r.trade_date): r.close for r in spark.read.parquet(f"{data_dir}/prices.parquet").where(f"trade_date >= '{as_of}'").collect()}
    held_out = [r for r in found if r.kind == "holdout"]
    assert held_out and all(r.predicted_close > 0 and math.isfinite(r.predicted_close) for r in found)
    first = {}
    for r in held_out:
        first[r.symbol] = min(r.ts, first.get(r.symbol, r.ts))
    last = {s: closes[s, max(d for t, d in closes if t == s and d < ts and closes[t, d] is not None)] for s, ts in first.items()}
    error = sum(abs(r.predicted_close - closes[r.symbol, r.ts]) / closes[r.symbol, r.ts] for r in held_out)
    constant = sum(abs(last[r.symbol] - closes[r.symbol, r.ts]) / closes[r.symbol, r.ts] for r in held_out)
    assert error <= 1.2 * constant
    assert {k: sum(r.symbol == s and r.kind == k for r in found) for s in first for k in ("holdout", "forecast")} == {"holdout": 14, "forecast": 14}


def test_error_on_held_out_days(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        check(spark, data_dir, backtest.forecast_learned(spark, data_dir).collect())


def price_rows(symbol, closes):
    """Daily prices made up for the test."""
    return [(dt.date(2025, 8, 1) + dt.timedelta(k), symbol, c, c, c, c, c, 1, None) for k, c in enumerate(closes)]


def test_a_common_growth_is_learned_and_bad_series_are_skipped(spark, tmp_path):
    growth = [100 * 1.01 ** k for k in range(120)]
    rows = price_rows("UP", growth) + price_rows("UPTOO", growth[5:]) + price_rows("SHORT", growth[:15])
    rows += price_rows("TWICE", growth) + price_rows("TWICE", growth[:1]) + price_rows("ZERO", [0.0] * 30)
    spark.createDataFrame(rows, PRICES_SCHEMA).write.parquet(str(tmp_path / "prices.parquet"))
    lists = spark.createDataFrame([(1, "UP,UPTOO,SHORT,TWICE,ZERO,GONE")], "watchlist_id long, symbols string")
    lists.write.parquet(str(tmp_path / "watchlists.parquet"))
    tables = str(tmp_path / "tables")
    found = backtest.forecast_learned(spark, str(tmp_path), tables=tables).where("symbol = 'UP'").collect()
    for r in found:
        assert abs(r.predicted_close / (100 * 1.01 ** (r.ts - dt.date(2025, 8, 1)).days) - 1) < 0.02
    store = job_store(spark, "", tables)
    assert {tuple(r) for r in store.read("skipped_series").collect()} == \
        {("SHORT", "too_few_dates"), ("TWICE", "repeated_date"), ("ZERO", "unusable_close")}
    assert store.read(backtest.MODEL).count() == 4


def test_no_series_at_all(spark, tmp_path):
    spark.createDataFrame([], PRICES_SCHEMA).write.parquet(str(tmp_path / "prices.parquet"))
    spark.createDataFrame([(1, "[]")], "watchlist_id long, symbols string").write.parquet(str(tmp_path / "watchlists.parquet"))
    assert backtest.forecast_learned(spark, str(tmp_path)).count() == backtest.forecast_backtest(spark, str(tmp_path)).count() == 0
