"""Indicators, agreed closes and sessions by day on small tables worked out by hand or in plain Python."""

import datetime as dt
import math

import pytest

from tidewater.plans import activity, market, prices
from tidewater.sinks import job_store
from tidewater.sources.tables import PRICES_SCHEMA

MONDAY = dt.date(2026, 1, 5)
ROWS = "symbol string, trade_date date, close double, load_ts timestamp_ntz"


def price_row(symbol, day, close, load_ts=None):
    return (MONDAY + dt.timedelta(days=day), symbol, None, None, None, close, None, None, load_ts)


def relative_strength(closes):
    """Wilder's index by its recursion."""
    result, gain, loss = [], 0.0, 0.0
    for n, close in enumerate(closes):
        move = close - closes[n - 1] if n else 0.0
        if n <= 14:
            gain, loss = gain + max(move, 0) / 14, loss + max(-move, 0) / 14
        else:
            gain, loss = (13 * gain + max(move, 0)) / 14, (13 * loss + max(-move, 0)) / 14
        result.append(100 * gain / (gain + loss) if n >= 14 and gain + loss else None)
    return result


def test_indicators_follow_the_recursion(spark, tmp_path):
    series = {
        "LONG": [100 + 10 * math.sin(k) + k % 7 for k in range(12000)],      # longer than powers of 14/13 fit a double
        "FLAT": [5.0] * 60,
        "EDGE": [float(k) for k in range(15)],
        "ONE": [1.0],
    }
    rows = [price_row(s, day, close) for s, closes in series.items() for day, close in enumerate(closes)]
    rows += [price_row("ONE", 1, None), price_row("ONE", 2, math.nan), price_row("ONE", 3, math.inf)]
    rows += [price_row("ONE", 0, 9.0), price_row("ONE", 0, 2.0, dt.datetime(2026, 1, 6))]      # the loaded one counts
    spark.createDataFrame(rows, PRICES_SCHEMA).write.parquet(str(tmp_path / "prices.parquet"))
    series["ONE"] = [2.0]
    found = {(r.symbol, (r.trade_date - MONDAY).days): r for r in market.price_indicators(spark, str(tmp_path)).collect()}
    assert len(found) == sum(map(len, series.values()))
    for symbol, closes in series.items():
        for day, strength in enumerate(relative_strength(closes)):
            row = found[symbol, day]
            assert row.close == closes[day]
            assert row.rsi_14 == (None if strength is None else pytest.approx(strength))
            for size, mean in [(20, row.sma_20), (50, row.sma_50)]:
                assert mean == (None if day + 1 < size else pytest.approx(sum(closes[day + 1 - size:day + 1]) / size))


def test_agreed_close_is_the_median_of_the_sources(spark):
    early, late = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 7)
    first = spark.createDataFrame([("A", MONDAY, 1.0, late), (" a\t", MONDAY, 8.0, None), ("A", MONDAY, 9.0, early), ("B", MONDAY, math.inf, late)], ROWS)
    second = spark.createDataFrame([("A", MONDAY, 2.0, None), ("A", MONDAY, math.nan, late), ("C", MONDAY, 4.0, early)], ROWS)
    third = spark.createDataFrame([("a", MONDAY, 6.0, None), ("C", MONDAY, 5.0, None), ("C", None, 5.0, None)], ROWS)
    got = {r.symbol: (r.close, r.sources, r.spread) for r in market.agreed_closes([first, second, third]).collect()}
    assert got == {"A": (2.0, 3, 5.0), "C": (4.5, 2, 1.0)}
    assert market.agreed_closes([first.limit(0)]).count() == 0


def test_sessions_held_at_the_end_of_each_day(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    versions = spark.createDataFrame([
        (1, "s", "Web ", at(1, 8), at(3)),          # not held at the midnight that ends the 2nd
        (1, "s", "web", at(1, 9), at(2, 1)),        # overlaps the first, counts once
        (1, "t", "web", at(4), None),               # holds at the midnight that ends the 3rd
        (None, "u", None, at(5, 1), at(5, 2)),      # gone before any midnight
        (None, "u", None, at(5, 3), at(9)),
    ], "userid long, sessionid string, channel string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {(r.day.day, r.channel, r.sessions, r.users) for r in activity.held_by_day(versions, "2026-01-06").collect()}
    assert got == {(1, "web", 1, 1), (3, "web", 1, 1), (4, "web", 1, 1), (5, "web", 1, 1), (6, "web", 1, 1), (5, None, 1, 0), (6, None, 1, 0)}
    assert activity.held_by_day(versions.limit(0), "2026-01-06").count() == 0


def test_replaced_price_rows_are_published(spark, tmp_path):
    target = spark.createDataFrame([price_row("A", 0, 1.0), price_row("A", 0, 2.0), price_row("A", 1, 3.0)], PRICES_SCHEMA)
    batch = spark.createDataFrame([price_row("A", 0, None), price_row("B", 0, 4.0)], PRICES_SCHEMA)
    prices.replace_price_rows(target, batch, str(tmp_path))
    stored = job_store(spark, "unused", str(tmp_path)).read("prices")
    assert sorted((r.symbol, r.trade_date.day, r.close or 0) for r in stored.collect()) == [("A", 5, 0), ("A", 6, 3.0), ("B", 5, 4.0)]
