"""The whole nightly market run: prices from the evening's fetches, forecasts from those prices, one published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import forecast
from tidewater.plans import feed, forecasting
from tidewater.plans.prices import WATCHED_SYMBOLS_CTE
from tidewater.plans.settings import HORIZON_DAYS, LOOKBACK_DAYS, RUN_DATE, RUN_TS
from tidewater.sinks import job_store
from tidewater.sinks.monthly_table import job_monthly_table
from tidewater.sources.tables import FORECASTS_SCHEMA, PRICES_SCHEMA, read_table, table_path
from tidewater.sources.watchlists import watched_symbols


def nightly_market_run(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, run_ts: str = RUN_TS,
                       tables: str | None = None) -> DataFrame:
    """Merge the evening's fetches into ``prices``, forecast the watched symbols from it, and publish both.

    The tables change one after the other, each in one step: ``prices``, ``forecasts`` and the published
    ``final_prices_forecast``. Every step starts from what is stored and gives the same table again when
    it is repeated, so the next run mends one that stopped in between. ``nightly_report`` holds the rows
    loaded and the price table's total, ``skipped_series`` the symbols that could not be forecast.
    """
    prices = job_monthly_table(spark, "nightly_prices", "prices", "trade_date", PRICES_SCHEMA, table_path(data_dir, "prices"), tables)
    forecasts = job_monthly_table(spark, "nightly_forecasts", "forecasts", "ts", FORECASTS_SCHEMA, table_path(data_dir, "forecasts"), tables)
    store = job_store(spark, "nightly_market_run", tables)

    loaded = Observation("loaded")
    batch = feed.feed_merge_batch(read_table(spark, data_dir, "daily_fetches")).observe(loaded, F.count(F.lit(1)).alias("rows"))
    prices.upsert(batch, lambda current, new: feed.merge_bars(current, new, run_ts))
    report = [("rows_loaded", loaded.get["rows"]), ("price_rows", prices.read().count())]
    store.replace("nightly_report", spark.createDataFrame(report, "measure string, value long"))

    symbols = watched_symbols(read_table(spark, data_dir, "watchlists"))
    stats = forecast.series_stats(forecast.training_set(prices.read(), symbols, as_of, LOOKBACK_DAYS))
    store.replace("skipped_series", forecast.skipped_series(stats))
    predictions = forecast.forecast_rows(forecast.predict_drift(forecast.fit_drift(stats), HORIZON_DAYS), forecast.DRIFT, run_ts)
    forecasts.upsert(predictions, lambda current, new: forecasting.merge_forecasts(current, new, run_ts))
    return store.replace("final_prices_forecast", forecasting.final_table(prices.read(), forecasts.read(), symbols, run_ts).drop("load_ts"))


# ---------------------------------------------------------------- reference SQL
# The published forecast of the feed merged into the prices, with the evening's fetches in place of the feed.

_PRICES = feed.FEED_MERGE_PRICES_SQL.replace("FROM bar_feed", "FROM daily_fetches").replace("prices p", "stored_prices p")

NIGHTLY_MARKET_RUN_SQL = """
WITH stored_prices AS (SELECT * FROM prices),
updated AS (""" + _PRICES + """),
""" + WATCHED_SYMBOLS_CTE + """,
training AS (SELECT symbol, trade_date, close FROM updated WHERE close IS NOT NULL AND trade_date >= DATE '2025-07-01'
             AND symbol IN (SELECT symbol FROM watched)),
fits AS (SELECT symbol, min(trade_date) AS d0, max(trade_date) AS d1, arg_min(close, trade_date) AS c0, arg_max(close, trade_date) AS c1
         FROM training GROUP BY symbol HAVING count(*) > 1 AND count(*) = count(DISTINCT trade_date)),
drift AS (SELECT symbol, d1 + k AS ts, c1 + k * (c1 - c0) / (d1 - d0) AS close FROM fits, (SELECT unnest(range(1, 15))::INT AS k))
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL AS model_name FROM updated WHERE symbol IN (SELECT symbol FROM watched)
UNION ALL
SELECT f.symbol, f.ts, coalesce(d.close, f.predicted_close), 'FORECAST', f.model_name
FROM forecasts f LEFT JOIN drift d ON d.symbol = f.symbol AND d.ts = f.ts AND f.model_name = 'drift' WHERE f.symbol IN (SELECT symbol FROM watched)
UNION ALL
SELECT symbol, ts, close, 'FORECAST', 'drift' FROM drift d
WHERE NOT EXISTS (SELECT 1 FROM forecasts f WHERE f.symbol = d.symbol AND f.ts = d.ts AND f.model_name = 'drift')
"""
