"""Forecast jobs: training set, per-series fits, forecasts, the merge into the
forecast table and the published table of actuals plus forecasts.

The watched symbols come from the watchlists (JSON arrays or comma lists,
normalized and de-duplicated), so a symbol listed twice never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import ntz_literal
from tidewater.operators import forecast, maintenance, relational
from tidewater.plans import prices as prices_sql
from tidewater.plans.settings import HORIZON_DAYS, LOOKBACK_DAYS, RUN_DATE, RUN_TS
from tidewater.sinks import TableStore, job_store
from tidewater.sinks.monthly_table import MonthlyTable, job_monthly_table
from tidewater.sources.tables import FORECASTS_SCHEMA, read_table, table_path
from tidewater.sources.watchlists import (
    symbols_table,
    watched_symbols,
    watchlist_settings,
    watchlist_symbols_with_settings,
)

FORECAST_COLUMNS = ["symbol", "ts", "predicted_close", "model_name", "trained_at", "horizon_d", "load_ts"]
FINAL_COLUMNS = ["symbol", "ts", "close", "source", "model_name", "load_ts"]
MERGE_KEY = ["symbol", "ts", "model_name"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prices"), watched_symbols(read_table(spark, data_dir, "watchlists"))


def training_rows(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """(series, ts, close) of watched symbols within the lookback, ts at midnight."""
    prices, symbols = _inputs(spark, data_dir)
    rows = forecast.training_set(prices, symbols, as_of, lookback_days)
    return rows.select("series", F.col("trade_date").cast("timestamp_ntz").alias("ts"), "close")


def _stats(spark: SparkSession, data_dir: str, as_of: str, lookback_days: int) -> DataFrame:
    prices, symbols = _inputs(spark, data_dir)
    return forecast.series_stats(forecast.training_set(prices, symbols, as_of, lookback_days))


def drift_fit(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
              lookback_days: int = LOOKBACK_DAYS, tables: str | None = None) -> DataFrame:
    """Fit one drift model per watched series and store it as the current 'drift' fit."""
    fit = forecast.fit_drift(_stats(spark, data_dir, as_of, lookback_days))
    store = job_store(spark, "forecast_fit", tables)
    return store.replace(f"model_{forecast.DRIFT}", fit)


def unfittable_series(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Watched series with training rows that cannot be fitted, with the reason."""
    return forecast.skipped_series(_stats(spark, data_dir, as_of, lookback_days))


def drift_predictions(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, run_ts: str = RUN_TS,
                      lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``horizon`` daily drift forecasts per fittable watched series, as forecast rows."""
    fit = forecast.fit_drift(_stats(spark, data_dir, as_of, lookback_days))
    return forecast.forecast_rows(forecast.predict_drift(fit, horizon), forecast.DRIFT, run_ts)


def linear_trend_predictions(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE,
                             lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``horizon`` daily forecasts per watched series from a least-squares trend line."""
    return forecast.predict_linear_trend(_stats(spark, data_dir, as_of, lookback_days), horizon)


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts measured against the actual closes that arrived later."""
    return forecast.accuracy(read_table(spark, data_dir, "forecasts"), read_table(spark, data_dir, "prices"))


def per_watchlist_forecasts(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Drift forecasts for every watchlist with its own lookback and horizon."""
    watchlists = read_table(spark, data_dir, "watchlists")
    lists = watchlist_symbols_with_settings(watchlists)
    # The horizon rides along as a grouping column, so no join brings it back.
    group = ["watchlist_id", "horizon_days"]
    training = forecast.training_set(read_table(spark, data_dir, "prices"), lists, as_of, 0, group)
    fit = forecast.fit_drift(forecast.series_stats(training, group), group)
    return forecast.predict_drift(fit, "horizon_days", group).select(
        "watchlist_id", "symbol", "ts", "predicted_close", "horizon_d"
    )


def unknown_watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist symbols with no row at all in the price table."""
    listed = symbols_table(read_table(spark, data_dir, "watchlists"))
    known = read_table(spark, data_dir, "prices").select("symbol").distinct()
    return relational.anti_join(listed, known, ["symbol"])


def training_readiness(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Per watchlist: its training row count and whether forecasting runs or is skipped."""
    watchlists = read_table(spark, data_dir, "watchlists")
    settings = watchlist_settings(watchlists)
    lists = watchlist_symbols_with_settings(watchlists)
    training = forecast.training_set(read_table(spark, data_dir, "prices"), lists, as_of, 0, ["watchlist_id"])
    counts = training.groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("training_rows"))
    rows = F.coalesce(F.col("training_rows"), F.lit(0).cast("bigint"))
    return settings.select("watchlist_id").join(counts, "watchlist_id", "left").select(
        "watchlist_id",
        rows.alias("training_rows"),
        F.when(rows == 0, F.lit("skipped")).otherwise(F.lit("ready")).alias("status"),
    )


def forecast_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows colliding on the merge key or on the published table's key."""
    fc = read_table(spark, data_dir, "forecasts")
    merge = relational.count_having(fc, MERGE_KEY, 2, "rows").select(
        F.lit("merge_key").alias("kind"), *MERGE_KEY, "rows"
    )
    final = relational.count_having(fc, ["symbol", "ts"], 2, "rows").select(
        F.lit("final_key").alias("kind"), "symbol", "ts", F.lit(None).cast("string").alias("model_name"), "rows"
    )
    return merge.unionByName(final)


# ---------------------------------------------------------------- merge and publish


def merge_forecasts(stored: DataFrame, new_rows: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """MERGE new forecasts into the forecast table on (symbol, ts, model_name).

    Every stored row with a matching key takes the new predicted_close, trained_at,
    horizon_d and load_ts = run_ts; unmatched new rows are inserted; other rows,
    repeats included, stay. New keys must be unique.
    """
    return maintenance.merge_upsert(
        maintenance.conform(stored, FORECASTS_SCHEMA),
        new_rows,
        MERGE_KEY,
        ["predicted_close", "trained_at", "horizon_d"],
        {"load_ts": ntz_literal(run_ts)},
    ).select(*FORECAST_COLUMNS)


def final_table(prices: DataFrame, forecasts: DataFrame, symbols: DataFrame, run_ts=RUN_TS) -> DataFrame:
    """Actual closes and forecasts of the watched symbols stacked in one table.

    No lookback and no null filter: a day can carry both an actual and forecasts.
    """
    actual = relational.semi_join(prices, symbols, ["symbol"]).select(
        "symbol",
        F.col("trade_date").alias("ts"),
        "close",
        F.lit("ACTUAL").alias("source"),
        F.lit(None).cast("string").alias("model_name"),
    )
    predicted = relational.semi_join(forecasts, symbols, ["symbol"]).select(
        "symbol",
        "ts",
        F.col("predicted_close").alias("close"),
        F.lit("FORECAST").alias("source"),
        "model_name",
    )
    return actual.unionByName(predicted).withColumn("load_ts", ntz_literal(run_ts))


def forecast_merge(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, run_ts: str = RUN_TS,
                   tables: str | None = None) -> DataFrame:
    """Merge this run's drift forecasts into the stored forecast table, rewriting only
    the months the new forecasts fall in."""
    table = job_monthly_table(spark, "forecast_merge", "forecasts", "ts", FORECASTS_SCHEMA,
                              table_path(data_dir, "forecasts"), tables)
    table.upsert(drift_predictions(spark, data_dir, as_of, run_ts),
                 lambda current, new: merge_forecasts(current, new, run_ts))
    return table.read()


def publish_final_prices_forecast(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS,
                                  tables: str | None = None) -> DataFrame:
    """Publish actuals plus stored forecasts of the watched symbols in one step."""
    prices, symbols = _inputs(spark, data_dir)
    store = job_store(spark, "final_prices_forecast", tables)
    table = final_table(prices, read_table(spark, data_dir, "forecasts"), symbols, run_ts)
    return store.replace("final_prices_forecast", table)


@dataclass
class ForecastRun:
    status: str
    training_rows: int
    published: DataFrame | None
    forecasts: DataFrame | None
    skipped: DataFrame | None
    notes: list[str] = field(default_factory=list)


def run_price_forecast(
    store: TableStore,
    prices: DataFrame,
    watchlists: DataFrame,
    forecasts: DataFrame | MonthlyTable,
    as_of=RUN_DATE,
    run_ts=RUN_TS,
    lookback_days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> ForecastRun:
    """Train, forecast, merge and publish: the daily forecast job.

    1. Training rows of the watched symbols within the lookback; when there are none
       the run ends as ``skipped`` without touching any table.
    2. One drift fit per series; series that cannot be fitted are reported.
    3. The forecasts are merged into the forecast table: given a :class:`MonthlyTable`,
       only the months of the new forecasts are rewritten; given a DataFrame, the
       merged table is written to the store as a new version.
    4. Actuals plus the merged forecasts of the watched symbols replace the
       published table in one step.
    """
    symbols = watched_symbols(watchlists)
    training = forecast.training_set(prices, symbols, as_of, lookback_days)
    n_training = training.count()
    if n_training == 0:
        return ForecastRun("skipped", 0, None, None, None, ["no training rows"])
    stats = forecast.series_stats(training)
    new_rows = forecast.forecast_rows(
        forecast.predict_drift(forecast.fit_drift(stats), horizon), forecast.DRIFT, run_ts
    )
    if isinstance(forecasts, MonthlyTable):
        forecasts.upsert(new_rows, lambda current, new: merge_forecasts(current, new, run_ts))
        merged = forecasts.read()
    else:
        merged = store.replace("forecasts", merge_forecasts(forecasts, new_rows, run_ts))
    published = store.replace("final_prices_forecast", final_table(prices, merged, symbols, run_ts))
    return ForecastRun("published", n_training, published, merged, forecast.skipped_series(stats))


def price_forecast(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, run_ts: str = RUN_TS,
                   tables: str | None = None) -> DataFrame:
    """The flagship daily job: forecast the watched symbols and publish actuals plus
    forecasts. Returns the published table (empty when the run was skipped). Series that
    could not be forecast are kept as ``skipped_series``."""
    store = job_store(spark, "price_forecast", tables)
    forecasts = job_monthly_table(spark, "price_forecast", "forecasts", "ts", FORECASTS_SCHEMA,
                                  table_path(data_dir, "forecasts"), tables)
    prices = read_table(spark, data_dir, "prices")
    run = run_price_forecast(store, prices, read_table(spark, data_dir, "watchlists"), forecasts, as_of, run_ts)
    if run.skipped is not None:
        store.replace("skipped_series", run.skipped)
    if run.published is None:
        return spark.createDataFrame([], ", ".join(
            ["symbol string", "ts date", "close double", "source string", "model_name string",
             "load_ts timestamp_ntz"]))
    return run.published


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist's symbol text expanded to one normalized symbol per row."""
    return symbols_table(read_table(spark, data_dir, "watchlists"))


def chosen_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast per symbol and day: that of the model with the least error for the symbol so far.

    A model's forecast for a day is the mean of those it trained last. Models without an actual to compare
    come last; ties go to the first name. Errors are one row per symbol and model.
    """
    finite = lambda c: F.abs(c) < float("inf")
    rows = read_table(spark, data_dir, "forecasts").where(finite(F.col("predicted_close")))
    runs = rows.groupBy("symbol", "ts", "model_name", "trained_at").agg(F.avg("predicted_close").alias("predicted_close")) \
        .groupBy("symbol", "ts", "model_name").agg(F.max_by("predicted_close", F.struct("trained_at")).alias("predicted_close"))
    mae = forecast.accuracy(runs, read_table(spark, data_dir, "prices").where(finite(F.col("close")))).select("symbol", "model_name", "mae")
    rank = F.struct(F.col("mae").isNull(), F.round("mae", 6), "model_name")
    best = F.min_by(F.struct("predicted_close", "model_name", "mae"), rank).alias("best")
    return runs.join(mae, ["symbol", "model_name"], "left").groupBy("symbol", "ts").agg(best, F.count("*").alias("models")) \
        .select("symbol", "ts", "best.*", "models")


# ---------------------------------------------------------------- reference SQL
# What the jobs above return, as plain SQL over the stored tables (run on DuckDB
# by the tests), for as_of 2026-07-01, run_ts 2026-07-01 00:00:00, lookback 365
# days and horizon 14.

_SERIES_CTES = """
training AS (
  SELECT symbol AS series, trade_date, close FROM prices
  WHERE symbol IN (SELECT symbol FROM watched) AND trade_date >= DATE '2025-07-01' AND close IS NOT NULL),
per_day AS (SELECT series, trade_date, count(*) AS n, max(close) AS close, count(*) FILTER (WHERE (CAST(close AS VARCHAR) = 'nan') OR (CAST(close AS VARCHAR) IN ('inf', '-inf'))) AS bad
            FROM training GROUP BY series, trade_date),
stats AS (SELECT series, count(*) AS n_dates, max(n) AS max_rows, sum(bad) AS n_bad, min(trade_date) AS first_date,
                 max(trade_date) AS last_date, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
                 regr_slope(close, date_diff('day', DATE '1970-01-01', trade_date)) AS b,
                 regr_intercept(close, date_diff('day', DATE '1970-01-01', trade_date)) AS a
          FROM per_day GROUP BY series),
fit AS (SELECT series, first_date, last_date, first_close, last_close, CAST(last_date - first_date AS INTEGER) AS days,
               (last_close - first_close) / (last_date - first_date) AS slope, a, b
        FROM stats WHERE n_dates >= 2 AND max_rows = 1 AND n_bad = 0),
drift AS (SELECT series AS symbol, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS ts, last_close + k * slope AS predicted_close,
                 'drift' AS model_name, TIMESTAMP '2026-07-01 00:00:00' AS trained_at, 14 AS horizon_d
          FROM fit, range(1, 15) AS steps(k))
"""

TRAINING_ROWS_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + """
SELECT series, CAST(trade_date AS TIMESTAMP) AS ts, close FROM training
"""

DRIFT_FIT_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + """
SELECT series, first_date, last_date, first_close, last_close, days, slope FROM fit
"""

UNFITTABLE_SERIES_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + """
SELECT series, CASE WHEN n_bad > 0 THEN 'non_finite' WHEN max_rows > 1 THEN 'repeated_date' ELSE 'too_few_dates' END AS reason
FROM stats WHERE n_bad > 0 OR max_rows > 1 OR n_dates < 2
"""

DRIFT_PREDICTIONS_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + """
SELECT * FROM drift
"""

LINEAR_TREND_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + """
SELECT series AS symbol, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS ts,
       a + b * date_diff('day', DATE '1970-01-01', CAST(last_date + CAST(k AS INTEGER) AS DATE)) AS predicted_close,
       'linear_trend' AS model_name, 14 AS horizon_d
FROM fit, range(1, 15) AS steps(k)
"""

FORECAST_ACCURACY_SQL = """
WITH actual AS (SELECT symbol, trade_date AS ts, avg(close) AS actual FROM prices WHERE close IS NOT NULL GROUP BY 1, 2)
SELECT f.symbol, f.model_name, count(*) AS n, avg(abs(f.predicted_close - a.actual)) AS mae,
       avg(f.predicted_close - a.actual) AS bias
FROM forecasts f JOIN actual a ON f.symbol = a.symbol AND f.ts = a.ts
WHERE f.predicted_close IS NOT NULL GROUP BY f.symbol, f.model_name
"""

FORECAST_COLLISIONS_SQL = """
SELECT 'merge_key' AS kind, symbol, ts, model_name, count(*) AS rows FROM forecasts
GROUP BY symbol, ts, model_name HAVING count(*) > 1
UNION ALL
SELECT 'final_key', symbol, ts, NULL, count(*) FROM forecasts GROUP BY symbol, ts HAVING count(*) > 1
"""

UNKNOWN_WATCHLIST_SYMBOLS_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + """
SELECT watchlist_id, symbol FROM watch_symbols
WHERE symbol NOT IN (SELECT symbol FROM prices WHERE symbol IS NOT NULL)
"""

WATCHLIST_SYMBOLS_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + " SELECT watchlist_id, symbol FROM watch_symbols"

TRAINING_READINESS_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + """,
settings AS (SELECT watchlist_id, coalesce(max(lookback_days), 365) AS lookback FROM watchlists GROUP BY 1),
counts AS (SELECT s.watchlist_id, count(*) AS n FROM watch_symbols s JOIN settings USING (watchlist_id)
           JOIN prices p ON p.symbol = s.symbol
           WHERE p.close IS NOT NULL AND p.trade_date >= DATE '2026-07-01' - settings.lookback GROUP BY 1)
SELECT settings.watchlist_id, coalesce(n, 0) AS training_rows,
       CASE WHEN coalesce(n, 0) = 0 THEN 'skipped' ELSE 'ready' END AS status
FROM settings LEFT JOIN counts USING (watchlist_id)
"""

PER_WATCHLIST_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + """,
settings AS (SELECT watchlist_id, coalesce(max(lookback_days), 365) AS lookback, coalesce(max(horizon_days), 14) AS horizon
             FROM watchlists GROUP BY 1),
training AS (SELECT s.watchlist_id, p.symbol AS series, p.trade_date, p.close, settings.horizon
             FROM watch_symbols s JOIN settings USING (watchlist_id) JOIN prices p ON p.symbol = s.symbol
             WHERE p.close IS NOT NULL AND p.trade_date >= DATE '2026-07-01' - settings.lookback),
per_day AS (SELECT watchlist_id, series, trade_date, any_value(horizon) AS horizon, count(*) AS n, max(close) AS close
            FROM training GROUP BY 1, 2, 3),
fit AS (SELECT watchlist_id, series, any_value(horizon) AS horizon, max(trade_date) AS last_date,
               arg_max(close, trade_date) AS last_close,
               (arg_max(close, trade_date) - arg_min(close, trade_date)) / (max(trade_date) - min(trade_date)) AS slope
        FROM per_day GROUP BY 1, 2 HAVING count(*) >= 2 AND max(n) = 1)
SELECT watchlist_id, series AS symbol, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS ts, last_close + k * slope AS predicted_close,
       horizon AS horizon_d
FROM fit, range(1, 400) AS steps(k) WHERE k <= horizon
"""

_MERGED_CTE = """
merged AS (
  SELECT f.symbol, f.ts,
         CASE WHEN d.symbol IS NULL THEN f.predicted_close ELSE d.predicted_close END AS predicted_close,
         f.model_name,
         CASE WHEN d.symbol IS NULL THEN f.trained_at ELSE d.trained_at END AS trained_at,
         CASE WHEN d.symbol IS NULL THEN f.horizon_d ELSE d.horizon_d END AS horizon_d,
         CASE WHEN d.symbol IS NULL THEN f.load_ts ELSE TIMESTAMP '2026-07-01 00:00:00' END AS load_ts
  FROM forecasts f LEFT JOIN drift d ON f.symbol = d.symbol AND f.ts = d.ts AND f.model_name = d.model_name
  UNION ALL
  SELECT d.*, TIMESTAMP '2026-07-01 00:00:00' FROM drift d
  WHERE NOT EXISTS (SELECT 1 FROM forecasts f WHERE f.symbol = d.symbol AND f.ts = d.ts AND f.model_name = d.model_name))
"""

FORECAST_MERGE_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + ", " + _MERGED_CTE + """
SELECT * FROM merged
"""

FINAL_PRICES_FORECAST_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + """
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL AS model_name, TIMESTAMP '2026-07-01 00:00:00' AS load_ts
FROM prices WHERE symbol IN (SELECT symbol FROM watched)
UNION ALL
SELECT symbol, ts, predicted_close, 'FORECAST', model_name, TIMESTAMP '2026-07-01 00:00:00'
FROM forecasts WHERE symbol IN (SELECT symbol FROM watched)
"""

PRICE_FORECAST_SQL = "WITH " + prices_sql.WATCHED_SYMBOLS_CTE + ", " + _SERIES_CTES + ", " + _MERGED_CTE + """
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL AS model_name, TIMESTAMP '2026-07-01 00:00:00' AS load_ts
FROM prices WHERE symbol IN (SELECT symbol FROM watched)
UNION ALL
SELECT symbol, ts, predicted_close, 'FORECAST', model_name, TIMESTAMP '2026-07-01 00:00:00'
FROM merged WHERE symbol IN (SELECT symbol FROM watched)
"""

FORECAST_CHOICE_SQL = """
WITH given AS (SELECT symbol, ts, model_name, avg(predicted_close) AS predicted_close FROM forecasts f WHERE trained_at = (
  SELECT max(trained_at) FROM forecasts g WHERE g.symbol = f.symbol AND g.ts = f.ts AND g.model_name = f.model_name) GROUP BY ALL),
actuals AS (SELECT symbol, trade_date AS ts, avg(close) AS actual FROM prices WHERE close IS NOT NULL GROUP BY ALL),
errors AS (SELECT symbol, model_name, avg(abs(predicted_close - actual)) AS mae FROM given JOIN actuals USING (symbol, ts) GROUP BY ALL)
SELECT symbol, ts, predicted_close, model_name, mae, count(*) OVER (PARTITION BY symbol, ts) AS models FROM given LEFT JOIN errors USING (symbol, model_name)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY round(mae, 6) NULLS LAST, model_name) = 1
"""
