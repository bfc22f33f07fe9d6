"""How well forecasting would have done: every month of the price history as a starting point, and one
model learned from all series together.

Windows of a year overlap from month to month. So each month's closes are reduced once to sums that can
be added up, and every starting point adds those of its twelve months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import forecast
from tidewater.plans.prices import WATCHED_SYMBOLS_CTE
from tidewater.plans.settings import HORIZON_DAYS, LOOKBACK_DAYS, RUN_DATE
from tidewater.sinks import job_store
from tidewater.sources.tables import read_table
from tidewater.sources.watchlists import watched_symbols

DAY_ZERO = 19_000       # day numbers are counted from 2022-01-08, which keeps their squares small


def _closes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of the watched symbols: rows, unusable rows, one close and the mean of the usable ones per day."""
    symbols = watched_symbols(read_table(spark, data_dir, "watchlists"))
    rows = read_table(spark, data_dir, "prices").where("close is not null").join(symbols, "symbol", "left_semi")
    usable = F.col("close").between(F.lit(-1.7976931348623157e308), F.lit(1.7976931348623157e308))
    return rows.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("n"), F.count_if(~usable).alias("bad"), F.max("close").alias("close"), F.avg(F.when(usable, F.col("close"))).alias("actual"))


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Mean error of the drift and trend forecasts from every first of a month, against repeating the last close.

    Each starting point trains on the 365 days before it and leaves out series that the daily job would
    skip. Steps count where the symbol has a close that day.
    """
    days = _closes_per_day(spark, data_dir)
    x, y = (F.unix_date("trade_date") - DAY_ZERO).cast("double"), F.col("close")
    # 365 days before a first of March 2024 to February 2025 leave out the first of the months a year before.
    month, early = F.trunc("trade_date", "month"), F.dayofmonth("trade_date") == 1
    sums = days.groupBy("symbol", month.alias("month"), early.alias("early")).agg(
        F.count("*").alias("dates"), F.max("n").alias("most"), F.sum("bad").alias("bad"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"), F.min(F.struct("trade_date", "close")).alias("first"),
        F.max(F.struct("trade_date", "close")).alias("last"))
    served = sums.withColumn("origin", F.explode(F.expr("transform(sequence(1, 12), k -> add_months(month, k))"))) \
        .where("first.trade_date >= date_sub(origin, 365)")
    fits = served.groupBy("symbol", "origin").agg(
        *[F.sum(c).alias(c) for c in ("dates", "bad", "x", "y", "xy", "xx")], F.max("most").alias("most"),
        F.min("first").alias("first"), F.max("last").alias("last")).where("dates >= 2 and most = 1 and bad = 0")
    slope = (F.col("dates") * F.col("xy") - F.col("x") * F.col("y")) / (F.col("dates") * F.col("xx") - F.col("x") * F.col("x"))
    steps = fits.withColumn("slope", slope).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "symbol", F.date_add("last.trade_date", F.col("k")).alias("trade_date"), F.col("last.close").alias("constant"),
        F.expr("last.close + k * (last.close - first.close) / datediff(last.trade_date, first.trade_date)").alias(forecast.DRIFT),
        F.expr(f"(y - slope * x) / dates + slope * (unix_date(last.trade_date) + k - {DAY_ZERO})").alias(forecast.LINEAR_TREND))
    met = steps.join(days.where("actual is not null").select("symbol", "trade_date", "actual"), ["symbol", "trade_date"])
    errors = met.unpivot(["symbol", "constant", "actual"], [forecast.DRIFT, forecast.LINEAR_TREND], "model_name", "predicted")
    return errors.groupBy("symbol", "model_name").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("constant") - F.col("actual"))).alias("constant_mae"))


# ---------------------------------------------------------------- one model for all series

MODEL = "pooled_returns"
SPANS = (5, 20, 60)         # dates back over which the model looks at the daily return
LEADS = (1, 5, 10, 14)      # dates ahead on which it is trained
HELD_OUT = 14               # last dates of each series that test it
OVERLAP = 14 * len(LEADS)   # training pairs that share most of their days and so count as one observation


def _signals(series: DataFrame) -> DataFrame:
    """Each close with the mean daily return over the last SPANS dates (0 where there are fewer)."""
    line = Window.partitionBy("symbol").orderBy("trade_date")
    days = lambda span: F.datediff("trade_date", F.lag("trade_date", span).over(line))
    back = [F.coalesce((F.log("close") - F.log(F.lag("close", span).over(line))) / days(span), F.lit(0.0)) for span in SPANS]
    newest = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    return series.withColumns({"signals": F.array(F.lit(0.001), *back), "from_end": F.row_number().over(newest)})


def fit_returns(signals: DataFrame) -> dict[bool, list[float]]:
    """Least squares of the return per day ahead on the signals, over all series at once.

    Spark adds up the products of all pairs of columns; only these few sums reach the driver. The weights
    under False come from the dates before the held-out ones alone, those under True from all dates. They
    are shrunk by what chance alone would explain, so that without evidence the last close is repeated.
    """
    line = Window.partitionBy("symbol").orderBy("trade_date")
    ahead = F.array(*[F.struct(F.lead("close", k).over(line).alias("close"), F.lead("trade_date", k).over(line).alias("date"),
                                         (F.col("from_end") - k).alias("from_end")) for k in LEADS])
    pairs = signals.withColumn("ahead", ahead).withColumn("ahead", F.explode("ahead")).where("ahead.close is not null")
    width = len(SPANS) + 1
    days = F.datediff("ahead.date", F.col("trade_date"))
    columns = [F.col("signals")[k] * days for k in range(width)] + [F.log("ahead.close") - F.log("close")]
    products = [F.sum(columns[a] * columns[b]).alias(f"s{a}_{b}") for a in range(width + 1) for b in range(a, width + 1)]
    found = pairs.groupBy((F.col("ahead.from_end") <= HELD_OUT).alias("late")).agg(F.count("*").alias("n"), *products).collect()
    sums = {r.late: (r.n, np.array([[r[f"s{min(a, b)}_{max(a, b)}"] for b in range(width + 1)] for a in range(width + 1)])) for r in found}
    weights, n, total = {}, 0, np.zeros((width + 1, width + 1))
    for late in (False, True):
        more, products = sums.get(late, (0, 0.0))
        n, total = n + more, total + products
        best = np.linalg.lstsq(total[:-1, :-1], total[:-1, -1], rcond=1e-9)[0]
        explained = float(best @ total[:-1, -1])
        chance = width * OVERLAP * max(0.0, total[-1, -1] - explained) / max(1, n)
        weights[late] = (best * (max(0.0, 1 - chance / explained) if explained > 0 else 0.0)).tolist()
    return weights


def _predicted(days: Column, weights: list[float]) -> Column:
    """The last close carried on at the learned return, which at most doubles or halves it."""
    change = sum((F.col("signals")[k] * w for k, w in enumerate(weights)), F.lit(0.0)) * days
    return F.col("close") * F.exp(F.greatest(F.lit(-0.69), F.least(F.lit(0.69), change)))


def forecast_learned(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, horizon: int = HORIZON_DAYS,
                     tables: str | None = None) -> DataFrame:
    """Learn one model from all watched series, test it on their last 14 dates and forecast the next days.

    A series with a repeated date, a close that is not finite and positive, or under 16 dates is left out
    and reported as ``skipped_series``. The weights replace the stored model ``pooled_returns``. Without
    any series the result is empty.
    """
    symbols = watched_symbols(read_table(spark, data_dir, "watchlists"))
    training = forecast.training_set(read_table(spark, data_dir, "prices"), symbols, as_of, LOOKBACK_DAYS)
    usable = (F.col("close") > 0) & (F.col("close") < float("inf"))
    checked = training.groupBy(F.col("series").alias("symbol"), "trade_date").agg(F.count("*").alias("n"), F.count_if(~usable).alias("bad")) \
        .groupBy("symbol").agg(F.max("n").alias("most"), F.sum("bad").alias("bad"), F.count("*").alias("dates"))
    reason = F.when(F.col("most") > 1, "repeated_date").when(F.col("bad") > 0, "unusable_close").when(F.col("dates") < HELD_OUT + 2, "too_few_dates")
    store = job_store(spark, "forecast_learned", tables)
    skipped = store.replace("skipped_series", checked.select("symbol", reason.alias("reason")).where("reason is not null"))
    series = training.withColumnRenamed("series", "symbol").join(skipped, "symbol", "left_anti")
    signals = store.replace("signals", _signals(series))
    weights = fit_returns(signals)
    names = ["one", *(f"return_{span}" for span in SPANS)]
    store.replace(MODEL, spark.createDataFrame([(n, *w) for n, *w in zip(names, weights[False], weights[True])], "signal string, tested double, weight double"))

    start = signals.where(F.col("from_end") == HELD_OUT + 1)
    tests = signals.where(F.col("from_end") <= HELD_OUT).select("symbol", F.col("trade_date").alias("ts"))
    held_out = start.join(tests, "symbol").select(
        "symbol", "ts", F.lit("holdout").alias("kind"), _predicted(F.datediff("ts", "trade_date"), weights[False]).alias("predicted_close"))
    ahead = signals.where("from_end = 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "symbol", F.date_add("trade_date", F.col("k")).alias("ts"), F.lit("forecast").alias("kind"), _predicted(F.col("k"), weights[True]).alias("predicted_close"))
    return held_out.union(ahead)


# ---------------------------------------------------------------- reference SQL

FORECAST_BACKTEST_SQL = "WITH " + WATCHED_SYMBOLS_CTE + """,
rows_ AS (SELECT symbol, trade_date, close FROM prices WHERE close IS NOT NULL AND symbol IN (SELECT symbol FROM watched)),
origins AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2028-01-01', INTERVAL 1 MONTH)) AS DATE) AS origin),
fits AS (SELECT symbol, origin, min(trade_date) AS d0, max(trade_date) AS d1, arg_min(close, trade_date) AS c0, arg_max(close, trade_date) AS c1,
                regr_slope(close, trade_date - DATE '2020-01-01') AS slope, regr_intercept(close, trade_date - DATE '2020-01-01') AS base
         FROM rows_ JOIN origins ON trade_date < origin AND trade_date >= origin - 365 GROUP BY ALL
         HAVING count(*) > 1 AND count(*) = count(DISTINCT trade_date)),
steps AS (SELECT *, d1 + k AS ts FROM fits, (SELECT unnest(range(1, 15))::INT AS k)),
actuals AS (SELECT symbol, trade_date AS ts, avg(close) AS actual FROM rows_ GROUP BY ALL)
SELECT symbol, model_name, count(*) AS n, avg(abs(predicted - actual)) AS mae, avg(abs(c1 - actual)) AS constant_mae FROM (
  SELECT symbol, ts, c1, 'drift' AS model_name, c1 + k * (c1 - c0) / (d1 - d0) AS predicted FROM steps UNION ALL
  SELECT symbol, ts, c1, 'linear_trend', base + slope * (ts - DATE '2020-01-01') FROM steps) JOIN actuals USING (symbol, ts)
GROUP BY ALL
"""
