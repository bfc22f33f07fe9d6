"""Per-series forecasting with plain Spark aggregates.

Two published methods (Hyndman and Athanasopoulos, *Forecasting: Principles and
Practice*):

* ``drift``: ``last + k * (last - first) / days(first, last)``. It starts from the
  last close and sums nothing, so it does not depend on partitioning.
* ``linear_trend``: least squares of close on the day number (days since
  1970-01-01) through ``regr_slope`` and ``regr_intercept``.

Time is in calendar days, so gaps need no filling; forecast dates are the
series' own last date plus 1..horizon days. A series is fitted in two partial
aggregations, per (series, date) then per series, so a series holding a large
share of the rows never lands whole in one task, and nothing reaches the driver.
A series with fewer than two distinct dates, a date on two rows, or a close that
is NaN or infinite cannot be fitted; it is reported and the others go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import date_literal, ntz_literal

DRIFT = "drift"
LINEAR_TREND = "linear_trend"


def training_set(
    prices: DataFrame,
    symbols: DataFrame,
    as_of,
    lookback_days: int,
    group: list[str] | None = None,
) -> DataFrame:
    """(series, trade_date, close) of watched symbols within the lookback, close non-null.

    ``symbols`` holds distinct symbols (and the ``group`` columns, such as the
    watchlist id, when each group has its own lookback column ``lookback_days``).
    Repeated price rows stay. Symbols compare as stored in the price table.
    """
    group = group or []
    usable = prices.where("close is not null and trade_date is not null")
    if group:
        # The longest lookback of any group bounds the scan; each group's own one decides after the join.
        days = F.col("lookback_days")
        usable = usable.where(F.col("trade_date") >= F.date_sub(date_literal(as_of), symbols.agg(F.max(days)).scalar()))
    else:
        days = F.lit(lookback_days)
    joined = usable.join(symbols.select(*group, "symbol", *(["lookback_days"] if group else [])), "symbol", "inner")
    return joined.where(F.col("trade_date") >= F.date_sub(date_literal(as_of), days)).select(
        *group, F.col("symbol").alias("series"), "trade_date", "close"
    )


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def series_stats(training: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per series: dates, repeats, finiteness and the drift and trend inputs."""
    group = group or []
    keys = [*group, "series"]
    per_day = training.groupBy(*keys, "trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("close").alias("close"),
        F.count_if(~_finite(F.col("close"))).alias("n_bad"),
    )
    day_no = F.unix_date(F.col("trade_date")).cast("double")
    return per_day.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.max("n_rows").alias("max_rows_per_date"),
        F.sum("n_bad").alias("n_non_finite"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.regr_slope(F.col("close"), day_no).alias("trend_slope"),
        F.regr_intercept(F.col("close"), day_no).alias("trend_intercept"),
    )


def unfit_reason():
    return (
        F.when(F.col("n_non_finite") > 0, F.lit("non_finite"))
        .when(F.col("max_rows_per_date") > 1, F.lit("repeated_date"))
        .when(F.col("n_dates") < 2, F.lit("too_few_dates"))
    )


def skipped_series(stats: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Series that cannot be fitted, with the reason."""
    group = group or []
    return stats.withColumn("reason", unfit_reason()).where(F.col("reason").isNotNull()).select(
        *group, "series", "reason"
    )


def fit_drift(stats: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Drift parameters per fittable series: first/last date and close, days, slope."""
    group = group or []
    days = F.datediff(F.col("last_date"), F.col("first_date"))
    return stats.where(unfit_reason().isNull()).select(
        *group,
        "series",
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        days.alias("days"),
        ((F.col("last_close") - F.col("first_close")) / days).alias("slope"),
    )


def predict_drift(fit: DataFrame, horizon, group: list[str] | None = None) -> DataFrame:
    """``horizon`` daily points per series: last + k * slope on last_date + k.

    ``horizon`` is an int or the name of a per-row column (per-watchlist settings).
    """
    group = group or []
    h = F.col(horizon) if isinstance(horizon, str) else F.lit(horizon)
    steps = fit.withColumn("_h", h).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("_h"))))
    return steps.select(
        *group,
        F.col("series").alias("symbol"),
        F.date_add(F.col("last_date"), F.col("k")).alias("ts"),
        (F.col("last_close") + F.col("k") * F.col("slope")).alias("predicted_close"),
        F.col("_h").cast("int").alias("horizon_d"),
    )


def predict_linear_trend(stats: DataFrame, horizon: int) -> DataFrame:
    """``horizon`` points per fittable series from the least-squares line."""
    fit = stats.where(unfit_reason().isNull())
    steps = fit.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ts = F.date_add(F.col("last_date"), F.col("k"))
    value = F.col("trend_intercept") + F.col("trend_slope") * F.unix_date(ts).cast("double")
    return steps.select(
        F.col("series").alias("symbol"),
        ts.alias("ts"),
        value.alias("predicted_close"),
        F.lit(LINEAR_TREND).alias("model_name"),
        F.lit(horizon).cast("int").alias("horizon_d"),
    )


def forecast_rows(predictions: DataFrame, model_name: str, trained_at) -> DataFrame:
    """Shape predictions as forecast-table rows; horizon_d is the requested horizon."""
    return predictions.select(
        "symbol",
        "ts",
        "predicted_close",
        F.lit(model_name).alias("model_name"),
        ntz_literal(trained_at).alias("trained_at"),
        "horizon_d",
    )


def accuracy(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per (symbol, model_name): compared rows, mean absolute error and mean bias.

    The actual of a (symbol, date) is the mean of its non-null closes; forecasts are
    joined to it by key, which is not skewed (one row per symbol-day).
    """
    actual = (
        prices.where(F.col("close").isNotNull())
        .groupBy("symbol", F.col("trade_date").alias("ts"))
        .agg(F.avg("close").alias("actual"))
    )
    compared = forecasts.where(F.col("predicted_close").isNotNull()).join(actual, ["symbol", "ts"], "inner")
    err = F.col("predicted_close") - F.col("actual")
    return compared.groupBy("symbol", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
