"""Forecast each market's total debt for the coming days.

The forecast extrapolates the last known debt along the past week's trend, with reversion towards
that week's median. The two weights are fitted per horizon by a grid search, backtested on the full
history of all markets. Debt can jump abruptly, so the fit minimises the median error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    exp,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log1p,
    percentile,
    percentile_approx,
    sequence,
    zeroifnull,
)

from lendlake.functions.amounts import positive_part
from lendlake.functions.times import DAY
from lendlake.keys import MARKET_KEY, MARKET_DAY_KEY
from lendlake.operators.rows import get_top_n_per_key
from lendlake.operators.timelines import day_ordered_window, expand_to_days
from lendlake.storage.scratch import materialize

FORECAST_DAYS = 7

_DAYS_PER_WEEK = 7
_WEIGHT_GRID = {
    "trend_weight": [0.0, 0.1, 0.25, 0.5, 0.75, 1.0],
    "pull_weight": [0.0, 0.25, 0.5, 0.75, 1.0],
}
# Cap on the daily log growth rate. A steeper trend indicates a market launch and does not last.
_MAX_TREND = 0.1


def forecast_debt(accrual_days: DataFrame, cutoff: date) -> DataFrame:
    """Return each market's daily `forecast_borrows` and actual debt, starting at the cutoff."""
    history = materialize(accrual_days, "accrual-days")
    actuals = history.select(
        *MARKET_DAY_KEY, col("borrows_raw").alias("actual_borrows")
    )
    features = _build_forecast_features(history, cutoff)
    weights = fit_weights(
        features.join(actuals.filter(col("day") < cutoff), MARKET_DAY_KEY)
    )
    return (
        features.filter(date_sub("day", col("horizon")) == cutoff - DAY)
        .join(weights, "horizon", "left")
        .fillna(0.0, list(_WEIGHT_GRID))
        .join(actuals, MARKET_DAY_KEY, "left")
        .withColumn("forecast_borrows", _forecast_borrows())
        .select(*MARKET_DAY_KEY, "last_borrows", "actual_borrows", "forecast_borrows")
    )


def fit_weights(backtest_data: DataFrame) -> DataFrame:
    """Select the weights minimising median relative error per `horizon`; ties go to the smaller."""
    actual = col("actual_borrows")
    trials = backtest_data.filter(actual > 0)
    for name, values in _WEIGHT_GRID.items():
        trials = trials.withColumn(name, explode(lit(values)))
    errors = trials.groupBy("horizon", *_WEIGHT_GRID).agg(
        percentile_approx(F.abs(_forecast_borrows() - actual) / actual, 0.5).alias(
            "error"
        )
    )
    return get_top_n_per_key(errors, ["horizon"], ["error", *_WEIGHT_GRID], 1).drop(
        "place"
    )


def _build_forecast_features(history: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features for each market-day, with one row per forecast `day`."""
    log_debt = log1p(positive_part(col("borrows_raw")))
    week_window = day_ordered_window(MARKET_KEY).rowsBetween(1 - _DAYS_PER_WEEK, 0)
    trend = percentile("growth", 0.5).over(week_window)
    max_trend = lit(_MAX_TREND)
    return (
        expand_to_days(history, None, cutoff - DAY)
        .withColumn(
            "growth", log_debt - lag(log_debt).over(day_ordered_window(MARKET_KEY))
        )
        .select(
            *MARKET_DAY_KEY,
            col("borrows_raw").alias("last_borrows"),
            least(greatest(zeroifnull(trend), -max_trend), max_trend).alias("trend"),
            (percentile(log_debt, 0.5).over(week_window) - log_debt).alias("pull"),
        )
        .withColumn("horizon", explode(sequence(lit(1), lit(FORECAST_DAYS))))
        .withColumn("day", date_add("day", col("horizon")))
    )


def _forecast_borrows() -> Column:
    log_growth = expr("trend_weight * trend * horizon + pull_weight * pull")
    return positive_part(col("last_borrows")) * exp(log_growth)
