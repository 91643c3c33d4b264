"""Volume and volatility forecasts, trained on earlier years and scored on the latest year.

Both are linear models of trailing means over several horizons, because both quantities drift slowly
around a long-run level that the last value alone estimates poorly. Each result has the `actual`
value, the `naive` forecast (the previous value) and the `predicted` value. The forecast falls back
to the recent mean only when there are no training examples before the latest year.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    log1p,
    row_number,
    stddev_samp,
    trunc,
    year,
)

from closingbell.operators.daily import (
    ticker_date_window,
    get_daily_volumes,
    compute_filtered_returns,
)
from closingbell.sources.scratch import stash

_VOLUME_HISTORY_DAYS = 20
_WEEK_DAYS = 5
_VOLATILITY_HISTORY_MONTHS = 3
_MIN_RETURNS_PER_MONTH = 10

_RIDGE_PENALTY = 1e-4
# Round the weights so that floating-point summation order across tasks doesn't affect forecasts.
_WEIGHT_DECIMALS = 6


def forecast_next_volume(quotes: DataFrame) -> DataFrame:
    """Forecast ln(1 + daily volume) for each day of the latest year from the preceding days."""

    def trailing_mean(days: int) -> Column:
        return avg("actual").over(ticker_date_window().rowsBetween(-days, -1))

    features = {
        "naive": lag("actual").over(ticker_date_window()),
        "week_mean": trailing_mean(_WEEK_DAYS),
        "month_mean": trailing_mean(_VOLUME_HISTORY_DAYS),
        "long_mean": avg("actual").over(
            ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    examples = stash(
        get_daily_volumes(quotes)
        .select("ticker", "date", log1p("volume").alias("actual"))
        .withColumns(
            {**features, "day_number": row_number().over(ticker_date_window())}
        )
        .filter(col("day_number") > _VOLUME_HISTORY_DAYS)
        .drop("day_number")
    )
    test_year = _get_latest_year(quotes.filter(col("volume") >= 0))
    return _backtest(examples, "date", test_year, list(features), fallback="month_mean")


def forecast_monthly_volatility(quotes: DataFrame) -> DataFrame:
    """Forecast the standard deviation of daily returns for each month of the latest year."""
    month_window = Window.partitionBy("ticker").orderBy("month")
    lookback = _VOLATILITY_HISTORY_MONTHS
    features = {
        "naive": lag("actual").over(month_window),
        "quarter_mean": avg("actual").over(month_window.rowsBetween(-lookback, -1)),
        "long_mean": avg("actual").over(
            month_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    is_consecutive = add_months(
        lag("month", lookback).over(month_window), lookback
    ) == col("month")
    examples = stash(
        compute_filtered_returns(quotes)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(stddev_samp("log_return").alias("actual"), count("*").alias("n_returns"))
        .filter(col("n_returns") >= _MIN_RETURNS_PER_MONTH)
        .withColumns({**features, "unbroken": is_consecutive})
        .filter("unbroken")
    )
    test_year = _get_latest_year(quotes.filter(col("close") > 0))
    return _backtest(
        examples, "month", test_year, list(features), fallback="quarter_mean"
    )


def _get_latest_year(quotes: DataFrame) -> int | None:
    return (
        quotes.filter(col("ticker").isNotNull()).select(year(F.max("date"))).first()[0]
    )


def _backtest(
    examples: DataFrame,
    time_col: str,
    test_year: int | None,
    feature_cols: Sequence[str],
    fallback: str,
) -> DataFrame:
    """Train on earlier years and score `test_year`, using `fallback` if there is no training data."""
    training = examples.filter(year(time_col) < lit(test_year))
    forecast = fallback if training.isEmpty() else _fit_ridge(training, feature_cols)
    return examples.filter(year(time_col) == lit(test_year)).select(
        "ticker",
        time_col,
        "actual",
        "naive",
        greatest(forecast, lit(0.0)).alias("predicted"),
    )


def _fit_ridge(training: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a ridge regression on `actual` and return it as a Column so that scoring uses codegen."""
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    model = LinearRegression(
        labelCol="actual", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(assembled)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * col(name) for weight, name in zip(weights, feature_cols)),
        lit(intercept),
    )
