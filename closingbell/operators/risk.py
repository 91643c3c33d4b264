"""How much a stock's price swings: volatility, drawdown and sensitivity to the market."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_samp,
    lit,
    pandas_udf,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
    year,
)

from closingbell import schemas
from closingbell.operators.daily import (
    ticker_date_window,
    compute_close_changes,
    get_daily_closes,
    compute_filtered_returns,
)

TRADING_DAYS_PER_YEAR = 252

_CLIPPED_STATS_SCHEMA = schemas.build_schema(
    raw_stddev=schemas.DOUBLE,
    rounds=schemas.INT,
    n_kept=schemas.LONG,
    clipped_stddev=schemas.DOUBLE,
)


def yearly_volatility(quotes: DataFrame) -> DataFrame:
    """Per stock and year: annualised volatility, best and worst return, and days up and down."""
    return (
        compute_close_changes(quotes)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").alias("n_returns"),
            (stddev_samp("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.max("log_return").alias("best_return"),
            F.min("log_return").alias("worst_return"),
            count_if(col("close") > col("previous_close")).alias("up_days"),
            count_if(col("close") < col("previous_close")).alias("down_days"),
        )
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Each stock's deepest fall from an earlier peak, in percent, and when it recovered.

    A stock that never fell has a drawdown of 0 and no peak or trough.
    """
    date = col("date")
    close = col("close")
    peak = col("peak")
    so_far = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ever = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fall = 100 * (peak - close) / peak
    dip = when(close < peak, struct((-fall).alias("change"), date, close, peak))
    trough = col("trough")
    recovered = (date > trough["date"]) & (close >= trough["peak"])
    return (
        get_daily_closes(quotes)
        .withColumn("peak", F.max(close).over(so_far))
        .withColumn("trough", F.min(dip).over(ever))
        .groupBy("ticker")
        .agg(
            coalesce(-F.min(trough["change"]), lit(0.0)).alias("drawdown"),
            F.min(when(close == trough["peak"], date)).alias("peak_date"),
            F.min(trough["peak"]).alias("peak_close"),
            F.min(trough["date"]).alias("trough_date"),
            F.min(trough["close"]).alias("trough_close"),
            F.min(when(recovered, date)).alias("recovery_date"),
        )
    )


def stock_beta(quotes: DataFrame, min_returns: int = 60) -> DataFrame:
    """Per stock and year, its beta and correlation against the mean return of all stocks."""
    returns = compute_filtered_returns(quotes)
    market = returns.groupBy("date").agg(avg("log_return").alias("market"))

    def variance(column: str) -> Column:
        """Null for a constant, whose computed variance may be rounding noise rather than 0."""
        return when(F.min(column) < F.max(column), var_samp(column))

    covariance = covar_samp("log_return", "market")
    spread = sqrt(variance("log_return") * variance("market"))
    # The market has one row per date, so the calendar bounds this broadcast.
    return (
        returns.join(broadcast(market), "date")
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").alias("n_returns"),
            try_divide(covariance, variance("market")).alias("beta"),
            try_divide(covariance, spread).alias("correlation"),
        )
        .where(col("n_returns") >= min_returns)
    )


def compute_clipped_return_stats(
    quotes: DataFrame, sigmas: float = 4, min_returns: int = 30
) -> DataFrame:
    """Each stock's daily volatility before and after sigma clipping.

    Returns more than `sigmas` standard deviations from the mean are removed until none is left.
    Each stock settles at its own pace, so the loop runs on its series inside a task rather than as
    repeated jobs over all stocks.
    """

    @pandas_udf(_CLIPPED_STATS_SCHEMA)
    def clip(series: pd.Series) -> pd.DataFrame:
        stats = [_sigma_clip(returns, sigmas) for returns in series]
        return pd.DataFrame(stats, columns=_CLIPPED_STATS_SCHEMA.names)

    return (
        compute_close_changes(quotes)
        .groupBy("ticker")
        .agg(count("*").alias("n_returns"), collect_list("log_return").alias("returns"))
        .where(col("n_returns") >= min_returns)
        .select("ticker", "n_returns", clip("returns").alias("stats"))
        .select("ticker", "n_returns", "stats.*")
    )


def _sigma_clip(returns: np.ndarray, sigmas: float) -> tuple[float, int, int, float]:
    kept, passes = np.sort(returns), 0
    raw_stddev = kept.std(ddof=1)
    while (outliers := np.abs(kept - kept.mean()) > sigmas * kept.std(ddof=1)).any():
        kept, passes = kept[~outliers], passes + 1
    return raw_stddev, passes, len(kept), kept.std(ddof=1)
