"""Technical indicators per stock: moving averages, relative strength index and volume spikes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, row_number, when

from closingbell.operators.daily import (
    ticker_date_window,
    get_daily_closes,
    get_daily_volumes,
)
from closingbell.schemas import STOCK_DAY_KEYS

SHORT_AVERAGE_DAYS = 50
LONG_AVERAGE_DAYS = 200
EMA_SPANS = (12, 26)
RSI_DAYS = 14

_STRIDE_DAYS = 10
_BATCH_CLOSES = 50_000
# Tolerance, relative to the long average, within which the two averages are treated as equal.
_LEVEL_TOLERANCE = 1e-9


def moving_average_crossings(quotes: DataFrame) -> DataFrame:
    """Return the days when the 50-day moving average crosses the 200-day one, `up` or `down`.

    Spark recomputes a sliding frame for each row, so long rolling sums are built from shorter ones.
    Differencing a cumulative sum is as fast, but loses precision for small prices after large ones.
    """

    def extend_rolling_sum(sum_col: str, window_days: int, target_days: int) -> Column:
        lags = range(window_days, target_days, window_days)
        return sum(
            (F.lag(sum_col, lag).over(ticker_date_window()) for lag in lags),
            col(sum_col),
        )

    short_avg = col("short_avg")
    long_avg = col("long_avg")
    tolerance = _LEVEL_TOLERANCE * long_avg
    direction = when(short_avg - long_avg > tolerance, "up").when(
        long_avg - short_avg > tolerance, "down"
    )
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    stride_window = ticker_date_window().rowsBetween(
        1 - _STRIDE_DAYS, Window.currentRow
    )
    return (
        get_daily_closes(quotes)
        .withColumns(
            {
                "n_closes": row_number().over(ticker_date_window()),
                "stride": F.sum("close").over(stride_window),
            }
        )
        .withColumn(
            "short_sum", extend_rolling_sum("stride", _STRIDE_DAYS, SHORT_AVERAGE_DAYS)
        )
        .withColumn(
            "long_sum",
            extend_rolling_sum("short_sum", SHORT_AVERAGE_DAYS, LONG_AVERAGE_DAYS),
        )
        .where(col("n_closes") >= LONG_AVERAGE_DAYS)
        .withColumn("short_avg", col("short_sum") / SHORT_AVERAGE_DAYS)
        .withColumn("long_avg", col("long_sum") / LONG_AVERAGE_DAYS)
        .withColumn("direction", direction)
        .withColumn(
            "previous_direction",
            last("direction", ignorenulls=True).over(preceding_window),
        )
        .where(col("direction") != col("previous_direction"))
        .select(*STOCK_DAY_KEYS, "direction", "close", "short_avg", "long_avg")
    )


def volume_spikes(
    quotes: DataFrame, baseline_days: int = 20, multiplier: int = 5
) -> DataFrame:
    """Return the days when a stock's volume exceeds `multiplier` times its trailing average."""
    volume = col("volume")
    trailing_sum = col("recent")
    # Compare as wide integral decimals to avoid overflow.
    volume_decimal, trailing_decimal = (
        column.cast("decimal(20,0)") for column in (volume, trailing_sum)
    )
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        get_daily_volumes(quotes)
        .withColumn("earlier", F.sum(volume).over(cumulative_window) - volume)
        .withColumn(
            "recent",
            col("earlier") - F.lag("earlier", baseline_days).over(ticker_date_window()),
        )
        .where(
            (trailing_sum > 0)
            & (volume_decimal * baseline_days > trailing_decimal * multiplier)
        )
        .select(
            *STOCK_DAY_KEYS, "volume", (trailing_sum / baseline_days).alias("baseline")
        )
        .withColumn("ratio", volume / col("baseline"))
    )


def compute_trend_indicators(quotes: DataFrame) -> DataFrame:
    """Compute two exponential moving averages and Wilder's RSI for every daily close.

    The indicators are recursive, which window functions cannot express, so they are computed in
    pandas. Batches are sized by row count, not ticker count, so long histories do not inflate them.
    """
    indicators = [*(f"ema_{span}" for span in EMA_SPANS), f"rsi_{RSI_DAYS}"]
    double_fields = ", ".join(f"{name} double" for name in ("close", *indicators))
    return get_daily_closes(quotes).mapInArrow(
        _compute_indicator_batches, f"ticker string, date date, {double_fields}"
    )


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch contiguous ticker series to about `_BATCH_CLOSES` rows without splitting a ticker."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= _BATCH_CLOSES:
            combined = pa.concat_batches(buffer)
            last_ticker_start = pc.index(
                combined["ticker"], combined["ticker"][-1]
            ).as_py()
            if last_ticker_start:
                yield combined[:last_ticker_start]
            buffer = [combined[last_ticker_start:]]
            n_new_rows = 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_indicator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_ticker(batches):
        ticker, date, close = batch.columns
        ticker_ids = ticker.dictionary_encode().indices.to_numpy()
        closes = close.to_pandas()
        indicators = {
            f"ema_{span}": _ewma(closes, ticker_ids, 2 / (span + 1))
            for span in EMA_SPANS
        }
        change = closes.groupby(ticker_ids).diff()
        avg_gain, avg_loss = (
            _wilder_mean(delta.clip(lower=0), ticker_ids) for delta in (change, -change)
        )
        indicators[f"rsi_{RSI_DAYS}"] = 100 * avg_gain / (avg_gain + avg_loss)
        columns = {
            name: pa.Array.from_pandas(values) for name, values in indicators.items()
        }
        yield pa.record_batch(
            {"ticker": ticker, "date": date, "close": close, **columns}
        )


def _ewma(values: pd.Series, ticker_ids: np.ndarray, alpha: float) -> pd.Series:
    return values.groupby(ticker_ids).ewm(alpha=alpha, adjust=False).mean().droplevel(0)


def _wilder_mean(changes: pd.Series, ticker_ids: np.ndarray) -> pd.Series:
    """Apply Wilder's smoothing per ticker, seeded with the mean of the first `RSI_DAYS` changes."""
    row_idx = changes.groupby(ticker_ids).cumcount()
    seed = (
        changes.where(row_idx <= RSI_DAYS)
        .groupby(ticker_ids)
        .transform("mean")
        .where(row_idx == RSI_DAYS)
    )
    return _ewma(changes.where(row_idx > RSI_DAYS, seed), ticker_ids, 1 / RSI_DAYS)
