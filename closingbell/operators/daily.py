"""Daily series with one value per stock and day, the basis for all time-series operators.

A daily series is bounded by the number of calendar days, however many quotes a ticker has. The
series are partitioned by ticker, so per-stock windows and aggregations need no further shuffle.
Each partition is sorted by ticker and date.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from closingbell import schemas
from closingbell.functions.dates import (
    count_distinct_days,
    is_weekday,
    weekdays_between,
)
from closingbell.functions.measures import first_price, last_price, percent_change
from closingbell.functions.nulls import all_not_null
from closingbell.schemas import STOCK_DAY_KEYS

# A larger absolute daily log return is treated as a stock split or a price error.
LARGEST_ORDINARY_RETURN = 0.25

_PACK_BITS = 4
_PACK_DAYS = 2**_PACK_BITS


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def get_daily_closes(quotes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return the lowest positive close per stock and day.

    Spark chooses the partition count unless `num_partitions` is set.
    """
    return _aggregate_daily_series(
        quotes.filter(col("close") > 0), "close", F.min, num_partitions
    )


def get_daily_volumes(quotes: DataFrame) -> DataFrame:
    """Return the largest non-negative volume per stock and day."""
    return _aggregate_daily_series(quotes.filter(col("volume") >= 0), "volume", F.max)


def _aggregate_daily_series(
    quotes: DataFrame,
    measure: str,
    agg_func: Callable[[Column], Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate quotes to one value per stock and day, then repartition by ticker.

    Both shuffles use arrays of 16 days per row, which takes half the time of one row per day.
    """
    epoch_day = unix_date("date")
    slot_aggs = [
        agg_func(when(col("slot") == slot, col(measure))) for slot in range(_PACK_DAYS)
    ]
    packed = (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .withColumn("slot", pmod(epoch_day, _PACK_DAYS))
        .groupBy("ticker", shiftright(epoch_day, _PACK_BITS).alias("pack"))
        .agg(array(*slot_aggs).alias("slots"))
    )
    date = date_from_unix_date(col("pack") * _PACK_DAYS + col("slot"))
    partitioned = (
        packed.repartition(num_partitions, "ticker")
        if num_partitions
        else packed.repartition("ticker")
    )
    return (
        partitioned.sortWithinPartitions("ticker", "pack")
        .select("ticker", "pack", posexplode("slots").alias("slot", measure))
        .filter(col(measure).isNotNull())
        .select("ticker", date.alias("date"), measure)
    )


def compute_close_changes(quotes: DataFrame) -> DataFrame:
    """Return each daily close with the previous close, its date and the log return.

    Each stock's first close is excluded.
    """
    return (
        get_daily_closes(quotes)
        .withColumns(
            {
                "previous_date": lag("date").over(ticker_date_window()),
                "previous_close": lag("close").over(ticker_date_window()),
            }
        )
        .filter(col("previous_close").isNotNull())
        .withColumn("log_return", log(col("close") / col("previous_close")))
    )


def compute_filtered_returns(quotes: DataFrame) -> DataFrame:
    """Return `compute_close_changes` rows, excluding outliers from stock splits or price errors."""
    return compute_close_changes(quotes).filter(
        F.abs("log_return") <= LARGEST_ORDINARY_RETURN
    )


def dedupe_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate to one quote per stock and day: the lowest by close, open, low, high and volume.

    Nulls sort last. `n_quotes` and `n_versions` are the day's total and distinct row counts.
    """
    sort_columns = ("close", "open", "low", "high", "volume")
    sort_key = struct(
        *(part for name in sort_columns for part in (isnull(name), col(name)))
    )
    return (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .groupBy(*STOCK_DAY_KEYS, *schemas.MEASURE_COLUMNS)
        .count()
        .groupBy(*STOCK_DAY_KEYS)
        .agg(
            F.min(sort_key).alias("kept"),
            F.sum("count").alias("n_quotes"),
            count("*").alias("n_versions"),
        )
        .withColumns({name: col("kept")[name] for name in schemas.MEASURE_COLUMNS})
        .withColumn("year", year("date"))
        .select(*schemas.QUOTES.names, "n_quotes", "n_versions")
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Compute monthly OHLCV bars and the month-over-month change in close for each stock."""
    month_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = add_months(lag("month").over(month_window), 1) == col("month")
    previous_close = when(is_consecutive, lag("close").over(month_window))
    return (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            first_price("open").alias("open"),
            last_price("close").alias("close"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").alias("volume"),
            count_distinct_days(col("date")).alias("n_days"),
        )
        .withColumn("perc_change", percent_change(previous_close, col("close")))
    )


def trading_gaps(quotes: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find gaps longer than `max_gap_days` between a stock's closes, with the percent change."""
    gap_start = col("previous_date")
    gap_end = col("date")
    return (
        compute_close_changes(quotes)
        .filter(datediff(gap_end, gap_start) > max_gap_days)
        .select(
            "ticker",
            gap_start.alias("last_date"),
            gap_end.alias("resumed_date"),
            datediff(gap_end, gap_start).alias("gap_days"),
            weekdays_between(gap_start, gap_end).alias("missed_weekdays"),
            percent_change(col("previous_close"), col("close")).alias("perc_change"),
        )
    )


def weekday_filled_closes(quotes: DataFrame) -> DataFrame:
    """Forward-fill closes to cover every weekday from a stock's first close to its last."""
    days_to_next_close = coalesce(
        datediff(lead("date").over(ticker_date_window()), "date"), lit(1)
    )
    return (
        get_daily_closes(quotes)
        .withColumn("days_held", days_to_next_close)
        .withColumn("age", explode(sequence(lit(0), col("days_held") - 1)))
        .select(
            "ticker",
            date_add("date", "age").alias("date"),
            "close",
            col("date").alias("quote_date"),
            (col("age") > 0).alias("filled"),
        )
        .filter(is_weekday(col("date")))
    )
