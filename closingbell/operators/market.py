"""Daily market metrics aggregated by exchange and industry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    product,
    unix_date,
    when,
)

from closingbell.operators.daily import (
    ticker_date_window,
    compute_close_changes,
    get_daily_closes,
)
from closingbell.operators.listings import attach_company, filter_classified
from closingbell.operators.spreading import task_count
from closingbell.schemas import INDUSTRY_KEYS

_DAYS_IN_52_WEEKS = 364
_INDEX_BASE = 100


def market_breadth(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count advancers, decliners, unchanged stocks and 52-week highs and lows per exchange and day.

    `advance_line` is the running sum of advancers minus decliners.
    """
    # Spark would size tasks from the packed daily data, which is far smaller than the window sorts.
    num_tasks = task_count(quotes.sparkSession, quotes.count())
    daily_closes = _with_52_week_range(
        get_daily_closes(quotes, num_tasks).withColumn(
            "previous", lag("close").over(ticker_date_window())
        )
    )
    close = col("close")
    net_advances = col("advancers") - col("decliners")
    return (
        attach_company(daily_closes, listings, ["exchange"])
        .filter(col("exchange").isNotNull())
        .groupBy("exchange", "date")
        .agg(
            count("*").alias("n_stocks"),
            count_if(close > col("previous")).alias("advancers"),
            count_if(close < col("previous")).alias("decliners"),
            count_if(close == col("previous")).alias("unchanged"),
            count_if(close > col("year_high")).alias("new_highs"),
            count_if(close < col("year_low")).alias("new_lows"),
        )
        .withColumn(
            "advance_line",
            F.sum(net_advances).over(Window.partitionBy("exchange").orderBy("date")),
        )
    )


def _with_52_week_range(daily_closes: DataFrame) -> DataFrame:
    """Add `year_high` and `year_low`, the stock's max and min close over the preceding 364 days.

    A sliding window frame would rescan a year of closes for every row. Instead, dates are bucketed
    into 364-day blocks. Each lookback then consists of a suffix of the previous block and a prefix
    of the current block, and both can be computed as a running maximum or minimum.
    """
    epoch_day = unix_date("date")
    block_offset = col("carried")
    block_window = Window.partitionBy("ticker", "block")
    suffix_window = block_window.orderBy(desc("day_in_block"))
    prefix_window = block_window.orderBy("day_in_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_block_close = when(block_offset == 1, col("close"))
    return (
        daily_closes.withColumn("carried", explode(lit([0, 1])))
        .withColumns(
            {
                "block": floor(epoch_day / _DAYS_IN_52_WEEKS) + block_offset,
                "day_in_block": pmod(epoch_day, _DAYS_IN_52_WEEKS),
            }
        )
        .withColumns(
            {
                "year_high": F.max(previous_block_close).over(suffix_window),
                "year_low": F.min(previous_block_close).over(suffix_window),
            }
        )
        .filter(block_offset == 0)
        .select(
            *daily_closes.columns,
            greatest("year_high", F.max("close").over(prefix_window)).alias(
                "year_high"
            ),
            least("year_low", F.min("close").over(prefix_window)).alias("year_low"),
        )
    )


def industry_daily_index(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute a chain-linked, price-weighted daily index per industry.

    Each day's `link` compares the same stocks with their own previous closes, so adding or
    removing constituents does not move the index.
    """
    constituents = filter_classified(
        attach_company(compute_close_changes(quotes), listings, INDUSTRY_KEYS)
    )
    cumulative_window = Window.partitionBy(*INDUSTRY_KEYS).orderBy("date")
    return (
        constituents.groupBy(*INDUSTRY_KEYS, "date")
        .agg(
            count("*").alias("n_stocks"),
            (F.sum("close") / F.sum("previous_close")).alias("link"),
        )
        .withColumn(
            "index_level", _INDEX_BASE * product("link").over(cumulative_window)
        )
    )
