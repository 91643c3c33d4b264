"""Detect and adjust for splits and dividends, which unadjusted reports show as losses.

In raw downloads they are detected from adjusted closes. The quote history has no adjusted closes,
so its splits are inferred from the closes alone.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    product,
    signum,
    struct,
    unix_date,
    when,
    year,
)

from closingbell.functions.measures import percent_change
from closingbell.functions.nulls import all_not_null
from closingbell.operators.cleaning import parse_dates
from closingbell.operators.daily import ticker_date_window, get_daily_closes
from closingbell.schemas import STOCK_DAY_KEYS, STOCK_YEAR_KEYS

# New shares per old share in common splits. Reverse splits use the reciprocals.
COMMON_SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 10.0, 20.0)
# Maximum log difference between a daily jump and a split ratio, allowing for normal price movement.
_SPLIT_TOLERANCE = 0.08


def _prepare_priced_quotes(raw_quotes: DataFrame) -> DataFrame:
    priced_quotes = raw_quotes.filter((col("close") > 0) & (col("adj_close") > 0))
    return parse_dates(priced_quotes).filter(all_not_null(*STOCK_DAY_KEYS))


def adjusted_yearly_growth(raw_quotes: DataFrame) -> DataFrame:
    """Compute yearly growth from close and from adjusted close, and flag opposite signs."""
    first, last = col("first"), col("last")

    def min_quote_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key, "close", "adj_close", "date"))

    growth, adj_growth = (
        percent_change(first[name], last[name]) for name in ("close", "adj_close")
    )
    epoch_day = unix_date("date")
    return (
        _prepare_priced_quotes(raw_quotes)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            min_quote_by(epoch_day).alias("first"),
            min_quote_by(-epoch_day).alias("last"),
        )
        .select(
            *STOCK_YEAR_KEYS,
            first["date"].alias("first_date"),
            last["date"].alias("last_date"),
            growth.alias("growth"),
            adj_growth.alias("adjusted_growth"),
            (signum(growth) * signum(adj_growth) < 0).alias("sign_differs"),
        )
    )


def suspected_splits(raw_quotes: DataFrame, min_ratio: float = 1.25) -> DataFrame:
    """Return the days on which `close / adj_close` jumps, labelled `split` or `reverse`."""
    factor = col("quote.close") / col("quote.adj_close")
    ratio = lag(factor).over(ticker_date_window()) / factor
    split_type = when(ratio >= min_ratio, "split").when(
        ratio <= 1 / min_ratio, "reverse"
    )
    return (
        _prepare_priced_quotes(raw_quotes)
        .groupBy(*STOCK_DAY_KEYS)
        .agg(F.min(struct("close", "adj_close")).alias("quote"))
        .select(
            *STOCK_DAY_KEYS,
            split_type.alias("kind"),
            ratio.alias("split_ratio"),
            lag("date").over(ticker_date_window()).alias("previous_date"),
            lag("quote.close").over(ticker_date_window()).alias("previous_close"),
            "quote.close",
        )
        .filter(col("kind").isNotNull())
    )


def inferred_splits(quotes: DataFrame) -> DataFrame:
    """Return the days on which the close jumps by a common split ratio and does not revert.

    A bad price also jumps, but then reverts. A stock that really halves overnight is
    indistinguishable from a split using closes alone, and is reported as one.
    """
    return (
        _with_split_ratios(quotes)
        .filter(col("split_ratio").isNotNull())
        .select(*STOCK_DAY_KEYS, "split_ratio", "previous_close", "close")
    )


def split_adjusted_growth(quotes: DataFrame) -> DataFrame:
    """Compute growth per stock and calendar year, unadjusted and adjusted for `inferred_splits`."""
    # A split on the year's first trading day is already reflected in its first close.
    within_year = year("previous_date") == year("date")
    ratio = when(within_year, col("split_ratio"))
    first_close = min_by("close", "date")
    last_close = max_by("close", "date")
    split_factor = coalesce(product(ratio), lit(1.0))
    return (
        _with_split_ratios(quotes)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count(ratio).alias("n_splits"),
            percent_change(first_close, last_close).alias("growth"),
            percent_change(first_close, last_close * split_factor).alias(
                "adjusted_growth"
            ),
        )
    )


def _with_split_ratios(quotes: DataFrame) -> DataFrame:
    def close_at(offset: int) -> Column:
        return lead("close", offset).over(ticker_date_window())

    def matches_ratio(ratio: float) -> Column:
        jump_matches = F.abs(col("jump") - math.log(ratio)) <= _SPLIT_TOLERANCE
        return jump_matches & (
            F.abs(col("lasting_jump") - math.log(ratio)) <= 2 * _SPLIT_TOLERANCE
        )

    ratios = (*COMMON_SPLIT_RATIOS, *(1 / ratio for ratio in COMMON_SPLIT_RATIOS))
    return (
        get_daily_closes(quotes)
        .withColumns(
            {
                "previous_date": lag("date").over(ticker_date_window()),
                "previous_close": close_at(-1),
                "jump": log(close_at(-1) / col("close")),
                "lasting_jump": log(close_at(-2) / close_at(1)),
            }
        )
        .withColumn(
            "split_ratio",
            coalesce(*(when(matches_ratio(ratio), ratio) for ratio in ratios)),
        )
    )
