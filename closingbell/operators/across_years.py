"""Multi-year stock analysis: lifetime summaries, shared trends and momentum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lead,
    max_by,
    min_by,
    when,
)

from closingbell.functions.measures import argmax, percent_change, integer_divide
from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import join_lookup
from closingbell.operators.ranking import median_by_position, add_positions
from closingbell.operators.yearly import (
    aggregate_stock_years,
    compute_yearly_stock_growth,
)

_QUINTILES = 5


def lifetime_summary(quotes: DataFrame) -> DataFrame:
    """Summarise each stock's growth since its first close and its up, down, best and worst years."""
    growth = col("growth")
    total_growth = percent_change(
        min_by("first_close", "year"), max_by("last_close", "year")
    )
    return (
        aggregate_stock_years(quotes.filter(all_not_null("date", "close")))
        .groupBy("ticker")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("n_years"),
            total_growth.alias("total_growth"),
            count_if(growth > 0).alias("up_years"),
            count_if(growth < 0).alias("down_years"),
            argmax("year", growth).alias("best_year"),
            F.max(growth).alias("best_growth"),
            argmax("year", -growth).alias("worst_year"),
            F.min(growth).alias("worst_growth"),
        )
    )


def same_trend_groups(
    quotes: DataFrame, years: int = 3, band_width: float = 10
) -> DataFrame:
    """Group the stocks whose growth fell into the same bands in consecutive years.

    Each group is represented by its size and minimum ticker; its members are never collected.
    """
    band = floor(col("growth") / band_width)
    bands = {
        f"band_{offset + 1}": _lead_by_years(band, offset) for offset in range(years)
    }
    trends = (
        compute_yearly_stock_growth(quotes)
        .withColumns(bands)
        .select("ticker", col("year").alias("start_year"), *bands)
        .dropna()
    )
    trend_keys = ["start_year", *bands]
    groups = trends.groupBy(*trend_keys).agg(
        count("*").alias("group_size"), F.min("ticker").alias("group_ticker")
    )
    return join_lookup(trends, groups, trend_keys).select(
        "ticker", *trend_keys, "group_size", "group_ticker"
    )


def momentum_quintiles(quotes: DataFrame) -> DataFrame:
    """Rank each year's stocks into growth quintiles and report their next-year performance."""
    quintile = integer_divide(_QUINTILES * (col("position") - 1), col("n_values")) + 1
    with_next_year = (
        add_positions(compute_yearly_stock_growth(quotes), ["year"], "growth", "ticker")
        .select("ticker", "year", "growth", quintile.cast("int").alias("quintile"))
        .withColumns(
            {
                "next_growth": _lead_by_years(col("growth"), 1),
                "next_quintile": _lead_by_years(col("quintile"), 1),
            }
        )
    )
    return (
        add_positions(with_next_year, ["year", "quintile"], "next_growth", "ticker")
        .groupBy("year", "quintile")
        .agg(
            count("*").alias("n_stocks"),
            F.min("growth").alias("min_growth"),
            F.max("growth").alias("max_growth"),
            count("next_growth").alias("n_followed"),
            count_if(col("next_quintile") == col("quintile")).alias("n_stayed"),
            median_by_position("next_growth").alias("next_median_growth"),
        )
    )


def _lead_by_years(value: Column, years: int) -> Column:
    """Return the stock's value `years` years ahead, or null if any year up to then is missing."""
    ticker_window = Window.partitionBy("ticker").orderBy("year")
    is_consecutive = (
        lead("year", years).over(ticker_window) == col("year").cast("long") + years
    )
    return when(is_consecutive, lead(value, years).over(ticker_window))
