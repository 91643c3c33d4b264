"""Bounded-size summaries of large quote datasets: quantiles, distinct counts and heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_format,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    sort_array,
    stack,
    trunc,
    try_element_at,
    when,
    xxhash64,
)

from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import attach_company, filter_classified
from closingbell.schemas import INDUSTRY_KEYS, STOCK_DAY_KEYS, STOCK_YEAR_KEYS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_EXACT_DOUBLE_INT = 2**53
# 2**14 HyperLogLog buckets: 16 KB per month and a standard error below one percent.
_HLL_PRECISION = 14


def estimate_volume_quantiles(
    quotes: DataFrame, listings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and upper quantiles of quote volume per sector and year.

    Each estimate is an observed volume with a relative rank error of at most `rank_error`.
    """
    valid_quotes = quotes.filter(col("year").isNotNull() & (col("volume") >= 0))
    estimates = percentile_approx(
        "volume", list(_QUANTILES.values()), round(1 / rank_error)
    )
    # The sketch uses doubles, which lose precision for very large volumes, so collect those
    # separately. Total volume fits in 64 bits, so there are at most 1,024 of them.
    large_volumes = sort_array(
        collect_list(when(col("volume") >= _MAX_EXACT_DOUBLE_INT, col("volume")))
    )

    def get_quantile(index: int, probability: float) -> Column:
        estimate = col("estimates")[index]
        n = col("n_quotes")
        large_volume_rank = greatest(ceil(probability * n) - (n - size("huge")), lit(1))
        exact = try_element_at("huge", large_volume_rank.cast("int"))
        return when(estimate < _MAX_EXACT_DOUBLE_INT, estimate).otherwise(exact)

    return (
        filter_classified(attach_company(valid_quotes, listings, INDUSTRY_KEYS))
        .groupBy("sector", "year")
        .agg(
            count("*").alias("n_quotes"),
            estimates.alias("estimates"),
            large_volumes.alias("huge"),
        )
        .withColumns(
            {
                name: get_quantile(index, _QUANTILES[name])
                for index, name in enumerate(_QUANTILES)
            }
        )
        .drop("estimates", "huge")
    )


def build_monthly_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Count positive-volume quotes per month and build a HyperLogLog sketch of their tickers."""
    return (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .filter(col("volume") > 0)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("n_quotes"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_PRECISION).alias("tickers"),
        )
    )


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct traded tickers per month, per year and overall from the monthly sketches."""
    periods = stack(
        lit(3),
        *(lit("month"), date_format("month", "yyyy-MM")),
        *(lit("year"), date_format("month", "yyyy")),
        *(lit("all"), lit("all")),
    )
    return (
        sketches.select(periods.alias("level", "period"), "n_quotes", "tickers")
        .groupBy("level", "period")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("active_tickers"),
        )
    )


def find_heavy_hitter_tickers(quotes: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the tickers that account for at least `min_percent` percent of a year's quotes.

    Partial aggregation reduces counts to one row per stock and year before the shuffle, so a sketch
    would save little and `est_quotes` is the exact count.
    """
    counts = (
        quotes.filter(all_not_null(*STOCK_YEAR_KEYS)).groupBy(*STOCK_YEAR_KEYS).count()
    )
    yearly_totals = counts.groupBy("year").agg(F.sum("count").alias("year_quotes"))
    return (
        join_lookup(counts, yearly_totals, ["year"])
        .filter(100 * col("count") >= min_percent * col("year_quotes"))
        .select("year", "ticker", col("count").alias("est_quotes"), "year_quotes")
    )
