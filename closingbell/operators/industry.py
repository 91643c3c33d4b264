"""Build the yearly industry report and its underlying ticker-year summary.

Industries are keyed by sector and name, so the same name in two sectors is two industries.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closingbell.functions.measures import argmax, percent_change, price_sum
from closingbell.operators.joins import join_in_tiles, join_lookup
from closingbell.operators.listings import (
    attach_company,
    fill_classification,
    filter_classified,
)
from closingbell.operators.yearly import aggregate_stock_years
from closingbell.schemas import (
    INDUSTRY_KEYS,
    INDUSTRY_REPORT,
    INDUSTRY_YEAR_KEYS,
    TICKER_YEAR_SUMMARY,
)
from closingbell.sources.scratch import stash

# How to handle tied leaders: keep the smallest ticker or keep them all.
TieStrategy = Literal["first", "all"]
_LEADER_METRICS = {"best_grown_stock": "stock_growth", "best_volume_stock": "volume"}


def ticker_year_summary(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first close, last close, volume and classification per listed stock and year.

    Unclassified stocks are labelled rather than dropped, so the summary can be stored and reused.
    """
    return build_summary_from_stock_years(aggregate_stock_years(quotes), listings)


def build_summary_from_stock_years(
    stock_years: DataFrame, listings: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the ticker-year summary from the output of `aggregate_stock_years`."""
    return (
        fill_classification(attach_company(stock_years, listings, INDUSTRY_KEYS))
        .withColumnsRenamed(
            {"first_close": "first_close_price", "last_close": "last_close_price"}
        )
        .select(*TICKER_YEAR_SUMMARY.names, *extra_keys)
    )


def stock_growth() -> Column:
    """Return the percent change from first to last close for a summary row."""
    return percent_change(col("first_close_price"), col("last_close_price"))


def weighted_growth() -> Column:
    """Aggregate summary rows into price-weighted growth: the percent change in summed closes."""
    return percent_change(price_sum("first_close_price"), price_sum("last_close_price"))


def industry_yearly_report(
    quotes: DataFrame, listings: DataFrame, ties: TieStrategy = "first"
) -> DataFrame:
    """Report each industry's yearly growth, fastest-growing stock and most-traded stock.

    With `ties="all"` there is one row per pair of growth leader and volume leader, so an industry
    that lacks either is omitted.
    """
    summary = ticker_year_summary(quotes, listings)
    if not _includes_all_ties(ties):
        return build_industry_report_from_summary(summary)
    summary = stash(summary)
    metrics = stash(compute_industry_metrics(summary))
    return join_leaders(metrics, *map(stash, get_tied_leaders(summary, metrics)))


def build_industry_report_from_summary(
    summary: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the industry report from a ticker-year summary, excluding unclassified stocks."""
    return (
        filter_classified(summary)
        .groupBy(*INDUSTRY_YEAR_KEYS, *extra_keys)
        .agg(
            weighted_growth().alias("industry_growth"),
            argmax("ticker", stock_growth()).alias("best_grown_stock"),
            F.max(stock_growth()).alias("stock_growth"),
            argmax("ticker", col("volume")).alias("best_volume_stock"),
            F.max("volume").alias("volume"),
        )
    )


def compute_industry_metrics(summary: DataFrame) -> DataFrame:
    """Compute industry growth and the maximum stock growth and volume in a single aggregation."""
    return build_industry_report_from_summary(summary).drop(*_LEADER_METRICS)


def compute_industry_growth(summary: DataFrame) -> DataFrame:
    """Compute the price-weighted growth per industry and year."""
    return build_industry_report_from_summary(summary).select(
        *INDUSTRY_YEAR_KEYS, "industry_growth"
    )


def compute_industry_maxima(summary: DataFrame) -> DataFrame:
    """Compute the maximum stock growth and maximum yearly stock volume per industry and year."""
    return build_industry_report_from_summary(summary).select(
        *INDUSTRY_YEAR_KEYS, "stock_growth", "volume"
    )


def top_growth_stock(summary: DataFrame, ties: TieStrategy = "first") -> DataFrame:
    """Return the top stock by growth per industry and year, if any, even if growth is negative."""
    return _get_leaders(summary, "best_grown_stock", ties)


def top_volume_stock(summary: DataFrame, ties: TieStrategy = "first") -> DataFrame:
    """Return the top stock by volume per industry and year, if any, even if its volume is 0."""
    return _get_leaders(summary, "best_volume_stock", ties)


def get_tied_leaders(summary: DataFrame, metrics: DataFrame) -> list[DataFrame]:
    """Return all growth leaders and all volume leaders, given `compute_industry_metrics` output."""
    return [
        _get_stocks_matching_max(summary, metrics, leader_col)
        for leader_col in _LEADER_METRICS
    ]


def join_leaders(
    metrics: DataFrame, growth_leaders: DataFrame, volume_leaders: DataFrame
) -> DataFrame:
    """Join the three materialized inputs into a report that includes all tied leaders."""
    growth = metrics.select(*INDUSTRY_YEAR_KEYS, "industry_growth")
    with_growth = join_lookup(growth_leaders, growth, INDUSTRY_YEAR_KEYS)
    return join_in_tiles(with_growth, volume_leaders, INDUSTRY_YEAR_KEYS).select(
        *INDUSTRY_REPORT.names
    )


def _get_leaders(summary: DataFrame, leader_col: str, ties: TieStrategy) -> DataFrame:
    report = build_industry_report_from_summary(summary)
    metric_col = _LEADER_METRICS[leader_col]
    if _includes_all_ties(ties):
        return _get_stocks_matching_max(summary, report, leader_col)
    return report.filter(col(metric_col).isNotNull()).select(
        *INDUSTRY_YEAR_KEYS, leader_col, metric_col
    )


def _get_stocks_matching_max(
    summary: DataFrame, maxima: DataFrame, leader_col: str
) -> DataFrame:
    metric_col = _LEADER_METRICS[leader_col]
    join_keys = [*INDUSTRY_YEAR_KEYS, metric_col]
    candidates = summary.withColumns(
        {"stock_growth": stock_growth(), leader_col: col("ticker")}
    )
    leaders = join_lookup(candidates, maxima.select(*join_keys), join_keys, "left_semi")
    return leaders.select(*INDUSTRY_YEAR_KEYS, leader_col, metric_col)


def _includes_all_ties(ties: TieStrategy) -> bool:
    if ties not in ("first", "all"):
        raise ValueError(f"ties must be 'first' or 'all', not {ties!r}")
    return ties == "all"
