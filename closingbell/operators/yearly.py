"""Figures per stock and year, and the yearly stock report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, try_divide, when

from closingbell.functions.dates import count_distinct_days, date_block
from closingbell.functions.measures import first_price, last_price, percent_change
from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import join_in_tiles, join_lookup
from closingbell.operators.listings import attach_company
from closingbell.schemas import STOCK_REPORT, STOCK_YEAR_KEYS
from closingbell.sources.scratch import stash


def aggregate_stock_years(quotes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Every yearly figure of every stock, in one pass over a batch or a stream of quotes.

    Select what you need: Spark drops the other aggregates and does not read their columns. The
    year is the one stored with the quote, and growth runs from that year's own first close.
    `per` names columns that tell several histories in one frame apart.
    """
    close_date = when(col("close").isNotNull(), col("date"))
    return (
        quotes.filter(all_not_null(*STOCK_YEAR_KEYS))
        .groupBy(*STOCK_YEAR_KEYS, *per)
        .agg(
            first_price("close").alias("first_close"),
            last_price("close").alias("last_close"),
            F.min(close_date).alias("first_close_date"),
            F.max(close_date).alias("last_close_date"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            F.sum("volume").alias("volume"),
            count("volume").alias("n_volumes"),
        )
        .transform(_with_ratios)
    )


def merge_stock_years(parts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The `stock_years` of a history from those of its disjoint parts."""
    return (
        parts.groupBy(*STOCK_YEAR_KEYS, *per)
        .agg(
            first_price("first_close", "first_close_date").alias("first_close"),
            last_price("last_close", "last_close_date").alias("last_close"),
            *(F.min(name).alias(name) for name in ("first_close_date", "min_price")),
            *(F.max(name).alias(name) for name in ("last_close_date", "max_price")),
            *(F.sum(name).alias(name) for name in ("volume", "n_volumes")),
        )
        .transform(_with_ratios)
    )


def _with_ratios(years: DataFrame) -> DataFrame:
    return years.withColumns(
        {
            "growth": percent_change(col("first_close"), col("last_close")),
            "avg_volume": try_divide("volume", "n_volumes"),
        }
    )


def compute_yearly_price_range(quotes: DataFrame) -> DataFrame:
    """The lowest low and the highest high per stock and year."""
    return aggregate_stock_years(quotes).select(
        *STOCK_YEAR_KEYS, "min_price", "max_price"
    )


def compute_yearly_avg_volume(quotes: DataFrame) -> DataFrame:
    """The mean volume of a quote per stock and year."""
    return aggregate_stock_years(quotes).select(*STOCK_YEAR_KEYS, "avg_volume")


def compute_yearly_total_volume(quotes: DataFrame) -> DataFrame:
    """The summed volume per stock and year."""
    return aggregate_stock_years(quotes).select(*STOCK_YEAR_KEYS, "volume")


def compute_yearly_first_last_close(quotes: DataFrame) -> DataFrame:
    """The closes at both ends of each stock's year."""
    return aggregate_stock_years(quotes).select(
        *STOCK_YEAR_KEYS, "first_close", "last_close"
    )


def compute_yearly_stock_growth(quotes: DataFrame) -> DataFrame:
    """The percent change from first to last close, for the stock-years that have one."""
    return (
        aggregate_stock_years(quotes)
        .select(*STOCK_YEAR_KEYS, "growth")
        .filter(col("growth").isNotNull())
    )


def stock_yearly_report(
    quotes: DataFrame, listings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Per stock and year: name, price change, lowest and highest price and mean volume.

    With `how="left"` unlisted tickers stay, without a name.
    """
    return build_stock_report_from_years(aggregate_stock_years(quotes), listings, how)


def build_stock_report_from_years(
    years: DataFrame, listings: DataFrame, how: str = "inner", per: Sequence[str] = ()
) -> DataFrame:
    """The stock report from `stock_years`. Names are joined to years, never to single quotes."""
    named = attach_company(years, listings, ["name"], how)
    return named.withColumnRenamed("growth", "perc_dif").select(
        *STOCK_REPORT.names, *per
    )


def yearly_trading_span(quotes: DataFrame) -> DataFrame:
    """First and last date, quotes, distinct days and total volume per stock and year."""
    blocks = (
        quotes.filter(all_not_null(*STOCK_YEAR_KEYS))
        .groupBy(*STOCK_YEAR_KEYS, date_block(col("date")))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_quotes"),
            count_distinct_days(col("date")).alias("n_days"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return blocks.groupBy(*STOCK_YEAR_KEYS).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(
            F.sum(total).alias(total)
            for total in ("n_quotes", "n_days", "total_volume")
        ),
    )


def boundary_quotes(quotes: DataFrame) -> DataFrame:
    """Every close quoted on the `first` and on the `last` date of each stock's year."""
    dated = quotes.filter(all_not_null(*STOCK_YEAR_KEYS, "date")).select(
        *STOCK_YEAR_KEYS, "date", "close"
    )
    # Stored first, so that Spark knows whether it can join without shuffling the quotes.
    spans = stash(
        dated.groupBy(*STOCK_YEAR_KEYS).agg(
            F.min("date").alias("first"), F.max("date").alias("last")
        )
    )
    on_first, on_last = (col("date") == col(edge) for edge in ("first", "last"))
    edges = array(when(on_first, "first"), when(on_last, "last"))
    return (
        join_lookup(dated, spans, STOCK_YEAR_KEYS)
        .filter(on_first | on_last)
        .select(*STOCK_YEAR_KEYS, explode(edges).alias("edge"), "date", "close")
        .filter(col("edge").isNotNull())
    )


def compute_boundary_price_pairs(quotes: DataFrame) -> DataFrame:
    """Every growth figure that conflicting closes on a year's first and last date allow.

    Equal closes are counted before the two ends meet, so repeats multiply `n_pairs`, not rows.
    """
    boundaries = stash(boundary_quotes(quotes.filter(col("close").isNotNull())))
    closes = stash(boundaries.groupBy(*STOCK_YEAR_KEYS, "edge", "close").count())
    first, last = (
        closes.filter(col("edge") == edge).select(
            *STOCK_YEAR_KEYS,
            col("close").alias(f"{edge}_close"),
            col("count").alias(f"n_{edge}"),
        )
        for edge in ("first", "last")
    )
    return join_in_tiles(first, last, STOCK_YEAR_KEYS).select(
        *STOCK_YEAR_KEYS,
        "first_close",
        "last_close",
        (col("n_first") * col("n_last")).alias("n_pairs"),
        percent_change(col("first_close"), col("last_close")).alias("growth"),
    )
