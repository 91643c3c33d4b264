"""Data quality checks for the quote history: defects, listing coverage and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    isnull,
    least,
    lit,
    unix_date,
    when,
)

from closingbell import schemas
from closingbell.functions.dates import count_distinct_days, date_block, is_weekday
from closingbell.functions.nulls import all_not_null
from closingbell.functions.text import normalize_key
from closingbell.operators.cleaning import parse_dates
from closingbell.operators.listings import flag_listed
from closingbell.operators.spreading import count_copies
from closingbell.schemas import STOCK_DAY_KEYS
from closingbell.sources.scratch import stash


def ticker_coverage(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each ticker as `matched`, `unlisted` or `no_quotes`, and report its row counts.

    For an unlisted ticker, `likely_ticker` is the listed one that differs only in case or padding.
    """
    quote_stats = quotes.groupBy("ticker").agg(
        count("*").alias("n_quotes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listing_counts = listings.groupBy("ticker").agg(count("*").alias("n_listings"))
    tickers = (
        quote_stats.join(listing_counts, "ticker", "full")
        .filter(col("ticker").isNotNull())
        .fillna(0, ["n_listings", "n_quotes"])
        .withColumn("tidied", normalize_key(col("ticker")))
    )
    is_unlisted = col("n_listings") == 0
    status = when(is_unlisted, "unlisted").when(col("n_quotes") == 0, "no_quotes")
    return flag_listed(tickers, listings, "tidied").select(
        "ticker",
        status.otherwise("matched").alias("status"),
        "n_listings",
        "n_quotes",
        "first_date",
        "last_date",
        when(is_unlisted & col("listed"), col("tidied")).alias("likely_ticker"),
    )


def invalid_value_conditions() -> dict[str, Column]:
    """Return the conditions that flag invalid quote values, keyed by check name."""
    close = col("close")
    low = col("low")
    high = col("high")
    return {
        "bad_price": least(*schemas.PRICE_COLUMNS) <= 0,
        "negative_volume": col("volume") < 0,
        "low_above_high": low > high,
        "close_outside_range": (close < low) | (close > high),
    }


def audit_quote_quality(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the quotes that fail each check, per stored year. A quote may fail several checks."""
    defect_conditions = {
        "no_ticker": isnull("ticker"),
        "no_date": isnull("date"),
        "null_measure": ~all_not_null(*schemas.MEASURE_COLUMNS),
        **invalid_value_conditions(),
        "weekend": ~is_weekday(col("date")),
    }
    block_counts = quotes.groupBy(
        "year", "ticker", date_block(col("date")).alias("block")
    ).agg(
        count("*").alias("n_quotes"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
        (count("date") - count_distinct_days(col("date"))).alias("repeated_days"),
    )
    has_ticker = col("ticker").isNotNull()
    counts = flag_listed(block_counts, listings).withColumns(
        {
            "unlisted": when(has_ticker & ~col("listed"), col("n_quotes")),
            "repeated_days": when(has_ticker, col("repeated_days")),
        }
    )
    # Detecting exact duplicates is the only check that has to shuffle individual quotes.
    duplicate_counts = (
        count_copies(quotes.select(*schemas.QUOTES.names), near=["ticker"])
        .filter(col("copies") > 1)
        .select("year", (col("copies") - 1).alias("repeated_rows"))
    )
    metrics = (
        "n_quotes",
        "no_ticker",
        "no_date",
        "unlisted",
        "null_measure",
        *invalid_value_conditions(),
        "weekend",
        "repeated_rows",
        "repeated_days",
    )
    return (
        counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("year")
        .agg(*(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics))
    )


def reconcile(raw_quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the stock-days that differ between a download and the history where they overlap.

    A ticker's overlap runs from its first date in the download to its last date in the history.
    """
    raw_days = stash(_days(parse_dates(raw_quotes), "raw"))
    download_start = raw_days.select(F.min(unix_date("date"))).first()[0]
    # A literal date can be pushed down, so the scan skips years of history before the download.
    date_filter = col("date") >= date_from_unix_date(lit(download_start).cast("int"))
    joined = raw_days.join(
        _days(history.filter(date_filter), "history"), list(STOCK_DAY_KEYS), "full"
    )

    in_raw = col("raw_rows").isNotNull()
    in_history = col("history_rows").isNotNull()
    ticker_window = Window.partitionBy("ticker")
    in_overlap = col("date").between(
        F.min(when(in_raw, col("date"))).over(ticker_window),
        F.max(when(in_history, col("date"))).over(ticker_window),
    )
    status = (
        when(~in_history, "only_raw")
        .when(~in_raw, "only_history")
        .when(~col("raw_close").eqNullSafe(col("history_close")), "differs")
    )
    return (
        joined.withColumn("status", when(in_overlap, status))
        .filter(col("status").isNotNull())
        .select(
            *STOCK_DAY_KEYS,
            "status",
            "raw_close",
            "history_close",
            "raw_rows",
            "history_rows",
        )
        .fillna(0, ["raw_rows", "history_rows"])
    )


def _days(quotes: DataFrame, prefix: str) -> DataFrame:
    return (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .groupBy(*STOCK_DAY_KEYS)
        .agg(
            F.min("close").alias(f"{prefix}_close"), count("*").alias(f"{prefix}_rows")
        )
    )
