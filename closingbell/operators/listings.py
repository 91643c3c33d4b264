"""The company dimension: listing deduplication, classification and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from closingbell.functions.text import unescape_apostrophes
from closingbell.operators.joins import join_lookup
from closingbell.schemas import LISTING_ATTRIBUTES

# Placeholder labels for a missing classification, and all values treated as missing.
MISSING_LABELS = {"sector": "Sector:None", "industry": "Industry:None"}
MISSING_MARKERS = ("", "N/A", *MISSING_LABELS.values())


def is_known(column: str) -> Column:
    """Check that a sector or industry is neither null nor a missing marker. Never returns null."""
    return col(column).isNotNull() & ~col(column).isin(*MISSING_MARKERS)


def repair_names(listings: DataFrame) -> DataFrame:
    """Unescape apostrophes in company names."""
    return listings.withColumn("name", unescape_apostrophes(col("name")))


def distinct_tickers(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers."""
    return listings.select("ticker").filter(col("ticker").isNotNull()).distinct()


def dedupe_companies(listings: DataFrame) -> DataFrame:
    """Deduplicate to one listing per ticker.

    Keeps the greatest by name, sector, industry and exchange, with nulls sorting lowest.
    """
    return _select_listing_per_ticker(listings)


def audit_listings(listings: DataFrame) -> DataFrame:
    """Return each ticker's deduplicated listing with its total and distinct row counts.

    Missing classifications are filled with placeholder labels.
    """
    versions = listings.groupBy("ticker", *LISTING_ATTRIBUTES).count()
    deduped = _select_listing_per_ticker(
        versions, F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    is_classified = (is_known("sector") & is_known("industry")).alias("classified")
    return fill_classification(
        deduped.select(
            "ticker", *LISTING_ATTRIBUTES, is_classified, "n_rows", "n_versions"
        )
    )


def _select_listing_per_ticker(listings: DataFrame, *aggregates: Column) -> DataFrame:
    max_listing = F.max(struct("name", "sector", "industry", "exchange"))
    return (
        listings.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(max_listing.alias("listing"), *aggregates)
        .withColumns(
            {attribute: col("listing")[attribute] for attribute in LISTING_ATTRIBUTES}
        )
        .drop("listing")
    )


def fill_classification(df: DataFrame) -> DataFrame:
    """Fill missing sector and industry values independently with placeholder labels."""
    return df.withColumns(
        {
            column: when(is_known(column), col(column)).otherwise(label)
            for column, label in MISSING_LABELS.items()
        }
    )


def filter_classified(df: DataFrame) -> DataFrame:
    """Keep the rows that have both a sector and an industry."""
    return df.filter(is_known("sector") & is_known("industry"))


def attach_company(
    df: DataFrame, listings: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the given listing columns on an exact ticker match, without duplicating rows."""
    companies = dedupe_companies(listings).select("ticker", *columns)
    return join_lookup(df, companies, ["ticker"], how)


def attach_company_left(
    df: DataFrame, listings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply `attach_company` as a left join, keeping unlisted tickers with null listing columns."""
    return attach_company(df, listings, columns, "left")


def flag_listed(
    df: DataFrame, listings: DataFrame, ticker_col: str = "ticker"
) -> DataFrame:
    """Add a `listed` flag indicating whether `ticker_col` matches a ticker in `listings`."""
    listed_tickers = (
        distinct_tickers(listings).toDF(ticker_col).withColumn("listed", lit(True))
    )
    return join_lookup(df, listed_tickers, [ticker_col], "left").select(
        *df.columns, col("listed").isNotNull().alias("listed")
    )


def filter_listed(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is listed."""
    return join_lookup(df, distinct_tickers(listings), ["ticker"], "left_semi")


def filter_unlisted(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is null or not listed."""
    return join_lookup(df, distinct_tickers(listings), ["ticker"], "left_anti")
