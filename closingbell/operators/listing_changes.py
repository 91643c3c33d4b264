"""Listing changes over time: upserts, version history, point-in-time growth and issuer groups."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    every,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from closingbell import schemas
from closingbell.functions.measures import percent_change, price_sum
from closingbell.functions.nulls import all_not_null
from closingbell.functions.text import (
    empty_as_null,
    normalize_key,
    unescape_apostrophes,
)
from closingbell.operators.components import group_linked_tickers
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import (
    dedupe_companies,
    distinct_tickers,
    filter_classified,
)
from closingbell.operators.yearly import aggregate_stock_years
from closingbell.schemas import INDUSTRY_YEAR_KEYS, LISTING_ATTRIBUTES
from closingbell.sources.scratch import stash

CURRENT_LISTINGS_SCHEMA = schemas.build_schema(
    *schemas.LISTINGS,
    effective_date=schemas.DATE,
    status=schemas.TEXT,
    change_id=schemas.LONG,
)


def init_current_listings(listings: DataFrame) -> DataFrame:
    """Initialize the current listings from a company file, before any updates are applied."""
    return (
        dedupe_companies(listings)
        .withColumn("status", lit("kept"))
        .to(CURRENT_LISTINGS_SCHEMA)
    )


def apply_listing_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the current listings, independent of arrival order or batching.

    Keeps the latest record by effective date and change ID. `status` indicates whether a ticker
    was `kept` or `updated` from the company file, or `inserted` by an update.
    """
    incoming = updates.filter(col("ticker").isNotNull()).withColumn(
        "status", lit("inserted")
    )
    latest_record = F.max(struct("effective_date", "change_id", *LISTING_ATTRIBUTES))
    status = (
        when(every(col("status") == "inserted"), "inserted")
        .when(count("change_id") > 0, "updated")
        .otherwise("kept")
    )
    return (
        current.unionByName(incoming)
        .groupBy("ticker")
        .agg(latest_record.alias("newest"), status.alias("status"))
        .select("ticker", "newest.*", "status")
        .select(*CURRENT_LISTINGS_SCHEMA.names)
    )


def listing_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with numbered versions for each ticker.

    `valid_from` is inclusive, `valid_to` is exclusive, and null means unbounded. No-op updates do
    not create a new version.
    """
    attributes = struct(*LISTING_ATTRIBUTES)
    return (
        _get_listing_versions(listings, updates)
        .withColumn(
            "unchanged", attributes.eqNullSafe(lag(attributes).over(_version_window()))
        )
        .filter(~col("unchanged"))
        .select(
            "ticker",
            row_number().over(_version_window()).alias("version"),
            *LISTING_ATTRIBUTES,
            "valid_from",
            lead("valid_from").over(_version_window()).alias("valid_to"),
        )
    )


def compute_point_in_time_growth(
    quotes: DataFrame, listings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute yearly industry growth, classifying each stock as of its last close of the year."""
    versions = _get_listing_versions(listings, updates).withColumn(
        "valid_to", lead("valid_from").over(_version_window())
    )
    as_of_date = col("last_close_date")
    start = col("valid_from")
    end = col("valid_to")
    constituents = (
        aggregate_stock_years(quotes.filter(all_not_null("date", "close")))
        .join(versions, "ticker")
        .filter(
            (start.isNull() | (start <= as_of_date))
            & (end.isNull() | (as_of_date < end))
        )
    )
    growth = percent_change(price_sum("first_close"), price_sum("last_close"))
    return (
        filter_classified(constituents)
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(
            count("*").alias("n_stocks"),
            count(start).alias("n_from_updates"),
            growth.alias("industry_growth"),
        )
    )


def _get_listing_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial listings (null `valid_from`) with the latest update per ticker and day."""
    changes = (
        updates.filter(col("ticker").isNotNull())
        .groupBy("ticker", col("effective_date").alias("valid_from"))
        .agg(max_by(struct(*LISTING_ATTRIBUTES), "change_id").alias("listing"))
        .select("ticker", "listing.*", "valid_from")
    )
    return changes.unionByName(dedupe_companies(listings), allowMissingColumns=True)


def _version_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy(asc_nulls_first("valid_from"))


def find_issuer_groups(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Group tickers by issuer, using connected components over shared current or past names.

    Each ticker is linked only to the smallest ticker with the same name, avoiding all-pairs edges.
    """
    normalized_name = empty_as_null(normalize_key(unescape_apostrophes(col("name"))))
    ticker_names = stash(
        listings.select("ticker", "name")
        .unionByName(updates.select("ticker", "name"))
        .filter(col("ticker").isNotNull())
        .select("ticker", normalized_name.alias("name"))
        .distinct()
    )
    named_tickers = ticker_names.filter(col("name").isNotNull())
    anchors = named_tickers.groupBy("name").agg(F.min("ticker").alias("anchor"))
    edges = join_lookup(named_tickers, anchors, ["name"]).select("ticker", "anchor")
    components = group_linked_tickers(distinct_tickers(ticker_names), edges)
    name_counts = anchors.groupBy(col("anchor").alias("ticker")).count()
    component_stats = (
        components.join(name_counts, "ticker", "left")
        .groupBy("root")
        .agg(
            count("*").alias("n_tickers"),
            F.sum(coalesce("count", lit(0))).alias("n_names"),
        )
    )
    return join_lookup(components, component_stats, ["root"]).select(
        "ticker", col("root").alias("issuer"), "n_tickers", "n_names"
    )
