"""Merge downloads and update messages into a quote history.

The history is stored as a ledger: quotes plus `source`, `update_id` and `withdrawn`. A withdrawn
row is a tombstone. It records the latest update for its stock and day, so that a late-arriving
older update cannot restore the quote. This makes the result independent of batch order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    isnull,
    lit,
    max_by,
    struct,
    when,
    year,
)

from closingbell import schemas
from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import join_lookup
from closingbell.operators.yearly import aggregate_stock_years
from closingbell.schemas import STOCK_DAY_KEYS, STOCK_YEAR_KEYS
from closingbell.sources.scratch import stash

LEDGER_SCHEMA = schemas.build_schema(
    *schemas.QUOTES,
    source=schemas.TEXT,
    update_id=schemas.LONG,
    withdrawn=schemas.BOOLEAN,
)
LATEST_UPDATES_SCHEMA = schemas.build_schema(
    *(field for field in schemas.QUOTE_UPDATES if field.name != "sent_at")
)
_RESTATED_METRICS = ("first_close", "last_close", "volume")


def to_ledger(quotes: DataFrame, source: str = "history") -> DataFrame:
    """Convert quotes to the ledger schema."""
    return quotes.select(
        *schemas.QUOTES.names,
        lit(source).alias("source"),
        lit(None).cast("long").alias("update_id"),
        lit(False).alias("withdrawn"),
    )


def get_active_quotes(ledger: DataFrame) -> DataFrame:
    """Return the ledger's quotes with their `source` and `update_id`, excluding tombstones."""
    return ledger.filter(~col("withdrawn")).drop("withdrawn")


def has_update_key() -> Column:
    """Return a condition that is true when an update's ticker and date are both non-null."""
    return all_not_null(*STOCK_DAY_KEYS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ID per stock and day, for batch or streaming input."""
    return (
        updates.filter(has_update_key())
        .groupBy(*STOCK_DAY_KEYS)
        .agg(
            F.max("update_id").alias("update_id"),
            *(
                max_by(name, "update_id").alias(name)
                for name in ("withdrawn", *schemas.MEASURE_COLUMNS)
            ),
        )
    )


def apply_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the ledger. The latest update replaces all rows for its stock and day."""
    applied_ids = ledger.filter(col("update_id").isNotNull()).select(
        *STOCK_DAY_KEYS, col("update_id").alias("applied_id")
    )
    # Materialize first, so that Spark knows whether it can join without shuffling the ledger.
    upserts = stash(
        get_latest_updates(updates)
        .join(applied_ids, list(STOCK_DAY_KEYS), "left")
        .filter(col("applied_id").isNull() | (col("update_id") > col("applied_id")))
        .withColumns({"year": year("date"), "source": lit("update")})
        .select(*LEDGER_SCHEMA.names)
    )
    unchanged_rows = join_lookup(
        ledger, upserts.select(*STOCK_DAY_KEYS), STOCK_DAY_KEYS, "left_anti"
    )
    return unchanged_rows.select(*LEDGER_SCHEMA.names).unionByName(upserts)


def merge_download(ledger: DataFrame, download: DataFrame) -> DataFrame:
    """Merge a curated download into the ledger, replacing the stock-days that it covers."""
    download_keys = download.select(
        *STOCK_DAY_KEYS, lit(True).alias("covered")
    ).distinct()
    is_replaced = col("covered").isNotNull()
    retained_rows = (
        join_lookup(ledger, download_keys, STOCK_DAY_KEYS, "left")
        .filter(~is_replaced | col("update_id").isNotNull())
        .withColumn("withdrawn", col("withdrawn") | is_replaced)
    )
    return retained_rows.select(*LEDGER_SCHEMA.names).unionByName(
        to_ledger(download, "download")
    )


def get_updated_stock_years(updates: DataFrame) -> DataFrame:
    """Return the distinct (ticker, calendar year) pairs of updates that have a non-null key."""
    return (
        updates.filter(has_update_key())
        .select("ticker", year("date").alias("year"))
        .distinct()
    )


def get_affected_stock_years(quotes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the stock-years that the updates, or new quotes for the same stock-days, can affect.

    Besides the calendar year of each update, this includes the stored `year` of any replaced quote,
    in the rare case that it does not match the quote's date.
    """
    year_mismatches = (
        quotes.filter(col("year") != year("date"))
        .select(*STOCK_DAY_KEYS, "year")
        .distinct()
    )
    replaced = year_mismatches.join(
        updates.select(*STOCK_DAY_KEYS).distinct(), list(STOCK_DAY_KEYS), "left_semi"
    )
    return (
        get_updated_stock_years(updates)
        .unionByName(replaced.select(*STOCK_YEAR_KEYS))
        .distinct()
    )


def compute_restatements(quotes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the yearly metrics that updates add, remove or restate, with old and new values.

    Only rows for `get_affected_stock_years` are recomputed, old and new in a single aggregation.
    """
    affected_years = stash(get_affected_stock_years(quotes, updates))
    latest_updates = get_latest_updates(updates)
    existing_quotes = join_lookup(
        join_lookup(quotes, affected_years, STOCK_YEAR_KEYS, "left_semi"),
        latest_updates.select(*STOCK_DAY_KEYS, "update_id"),
        STOCK_DAY_KEYS,
        "left",
    )
    versions = when(isnull("update_id"), lit(["old", "new"])).otherwise(lit(["old"]))
    new_quotes = get_active_quotes(latest_updates).withColumns(
        {"year": year("date"), "side": lit("new")}
    )
    versioned_quotes = existing_quotes.withColumn(
        "side", explode(versions)
    ).unionByName(new_quotes)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("restated")
    )
    return (
        aggregate_stock_years(versioned_quotes, per=["side"])
        .groupBy(*STOCK_YEAR_KEYS)
        .pivot("side", ["old", "new"])
        .agg(first(struct(*_RESTATED_METRICS)))
        .filter(~old.eqNullSafe(new))
        .select(
            *STOCK_YEAR_KEYS,
            change_type.alias("change"),
            *(
                col(version)[metric].alias(f"{version}_{metric}")
                for metric in _RESTATED_METRICS
                for version in ("old", "new")
            ),
        )
    )
