"""Daily jobs for a store: one folder holding the quote history, the listings and both reports."""

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.plans import replicas
from closingbell.plans.maintenance import ReportStore, compact_history
from closingbell.sources.delimited import CURATED_SEPARATOR, RAW_SEPARATOR, intake
from closingbell.sources.folders import OutputFolder


def create_store(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    store: str,
    multiline: bool = False,
) -> None:
    """Create a store from curated listing and quote files. An existing store keeps its data."""
    inputs = [(quotes_path, schemas.QUOTES), (listings_path, schemas.LISTINGS)]
    folder = OutputFolder(spark, store, [listings_path, quotes_path])
    with intake(spark, inputs, CURATED_SEPARATOR, folder, multiline) as [
        quotes,
        listings,
    ]:
        ReportStore(spark, store).create(quotes, listings)


def merge_download(
    spark: SparkSession,
    quotes_path: str,
    store: str,
    delivery: str,
    multiline: bool = False,
) -> None:
    """Validate raw quote files, merge them into the store's history and refresh its reports."""
    report_store = _open_store(spark, store)
    folder = OutputFolder(spark, store, [quotes_path])
    inputs = [(quotes_path, schemas.RAW_QUOTES)]
    malformed_name = f"malformed_{delivery}"
    with intake(spark, inputs, RAW_SEPARATOR, folder, multiline, malformed_name) as [
        raw_quotes
    ]:
        report_store.merge_download(raw_quotes, delivery)


def apply_updates(
    spark: SparkSession, updates_path: str, store: str, delivery: str
) -> None:
    """Apply quote updates from Parquet files to the store's history and refresh its reports."""
    updates = spark.read.schema(schemas.QUOTE_UPDATES).parquet(updates_path)
    _open_store(spark, store).apply_updates(updates, delivery)


def update_listings(spark: SparkSession, updates_path: str, store: str) -> None:
    """Apply listing updates from Parquet files to the store and refresh its reports."""
    updates = spark.read.schema(schemas.LISTING_UPDATES).parquet(updates_path)
    _open_store(spark, store).update_listings(updates)


def compact(
    spark: SparkSession, store: str, output: str, year: int | None = None
) -> DataFrame:
    """Merge pending updates into the history, and write it deduplicated by stock-day."""
    history = _open_store(spark, store).history
    history.fold_updates()
    return compact_history(history.quotes().select(*schemas.QUOTES.names), output, year)


def export_history(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the store's current quotes, including pending updates, as plain Parquet to `quotes`."""
    quotes = _open_store(spark, store).history.quotes()
    return OutputFolder(spark, output).publish(quotes, "quotes", ["year"])


def compare_replicas(spark: SparkSession, store: str, output: str) -> None:
    """Write both reports for the store's history at six scale factors, and show the differences."""
    report_store = _open_store(spark, store)
    quotes = report_store.history.quotes().select(*schemas.QUOTES.names)
    comparison = replicas.reports_across_replicas(
        quotes, report_store.companies.listings(), output
    )
    comparison.orderBy("report", "scale").show()


def _open_store(spark: SparkSession, store: str) -> ReportStore:
    report_store = ReportStore(spark, store)
    if not report_store.exists():
        raise FileNotFoundError(
            f"{store} holds no complete store; create-store makes or finishes it"
        )
    return report_store
