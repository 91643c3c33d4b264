"""Transform a raw download (CSV files of quotes and listings) into curated data.

Lines that cannot be parsed as a quote or listing are written to `malformed` with their source
file, line number, raw text and rejection reason.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.concurrency import run_concurrently
from closingbell.operators import cleaning
from closingbell.operators.cleaning import PreparedDataset, ValidationResult
from closingbell.operators.listings import repair_names
from closingbell.sources.delimited import (
    RAW_SEPARATOR,
    infer_schema,
    intake,
    publish_csv,
)
from closingbell.sources.folders import OutputFolder


def validate_download(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str,
    *,
    allow_leap_day: bool = True,
    multiline: bool = False,
) -> ValidationResult:
    """Write valid quotes to `reduced` and rejected quotes to `quarantine`, in the raw layout."""
    folder = OutputFolder(spark, output, [listings_path, quotes_path])
    with _ingest_raw_files(
        spark, listings_path, quotes_path, folder, multiline
    ) as inputs:
        valid, rejected = cleaning.validate_prices(*inputs, allow_leap_day)
        written = run_concurrently(
            spark,
            lambda: publish_csv(valid, folder, "reduced", RAW_SEPARATOR),
            lambda: publish_csv(rejected, folder, "quarantine", RAW_SEPARATOR),
        )
    return ValidationResult(*written)


def adjust_quote_files(
    spark: SparkSession,
    quotes_path: str,
    output: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write unvalidated `quotes` in the curated layout. Infer the schema if none is given."""
    folder = OutputFolder(spark, output, [quotes_path])
    schema = schema or infer_schema(spark, quotes_path, RAW_SEPARATOR, multiline)
    with intake(spark, [(quotes_path, schema)], RAW_SEPARATOR, folder, multiline) as [
        quotes
    ]:
        return publish_csv(cleaning.adjust_columns(quotes), folder, "quotes")


def repair_listing_files(
    spark: SparkSession, listings_path: str, output: str, multiline: bool = False
) -> DataFrame:
    """Repair company names and write the result to `listings` as semicolon-delimited files."""
    folder = OutputFolder(spark, output, [listings_path])
    inputs = [(listings_path, schemas.LISTINGS)]
    with intake(spark, inputs, RAW_SEPARATOR, folder, multiline) as [listings]:
        return publish_csv(repair_names(listings), folder, "listings")


def prepare_download(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str,
    multiline: bool = False,
) -> PreparedDataset:
    """Write curated `quotes` and `listings` for the reports, and rejected rows to `quarantine`."""
    folder = OutputFolder(spark, output, [listings_path, quotes_path])
    with _ingest_raw_files(
        spark, listings_path, quotes_path, folder, multiline
    ) as inputs:
        quotes, listings, rejected = cleaning.prepare_dataset(*inputs)
        written = run_concurrently(
            spark,
            lambda: publish_csv(quotes, folder, "quotes"),
            lambda: publish_csv(listings, folder, "listings"),
            lambda: publish_csv(rejected, folder, "quarantine", RAW_SEPARATOR),
        )
    return PreparedDataset(*written)


def _ingest_raw_files(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    folder: OutputFolder,
    multiline: bool,
) -> AbstractContextManager[list[DataFrame]]:
    inputs = [(quotes_path, schemas.RAW_QUOTES), (listings_path, schemas.LISTINGS)]
    return intake(spark, inputs, RAW_SEPARATOR, folder, multiline)
