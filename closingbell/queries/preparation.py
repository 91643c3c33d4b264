"""Queries that validate and transform the raw download."""

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.operators import cleaning, listings
from closingbell.plans import preparation, reports
from closingbell.queries import shared_sql as sql
from closingbell.sources import delimited
from closingbell.sources.exports import export_curated_files, export_raw_files
from closingbell.sources.scratch import create_scratch_path, stash
from closingbell.sources.tables import Tables


def validate_raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the union of valid and quarantined raw quotes, with a reason for each rejection."""
    tables = Tables(spark, tables_dir)
    with export_raw_files(tables.listings, tables.raw_quotes) as (files, multiline):
        valid, rejected = preparation.validate_download(
            spark, *files, create_scratch_path(spark), multiline=multiline
        )
    return valid.unionByName(rejected, allowMissingColumns=True)


VALIDATE_RAW_QUOTES_SQL = f"""
WITH {sql.LISTING_FILES}, {sql.RAW_FILES}, {sql.VALIDATED_RAW}
SELECT * EXCLUDE (well_formed, day) FROM checked"""


def adjust_quote_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw quotes without validation, adding `year` and dropping `adj_close`."""
    with export_raw_files(Tables(spark, tables_dir).raw_quotes) as ([path], multiline):
        return preparation.adjust_quote_files(
            spark,
            path,
            create_scratch_path(spark),
            schemas.RAW_QUOTES,
            multiline=multiline,
        )


ADJUST_QUOTE_COLUMNS_SQL = f"""
WITH {sql.RAW_FILES}
SELECT * EXCLUDE (adj_close), try_cast(regexp_extract(date, '^[0-9]{{4}}') AS INT) AS year
FROM raw"""


def repair_listing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the listings as semicolon-delimited files, decoding HTML-escaped apostrophes."""
    with export_raw_files(Tables(spark, tables_dir).listings) as (files, multiline):
        return preparation.repair_listing_files(
            spark, *files, create_scratch_path(spark), multiline=multiline
        )


REPAIR_LISTING_NAMES_SQL = f"""
WITH {sql.LISTING_FILES}
SELECT * REPLACE (replace(name, '&#39;', '''') AS name) FROM listings"""


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validated, typed quotes used as input to the reports."""
    tables = Tables(spark, tables_dir)
    with export_raw_files(tables.listings, tables.raw_quotes) as (files, multiline):
        prepared = preparation.prepare_download(
            spark, *files, create_scratch_path(spark), multiline=multiline
        )
    return prepared.quotes


PREPARE_DATASET_SQL = (
    f"WITH {sql.LISTING_FILES}, {sql.RAW_FILES}, {sql.VALIDATED_RAW} FROM curated"
)


def raw_to_yearly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both yearly reports from the raw download and return the stock report."""
    tables = Tables(spark, tables_dir)
    with export_raw_files(tables.listings, tables.raw_quotes) as (files, multiline):
        yearly_reports = reports.reports_from_download(
            spark, *files, create_scratch_path(spark), multiline=multiline
        )
    return yearly_reports.stocks


RAW_TO_YEARLY_REPORTS_SQL = f"""
WITH listings AS ({REPAIR_LISTING_NAMES_SQL}), {sql.RAW_FILES}, {sql.VALIDATED_RAW},
quotes AS (FROM curated), {sql.STOCK_REPORT}
FROM stock_report"""


def filter_valid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw quotes with a valid Gregorian calendar date."""
    return cleaning.filter_valid_dates(Tables(spark, tables_dir).raw_quotes)


FILTER_VALID_DATES_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.DATED_RAW}
SELECT * EXCLUDE (well_formed, day) FROM dated_raw WHERE day IS NOT NULL"""


def filter_dates_without_leap_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw quotes with a valid date, treating February 29 as invalid."""
    return cleaning.filter_valid_dates(
        Tables(spark, tables_dir).raw_quotes, allow_leap_day=False
    )


FILTER_DATES_WITHOUT_LEAP_DAY_SQL = f"""
{FILTER_VALID_DATES_SQL} AND strftime(day, '%m-%d') <> '02-29'"""


def known_ticker_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw quotes whose ticker is in the listings."""
    tables = Tables(spark, tables_dir)
    return listings.filter_listed(tables.raw_quotes, tables.listings)


KNOWN_TICKER_ROWS_SQL = "FROM raw_quotes SEMI JOIN stock_listings USING (ticker)"


def unknown_ticker_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw quotes whose ticker is null or not in the listings."""
    tables = Tables(spark, tables_dir)
    return listings.filter_unlisted(tables.raw_quotes, tables.listings)


UNKNOWN_TICKER_ROWS_SQL = "FROM raw_quotes ANTI JOIN stock_listings USING (ticker)"


def read_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw quotes from comma-delimited files without an explicit schema."""
    with export_raw_files(Tables(spark, tables_dir).raw_quotes) as (files, multiline):
        return stash(delimited.read_raw_csv(spark, *files, multiline=multiline))


READ_RAW_CSV_SQL = f"WITH {sql.RAW_FILES} FROM raw"


def cast_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read quotes from semicolon-delimited files as strings, then cast the numeric columns."""
    with export_curated_files(Tables(spark, tables_dir).quotes) as (files, multiline):
        return stash(
            cleaning.cast_prices(
                delimited.read_curated_csv(spark, *files, multiline=multiline)
            )
        )


CAST_PRICES_SQL = (
    f"WITH {sql.CURATED_FILES} SELECT * REPLACE (date::TEXT AS date) FROM quotes"
)
