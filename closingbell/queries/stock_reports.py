"""Queries for the yearly stock report and its component metrics."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import layouts, yearly
from closingbell.plans import reports, staged_reports
from closingbell.queries import shared_sql as sql
from closingbell.schemas import STOCK_YEAR_KEYS
from closingbell.sources.catalog import generate_unique_database_name
from closingbell.sources.exports import export_curated_files
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables

_WITH_STOCK_YEARS = f"WITH {sql.STORED_INPUTS}, {sql.STOCK_YEARS}"


def stock_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report yearly growth, price range and average volume per listed stock from curated CSVs."""
    tables = Tables(spark, tables_dir)
    with export_curated_files(tables.listings, tables.quotes) as (files, multiline):
        return reports.stock_report(spark, *files, multiline=multiline)


STOCK_YEARLY_REPORT_SQL = (
    f"WITH {sql.CURATED_FILES}, {sql.STOCK_REPORT} FROM stock_report"
)


def stock_report_staged_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stock report through staging tables."""
    tables = Tables(spark, tables_dir)
    database = generate_unique_database_name("stock_reports")
    with export_curated_files(tables.listings, tables.quotes) as (files, multiline):
        return staged_reports.stock_report_tables(
            spark,
            *files,
            create_scratch_path(spark),
            database=database,
            multiline=multiline,
        )


STOCK_REPORT_STAGED_TABLES_SQL = f"""
{STOCK_YEARLY_REPORT_SQL}
SEMI JOIN (FROM stock_years WHERE first_close IS NOT NULL) USING (ticker, year)"""


def stock_report_with_unlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stock report from the input tables, keeping unlisted tickers with a null name."""
    tables = Tables(spark, tables_dir)
    return yearly.stock_yearly_report(tables.quotes, tables.listings, how="left")


STOCK_REPORT_WITH_UNLISTED_SQL = f"""
{_WITH_STOCK_YEARS}, {sql.COMPANIES}
SELECT ticker, name, year, growth AS perc_dif, min_price, max_price, avg_volume
FROM stock_years LEFT JOIN companies USING (ticker)"""


def stock_report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first 20 rows of the sorted stock report, with the key columns first."""
    tables = Tables(spark, tables_dir)
    report = yearly.stock_yearly_report(tables.quotes, tables.listings)
    return layouts.preview(
        layouts.apply_report_layout(report, layouts.STOCK_KEYS_FIRST_LAYOUT),
        STOCK_YEAR_KEYS,
    )


STOCK_REPORT_PREVIEW_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.STOCK_REPORT}
SELECT ticker, year, * EXCLUDE (ticker, year) FROM stock_report ORDER BY ticker, year LIMIT 20"""


def yearly_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the lowest low and highest high per stock and year."""
    return yearly.compute_yearly_price_range(Tables(spark, tables_dir).quotes)


YEARLY_PRICE_RANGE_SQL = f"""
{_WITH_STOCK_YEARS} SELECT ticker, year, min_price, max_price FROM stock_years"""


def yearly_avg_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the average volume per stock and year."""
    return yearly.compute_yearly_avg_volume(Tables(spark, tables_dir).quotes)


YEARLY_AVG_VOLUME_SQL = (
    f"{_WITH_STOCK_YEARS} SELECT ticker, year, avg_volume FROM stock_years"
)


def yearly_total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the total volume per stock and year."""
    return yearly.compute_yearly_total_volume(Tables(spark, tables_dir).quotes)


YEARLY_TOTAL_VOLUME_SQL = (
    f"{_WITH_STOCK_YEARS} SELECT ticker, year, volume FROM stock_years"
)


def yearly_first_last_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first and last closing prices per stock and year."""
    return yearly.compute_yearly_first_last_close(Tables(spark, tables_dir).quotes)


YEARLY_FIRST_LAST_CLOSE_SQL = f"""
{_WITH_STOCK_YEARS} SELECT ticker, year, first_close, last_close FROM stock_years"""


def yearly_stock_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the percentage growth per stock and year, dropping rows where it is null."""
    return yearly.compute_yearly_stock_growth(Tables(spark, tables_dir).quotes)


YEARLY_STOCK_GROWTH_SQL = f"""
{_WITH_STOCK_YEARS} SELECT ticker, year, growth FROM stock_years WHERE growth IS NOT NULL"""


def yearly_trading_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the first and last dates, trading day count and total volume per stock and year."""
    return yearly.yearly_trading_span(Tables(spark, tables_dir).quotes)


YEARLY_TRADING_SPAN_SQL = """
SELECT ticker, year, min(date) AS first_date, max(date) AS last_date, count(*) AS n_quotes,
       count(DISTINCT date) AS n_days, sum(volume)::BIGINT AS total_volume
FROM stock_quotes
WHERE ticker IS NOT NULL AND year IS NOT NULL
GROUP BY ticker, year"""


def boundary_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all closing prices on the first and last trading dates of each stock-year."""
    return yearly.boundary_quotes(Tables(spark, tables_dir).quotes)


BOUNDARY_QUOTES_SQL = """
WITH dated AS (FROM stock_quotes WHERE ticker IS NOT NULL AND year IS NOT NULL)
SELECT ticker, year, 'first' AS edge, date, close FROM dated
QUALIFY date = min(date) OVER (PARTITION BY ticker, year)
UNION ALL
SELECT ticker, year, 'last' AS edge, date, close FROM dated
QUALIFY date = max(date) OVER (PARTITION BY ticker, year)"""


def boundary_close_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute growth for each first/last close pair per stock-year, keeping conflicting closes."""
    return yearly.compute_boundary_price_pairs(Tables(spark, tables_dir).quotes)


BOUNDARY_CLOSE_PAIRS_SQL = """
WITH priced AS (
    SELECT *, date = min(date) OVER stock_year AS is_first,
           date = max(date) OVER stock_year AS is_last
    FROM stock_quotes
    WHERE close IS NOT NULL
    WINDOW stock_year AS (PARTITION BY ticker, year))
SELECT ticker, year, a.close AS first_close, b.close AS last_close, count(*) AS n_pairs,
       100 * (b.close - a.close) / nullif(a.close, 0) AS growth
FROM priced a JOIN priced b USING (ticker, year)
WHERE a.is_first AND b.is_last
GROUP BY ticker, year, a.close, b.close"""
