"""Queries for the yearly industry report, its variants and its component metrics."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import industry, listing_changes
from closingbell.plans import reports, staged_reports
from closingbell.queries import shared_sql as sql
from closingbell.sources.catalog import register_views, generate_unique_database_name
from closingbell.sources.exports import export_curated_files
from closingbell.sources.scratch import create_scratch_path, stash
from closingbell.sources.tables import Tables

_WITH_REPORT = f"WITH {sql.STORED_INPUTS}, {sql.INDUSTRY_REPORT}"
_LEADERS = """
growth_leaders AS (
    SELECT industry, sector, year, ticker AS best_grown_stock, growth AS stock_growth FROM members
    QUALIFY growth = max(growth) OVER (PARTITION BY industry, sector, year)),
volume_leaders AS (
    SELECT industry, sector, year, ticker AS best_volume_stock, volume FROM members
    QUALIFY volume = max(volume) OVER (PARTITION BY industry, sector, year))"""


def industry_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report yearly industry growth and the top stocks by growth and volume from curated CSVs."""
    tables = Tables(spark, tables_dir)
    with export_curated_files(tables.listings, tables.quotes) as (files, multiline):
        return reports.industry_report(spark, *files, multiline=multiline)


INDUSTRY_YEARLY_REPORT_SQL = (
    f"WITH {sql.CURATED_FILES}, {sql.INDUSTRY_REPORT} FROM industry_report"
)


def industry_report_all_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the industry report through staging tables, keeping all tied leaders."""
    tables = Tables(spark, tables_dir)
    database = generate_unique_database_name("industry_reports")
    with export_curated_files(tables.listings, tables.quotes) as (files, multiline):
        return staged_reports.industry_report_tables(
            spark,
            *files,
            create_scratch_path(spark),
            database=database,
            multiline=multiline,
        )


INDUSTRY_REPORT_ALL_TIES_SQL = f"""
WITH {sql.CURATED_FILES}, {sql.INDUSTRY_REPORT}, {_LEADERS}
FROM (SELECT industry, sector, year, industry_growth FROM industry_report)
JOIN growth_leaders USING (industry, sector, year)
JOIN volume_leaders USING (industry, sector, year)"""


def ticker_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return first close, last close, volume, sector and industry per listed stock and year."""
    tables = Tables(spark, tables_dir)
    return industry.ticker_year_summary(tables.quotes, tables.listings)


TICKER_YEAR_SUMMARY_SQL = f"WITH {sql.STORED_INPUTS}, {sql.SUMMARY} FROM summary"


def industry_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the price-weighted growth per industry and year."""
    return industry.compute_industry_growth(ticker_year_summary(spark, tables_dir))


INDUSTRY_GROWTH_SQL = f"""
{_WITH_REPORT} SELECT industry, sector, year, industry_growth FROM industry_report"""


def industry_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the maximum stock growth and maximum stock volume per industry and year."""
    return industry.compute_industry_maxima(ticker_year_summary(spark, tables_dir))


INDUSTRY_MAXIMA_SQL = f"""
{_WITH_REPORT} SELECT industry, sector, year, stock_growth, volume FROM industry_report"""


def top_growth_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stock with the highest growth per industry and year, including ties."""
    return industry.top_growth_stock(
        stash(ticker_year_summary(spark, tables_dir)), ties="all"
    )


TOP_GROWTH_STOCK_SQL = f"{_WITH_REPORT}, {_LEADERS} FROM growth_leaders"


def top_volume_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stock with the highest volume per industry and year, including ties."""
    return industry.top_volume_stock(
        stash(ticker_year_summary(spark, tables_dir)), ties="all"
    )


TOP_VOLUME_STOCK_SQL = f"{_WITH_REPORT}, {_LEADERS} FROM volume_leaders"


def industry_growth_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly industry growth using each stock's point-in-time classification."""
    tables = Tables(spark, tables_dir)
    return listing_changes.compute_point_in_time_growth(
        tables.quotes, tables.listings, tables.listing_updates
    )


INDUSTRY_GROWTH_POINT_IN_TIME_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES}, {sql.STOCK_YEARS},
versions AS (FROM listing_updates UNION ALL BY NAME FROM companies),
placed AS (
    FROM stock_years JOIN versions USING (ticker)
    WHERE coalesce(effective_date, last_close_date) <= last_close_date
    QUALIFY row_number() OVER (
        PARTITION BY ticker, year ORDER BY effective_date DESC NULLS LAST, change_id DESC) = 1)
SELECT industry, sector, year, count(*) AS n_stocks, count(change_id) AS n_from_updates,
       {sql.WEIGHTED_GROWTH} AS industry_growth
FROM placed
WHERE {sql.IS_CLASSIFIED}
GROUP BY industry, sector, year"""


def leaders_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each industry's top growth stock with that industry in the following year.

    Runs as an ad hoc Spark SQL query over views of the summary and the industry report.
    """
    summary = stash(ticker_year_summary(spark, tables_dir))
    register_views(
        stock_growth_by_year=summary.withColumn("growth", industry.stock_growth()),
        industry_leaders_by_year=industry.build_industry_report_from_summary(summary),
    )
    return spark.sql("""
        SELECT won.industry, won.sector, won.year, won.best_grown_stock AS ticker,
               won.stock_growth, stock.growth AS next_growth,
               stock.growth - peers.industry_growth AS next_excess_growth,
               won.best_grown_stock <=> peers.best_grown_stock AS led_again
        FROM industry_leaders_by_year won
        JOIN stock_growth_by_year stock
          ON stock.ticker = won.best_grown_stock AND stock.year = won.year + 1
        JOIN industry_leaders_by_year peers
          ON peers.industry = won.industry AND peers.sector = won.sector AND peers.year = stock.year
        """)


LEADERS_NEXT_YEAR_SQL = f"""
{_WITH_REPORT},
following AS (
    SELECT ticker AS best_grown_stock, year - 1 AS year, growth AS next_growth,
           growth - industry_growth AS next_excess_growth,
           ticker IS NOT DISTINCT FROM industry_report.best_grown_stock AS led_again
    FROM members JOIN industry_report USING (industry, sector, year))
SELECT industry, sector, year, best_grown_stock AS ticker, stock_growth,
       next_growth, next_excess_growth, led_again
FROM industry_report JOIN following USING (best_grown_stock, year)"""
