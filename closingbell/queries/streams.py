"""Queries that run a streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.queries import shared_sql as sql
from closingbell.queries.feeds import SORTED_LINES
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables
from closingbell.streaming.ingest import FeedIngest, QuotePreparation
from closingbell.streaming.reports import LiveIndustryReport, LiveStockReport
from closingbell.streaming.updates import (
    LatestQuoteBoard,
    RevisionAlerts,
    UpdateActivity,
)


def stream_prepare_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all curated and quarantined quotes with their validation outcome."""
    tables = Tables(spark, tables_dir)
    job = QuotePreparation(spark, create_scratch_path(spark), tables.listings)
    return job.catch_up(tables.stream("raw_quotes"))


STREAM_PREPARE_QUOTES_SQL = f"""
WITH {sql.LISTING_FILES}, {sql.RAW_FILES}, {sql.VALIDATED_RAW}
SELECT ticker, open, close, low, high, volume, CASE WHEN reason IS NULL THEN day END AS date,
       CASE WHEN reason IS NULL THEN year(day)::INT END AS year,
       checked.date AS raw_date, coalesce(reason, 'curated') AS outcome
FROM checked"""


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed into listing, quote and reject tables, and return each file's totals."""
    lines = Tables(spark, tables_dir).stream("feed_lines")
    return FeedIngest(spark, create_scratch_path(spark)).catch_up(lines)


STREAM_FEED_INGEST_SQL = f"""
WITH {SORTED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'header') AS n_headers,
       count(*) FILTER (kind = 'listing') AS n_listings,
       count(*) FILTER (kind = 'quote') AS n_quotes,
       n_lines - n_headers - n_listings - n_quotes AS n_malformed,
       sum(volume)::BIGINT AS total_volume, min(date) AS first_date, max(date) AS last_date
FROM sorted_lines LEFT JOIN quotes USING (line_id, kind)
GROUP BY file_name"""


def stream_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the yearly stock report incrementally from the quote stream."""
    tables = Tables(spark, tables_dir)
    job = LiveStockReport(spark, create_scratch_path(spark), tables.listings)
    return job.catch_up(
        tables.stream("stock_quotes"), spark.sparkContext.defaultParallelism
    )


STREAM_STOCK_REPORT_SQL = (
    f"WITH {sql.STORED_INPUTS}, {sql.STOCK_REPORT} FROM stock_report"
)


def stream_industry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the yearly industry report incrementally from the quote stream."""
    tables = Tables(spark, tables_dir)
    job = LiveIndustryReport(spark, create_scratch_path(spark), tables.listings)
    return job.catch_up(
        tables.stream("stock_quotes"), spark.sparkContext.defaultParallelism
    )


STREAM_INDUSTRY_REPORT_SQL = (
    f"WITH {sql.STORED_INPUTS}, {sql.INDUSTRY_REPORT} FROM industry_report"
)


def stream_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest quote for each stock, excluding withdrawn quotes."""
    updates = Tables(spark, tables_dir).stream("quote_updates")
    return LatestQuoteBoard(spark, create_scratch_path(spark)).catch_up(updates)


STREAM_LATEST_QUOTES_SQL = f"""
WITH {sql.LATEST_UPDATES}
SELECT ticker, date, update_id, open, close, low, high, volume,
       count(*) OVER (PARTITION BY ticker) AS n_live_days
FROM newest_updates
WHERE NOT withdrawn
QUALIFY date = max(date) OVER (PARTITION BY ticker)"""


def stream_update_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count messages, distinct updates, withdrawals and backdated quotes by hour sent."""
    updates = Tables(spark, tables_dir).stream("quote_updates")
    return UpdateActivity(spark, create_scratch_path(spark)).catch_up(updates)


STREAM_UPDATE_ACTIVITY_SQL = """
SELECT sent_at::DATE AS sent_date, hour(sent_at)::INT AS sent_hour, count(*) AS n_received,
       count(DISTINCT update_id) AS n_updates,
       count(DISTINCT update_id) FILTER (withdrawn) AS n_withdrawn,
       count(DISTINCT update_id) FILTER (date < sent_at::DATE) AS n_backdated,
       count(DISTINCT update_id) FILTER (ticker IS NULL OR date IS NULL) AS n_unusable,
       count(DISTINCT ticker) AS n_tickers, max(sent_at::DATE - date)::INT AS max_age_days
FROM quote_updates
GROUP BY 1, 2"""


def stream_revision_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert per update that withdraws a stored close or changes it by more than 5%."""
    tables = Tables(spark, tables_dir)
    job = RevisionAlerts(spark, create_scratch_path(spark), tables.quotes)
    return job.catch_up(tables.stream("quote_updates"))


STREAM_REVISION_ALERTS_SQL = f"""
WITH {sql.DAILY_CLOSES}
SELECT DISTINCT update_id, ticker, date,
       CASE WHEN withdrawn THEN 'withdrawn' ELSE 'revised' END AS kind, d.close AS stored_close,
       CASE WHEN NOT withdrawn THEN u.close END AS new_close,
       100 * (new_close - stored_close) / stored_close AS perc_change
FROM quote_updates u JOIN daily_closes d USING (ticker, date)
WHERE withdrawn OR abs(perc_change) > 5"""
