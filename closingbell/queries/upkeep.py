"""Maintenance and data quality queries for the stored quote history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from closingbell.operators import quality, quote_changes
from closingbell.plans.maintenance import QuoteHistory, ReportStore, compact_history
from closingbell.queries import shared_sql as sql
from closingbell.queries.companies import UPSERT_LISTINGS_SQL
from closingbell.schemas import STOCK_REPORT, STOCK_YEAR_KEYS
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables

_UPDATED_HISTORY = f"""{sql.LATEST_UPDATES},
updated_history AS (
    SELECT *, NULL::BIGINT AS update_id
    FROM stock_quotes ANTI JOIN newest_updates USING (ticker, date)
    UNION ALL
    SELECT ticker, open, close, low, high, volume, date, year(date)::INT, update_id
    FROM newest_updates
    WHERE NOT withdrawn)"""


def merge_raw_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert validated raw quotes by ticker and date, and return the merged history."""
    tables = Tables(spark, tables_dir)
    history = QuoteHistory(spark, create_scratch_path(spark))
    history.load(tables.quotes)
    history.merge_download(tables.raw_quotes, tables.listings, delivery="latest")
    return history.quotes().drop("update_id")


MERGE_RAW_INTO_HISTORY_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.VALIDATED_RAW}
SELECT *, 'download' AS source FROM curated
UNION ALL
SELECT *, 'history' FROM quotes ANTI JOIN curated USING (ticker, date)"""


def apply_quote_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply quote inserts, corrections and withdrawals, and return the updated history."""
    tables = Tables(spark, tables_dir)
    history = QuoteHistory(spark, create_scratch_path(spark))
    history.load(tables.quotes)
    history.apply_updates(tables.quote_updates, delivery="latest")
    return history.quotes().drop("source")


APPLY_QUOTE_UPDATES_SQL = f"WITH {_UPDATED_HISTORY} FROM updated_history"


def refresh_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored stock report after recomputing the stock-years affected by updates."""
    tables = Tables(spark, tables_dir)
    store = ReportStore(spark, create_scratch_path(spark))
    store.create(tables.quotes, tables.listings)
    store.apply_updates(tables.quote_updates, delivery="latest")
    updated = quote_changes.get_updated_stock_years(tables.quote_updates).withColumn(
        "found", lit(1)
    )
    flagged_report = store.stock_report.read().join(
        updated, list(STOCK_YEAR_KEYS), "left"
    )
    return flagged_report.select(
        *STOCK_REPORT.names, isnotnull("found").alias("refreshed")
    )


REFRESH_STOCK_REPORT_SQL = f"""
WITH {_UPDATED_HISTORY}, quotes AS (FROM updated_history), listings AS (FROM stock_listings),
{sql.STOCK_REPORT}
SELECT *, EXISTS (FROM quote_updates u WHERE u.ticker = r.ticker AND year(u.date) = r.year)
              AS refreshed
FROM stock_report r"""


def update_store_and_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the industry report after merging listing updates, raw quotes and quote updates."""
    tables = Tables(spark, tables_dir)
    store = ReportStore(spark, create_scratch_path(spark))
    store.create(tables.quotes, tables.listings)
    store.update_listings(tables.listing_updates)
    store.merge_download(tables.raw_quotes, delivery="latest")
    store.apply_updates(tables.quote_updates, delivery="latest")
    return store.industry_report.read()


DELIVERED_INPUTS = f"""
listings AS ({UPSERT_LISTINGS_SQL}), raw AS (FROM raw_quotes), {sql.VALIDATED_RAW},
{sql.LATEST_UPDATES},
merged AS (FROM curated UNION ALL FROM stock_quotes ANTI JOIN curated USING (ticker, date)),
delivered AS (
    FROM merged ANTI JOIN newest_updates USING (ticker, date)
    UNION ALL
    SELECT ticker, open, close, low, high, volume, date, year(date)::INT
    FROM newest_updates
    WHERE NOT withdrawn)"""

UPDATE_STORE_AND_REPORTS_SQL = f"""
WITH {DELIVERED_INPUTS}, quotes AS (FROM delivered WHERE ticker <> ''), {sql.INDUSTRY_REPORT}
FROM industry_report"""


def report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the yearly metrics changed by quote updates, with old and new values."""
    tables = Tables(spark, tables_dir)
    return quote_changes.compute_restatements(tables.quotes, tables.quote_updates)


REPORT_RESTATEMENTS_SQL = f"""
WITH {_UPDATED_HISTORY},
a AS (SELECT ticker, year, {sql.YEARLY_METRICS} FROM stock_quotes GROUP BY ticker, year),
b AS (SELECT ticker, year, {sql.YEARLY_METRICS} FROM updated_history GROUP BY ticker, year)
SELECT ticker, year,
       CASE WHEN a.year IS NULL THEN 'added' WHEN b.year IS NULL THEN 'removed' ELSE 'restated' END
           AS change,
       a.first_close AS old_first_close, b.first_close AS new_first_close,
       a.last_close AS old_last_close, b.last_close AS new_last_close,
       a.volume AS old_volume, b.volume AS new_volume
FROM a FULL JOIN b USING (ticker, year)
WHERE ticker IS NOT NULL AND year IS NOT NULL
  AND (change <> 'restated' OR a.first_close IS DISTINCT FROM b.first_close
       OR a.last_close IS DISTINCT FROM b.last_close OR a.volume IS DISTINCT FROM b.volume)"""


def compact_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the history by ticker and date, and rewrite it partitioned by year."""
    return compact_history(Tables(spark, tables_dir).quotes, create_scratch_path(spark))


COMPACT_DAILY_QUOTES_SQL = """
WITH counts AS (
    SELECT ticker, date, count(*) AS n_quotes,
           count(DISTINCT (open, close, low, high, volume)) AS n_versions
    FROM stock_quotes
    GROUP BY ticker, date)
SELECT ticker, open, close, low, high, volume, date, year(date)::INT AS year, n_quotes, n_versions
FROM stock_quotes JOIN counts USING (ticker, date)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY close NULLS LAST, open NULLS LAST, low NULLS LAST, high NULLS LAST,
             volume NULLS LAST) = 1"""


def reconcile_raw_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find mismatches between the raw quotes and the history by ticker and date."""
    tables = Tables(spark, tables_dir)
    return quality.reconcile(tables.raw_quotes, tables.quotes)


RECONCILE_RAW_WITH_HISTORY_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.DATED_RAW},
r AS (SELECT ticker, day, min(close) AS close, count(*) AS n FROM dated_raw GROUP BY ticker, day),
h AS (SELECT ticker, date AS day, min(close) AS close, count(*) AS n FROM quotes GROUP BY 1, 2),
starts AS (SELECT ticker, min(day) AS first_day FROM r GROUP BY ticker),
ends AS (SELECT ticker, max(day) AS last_day FROM h GROUP BY ticker),
days AS (
    SELECT ticker, day AS date,
           CASE WHEN h.n IS NULL THEN 'only_raw' WHEN r.n IS NULL THEN 'only_history'
                WHEN r.close IS DISTINCT FROM h.close THEN 'differs' END AS status,
           r.close AS raw_close, h.close AS history_close,
           coalesce(r.n, 0) AS raw_rows, coalesce(h.n, 0) AS history_rows
    FROM r FULL JOIN h USING (ticker, day))
SELECT days.*
FROM days JOIN starts USING (ticker) JOIN ends USING (ticker)
WHERE date BETWEEN first_day AND last_day AND status IS NOT NULL"""


def quote_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return yearly counts of the data quality issues that distort the reports."""
    tables = Tables(spark, tables_dir)
    return quality.audit_quote_quality(tables.quotes, tables.listings)


QUOTE_QUALITY_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, EXISTS (FROM stock_listings l WHERE l.ticker = q.ticker) AS listed,
           row_number() OVER (PARTITION BY ticker, open, close, low, high, volume, date, year)
               AS among_equal,
           row_number() OVER (PARTITION BY ticker, date, year) AS within_day
    FROM stock_quotes q)
SELECT year, count(*) AS n_quotes,
       count(*) FILTER (ticker IS NULL) AS no_ticker,
       count(*) FILTER (date IS NULL) AS no_date,
       count(*) FILTER (ticker IS NOT NULL AND NOT listed) AS unlisted,
       count(*) FILTER (open + close + low + high + volume IS NULL) AS null_measure,
       count(*) FILTER (open <= 0 OR close <= 0 OR low <= 0 OR high <= 0) AS bad_price,
       count(*) FILTER (volume < 0) AS negative_volume,
       count(*) FILTER (low > high) AS low_above_high,
       count(*) FILTER (close < low OR close > high) AS close_outside_range,
       count(*) FILTER (isodow(date) > 5) AS weekend,
       count(*) FILTER (among_equal > 1) AS repeated_rows,
       count(*) FILTER (within_day > 1 AND ticker IS NOT NULL AND date IS NOT NULL) AS repeated_days
FROM numbered
GROUP BY year"""


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each ticker has quotes, a listing or both."""
    tables = Tables(spark, tables_dir)
    return quality.ticker_coverage(tables.quotes, tables.listings)


TICKER_COVERAGE_SQL = """
WITH l AS (SELECT ticker, count(*) AS n FROM stock_listings GROUP BY ticker),
q AS (
    SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
           translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS tidied
    FROM stock_quotes
    GROUP BY ticker)
SELECT ticker,
       CASE WHEN l.n IS NULL THEN 'unlisted' WHEN q.n IS NULL THEN 'no_quotes' ELSE 'matched' END
           AS status,
       coalesce(l.n, 0) AS n_listings, coalesce(q.n, 0) AS n_quotes, first_date, last_date,
       CASE WHEN l.n IS NULL AND tidied IN (SELECT ticker FROM stock_listings) THEN tidied END
           AS likely_ticker
FROM l FULL JOIN q USING (ticker)
WHERE ticker IS NOT NULL"""
