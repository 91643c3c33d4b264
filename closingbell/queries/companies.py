"""Queries about the listings and their changes."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import listing_changes, listings
from closingbell.plans.maintenance import CurrentListings
from closingbell.queries import shared_sql as sql
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct listed tickers."""
    return listings.distinct_tickers(Tables(spark, tables_dir).listings)


DISTINCT_TICKERS_SQL = (
    "SELECT DISTINCT ticker FROM stock_listings WHERE ticker IS NOT NULL"
)


def filter_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings that have both a sector and an industry."""
    return listings.filter_classified(Tables(spark, tables_dir).listings)


FILTER_CLASSIFIED_SQL = f"FROM stock_listings WHERE {sql.IS_CLASSIFIED}"


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate listings by ticker, labelling missing classifications and counting conflicts."""
    return listings.audit_listings(Tables(spark, tables_dir).listings)


DEDUPE_LISTINGS_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES},
counts AS (
    SELECT ticker, count(*) AS n_rows,
           count(DISTINCT (exchange, name, sector, industry)) AS n_versions
    FROM listings
    GROUP BY ticker)
SELECT ticker, exchange, name, {sql.LABELLED_CLASSIFICATION},
       ({sql.IS_CLASSIFIED}) IS TRUE AS classified, n_rows, n_versions
FROM companies JOIN counts USING (ticker)"""


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert effective-dated updates into the stored listings table and return the result."""
    tables = Tables(spark, tables_dir)
    current_listings = CurrentListings(spark, create_scratch_path(spark))
    current_listings.load(tables.listings)
    current_listings.upsert(tables.listing_updates)
    return current_listings.listings()


UPSERT_LISTINGS_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES}
SELECT ticker, exchange, name, sector, industry, effective_date,
       CASE WHEN ticker IN (SELECT ticker FROM companies) THEN 'updated' ELSE 'inserted' END
           AS status
FROM listing_updates
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY effective_date DESC, change_id DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM companies ANTI JOIN listing_updates USING (ticker)"""


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ticker's listing versions with their validity periods (SCD Type 2)."""
    tables = Tables(spark, tables_dir)
    return listing_changes.listing_history(tables.listings, tables.listing_updates)


LISTING_HISTORY_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES},
versions AS (
    SELECT ticker, exchange, name, sector, industry, effective_date AS valid_from
    FROM listing_updates
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT *, NULL FROM companies),
changes AS (
    FROM versions
    QUALIFY [exchange, name, sector, industry] IS DISTINCT FROM
        lag([exchange, name, sector, industry])
            OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST))
SELECT ticker, (row_number() OVER stock)::INT AS version, exchange, name, sector, industry,
       valid_from, lead(valid_from) OVER stock AS valid_to
FROM changes
WINDOW stock AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)"""


def issuer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group tickers by issuer, across share classes and name changes."""
    tables = Tables(spark, tables_dir)
    return listing_changes.find_issuer_groups(tables.listings, tables.listing_updates)


ISSUER_GROUPS_SQL = """
WITH RECURSIVE
mentions AS (
    SELECT DISTINCT ticker,
           nullif(translate(trim(replace(name, '&#39;', ''''), ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name
    FROM (SELECT ticker, name FROM stock_listings
          UNION ALL SELECT ticker, name FROM listing_updates)
    WHERE ticker IS NOT NULL),
links AS (
    SELECT DISTINCT a.ticker AS one, b.ticker AS other
    FROM mentions a JOIN mentions b USING (name)),
reach AS (
    SELECT ticker, ticker AS reached FROM mentions
    UNION
    SELECT ticker, other FROM reach JOIN links ON reached = one)
SELECT reach.ticker, min(reached) AS issuer,
       count(DISTINCT reached) AS n_tickers, count(DISTINCT name) AS n_names
FROM reach JOIN mentions ON reached = mentions.ticker
GROUP BY reach.ticker"""
