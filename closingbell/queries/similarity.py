"""Queries that find similar stocks by correlation and nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import correlation, neighbours
from closingbell.queries import shared_sql as sql
from closingbell.sources.tables import Tables

_PEER_RETURNS = f"""{sql.STORED_INPUTS}, {sql.COMPANIES}, {sql.RETURNS},
peers AS (FROM companies WHERE {sql.IS_CLASSIFIED}),
peer_returns AS (FROM kept_returns JOIN peers USING (ticker))"""

_NEITHER_CONSTANT = """
min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)"""


def peer_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stock pairs with positively correlated returns per exchange, industry and year."""
    tables = Tables(spark, tables_dir)
    return correlation.peer_correlations(tables.quotes, tables.listings)


PEER_CORRELATIONS_SQL = f"""
WITH {_PEER_RETURNS}
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, year(date)::INT AS year, count(*) AS n_days,
       corr(a.log_return, b.log_return) AS correlation
FROM peer_returns a JOIN peer_returns b USING (exchange, sector, industry, date)
WHERE a.ticker < b.ticker
GROUP BY 1, 2, 3
HAVING n_days >= 60 AND correlation >= 0.5 AND {_NEITHER_CONSTANT}"""


def comovement_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the stock correlation graph per exchange and sector."""
    tables = Tables(spark, tables_dir)
    return correlation.comovement_clusters(tables.quotes, tables.listings)


COMOVEMENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PEER_RETURNS},
links AS MATERIALIZED (
    SELECT a.ticker AS one, b.ticker AS other
    FROM peer_returns a JOIN peer_returns b USING (exchange, sector, date)
    GROUP BY 1, 2
    HAVING count(*) >= 60 AND corr(a.log_return, b.log_return) >= 0.6 AND {_NEITHER_CONSTANT}),
reach AS (
    SELECT ticker, ticker AS reached FROM peers
    UNION
    SELECT ticker, other FROM reach JOIN links ON reached = one)
SELECT ticker, min(reached) AS cluster_ticker, count(*) AS cluster_size
FROM reach
GROUP BY ticker"""


def similar_stock_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each stock-year by monthly return vector.

    The search is approximate: it prunes distant cells and misses about 1% of the true neighbours.
    """
    vectors = neighbours.build_monthly_return_vectors(Tables(spark, tables_dir).quotes)
    return neighbours.find_nearest_neighbours(vectors, reach=0.6)
