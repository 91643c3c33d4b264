"""Queries that compare yearly metrics across years and across stocks."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import across_years, cross_section
from closingbell.queries import shared_sql as sql
from closingbell.queries.industry_reports import ticker_year_summary
from closingbell.sources.tables import Tables

_WITH_MEMBERS = f"WITH {sql.STORED_INPUTS}, {sql.CLASSIFIED_STOCK_YEARS}"


def stock_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stock's total growth, up and down year counts, and best and worst years."""
    return across_years.lifetime_summary(Tables(spark, tables_dir).quotes)


STOCK_LIFETIME_SUMMARY_SQL = f"""
{_WITH_MEMBERS}
SELECT ticker, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       100 * (arg_max(last_close, year) - arg_min(first_close, year))
           / nullif(arg_min(first_close, year), 0) AS total_growth,
       count(*) FILTER (growth > 0) AS up_years, count(*) FILTER (growth < 0) AS down_years,
       first(year ORDER BY growth DESC, year) FILTER (growth IS NOT NULL) AS best_year,
       max(growth) AS best_growth,
       first(year ORDER BY growth, year) FILTER (growth IS NOT NULL) AS worst_year,
       min(growth) AS worst_growth
FROM stock_years
WHERE first_close IS NOT NULL
GROUP BY ticker"""


def same_trend_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group stocks whose yearly growth falls in the same bands for three consecutive years."""
    return across_years.same_trend_groups(Tables(spark, tables_dir).quotes)


SAME_TREND_GROUPS_SQL = f"""
{_WITH_MEMBERS},
bands AS (
    SELECT ticker, year, floor(growth / 10)::BIGINT AS band
    FROM stock_years
    WHERE growth IS NOT NULL)
SELECT a.ticker, a.year AS start_year, a.band AS band_1, b.band AS band_2, c.band AS band_3,
       count(*) OVER trend AS group_size, min(a.ticker) OVER trend AS group_ticker
FROM bands a
JOIN bands b ON b.ticker = a.ticker AND b.year = a.year + 1
JOIN bands c ON c.ticker = a.ticker AND c.year = a.year + 2
WINDOW trend AS (PARTITION BY a.year, a.band, b.band, c.band)"""


def momentum_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank stocks into yearly growth quintiles and report their next-year performance."""
    return across_years.momentum_quintiles(Tables(spark, tables_dir).quotes)


MOMENTUM_QUINTILES_SQL = f"""
{_WITH_MEMBERS},
fifths AS (
    SELECT ticker, year, growth,
           (5 * (row_number() OVER (PARTITION BY year ORDER BY growth, ticker) - 1)
               // count(*) OVER (PARTITION BY year) + 1)::INT AS quintile
    FROM stock_years
    WHERE growth IS NOT NULL)
SELECT a.year, a.quintile, count(*) AS n_stocks,
       min(a.growth) AS min_growth, max(a.growth) AS max_growth, count(b.growth) AS n_followed,
       count(*) FILTER (a.quintile = b.quintile) AS n_stayed,
       median(b.growth) AS next_median_growth
FROM fifths a LEFT JOIN fifths b ON b.ticker = a.ticker AND b.year = a.year + 1
GROUP BY a.year, a.quintile"""


def market_sector_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up yearly growth and volume to the industry, sector and market levels."""
    return cross_section.market_rollup(ticker_year_summary(spark, tables_dir))


MARKET_SECTOR_ROLLUP_SQL = f"""
{_WITH_MEMBERS}
SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
           AS level,
       coalesce(sector, '') AS sector, coalesce(industry, '') AS industry, year,
       count(*) AS n_stocks, {sql.WEIGHTED_GROWTH} AS growth,
       median(members.growth) AS median_growth, sum(volume)::BIGINT AS volume
FROM members
WHERE first_close IS NOT NULL
GROUP BY year, ROLLUP (members.sector, members.industry)"""


def exchange_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 gainers and top 10 losers per exchange and year."""
    tables = Tables(spark, tables_dir)
    return cross_section.top_movers(tables.quotes, tables.listings)


EXCHANGE_TOP_MOVERS_SQL = f"""
{_WITH_MEMBERS}
SELECT exchange, year, CASE WHEN growth > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (
           PARTITION BY exchange, year, growth > 0 ORDER BY abs(growth) DESC, ticker))::INT
           AS position,
       ticker, name, growth
FROM stock_years JOIN companies USING (ticker)
WHERE exchange IS NOT NULL AND growth <> 0
QUALIFY position <= 10"""


def industry_growth_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stock's growth rank and growth contribution within its industry and year."""
    return cross_section.growth_attribution(ticker_year_summary(spark, tables_dir))


INDUSTRY_GROWTH_ATTRIBUTION_SQL = f"""
{_WITH_MEMBERS}
SELECT ticker, year, industry, sector, growth,
       CASE WHEN growth IS NOT NULL THEN rank() OVER (peers ORDER BY growth DESC NULLS LAST) END
           AS growth_rank,
       count(*) OVER peers AS n_stocks,
       100 * (last_close - first_close) / nullif(sum(first_close) OVER peers, 0) AS contribution
FROM members
WHERE first_close IS NOT NULL
WINDOW peers AS (PARTITION BY industry, sector, year)"""


def volume_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trading volume concentration metrics per industry and year."""
    return cross_section.volume_concentration(ticker_year_summary(spark, tables_dir))


VOLUME_CONCENTRATION_SQL = f"""
{_WITH_MEMBERS},
ranked AS (
    SELECT *, sum(volume) OVER peers AS total,
           sum(volume) OVER (peers ORDER BY volume DESC, ticker) AS running,
           row_number() OVER (peers ORDER BY volume DESC, ticker) AS place
    FROM members
    WHERE volume > 0
    WINDOW peers AS (PARTITION BY industry, sector, year))
SELECT industry, sector, year, count(*) AS n_stocks, sum(volume)::BIGINT AS total_volume,
       max(volume / total) AS top_share, sum((volume / total) ^ 2) AS hhi,
       min(place) FILTER (5 * running >= 4 * total) AS stocks_for_80
FROM ranked
GROUP BY industry, sector, year"""


def volume_leader_reigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each industry's consecutive-year volume leader streaks, each with its successor."""
    return cross_section.volume_leader_reigns(ticker_year_summary(spark, tables_dir))


VOLUME_LEADER_REIGNS_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.INDUSTRY_REPORT},
leaders AS (
    SELECT industry, sector, year, best_volume_stock AS ticker, volume,
           year - row_number() OVER (PARTITION BY industry, sector, best_volume_stock ORDER BY year)
               AS run
    FROM industry_report
    WHERE volume IS NOT NULL),
reigns AS (
    SELECT industry, sector, min(year) AS first_year, max(year) AS last_year, ticker,
           count(*)::INT AS n_years, sum(volume)::BIGINT AS volume
    FROM leaders
    GROUP BY industry, sector, ticker, run)
SELECT r.*, l.ticker AS successor
FROM reigns r
LEFT JOIN leaders l ON l.industry = r.industry AND l.sector = r.sector AND l.year = last_year + 1"""


def capped_sector_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute index weights from yearly volume per exchange and sector, capped at 10% per stock."""
    tables = Tables(spark, tables_dir)
    return cross_section.capped_sector_weights(tables.quotes, tables.listings)
