"""Queries based on approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.models import factors, forecasts, sectors, segments, suspects
from closingbell.operators import sketches
from closingbell.plans.maintenance import store_ticker_sketches
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of quote volume per sector and year."""
    tables = Tables(spark, tables_dir)
    return sketches.estimate_volume_quantiles(tables.quotes, tables.listings)


def approx_active_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct traded tickers per month, per year and overall from stored sketches."""
    sketch_df = store_ticker_sketches(
        Tables(spark, tables_dir).quotes, create_scratch_path(spark)
    )
    return sketches.active_tickers(sketch_df)


def approx_heavy_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters: tickers estimated to account for at least 1% of a year's quotes."""
    return sketches.find_heavy_hitter_tickers(Tables(spark, tables_dir).quotes)


APPROX_HEAVY_TICKERS_SQL = """
SELECT year, ticker, count(*) AS est_quotes,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_quotes
FROM stock_quotes
WHERE ticker IS NOT NULL AND year IS NOT NULL
GROUP BY year, ticker
QUALIFY 100 * est_quotes >= year_quotes"""


def predict_missing_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a sector from price movements for every listed stock with enough history."""
    tables = Tables(spark, tables_dir)
    return sectors.predict_sectors(tables.quotes, tables.listings)


def forecast_next_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily volume for the latest year with a model trained on earlier years."""
    return forecasts.forecast_next_volume(Tables(spark, tables_dir).quotes)


def forecast_monthly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast monthly volatility for the latest year with a model trained on earlier years."""
    return forecasts.forecast_monthly_volatility(Tables(spark, tables_dir).quotes)


def cluster_stock_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster stock-years into five segments by volatility, share of up days and price level."""
    return segments.cluster_stock_years(Tables(spark, tables_dir).quotes)


def sector_return_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the top three common factors from daily sector returns."""
    tables = Tables(spark, tables_dir)
    return factors.sector_return_factors(tables.quotes, tables.listings)


def score_suspect_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every quote with an anomaly score and the reason for it."""
    tables = Tables(spark, tables_dir)
    return suspects.score_suspect_quotes(tables.quotes, tables.listings)
