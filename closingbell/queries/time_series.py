"""Queries over each stock's daily time series."""

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import adjustments, backtests, daily, market, risk, trend
from closingbell.queries import shared_sql as sql
from closingbell.sources.tables import Tables

_WITH_ADJUSTED_DAYS = f"""
WITH {sql.STORED_INPUTS}, {sql.DATED_RAW},
adjusted_days AS (
    FROM dated_raw
    WHERE ticker IS NOT NULL AND day IS NOT NULL AND close > 0 AND adj_close > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY close, adj_close) = 1)"""


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly OHLCV bars per stock, with the month-over-month change in close."""
    return daily.monthly_bars(Tables(spark, tables_dir).quotes)


MONTHLY_BARS_SQL = """
WITH bars AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month,
           first(open ORDER BY date, open) FILTER (open IS NOT NULL) AS open,
           first(close ORDER BY date DESC, close) FILTER (close IS NOT NULL) AS close,
           min(low) AS low, max(high) AS high, sum(volume)::BIGINT AS volume,
           count(DISTINCT date) AS n_days
    FROM stock_quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2)
SELECT b.*, 100 * (b.close - a.close) / nullif(a.close, 0) AS perc_change
FROM bars b LEFT JOIN bars a ON a.ticker = b.ticker AND a.month + INTERVAL 1 MONTH = b.month"""


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each stock's trading gaps (halts or missing data) and the price change across them."""
    return daily.trading_gaps(Tables(spark, tables_dir).quotes)


TRADING_GAPS_SQL = f"""
WITH {sql.RETURNS}
SELECT ticker, previous_date AS last_date, date AS resumed_date,
       (date - previous_date)::INT AS gap_days,
       len([n FOR n IN range(1, date - previous_date) IF isodow(previous_date + n::INT) <= 5])::INT
           AS missed_weekdays,
       100 * (close - previous_close) / previous_close AS perc_change
FROM all_returns
WHERE date - previous_date > 7"""


def weekday_filled_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stock's close for every weekday, forward-filling missing days."""
    return daily.weekday_filled_closes(Tables(spark, tables_dir).quotes)


WEEKDAY_FILLED_CLOSES_SQL = f"""
WITH {sql.DAILY_CLOSES},
calendar AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_closes
    GROUP BY ticker)
SELECT c.ticker, c.date, q.close, q.date AS quote_date, q.date < c.date AS filled
FROM calendar c ASOF JOIN daily_closes q ON c.ticker = q.ticker AND c.date >= q.date
WHERE isodow(c.date) <= 5"""


def yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute annualized volatility and the best and worst daily returns per stock and year."""
    return risk.yearly_volatility(Tables(spark, tables_dir).quotes)


YEARLY_VOLATILITY_SQL = f"""
WITH {sql.RETURNS}
SELECT ticker, year(date)::INT AS year, count(*) AS n_returns,
       stddev_samp(log_return) * sqrt(252) AS volatility,
       max(log_return) AS best_return, min(log_return) AS worst_return,
       count(*) FILTER (close > previous_close) AS up_days,
       count(*) FILTER (close < previous_close) AS down_days
FROM all_returns
GROUP BY 1, 2"""


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's deepest fall from a peak, and when it recovered."""
    return risk.max_drawdown(Tables(spark, tables_dir).quotes)


MAX_DRAWDOWN_SQL = f"""
WITH {sql.DAILY_CLOSES},
falls AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           100 * (peak - close) / peak AS fall
    FROM daily_closes),
troughs AS (
    FROM falls
    WHERE fall > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1)
SELECT ticker, coalesce(t.fall, 0) AS drawdown, min(d.date) FILTER (d.close = t.peak) AS peak_date,
       t.peak AS peak_close, t.date AS trough_date, t.close AS trough_close,
       min(d.date) FILTER (d.date > t.date AND d.close >= t.peak) AS recovery_date
FROM daily_closes d LEFT JOIN troughs t USING (ticker)
GROUP BY ticker, t.fall, t.peak, t.date, t.close"""


def stock_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stock's yearly beta and correlation with the market."""
    return risk.stock_beta(Tables(spark, tables_dir).quotes)


STOCK_BETA_SQL = f"""
WITH {sql.RETURNS},
paired AS (SELECT *, avg(log_return) OVER (PARTITION BY date) AS market FROM kept_returns)
SELECT ticker, year(date)::INT AS year, count(*) AS n_returns,
       covar_samp(log_return, market) / nullif(var_samp(market), 0) AS beta,
       CASE WHEN min(log_return) < max(log_return) AND min(market) < max(market)
            THEN corr(log_return, market) END AS correlation
FROM paired
GROUP BY 1, 2
HAVING count(*) >= 60"""


def clipped_return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stock's daily volatility after iteratively removing outliers."""
    return risk.compute_clipped_return_stats(Tables(spark, tables_dir).quotes)


def moving_average_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find crossovers between each stock's 50-day and 200-day moving averages of the close."""
    return trend.moving_average_crossings(Tables(spark, tables_dir).quotes)


MOVING_AVERAGE_CROSSINGS_SQL = f"""
WITH {sql.DAILY_CLOSES},
averages AS (
    SELECT *, avg(close) OVER (stock ROWS 49 PRECEDING) AS short_avg,
           avg(close) OVER (stock ROWS 199 PRECEDING) AS long_avg
    FROM daily_closes
    WINDOW stock AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER stock >= 200),
decided AS (
    SELECT *, CASE WHEN short_avg > long_avg THEN 'up' ELSE 'down' END AS direction
    FROM averages
    WHERE abs(short_avg - long_avg) > 1e-9 * long_avg)
SELECT ticker, date, direction, close, short_avg, long_avg
FROM decided
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)"""


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days when a stock's volume exceeds five times its trailing average."""
    return trend.volume_spikes(Tables(spark, tables_dir).quotes)


VOLUME_SPIKES_SQL = """
WITH daily_volumes AS (
    SELECT ticker, date, max(volume) AS volume
    FROM stock_quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume >= 0
    GROUP BY ticker, date)
SELECT *, avg(volume) OVER recent AS baseline, volume / avg(volume) OVER recent AS ratio
FROM daily_volumes
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND baseline > 0
    AND 20 * volume::HUGEINT > 5 * sum(volume) OVER recent"""


def exponential_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index for each stock."""
    return trend.compute_trend_indicators(Tables(spark, tables_dir).quotes)


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count advancers, decliners and new 52-week highs and lows per exchange and day."""
    tables = Tables(spark, tables_dir)
    return market.market_breadth(tables.quotes, tables.listings)


MARKET_BREADTH_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES}, {sql.DAILY_CLOSES},
compared AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous,
           max(close) OVER past_year AS year_high, min(close) OVER past_year AS year_low
    FROM daily_closes
    WINDOW past_year AS (
        PARTITION BY ticker ORDER BY date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)),
counts AS (
    SELECT exchange, date, count(*) AS n_stocks,
           count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners,
           count(*) FILTER (close = previous) AS unchanged,
           count(*) FILTER (close > year_high) AS new_highs,
           count(*) FILTER (close < year_low) AS new_lows
    FROM compared JOIN companies USING (ticker)
    WHERE exchange IS NOT NULL
    GROUP BY exchange, date)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY exchange ORDER BY date))::BIGINT
              AS advance_line
FROM counts"""


def industry_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a chain-linked daily price index per industry."""
    tables = Tables(spark, tables_dir)
    return market.industry_daily_index(tables.quotes, tables.listings)


INDUSTRY_DAILY_INDEX_SQL = f"""
WITH {sql.STORED_INPUTS}, {sql.COMPANIES}, {sql.RETURNS},
links AS (
    SELECT industry, sector, date, count(*) AS n_stocks, sum(close) / sum(previous_close) AS link
    FROM all_returns JOIN companies USING (ticker)
    WHERE {sql.IS_CLASSIFIED}
    GROUP BY industry, sector, date)
SELECT *, 100 * exp(sum(ln(link)) OVER (PARTITION BY industry, sector ORDER BY date)) AS index_level
FROM links"""


def adjusted_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stock's yearly growth in close and adjusted close."""
    return adjustments.adjusted_yearly_growth(Tables(spark, tables_dir).raw_quotes)


ADJUSTED_YEARLY_GROWTH_SQL = f"""
{_WITH_ADJUSTED_DAYS}
SELECT ticker, year(day)::INT AS year, min(day) AS first_date, max(day) AS last_date,
       100 * (arg_max(close, day) - arg_min(close, day)) / arg_min(close, day) AS growth,
       100 * (arg_max(adj_close, day) - arg_min(adj_close, day)) / arg_min(adj_close, day)
           AS adjusted_growth,
       growth * adjusted_growth < 0 AS sign_differs
FROM adjusted_days
GROUP BY 1, 2"""


def suspected_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect likely stock splits from jumps in the ratio of close to adjusted close."""
    return adjustments.suspected_splits(Tables(spark, tables_dir).raw_quotes)


SUSPECTED_SPLITS_SQL = f"""
{_WITH_ADJUSTED_DAYS},
ratios AS (
    SELECT ticker, day, lag(close / adj_close) OVER stock / (close / adj_close) AS split_ratio,
           lag(day) OVER stock AS previous_date, lag(close) OVER stock AS previous_close, close
    FROM adjusted_days
    WINDOW stock AS (PARTITION BY ticker ORDER BY day))
SELECT ticker, day AS date, CASE WHEN split_ratio > 1 THEN 'split' ELSE 'reverse' END AS kind,
       split_ratio, previous_date, previous_close, close
FROM ratios
WHERE split_ratio >= 1.25 OR split_ratio <= 0.8"""


def inferred_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer stock splits in the history from persistent jumps in the close."""
    return adjustments.inferred_splits(Tables(spark, tables_dir).quotes)


INFERRED_SPLITS_SQL = f"""
WITH {sql.DAILY_CLOSES},
ratios AS (
    SELECT unnest([r, 1 / r]) AS split_ratio FROM unnest([1.5, 2, 3, 4, 5, 10, 20]::DOUBLE[]) t(r)),
jumps AS (
    SELECT *, lag(close) OVER stock AS previous_close,
           lag(close, 2) OVER stock / lead(close) OVER stock AS lasting
    FROM daily_closes
    WINDOW stock AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, split_ratio, previous_close, close
FROM jumps JOIN ratios
  ON abs(ln(previous_close / close / split_ratio)) <= 0.08
 AND abs(ln(lasting / split_ratio)) <= 0.16"""


def split_adjusted_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stock's yearly growth before and after adjusting for inferred splits."""
    return adjustments.split_adjusted_growth(Tables(spark, tables_dir).quotes)


SPLIT_ADJUSTED_GROWTH_SQL = f"""
WITH {sql.DAILY_CLOSES},
years AS (
    SELECT ticker, year(date)::INT AS year, min(date) AS first_date, max(date) AS last_date,
           arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
    FROM daily_closes
    GROUP BY 1, 2)
SELECT y.ticker, year, count(split_ratio) AS n_splits,
       100 * (last_close - first_close) / first_close AS growth,
       100 * (last_close * coalesce(product(split_ratio), 1) - first_close) / first_close
           AS adjusted_growth
FROM years y
LEFT JOIN ({INFERRED_SPLITS_SQL}) s
       ON s.ticker = y.ticker AND s.date > first_date AND s.date <= last_date
GROUP BY y.ticker, year, first_close, last_close"""


def breakout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stock's trades from buying at a 50-day high with a 10% trailing stop."""
    return backtests.breakout_trades(Tables(spark, tables_dir).quotes)


def daily_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stock's one-day 99% value at risk (VaR) and a rolling count of breaches."""
    return backtests.value_at_risk(Tables(spark, tables_dir).quotes)


DAILY_VALUE_AT_RISK_SQL = f"""
WITH {sql.DAILY_CLOSES},
losses AS (
    SELECT ticker, date, 100 * (lag(close) OVER days - close) / lag(close) OVER days AS loss
    FROM daily_closes
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
    QUALIFY loss IS NOT NULL),
estimates AS (
    SELECT *, list_reverse_sort(list(loss) OVER earlier)[1:3] AS worst
    FROM losses
    WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 250)
SELECT ticker, date, loss, worst[3] AS var_99, list_avg(worst) AS shortfall,
       loss > worst[3] AS breach,
       count(*) FILTER (loss > worst[3]) OVER (PARTITION BY ticker ORDER BY date ROWS 249 PRECEDING)
           AS recent_breaches
FROM estimates"""
