"""Common table expressions (CTEs) and SQL fragments shared by multiple queries."""

IS_CLASSIFIED = """
    sector NOT IN ('', 'N/A', 'Sector:None', 'Industry:None')
    AND industry NOT IN ('', 'N/A', 'Sector:None', 'Industry:None')"""

LABELLED_CLASSIFICATION = """
    CASE WHEN sector NOT IN ('', 'N/A', 'Sector:None', 'Industry:None')
         THEN sector ELSE 'Sector:None' END AS sector,
    CASE WHEN industry NOT IN ('', 'N/A', 'Sector:None', 'Industry:None')
         THEN industry ELSE 'Industry:None' END AS industry"""

# Input CTEs `listings`, `quotes` and `raw`, either as stored or as read back from delimited files.
STORED_INPUTS = """
listings AS (FROM stock_listings),
quotes AS (FROM stock_quotes),
raw AS (FROM raw_quotes)"""

LISTING_FILES = """
listings AS (
    SELECT nullif(ticker, '') AS ticker, nullif(exchange, '') AS exchange,
           nullif(name, '') AS name, nullif(sector, '') AS sector, nullif(industry, '') AS industry
    FROM stock_listings)"""

RAW_FILES = """
raw AS (
    SELECT * REPLACE (nullif(ticker, '') AS ticker, nullif(date, '') AS date) FROM raw_quotes)"""

CURATED_FILES = f"""{LISTING_FILES},
quotes AS (SELECT * REPLACE (nullif(ticker, '') AS ticker) FROM stock_quotes)"""

COMPANIES = """
companies AS (
    FROM listings
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker
        ORDER BY name DESC NULLS LAST, sector DESC NULLS LAST,
                 industry DESC NULLS LAST, exchange DESC NULLS LAST) = 1)"""

DATED_RAW = """
dated_raw AS (
    SELECT *, regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS well_formed,
           CASE WHEN well_formed THEN try_cast(date AS DATE) END AS day
    FROM raw)"""

VALIDATED_RAW = f"""{DATED_RAW},
checked AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM listings WHERE listings.ticker = dated_raw.ticker)
            THEN 'unknown_ticker'
        WHEN well_formed IS NOT TRUE THEN 'bad_format'
        WHEN try_cast(split_part(date, '-', 2) AS INT) NOT BETWEEN 1 AND 12 THEN 'bad_month'
        WHEN day IS NULL THEN 'bad_day' END AS reason
    FROM dated_raw),
curated AS (
    SELECT ticker, open, close, low, high, volume, day AS date, year(day)::INT AS year
    FROM checked
    WHERE reason IS NULL)"""

YEARLY_METRICS = """
    first(close ORDER BY date, close)
        FILTER (date IS NOT NULL AND close IS NOT NULL) AS first_close,
    first(close ORDER BY date DESC, close)
        FILTER (date IS NOT NULL AND close IS NOT NULL) AS last_close,
    max(date) FILTER (close IS NOT NULL) AS last_close_date,
    100 * (last_close - first_close) / nullif(first_close, 0) AS growth,
    min(low) AS min_price, max(high) AS max_price,
    avg(volume) AS avg_volume, sum(volume)::BIGINT AS volume"""

STOCK_YEARS = f"""
stock_years AS (
    SELECT ticker, year, {YEARLY_METRICS}
    FROM quotes
    WHERE ticker IS NOT NULL AND year IS NOT NULL
    GROUP BY ticker, year)"""

STOCK_REPORT = f"""{COMPANIES}, {STOCK_YEARS},
stock_report AS (
    SELECT ticker, name, year, growth AS perc_dif, min_price, max_price, avg_volume
    FROM stock_years JOIN companies USING (ticker))"""

CLASSIFIED_STOCK_YEARS = f"""{COMPANIES}, {STOCK_YEARS},
members AS (FROM stock_years JOIN companies USING (ticker) WHERE {IS_CLASSIFIED})"""

WEIGHTED_GROWTH = (
    "100 * (sum(last_close) - sum(first_close)) / nullif(sum(first_close), 0)"
)

INDUSTRY_REPORT = f"""{CLASSIFIED_STOCK_YEARS},
industry_report AS (
    SELECT industry, sector, year, {WEIGHTED_GROWTH} AS industry_growth,
           first(ticker ORDER BY growth DESC, ticker)
               FILTER (growth IS NOT NULL) AS best_grown_stock,
           max(growth) AS stock_growth,
           first(ticker ORDER BY volume DESC, ticker)
               FILTER (volume IS NOT NULL) AS best_volume_stock,
           max(volume) AS volume
    FROM members
    GROUP BY industry, sector, year)"""

SUMMARY = f"""{COMPANIES}, {STOCK_YEARS},
labelled AS (SELECT ticker, {LABELLED_CLASSIFICATION} FROM companies),
summary AS (
    SELECT industry, sector, year, ticker,
           first_close AS first_close_price, last_close AS last_close_price, volume
    FROM stock_years JOIN labelled USING (ticker))"""

LATEST_UPDATES = """
newest_updates AS (
    FROM quote_updates
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY update_id DESC) = 1)"""

DAILY_CLOSES = """
daily_closes AS (
    SELECT ticker, date, min(close) AS close
    FROM stock_quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0
    GROUP BY ticker, date)"""

RETURNS = f"""{DAILY_CLOSES},
all_returns AS (
    SELECT *, lag(date) OVER stock AS previous_date, lag(close) OVER stock AS previous_close,
           ln(close / lag(close) OVER stock) AS log_return
    FROM daily_closes
    WINDOW stock AS (PARTITION BY ticker ORDER BY date)
    QUALIFY previous_close IS NOT NULL),
kept_returns AS (FROM all_returns WHERE abs(log_return) <= 0.25)"""
