"""Queries over the feed archive, a set of text files with mixed record types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closingbell.operators import feed
from closingbell.plans import feed_reports
from closingbell.queries import shared_sql as sql
from closingbell.schemas import QUOTES
from closingbell.sources.exports import export_feed_files
from closingbell.sources.folders import OutputFolder
from closingbell.sources.scratch import create_scratch_path
from closingbell.sources.tables import Tables

_NUMBER = r"'-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?'"
_INTEGER = "'-?[0-9]{1,18}'"
_DATE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"

_FIELDS = """
    CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+') THEN [
        nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] END"""
_BAD_COLUMN = f"""
    CASE WHEN len(f) = 8 THEN CASE
        WHEN NOT regexp_full_match(f[2], {_NUMBER}) THEN 'open'
        WHEN NOT regexp_full_match(f[3], {_NUMBER}) THEN 'close'
        WHEN NOT regexp_full_match(f[4], {_NUMBER}) THEN 'low'
        WHEN NOT regexp_full_match(f[5], {_NUMBER}) THEN 'high'
        WHEN NOT regexp_full_match(f[6], {_INTEGER}) THEN 'volume'
        WHEN NOT regexp_full_match(f[7], {_DATE}) THEN 'date'
        WHEN f[7] IS NOT NULL AND try_cast(f[7] AS DATE) IS NULL THEN 'date'
        WHEN NOT regexp_full_match(f[8], '[0-9]{{4}}') THEN 'year' END END"""
_WITH_WHOLE_VOLUME = (
    r"f[1:5] || [regexp_replace(f[6], '^(-?[0-9]+)\.0+$', '\1')] || f[7:]"
)

SORTED_LINES = f"""
split_lines AS (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(10) || chr(13)) AS line,
           line IN ('ticker;exchange;name;sector;industry',
                    'ticker;open;close;low;high;volume;date;year') AS is_header,
           {_FIELDS} AS f
    FROM feed_lines),
sorted_lines AS (
    SELECT *, {_BAD_COLUMN} AS bad_column,
           CASE WHEN is_header THEN 'header'
                WHEN line = '' THEN 'blank'
                WHEN f IS NULL THEN 'bad_quoting'
                WHEN len(f) = 5 THEN 'listing'
                WHEN len(f) <> 8 THEN 'field_count'
                WHEN bad_column IS NULL THEN 'quote'
                ELSE 'bad_value' END AS kind
    FROM split_lines),
listings AS (
    SELECT line_id, kind, f[1] AS ticker, f[2] AS exchange, f[3] AS name,
           f[4] AS sector, f[5] AS industry
    FROM sorted_lines
    WHERE kind = 'listing'),
quotes AS (
    SELECT line_id, kind, f[1] AS ticker, f[2]::DOUBLE AS open, f[3]::DOUBLE AS close,
           f[4]::DOUBLE AS low, f[5]::DOUBLE AS high, f[6]::BIGINT AS volume,
           f[7]::DATE AS date, f[8]::INT AS year
    FROM sorted_lines
    WHERE kind = 'quote')"""


def route_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed into typed listings and quotes, and return their union tagged by `kind`."""
    lines = Tables(spark, tables_dir).feed_lines
    records = feed_reports.write_records(
        lines, OutputFolder(spark, create_scratch_path(spark))
    )
    listings, quotes = (
        df.select("line_id", lit(kind).alias("kind"), *df.drop("line_id").columns)
        for kind, df in zip(("listing", "quote"), records)
    )
    return listings.unionByName(quotes, allowMissingColumns=True)


ROUTE_FEED_RECORDS_SQL = (
    f"WITH {SORTED_LINES} FROM listings UNION ALL BY NAME FROM quotes"
)


def malformed_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the malformed feed lines, each with its rejection reason."""
    return feed.get_malformed_records(
        feed.parse_lines(Tables(spark, tables_dir).feed_lines)
    )


MALFORMED_FEED_LINES_SQL = f"""
WITH {SORTED_LINES}
SELECT line_id, file_name, line_text, kind AS reason,
       CASE WHEN kind <> 'blank' THEN len(f)::INT END AS n_fields, bad_column
FROM sorted_lines
WHERE kind NOT IN ('header', 'listing', 'quote')"""


def infer_feed_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the data type of each column in each file from all of its values."""
    return feed.infer_field_types(Tables(spark, tables_dir).feed_lines)


INFER_FEED_FIELD_TYPES_SQL = f"""
WITH {SORTED_LINES},
fields AS (
    SELECT file_name, len(f)::INT AS n_fields, generate_subscripts(f, 1)::INT AS position,
           unnest(f) AS x
    FROM split_lines
    WHERE NOT is_header AND len(f) IN (5, 8)),
fits AS (
    SELECT *, CASE WHEN x IS NULL THEN NULL
                   WHEN regexp_full_match(x, {_INTEGER}) THEN 'integer'
                   WHEN regexp_full_match(x, {_NUMBER}) THEN 'number'
                   WHEN regexp_full_match(x, {_DATE}) AND try_cast(x AS DATE) IS NOT NULL
                       THEN 'date'
                   ELSE 'text' END AS fit
    FROM fields)
SELECT file_name, n_fields, position,
       CASE WHEN bool_and(fit = 'integer') THEN 'bigint'
            WHEN bool_and(fit IN ('integer', 'number')) THEN 'double'
            WHEN bool_and(fit = 'date') THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (fit IS NULL) AS n_null, count(*) FILTER (fit = 'integer') AS n_integer,
       count(*) FILTER (fit = 'number') AS n_number, count(*) FILTER (fit = 'date') AS n_date,
       count(*) FILTER (fit = 'text') AS n_text
FROM fits
GROUP BY file_name, n_fields, position"""


def stock_report_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the yearly stock report in text format from the feed, including unlisted tickers."""
    with export_feed_files(Tables(spark, tables_dir).feed_lines) as files:
        return feed_reports.stock_report_from_feed(
            spark, files, create_scratch_path(spark)
        )


STOCK_REPORT_FROM_FEED_SQL = f"""
WITH {SORTED_LINES}, {sql.COMPANIES}, {sql.STOCK_YEARS}
SELECT ticker, name, year, growth AS perc_diff, min_price AS low, max_price AS high, avg_volume
FROM stock_years LEFT JOIN companies USING (ticker)"""


def ticker_year_summary_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the summary per stock and year written by the first pass over the feed."""
    with export_feed_files(Tables(spark, tables_dir).feed_lines) as files:
        return feed_reports.summarise_feed(spark, files, create_scratch_path(spark))


TICKER_YEAR_SUMMARY_FROM_FEED_SQL = f"WITH {SORTED_LINES}, {sql.SUMMARY} FROM summary"


def industry_report_two_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the industry report from the feed in two passes, via an intermediate summary."""
    with export_feed_files(Tables(spark, tables_dir).feed_lines) as files:
        return feed_reports.industry_report_from_feed(
            spark, files, create_scratch_path(spark)
        )


INDUSTRY_REPORT_TWO_PASS_SQL = (
    f"WITH {SORTED_LINES}, {sql.INDUSTRY_REPORT} FROM industry_report"
)


def recover_malformed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try to repair each malformed line, returning the outcome and any recovered quote."""
    lines = Tables(spark, tables_dir).feed_lines
    attempts = feed_reports.write_recovered(
        lines, OutputFolder(spark, create_scratch_path(spark))
    )
    return attempts.select("line_id", "recovered", "repairs", *QUOTES.names)


RECOVER_MALFORMED_QUOTES_SQL = f"""
WITH {SORTED_LINES},
separated AS (
    SELECT line_id, NOT contains(s.line, ';') AS commas,
           CASE WHEN commas THEN replace(s.line, ',', ';') ELSE s.line END AS line
    FROM sorted_lines s
    WHERE kind NOT IN ('header', 'listing', 'quote')),
laid_out AS (
    SELECT *, regexp_full_match(g[8], {_DATE}) AND try_cast(g[8] AS DATE) IS NOT NULL AS is_raw,
           CASE WHEN is_raw THEN g[1:3] || g[5:8] || [g[8][1:4]] ELSE g END AS f
    FROM (SELECT *, {_FIELDS} AS g FROM separated)
    WHERE len(g) = 8),
repaired AS (
    FROM (SELECT * REPLACE ({_WITH_WHOLE_VOLUME} AS f), f[6] AS given_volume FROM laid_out)
    WHERE {_BAD_COLUMN} IS NULL)
SELECT line_id, f IS NOT NULL AS recovered,
       nullif(concat_ws(',', if(r.commas, 'separator', NULL), if(is_raw, 'layout', NULL),
                        if(f[6] <> given_volume, 'volume', NULL)), '') AS repairs,
       f[1] AS ticker, f[2]::DOUBLE AS open, f[3]::DOUBLE AS close, f[4]::DOUBLE AS low,
       f[5]::DOUBLE AS high, f[6]::BIGINT AS volume, f[7]::DATE AS date, f[8]::INT AS year
FROM separated LEFT JOIN repaired r USING (line_id)"""


def reports_with_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both reports on the feed files and return the audit outcome of every input line."""
    lines = Tables(spark, tables_dir).feed_lines
    is_listings = col("file_name").startswith("listings")
    with export_feed_files(
        lines.filter(is_listings), lines.filter(~is_listings)
    ) as files:
        return feed_reports.reports_with_line_audit(
            spark, *files, create_scratch_path(spark)
        )


REPORTS_WITH_LINE_AUDIT_SQL = f"""
WITH {SORTED_LINES},
judged AS (
    SELECT *, CASE WHEN kind IN ('header', 'blank', 'bad_quoting') THEN kind
                   WHEN n <> if(file_name LIKE 'listings%', 5, 8) THEN 'field_count'
                   WHEN n = 5 THEN 'listing'
                   WHEN {_BAD_COLUMN} IS NOT NULL THEN 'bad_value' END AS fate,
           CASE WHEN fate IS NULL THEN f END AS q
    FROM (SELECT * REPLACE ({_WITH_WHOLE_VOLUME} AS f), len(s.f) AS n FROM sorted_lines s)),
companies AS (
    SELECT DISTINCT ON (f[1]) f[1] AS listed,
           f[4] NOT IN ('N/A', 'Sector:None', 'Industry:None')
               AND f[5] NOT IN ('N/A', 'Sector:None', 'Industry:None') AS classified
    FROM judged
    WHERE fate = 'listing'
    ORDER BY f[1], f[3] DESC NULLS LAST, f[4] DESC NULLS LAST, f[5] DESC NULLS LAST)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
       CASE WHEN fate IS NOT NULL THEN fate
            WHEN q[1] IS NULL OR q[8] IS NULL THEN 'no_key'
            WHEN listed IS NULL THEN 'unlisted'
            WHEN classified THEN 'used'
            ELSE 'unclassified' END AS outcome,
       q[1] AS ticker, q[8]::INT AS year, q[6]::BIGINT AS volume,
       CASE WHEN fate NOT IN ('header', 'listing') THEN line END AS rejected_text
FROM judged LEFT JOIN companies ON listed = q[1]"""
