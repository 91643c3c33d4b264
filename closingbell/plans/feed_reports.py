"""Build the yearly reports as text from feed files that mix listing lines and quote lines.

Malformed lines do not fail a job: each report job writes them to `malformed` with their source
file, line number and rejection reason.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from closingbell import schemas
from closingbell.concurrency import alongside, run_concurrently
from closingbell.operators import feed, industry, layouts, yearly
from closingbell.plans.reports import write_both_reports, write_report
from closingbell.sources.delimited import publish_csv, read_curated_csv
from closingbell.sources.feed import read_data_lines
from closingbell.sources.folders import OutputFolder, SharedPath
from closingbell.sources.lines import add_line_ids, read_lines, renumbered
from closingbell.sources.scratch import stashed


def split_feed(
    spark: SparkSession, paths: Sequence[str], output: str
) -> feed.FeedRecords:
    """Write the feed's listings, quotes and malformed lines as typed datasets under `records`."""
    with read_data_lines(spark, paths) as lines:
        return write_records(lines, OutputFolder(spark, output, paths))


def write_records(lines: DataFrame, folder: OutputFolder) -> feed.FeedRecords:
    """Parse lines in one pass into Parquet partitioned by `kind`; return listings and quotes."""
    return feed.route_records(
        folder.publish(feed.parse_lines(lines), "records", ["kind"])
    )


def recover_feed(spark: SparkSession, paths: Sequence[str], output: str) -> DataFrame:
    """Recover the feed's quote lines that are malformed only because they were never prepared."""
    with read_data_lines(spark, paths) as lines:
        return write_recovered(lines, OutputFolder(spark, output, paths))


def write_recovered(lines: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write repaired quotes to `recovered` as curated files, and other bad lines to `quarantine`.

    Return the `attempts` dataset, which records the recovery outcome of every malformed line.
    """
    malformed = feed.get_malformed_records(feed.parse_lines(lines))
    attempts = folder.publish(feed.recover_quotes(malformed), "attempts")
    quotes = attempts.filter("recovered").select(*schemas.QUOTES.names)
    unrecovered = attempts.filter(~col("recovered")).select(*malformed.columns)
    run_concurrently(
        lines.sparkSession,
        lambda: publish_csv(quotes, folder, "recovered"),
        lambda: publish_csv(unrecovered, folder, "quarantine"),
    )
    return attempts


def reports_with_line_audit(
    spark: SparkSession, listings_path: str, quotes_path: str, output: str
) -> DataFrame:
    """Write both reports from files as delivered, plus an `audit` of each input line's outcome.

    Rejected lines are also written to `quarantine`. Return the audit.
    """
    folder = OutputFolder(spark, output, [listings_path, quotes_path])
    listings, quotes = (
        read_lines(spark, [path]).withColumn("width", lit(len(schema)))
        for path, schema in (
            (listings_path, schemas.LISTINGS),
            (quotes_path, schemas.QUOTES),
        )
    )
    with (
        stashed(spark, add_line_ids(listings.unionByName(quotes))) as lines,
        renumbered(lines, lines) as lines,
        stashed(
            spark, feed.parse_lines(lines, col("width"), decimal_volumes=True), ["kind"]
        ) as parsed,
    ):
        records = feed.route_records(parsed)
        audit, _ = run_concurrently(
            spark,
            lambda: folder.publish(feed.audit_lines(parsed), "audit"),
            lambda: write_both_reports(records.quotes, records.listings, folder),
        )
    rejected = audit.filter(isnotnull("rejected_text")).withColumnRenamed(
        "outcome", "reason"
    )
    publish_csv(rejected.drop("ticker", "year", "volume"), folder, "quarantine")
    return audit


def stock_report_from_feed(
    spark: SparkSession, paths: Sequence[str], output: str
) -> DataFrame:
    """Write `stock_report` as ", "-delimited text. Unlisted tickers are kept, without a name."""
    folder = OutputFolder(spark, output, paths)
    with _ingest_feed_records(spark, paths, folder) as (listings, quotes):
        report = yearly.stock_yearly_report(quotes, listings, how="left")
        return write_report(report, folder, "stock_report", layouts.STOCK_TEXT_LAYOUT)


def summarise_feed(spark: SparkSession, paths: Sequence[str], output: str) -> DataFrame:
    """First pass of the industry report: write the `summary` per listed stock and year."""
    folder = OutputFolder(spark, output, paths)
    with _ingest_feed_records(spark, paths, folder) as (listings, quotes):
        summary = industry.ticker_year_summary(quotes, listings)
        return write_report(summary, folder, "summary", layouts.SUMMARY_TEXT_LAYOUT)


def industry_report_from_summary(
    spark: SparkSession, summary_path: str, output: str
) -> DataFrame:
    """Second pass: write `industry_report` using only the stored summary."""
    folder = OutputFolder(spark, output, [summary_path])
    summary = read_curated_csv(spark, summary_path, schemas.TICKER_YEAR_SUMMARY)
    report = industry.build_industry_report_from_summary(summary)
    written = write_report(
        report, folder, "industry_report", layouts.INDUSTRY_TEXT_LAYOUT
    )
    return written.toDF(*layouts.INDUSTRY_TEXT_LAYOUT.columns)


def industry_report_from_feed(
    spark: SparkSession, paths: Sequence[str], output: str, *, resume: bool = False
) -> DataFrame:
    """Run both passes. With `resume`, a complete summary is reused and the feed is not read."""
    summary_path = SharedPath(spark, output) / "summary"
    if not (resume and summary_path.is_complete()):
        summarise_feed(spark, paths, output)
    return industry_report_from_summary(spark, summary_path.uri, output)


@contextmanager
def _ingest_feed_records(
    spark: SparkSession, paths: Sequence[str], folder: OutputFolder
) -> Iterator[feed.FeedRecords]:
    """Parse the feed once, write bad lines to `malformed`, and yield the valid records."""
    with (
        read_data_lines(spark, paths) as lines,
        stashed(spark, feed.parse_lines(lines), partition_by=["kind"]) as parsed,
        alongside(
            spark,
            lambda: publish_csv(
                feed.get_malformed_records(parsed), folder, "malformed"
            ),
        ),
    ):
        yield feed.route_records(parsed)
