"""Run the streaming jobs on files arriving in an input directory.

Each function resumes from the checkpoint in its output directory. It processes all available files
and returns, or keeps running if `every` specifies a trigger interval. Malformed lines from streamed
delimited files are written to `malformed/lines`, and those from lookup files to `malformed_lookup`.
"""

from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.sources.arrivals import read_file_stream, read_line_stream
from closingbell.sources.delimited import CURATED_SEPARATOR, RAW_SEPARATOR, intake
from closingbell.sources.folders import OutputFolder
from closingbell.sources.scratch import stash
from closingbell.streaming.ingest import FeedIngest, MalformedLinesJob, QuotePreparation
from closingbell.streaming.job import StreamJob
from closingbell.streaming.reports import LiveIndustryReport, LiveStockReport
from closingbell.streaming.updates import (
    LatestQuoteBoard,
    RevisionAlerts,
    UpdateActivity,
)


def watch_raw_quotes(
    spark: SparkSession,
    listings_path: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> None:
    """Validate incoming raw quote files against a raw listing file."""
    listings = _load_lookup_table(
        spark, listings_path, schemas.LISTINGS, RAW_SEPARATOR, output
    )
    job = QuotePreparation(spark, output, listings)
    _run_delimited_streams(job, inbox, schemas.RAW_QUOTES, RAW_SEPARATOR, every)


def watch_feed(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Ingest incoming feed files into listing, quote and reject tables."""
    FeedIngest(spark, output).start(
        read_line_stream(spark, inbox), every
    ).awaitTermination()


def watch_stock_report(
    spark: SparkSession,
    listings_path: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> None:
    """Incrementally update the stock report from incoming curated quote files."""
    listings = _load_lookup_table(
        spark, listings_path, schemas.LISTINGS, CURATED_SEPARATOR, output
    )
    job = LiveStockReport(spark, output, listings)
    _run_delimited_streams(job, inbox, schemas.QUOTES, CURATED_SEPARATOR, every)


def watch_industry_report(
    spark: SparkSession,
    listings_path: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> None:
    """Incrementally update the industry report from incoming curated quote files."""
    listings = _load_lookup_table(
        spark, listings_path, schemas.LISTINGS, CURATED_SEPARATOR, output
    )
    job = LiveIndustryReport(spark, output, listings)
    _run_delimited_streams(job, inbox, schemas.QUOTES, CURATED_SEPARATOR, every)


def watch_latest_quotes(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain the latest quotes table from incoming Parquet files of update messages."""
    updates = read_file_stream(spark, inbox, schemas.QUOTE_UPDATES)
    LatestQuoteBoard(spark, output).start(updates, every).awaitTermination()


def watch_update_activity(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> None:
    """Maintain hourly counts of the update messages in incoming Parquet files."""
    updates = read_file_stream(spark, inbox, schemas.QUOTE_UPDATES)
    UpdateActivity(spark, output).start(updates, every).awaitTermination()


def watch_revisions(
    spark: SparkSession,
    quotes_path: str,
    inbox: str,
    output: str,
    every: str | None = None,
) -> None:
    """Raise alerts for incoming updates that revise the closing prices in curated quote files."""
    history = _load_lookup_table(
        spark, quotes_path, schemas.QUOTES, CURATED_SEPARATOR, output
    )
    updates = read_file_stream(spark, inbox, schemas.QUOTE_UPDATES)
    RevisionAlerts(spark, output, history).start(updates, every).awaitTermination()


def _load_lookup_table(
    spark: SparkSession, path: str, schema: StructType, sep: str, output: str
) -> DataFrame:
    """Parse delimited lookup files once and materialize the result for reuse across batches."""
    folder = OutputFolder(spark, output, [path])
    with intake(spark, [(path, schema)], sep, folder, name="malformed_lookup") as [
        lookup_df
    ]:
        return stash(lookup_df)


def _run_delimited_streams(
    job: StreamJob, inbox: str, schema: StructType, sep: str, every: str | None
) -> None:
    """Run a job on the rows of incoming files, and a second query on their malformed lines.

    If either streaming query fails, stop the other and re-raise the error.
    """
    malformed_job = MalformedLinesJob(
        job.spark, job.folder.claim("malformed"), schema, sep
    )
    queries = [
        job.start(read_file_stream(job.spark, inbox, schema, sep), every),
        malformed_job.start(read_line_stream(job.spark, inbox), every),
    ]
    with ThreadPoolExecutor(len(queries)) as pool:
        try:
            futures = [pool.submit(query.awaitTermination) for query in queries]
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()
        finally:
            for query in queries:
                query.stop()
