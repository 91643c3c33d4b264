"""Build the yearly stock and industry reports from listing and quote files.

Malformed lines do not fail a job. They are written to `malformed` in the output folder, or logged
if there is no output folder.
"""

from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.concurrency import run_concurrently
from closingbell.operators import industry, layouts, yearly
from closingbell.operators.industry import TieStrategy
from closingbell.operators.layouts import ReportLayout
from closingbell.plans.preparation import prepare_download
from closingbell.sources.delimited import CURATED_SEPARATOR, intake, publish_csv
from closingbell.sources.folders import OutputFolder
from closingbell.sources.scratch import stash, stashed


class Reports(NamedTuple):
    """The yearly stock and industry reports."""

    stocks: DataFrame
    industries: DataFrame


def write_report(
    report: DataFrame, folder: OutputFolder, name: str, layout: ReportLayout
) -> DataFrame:
    """Write a report in `layout` as delimited text with a header, and return it as read back."""
    formatted = layouts.apply_report_layout(report, layout)
    return publish_csv(formatted, folder, name, layout.separator)


def stock_report(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str | None = None,
    *,
    keep_unlisted: bool = False,
    layout: ReportLayout = layouts.STOCK_TABLE_LAYOUT,
    multiline: bool = False,
) -> DataFrame:
    """Build the sorted stock report, show a preview and write the report to `output` if given."""
    folder = (
        OutputFolder(spark, output, [listings_path, quotes_path]) if output else None
    )
    with _ingest_curated_files(
        spark, listings_path, quotes_path, folder, multiline
    ) as inputs:
        report = yearly.stock_yearly_report(
            *inputs, how="left" if keep_unlisted else "inner"
        )
        report = _sort_and_show(report, schemas.STOCK_YEAR_KEYS)
    if folder:
        write_report(report, folder, "stock_report", layout)
    return report


def industry_report(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str | None = None,
    *,
    ties: TieStrategy = "first",
    layout: ReportLayout = layouts.INDUSTRY_TABLE_LAYOUT,
    multiline: bool = False,
) -> DataFrame:
    """Build the sorted industry report, show a preview and write it to `output` if given."""
    folder = (
        OutputFolder(spark, output, [listings_path, quotes_path]) if output else None
    )
    with _ingest_curated_files(
        spark, listings_path, quotes_path, folder, multiline
    ) as inputs:
        report = industry.industry_yearly_report(*inputs, ties)
        report = _sort_and_show(report, schemas.INDUSTRY_YEAR_KEYS)
    if folder:
        write_report(report, folder, "industry_report", layout)
    return report


def reports_from_download(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    output: str,
    multiline: bool = False,
) -> Reports:
    """Prepare a raw download, then write both reports from one scan of the curated quotes."""
    quotes, listings, _ = prepare_download(
        spark, listings_path, quotes_path, output, multiline
    )
    folder = OutputFolder(spark, output, [listings_path, quotes_path])
    return write_both_reports(quotes, listings, folder)


def write_both_reports(
    quotes: DataFrame, listings: DataFrame, folder: OutputFolder
) -> Reports:
    """Write `stock_report` and `industry_report` from one scan of the quotes."""
    spark = quotes.sparkSession
    with stashed(spark, yearly.aggregate_stock_years(quotes)) as stock_years:
        stocks = yearly.build_stock_report_from_years(stock_years, listings)
        summary = industry.build_summary_from_stock_years(stock_years, listings)
        industries = industry.build_industry_report_from_summary(summary)
        written = run_concurrently(
            spark,
            lambda: write_report(
                stocks, folder, "stock_report", layouts.STOCK_TABLE_LAYOUT
            ),
            lambda: write_report(
                industries, folder, "industry_report", layouts.INDUSTRY_TABLE_LAYOUT
            ),
        )
    return Reports(*written)


def _ingest_curated_files(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    folder: OutputFolder | None,
    multiline: bool,
) -> AbstractContextManager[list[DataFrame]]:
    inputs = [(quotes_path, schemas.QUOTES), (listings_path, schemas.LISTINGS)]
    return intake(spark, inputs, CURATED_SEPARATOR, folder, multiline)


def _sort_and_show(report: DataFrame, sort_keys: tuple[str, ...]) -> DataFrame:
    """Show a preview and return the sorted report.

    The report is materialized first, so previewing, sorting and writing scan the quotes only once.
    """
    materialized = stash(report)
    layouts.preview(materialized, sort_keys).show(layouts.PREVIEW_ROWS)
    return layouts.sort_report(materialized, sort_keys)
