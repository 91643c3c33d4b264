"""Command-line interface. Each command maps to a job function, and its options to parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from closingbell.plans import (
    feed_reports,
    preparation,
    replicas,
    reports,
    staged_reports,
    store,
)
from closingbell.queries.names import get_named_queries
from closingbell.session import build_session
from closingbell.sources.folders import OutputFolder
from closingbell.sources.stored import read_stored_table
from closingbell.streaming import watchers


def run_query(
    spark: SparkSession, name: str, tables_dir: str, output: str | None = None
) -> None:
    """Run a named query on a folder of Parquet tables; write its result as Parquet or show it."""
    _write_or_show(
        get_named_queries()[name](spark, tables_dir), name, tables_dir, output
    )


def read_table(spark: SparkSession, table_path: str, output: str | None = None) -> None:
    """Show a versioned table, such as a live report, or write it as plain Parquet to `snapshot`."""
    _write_or_show(read_stored_table(spark, table_path), "snapshot", table_path, output)


def _write_or_show(
    df: DataFrame, name: str, source_path: str, output: str | None
) -> None:
    if output:
        OutputFolder(df.sparkSession, output, [source_path]).publish(df, name)
    else:
        df.show()


COMMANDS: dict[str, Callable[..., object]] = {
    "validate": preparation.validate_download,
    "adjust": preparation.adjust_quote_files,
    "repair-names": preparation.repair_listing_files,
    "prepare": preparation.prepare_download,
    "stock-report": reports.stock_report,
    "industry-report": reports.industry_report,
    "reports-from-download": reports.reports_from_download,
    "audited-reports": feed_reports.reports_with_line_audit,
    "stock-tables": staged_reports.stock_report_tables,
    "industry-tables": staged_reports.industry_report_tables,
    "split-feed": feed_reports.split_feed,
    "recover-feed": feed_reports.recover_feed,
    "feed-stock-report": feed_reports.stock_report_from_feed,
    "feed-summary": feed_reports.summarise_feed,
    "feed-industry-report": feed_reports.industry_report_from_feed,
    "summary-industry-report": feed_reports.industry_report_from_summary,
    "replicas": replicas.write_replicas,
    "create-store": store.create_store,
    "merge-download": store.merge_download,
    "apply-updates": store.apply_updates,
    "update-listings": store.update_listings,
    "compact": store.compact,
    "export-history": store.export_history,
    "compare-replicas": store.compare_replicas,
    "watch-raw-quotes": watchers.watch_raw_quotes,
    "watch-feed": watchers.watch_feed,
    "watch-stock-report": watchers.watch_stock_report,
    "watch-industry-report": watchers.watch_industry_report,
    "watch-latest-quotes": watchers.watch_latest_quotes,
    "watch-update-activity": watchers.watch_update_activity,
    "watch-revisions": watchers.watch_revisions,
    "read-table": read_table,
    "query": run_query,
}

# Maps each job parameter exposed by the CLI to its flag and argparse settings.
_OPTIONS = {
    "listings_path": ("--listings", {"help": "file or folder of listings"}),
    "quotes_path": ("--quotes", {"help": "file or folder of quotes"}),
    "paths": ("--feed", {"nargs": "+", "help": "files or folders of mixed feed lines"}),
    "summary_path": ("--summary", {"help": "the summary that feed-summary wrote"}),
    "updates_path": ("--updates", {"help": "Parquet file or folder of updates"}),
    "inbox": ("--inbox", {"help": "folder in which files arrive"}),
    "tables_dir": ("--tables", {"help": "folder of Parquet tables"}),
    "table_path": ("--table", {"help": "folder of a versioned table"}),
    "name": ("--name", {"choices": list(get_named_queries()), "metavar": "QUERY"}),
    "store": (
        "--store",
        {"help": "folder of the stored history, listings and reports"},
    ),
    "output": ("--output", {"help": "folder for the results"}),
    "delivery": (
        "--delivery",
        {"help": "a name for this delivery's quarantine, such as its date"},
    ),
    "database": ("--database", {"help": "catalog database (default: %(default)s)"}),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "keep the steps already finished"},
    ),
    "from_step": ("--from-step", {"help": "run this step and those after it again"}),
    "ties": (
        "--ties",
        {"choices": ["first", "all"], "help": "which tied leaders to name"},
    ),
    "keep_unlisted": (
        "--keep-unlisted",
        {"action": "store_true", "help": "report all tickers"},
    ),
    "allow_leap_day": (
        "--no-leap-day",
        {"action": "store_false", "help": "reject 29 February"},
    ),
    "multiline": (
        "--multiline",
        {"action": "store_true", "help": "allow quoted line breaks"},
    ),
    "factors": (
        "--factors",
        {"nargs": "+", "type": float, "help": "sizes (default: %(default)s)"},
    ),
    "seed": (
        "--seed",
        {"type": int, "help": "seed of the draws (default: %(default)s)"},
    ),
    "year": ("--year", {"type": int, "help": "replace this year alone"}),
    "every": ("--every", {"help": "keep running at this interval, such as '1 minute'"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "closingbell", description="Spark jobs on daily stock quotes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_summary(job), description=inspect.getdoc(job)
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                flag, settings = _OPTIONS[name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    dest=name,
                    required=required,
                    default=parameter.default,
                    **settings,
                )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {_summary(query)}")
    else:
        spark = SparkSession.getActiveSession() or build_session(
            f"closingbell {command}"
        )
        COMMANDS[command](spark, **options)


def _summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]
