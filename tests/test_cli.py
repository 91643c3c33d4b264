"""End-to-end tests for the CLI."""

import inspect

import pyarrow.parquet as pq
import pytest

from closingbell import cli, schemas
from closingbell.plans.maintenance import ReportStore
from closingbell.streaming.ingest import FeedIngest
from tests import worked_example as example
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_date,
    listing,
    update,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

RAW_QUOTES_CSV = ",".join(schemas.RAW_QUOTES.names) + "\nQ,4,4,4,4,4,100,2024-1-2\n"


def run_cli(command: str, **options) -> None:
    cli.main([command, *(f"--{name}={value}" for name, value in options.items())])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_required_option_count_matches_job_signature(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])

    _, *parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required = capsys.readouterr().err.partition("required:")[2]
    assert required.count("--") == sum(
        param.default is param.empty for param in parameters
    )


def test_help_exits_and_queries_are_listed(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    run_cli("queries")
    assert "max_drawdown: Each stock's deepest fall" in capsys.readouterr().out


def test_industry_report_runs_from_csv_files(tmp_path):
    listings_path, quotes_path = example.write_files(tmp_path)
    run_cli(
        "industry-report", listings=listings_path, quotes=quotes_path, output=tmp_path
    )
    assert (
        read_output_lines(tmp_path / "industry_report")[-1] == "OIL;ENERGY;2020;;;;Z;0"
    )


def test_named_query_writes_parquet(spark, dirty_tables, tmp_path):
    run_cli("query", name="distinct_tickers", tables=dirty_tables, output=tmp_path)
    assert ("TWIN",) in spark.read.parquet(f"{tmp_path}/distinct_tickers").collect()


def test_daily_store_workflow_end_to_end(spark, tmp_path):
    listings_path, quotes_path = example.write_files(tmp_path)
    store_dir = tmp_path / "store"
    download_path = tmp_path / "download.csv"
    download_path.write_text(RAW_QUOTES_CSV)
    quote_update = update(1, "Q", "2024-01-03", 5.0)
    listing_update = (1, parse_date("2024-01-01"), *listing("Q", "Quoted"))
    pq.write_table(
        make_arrow_table([quote_update], schemas.QUOTE_UPDATES),
        tmp_path / "messages.parquet",
    )
    pq.write_table(
        make_arrow_table([listing_update], schemas.LISTING_UPDATES),
        tmp_path / "renaming.parquet",
    )

    with pytest.raises(FileNotFoundError):
        run_cli(
            "merge-download", quotes=download_path, store=store_dir, delivery="monday"
        )
    run_cli("create-store", listings=listings_path, quotes=quotes_path, store=store_dir)
    run_cli("merge-download", quotes=download_path, store=store_dir, delivery="monday")
    run_cli("update-listings", updates=tmp_path / "renaming.parquet", store=store_dir)
    run_cli(
        "apply-updates",
        updates=tmp_path / "messages.parquet",
        store=store_dir,
        delivery="tuesday",
    )

    assert_same_rows(
        ReportStore(spark, str(store_dir)).stock_report.read(),
        [*example.STOCK_REPORT, ("Q", "Quoted", 2024, 25.0, 4.0, 5.0, 100.0)],
    )
    run_cli("export-history", store=store_dir, output=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/quotes/year=2024").count() == 2
    run_cli("compact", store=store_dir, output=tmp_path)
    assert spark.read.parquet(f"{tmp_path}/daily_quotes/year=2024").count() == 2


def test_watch_commands_ingest_text_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    listings_path, _ = example.write_files(tmp_path)
    (inbox / "quotes.csv").write_text(example.QUOTES_CSV)

    run_cli(
        "watch-stock-report",
        listings=listings_path,
        inbox=inbox,
        output=tmp_path / "live",
    )
    run_cli("watch-feed", inbox=inbox, output=tmp_path / "feed")

    run_cli("read-table", table=tmp_path / "live" / "stock_report", output=tmp_path)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/snapshot"), example.STOCK_REPORT)
    totals = FeedIngest(spark, f"{tmp_path}/feed").result()
    assert totals.select("file_name", "n_headers", "n_quotes").collect() == [
        ("quotes.csv", 1, 17)
    ]


def test_split_feed_routes_records_by_kind(spark, tmp_path):
    cli.main(
        ["split-feed", "--feed", *example.write_files(tmp_path), f"--output={tmp_path}"]
    )

    counts_by_kind = spark.read.parquet(f"{tmp_path}/records").groupBy("kind").count()
    assert dict(counts_by_kind.collect()) == {"listing": 9, "quote": 17}


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("watch-latest-quotes", "board"),
        ("watch-update-activity", "activity"),
        ("watch-revisions", "alerts"),
    ],
)
def test_watch_commands_ingest_quote_updates(tmp_path, command, table):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    quote_update = update(1, "A", "2020-01-02", 20.0)
    pq.write_table(
        make_arrow_table([quote_update], schemas.QUOTE_UPDATES), inbox / "1.parquet"
    )
    extra_options = (
        {"quotes": example.write_files(tmp_path)[1]} if table == "alerts" else {}
    )

    run_cli(command, inbox=inbox, output=tmp_path, **extra_options)

    assert (
        sum(len(pq.read_table(file)) for file in (tmp_path / table).rglob("*.parquet"))
        == 1
    )


def test_watch_raw_quotes_writes_curated_quotes(spark, tmp_path):
    inbox = tmp_path / "inbox"
    listings_path = tmp_path / "listings.csv"
    inbox.mkdir()
    listings_path.write_text(
        ",".join(schemas.LISTINGS.names) + "\nQ,X,Quoted,TECH,CHIPS\n"
    )
    (inbox / "1.csv").write_text(RAW_QUOTES_CSV)

    run_cli("watch-raw-quotes", listings=listings_path, inbox=inbox, output=tmp_path)

    curated = spark.read.parquet(f"{tmp_path}/curated")
    assert curated.select("ticker", "date").collect() == [
        ("Q", parse_date("2024-01-02"))
    ]
