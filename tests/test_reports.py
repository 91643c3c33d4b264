"""Tests for each variant of the yearly reports, using the worked example dataset."""

from pathlib import Path

import pytest

from closingbell import schemas
from closingbell.functions.measures import price_sum
from closingbell.plans import feed_reports, reports, staged_reports
from closingbell.queries import stock_reports
from closingbell.sources.catalog import Database
from tests import worked_example as example
from tests.support import Stop, assert_same_rows, make_df, stopping, read_output_lines


@pytest.fixture
def files(tmp_path):
    return example.write_files(tmp_path)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_stock_report_is_sorted_shown_and_written(spark, files, output, capsys):
    report = reports.stock_report(spark, *files, str(output))

    assert report.collect() == example.STOCK_REPORT
    assert "Alpha, Inc." in capsys.readouterr().out
    assert read_output_lines(output / "stock_report")[:2] == [
        "ticker;name;year;perc_dif;min_price;max_price;avg_volume",
        "A;Alpha, Inc.;2020;50.0;9.5;100.0;200.0",
    ]


def test_unlisted_ticker_does_not_match_listing_by_prefix(spark, files):
    report = reports.stock_report(spark, *files, keep_unlisted=True)
    assert_same_rows(report, [*example.STOCK_REPORT, example.UNLISTED_ROW])


def test_industry_report_breaks_ties_by_smallest_ticker(spark, files):
    assert reports.industry_report(spark, *files).collect() == example.INDUSTRY_REPORT


def test_industry_report_can_include_all_tied_tickers(spark, files):
    report = reports.industry_report(spark, *files, ties="all")
    assert_same_rows(report, example.INDUSTRY_REPORT_ALL_TIES)


def test_invalid_ties_option_raises(spark, files):
    with pytest.raises(ValueError, match="ties"):
        reports.industry_report(spark, *files, ties="last")


@pytest.mark.parametrize(
    ("prices", "total"),
    [
        ([0.1, 0.2, 0.3], 0.6),
        ([0.3, 0.2, 0.1], 0.6),
        ([1e-30, 1e-30], 2e-30),
        ([1e99, 1e99, None], 2e99),
        ([None], None),
    ],
)
def test_price_sum_is_exact_for_any_order_and_magnitude(spark, prices, total):
    prices_df = make_df(spark, [(price,) for price in prices], "price double")
    assert prices_df.select(price_sum("price")).first()[0] == total


def test_feed_stock_report_is_comma_delimited_and_quarantines_malformed_lines(
    spark, files, output, tmp_path
):
    # A synthetic truncated line, and a header in the middle of a file.
    extra_file = tmp_path / "extra.txt"
    extra_file.write_text("A;NYSE;short\r\nticker;exchange;name;sector;industry\r\n")

    report = feed_reports.stock_report_from_feed(
        spark, [*files, str(extra_file)], str(output)
    )

    assert_same_rows(report, [*example.STOCK_REPORT, example.UNLISTED_ROW])
    lines = read_output_lines(output / "stock_report")
    assert lines[0] == "ticker, name, year, perc_diff, low, high, avg_volume"
    assert "D, Delta, 2020, 50.0, 7.0, 13.0, 1.000000001E9" in lines
    malformed_df = spark.read.csv(
        str(output / "malformed"), sep=";", header=True, multiLine=True
    )
    assert malformed_df.select("file_name", "reason").collect() == [
        ("extra.txt", "field_count")
    ]


def test_feed_industry_report_resumes_from_stored_summary_without_inputs(
    spark, files, output
):
    feed_reports.summarise_feed(spark, files, str(output))
    assert "Industry:None;Sector:None;2020;NA;5.0;5.0;9" in read_output_lines(
        output / "summary"
    )
    for file in files:
        Path(file).unlink()

    report = feed_reports.industry_report_from_feed(
        spark, files, str(output), resume=True
    )

    assert_same_rows(report, example.INDUSTRY_REPORT)
    assert read_output_lines(output / "industry_report")[0] == (
        "industry;sector;year;industry_growth_%;best_grown_stock;stock_growth_%;"
        "best_volume_stock;volume"
    )


def list_table_names(spark, database):
    return {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }


def get_success_marker_mtimes(output, steps):
    return [(output / step / "_SUCCESS").stat().st_mtime_ns for step in steps]


def test_stock_tables_resume_after_catalog_loss(spark, files, output):
    def build_report(**options):
        return staged_reports.stock_report_tables(
            spark, *files, str(output), database="resumed", **options
        )

    with stopping(Database, "materialize", at_call=2), pytest.raises(Stop):
        build_report()
    completed_steps = list_table_names(spark, "resumed")
    assert completed_steps in (
        {"listings", "quotes", step} for step in ("price_ranges", "stock_growth")
    )
    mtimes_before = get_success_marker_mtimes(output, completed_steps)
    spark.sql("DROP DATABASE resumed CASCADE")
    for file in files:
        Path(file).unlink()

    assert_same_rows(build_report(resume=True), example.STOCK_REPORT)
    assert get_success_marker_mtimes(output, completed_steps) == mtimes_before
    assert list_table_names(spark, "resumed") == set(staged_reports.STOCK_STEPS)
    assert (
        spark.sql("SELECT max(volume) FROM resumed.quotes").first()[0] == 3_000_000_000
    )


def test_resume_does_not_reuse_steps_from_older_run(spark, files, output):
    def build_report(**options):
        return staged_reports.stock_report_tables(spark, *files, str(output), **options)

    build_report()
    Path(files[1]).write_text(example.QUOTES_CSV.partition("AA;")[0])
    with stopping(Database, "materialize"), pytest.raises(Stop):
        build_report()

    assert_same_rows(build_report(resume=True), example.STOCK_REPORT[:2])


def test_industry_tables_rerun_from_given_step(spark, files, output):
    steps = staged_reports.INDUSTRY_STEPS
    staged_reports.industry_report_tables(spark, *files, str(output))
    mtimes_before = get_success_marker_mtimes(output, steps)

    report = staged_reports.industry_report_tables(
        spark, *files, str(output), from_step="volume_leaders"
    )

    assert_same_rows(report, example.INDUSTRY_REPORT_ALL_TIES)
    mtimes_after = get_success_marker_mtimes(output, steps)
    rerun_steps = [
        step for step, old, new in zip(steps, mtimes_before, mtimes_after) if new > old
    ]
    assert rerun_steps == ["volume_leaders", "industry_report"]


def test_table_partitioned_by_year_supports_partition_filter(spark, files, output):
    database = Database(spark, "by_year", str(output))
    quotes_df = database.load_table(files[1], "quotes", schemas.QUOTES)

    database.materialize(quotes_df, "history", partition_by=["year"])

    assert spark.sql(
        "SELECT close FROM by_year.history WHERE year = 2021"
    ).collect() == [(16.0,)]
    assert (output / "history" / "year=2021").is_dir()


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_load_table_does_not_drop_unowned_table(spark, files, output, tmp_path, kind):
    database = Database(spark, kind, str(output))
    write_options = {"path": f"{tmp_path}/theirs"} if kind == "external" else {}
    spark.range(3).write.saveAsTable(f"{kind}.quotes", **write_options)

    with pytest.raises(FileExistsError):
        database.load_table(files[1], "quotes", schemas.QUOTES)
    assert spark.table(f"{kind}.quotes").count() == 3


def test_staged_query_does_not_modify_default_report_database(
    spark, dirty_tables, tmp_path
):
    spark.sql("DROP DATABASE IF EXISTS stock_reports CASCADE")
    spark.sql("CREATE DATABASE stock_reports")
    spark.range(3).write.saveAsTable("stock_reports.quotes", path=f"{tmp_path}/theirs")

    assert stock_reports.stock_report_staged_tables(spark, dirty_tables).count() > 3

    assert list_table_names(spark, "stock_reports") == {"quotes"}
    assert spark.table("stock_reports.quotes").count() == 3
    spark.sql("DROP DATABASE stock_reports CASCADE")
