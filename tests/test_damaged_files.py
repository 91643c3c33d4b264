"""Tests that ingestion never silently drops a line. The malformed lines are synthetic."""

import csv
import logging
import random

import pytest

from closingbell import schemas
from closingbell.plans import feed_reports, preparation, reports, staged_reports, store
from closingbell.sources import delimited
from closingbell.sources.exports import export_feed_files
from closingbell.streaming import watchers
from tests import worked_example as example
from tests.support import (
    assert_same_rows,
    parse_date,
    make_df,
    collect_sorted_rows,
    settings,
    read_output_lines,
)

RAW_HEADER = ",".join(schemas.RAW_QUOTES.names)
MALFORMED_LINES = {
    12: ('"A,1,1,1,1,1,1,2024-01-02', "bad_quoting", ""),
    150: ("A,1,2x,1,1,1,1,2024-01-02", "bad_value", "close"),
    151: ("A,1,1,1,1,1,1,2024-01-02,9", "field_count", ""),
    400: ("", "blank", ""),
    401: ("A,1,1,1,1,NaN,1,2024-01-02", "bad_value", "high"),
    1001: ('A,1,1,1,1,1,"1200.5",2024-01-02', "bad_value", "volume"),
}
PARAMETRIZE_SPLIT_BYTES = pytest.mark.parametrize(
    "split_bytes", ["128m", "3000"], ids=["one split", "many splits"]
)


@pytest.fixture
def download(tmp_path):
    """Write 1,000 quote lines with mixed endings (CRLF, LF, CRLF). Line 2 has an unknown ticker."""
    lines = {
        line_id: f"A,1,{line_id},1,1,1,1200.0,2024-01-02" for line_id in range(1, 1002)
    }
    lines |= {1: f"\ufeff{RAW_HEADER}", 2: "B,1,2,1,1,1,1,2024-01-02"}
    lines |= {line_id: text for line_id, (text, *_) in MALFORMED_LINES.items()}
    text = "".join(
        line + ("\n" if 100 < line_id < 500 else "\r\n")
        for line_id, line in lines.items()
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "quotes.csv").write_bytes(text.removesuffix("\r\n").encode())
    (tmp_path / "listings.csv").write_text(
        ",".join(schemas.LISTINGS.names) + "\nA,X,Alpha,T,C\n"
    )
    return str(tmp_path / "listings.csv"), str(tmp_path / "inbox")


def read_output_rows(output_dir) -> list[dict]:
    part_lines = (
        file.read_bytes().decode().splitlines(True)
        for file in output_dir.glob("part-*")
    )
    return [row for lines in part_lines for row in csv.DictReader(lines, delimiter=";")]


def assert_malformed_lines_are_reported(malformed_rows) -> None:
    assert {row["file_name"] for row in malformed_rows} == {"quotes.csv"}
    assert MALFORMED_LINES == {
        int(row["line_id"]): (
            row["line_text"].rstrip("\r"),
            row["reason"],
            row["bad_column"] or "",
        )
        for row in malformed_rows
    }


@PARAMETRIZE_SPLIT_BYTES
@pytest.mark.parametrize("multiline", [False, True])
def test_batch_validation_accounts_for_every_line(
    spark, download, tmp_path, split_bytes, multiline
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        valid, rejected = preparation.validate_download(
            spark, *download, str(tmp_path), multiline=multiline
        )

    valid_line_ids = sorted(set(range(3, 1002)) - MALFORMED_LINES.keys())
    assert collect_sorted_rows(valid.select("close", "volume")) == [
        (line_id, 1200) for line_id in valid_line_ids
    ]
    assert collect_sorted_rows(rejected.select("ticker", "reason")) == [
        ("B", "unknown_ticker")
    ]
    assert_malformed_lines_are_reported(read_output_rows(tmp_path / "malformed"))


@PARAMETRIZE_SPLIT_BYTES
def test_streaming_validation_accounts_for_every_line(
    spark, download, tmp_path, split_bytes
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        watchers.watch_raw_quotes(spark, *download, f"{tmp_path}/out")

    counts = [
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("curated", "quarantine")
    ]
    assert counts == [999 - len(MALFORMED_LINES), 1]
    assert_malformed_lines_are_reported(
        spark.read.parquet(f"{tmp_path}/out/malformed/lines").collect()
    )


def test_file_with_unbalanced_quote_is_splittable(spark, download):
    inputs = [(download[1], schemas.RAW_QUOTES)]
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}),
        delimited.intake(spark, inputs, ",", None) as [df],
    ):
        assert df.rdd.getNumPartitions() > 10


def test_read_raw_csv_fails_on_malformed_line_despite_column_pruning(spark, download):
    with pytest.raises(
        Exception, match=r"malformed line \(bad_quoting\) in quotes.csv"
    ):
        delimited.read_raw_csv(spark, download[1], schemas.RAW_QUOTES).count()


def test_schema_inference_falls_back_to_string_on_invalid_value(
    spark, download, tmp_path
):
    adjusted = preparation.adjust_quote_files(spark, download[1], str(tmp_path))

    assert [dict(adjusted.dtypes)[name] for name in ("close", "volume")] == [
        "string",
        "double",
    ]
    assert adjusted.filter("close = '2x'").count() == 1
    assert adjusted.count() + len(read_output_rows(tmp_path / "malformed")) == 1000


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (reports.stock_report, "malformed"),
        (reports.industry_report, "malformed"),
        (store.create_store, "malformed"),
        (
            lambda *args: staged_reports.stock_report_tables(*args, database="damaged"),
            "malformed_quotes",
        ),
    ],
)
def test_jobs_report_malformed_lines_in_curated_files(spark, tmp_path, job, name):
    listings_path, quotes_path = example.write_files(tmp_path)
    with open(quotes_path, "a") as file:
        file.write("A;1;2x;1;1;1;2020-01-02;2020\nA;1;1;1;1;1;2020-01-02;2020;9\n")

    job(spark, listings_path, quotes_path, f"{tmp_path}/out")

    reported = sorted(
        (row["line_id"], row["reason"])
        for row in read_output_rows(tmp_path / "out" / name)
    )
    assert reported == [("19", "bad_value"), ("20", "field_count")]


def test_malformed_lines_are_logged_without_output_dir(spark, tmp_path, caplog):
    listings_path, quotes_path = example.write_files(tmp_path)
    with open(listings_path, "a") as file:
        file.write("A;cut\r\n")

    with caplog.at_level(logging.WARNING):
        assert_same_rows(
            reports.stock_report(spark, listings_path, quotes_path),
            example.STOCK_REPORT,
        )
    assert "1 malformed lines" in caplog.text and "A;cut" in caplog.text


def test_multiline_option_reads_quoted_line_breaks(spark, tmp_path):
    rng = random.Random(2)
    values = [
        "".join(rng.choices('a ";,\n\r\\é', k=rng.randint(1, 5))) for _ in range(2_000)
    ]
    rows = [*zip(values, reversed(values)), (None, None)]
    delimited.write_csv(
        make_df(spark, rows, "first string, last string"), f"{tmp_path}/files"
    )

    assert_same_rows(
        delimited.read_curated_csv(spark, f"{tmp_path}/files", multiline=True), rows
    )


def test_quarantined_feed_lines_record_file_name_and_line_number(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("a.txt", "b c+%.txt"):
        lines = (
            f"{name} cut at {i}" if i % 70 == 0 else "A;X;Alpha;T;C"
            for i in range(1, 300)
        )
        (inbox / name).write_text("\n".join(lines))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            watchers.watch_feed(spark, str(inbox), f"{tmp_path}/out")

    rows = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert len(rows) == 8
    assert all(row.line_text == f"{row.file_name} cut at {row.line_id}" for row in rows)


def test_feed_export_preserves_file_names_and_line_order(spark, tmp_path):
    file_names = ("007", "b/c.txt")
    rows = [(5000 - i, file_names[i % 2], f"cut at {200 - i // 2}") for i in range(400)]

    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        export_feed_files(make_df(spark, rows, schemas.FEED_LINES)) as files,
    ):
        feed_reports.summarise_feed(spark, files, str(tmp_path))

    reported = [
        (row["file_name"], row["line_id"], row["line_text"])
        for row in read_output_rows(tmp_path / "malformed")
    ]
    assert sorted(reported) == sorted(
        (name, text.split()[-1], text) for _, name, text in rows
    )


def test_recover_feed_repairs_formatting_and_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        "A,1,2,9,3,4,1200.00,2014-2-3",
        '"B;b";;2;3;4;-7.0;2014-02-03;2015',
        "C;1;2;3;4;1200.5;2014-02-03;2014",
        "D,1,2,9,3,4,5,2013-02-30",
        "E;1;2;3;4;5;2014-02-03;2014",
    ]
    (tmp_path / "feed.txt").write_text("\n".join(lines))

    attempts = feed_reports.recover_feed(spark, [f"{tmp_path}/feed.txt"], str(tmp_path))

    expected_repairs = [
        (1, "separator,layout,volume"),
        (2, "volume"),
        (3, None),
        (4, None),
    ]
    assert (
        collect_sorted_rows(attempts.select("line_id", "repairs")) == expected_repairs
    )
    assert collect_sorted_rows(
        delimited.read_curated_csv(spark, f"{tmp_path}/recovered", schemas.QUOTES)
    ) == [
        ("A", 1, 2, 3, 4, 1200, parse_date("2014-02-03"), 2014),
        ("B;b", None, 2, 3, 4, -7, parse_date("2014-02-03"), 2015),
    ]
    assert (
        sorted(row["line_text"] for row in read_output_rows(tmp_path / "quarantine"))
        == lines[2:4]
    )


def test_audit_records_outcome_of_every_line(spark, tmp_path):
    listing_outcomes = {
        ";".join(schemas.LISTINGS.names): "header",
        "A;X;Alpha;TECH;CHIPS": "listing",
        "B;X;Beta;N/A;CHIPS": "listing",
        "A;1;1;1;1;1;2020-01-02;2020": "field_count",
    }
    quote_outcomes = {
        '"A;1;1;1;1;1;2020-01-02;2020': "bad_quoting",
        "A;1;2;1;1;1200.0;2020-01-02;2020": "used",
        "B;1;2;1;1;5;2020-01-02;2020": "unclassified",
        "C;1;2;1;1;5;2020-01-02;2020": "unlisted",
        "A;1;2;1;1;5;2020-01-02;": "no_key",
        "A;1;2x;1;1;5;2020-01-02;2020": "bad_value",
        "C;X;Gamma;TECH;CHIPS": "field_count",
        " ": "blank",
    }
    for name, lines in (("listings", listing_outcomes), ("quotes", quote_outcomes)):
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    audit = feed_reports.reports_with_line_audit(
        spark, f"{tmp_path}/listings", f"{tmp_path}/quotes", f"{tmp_path}/out"
    )

    assert [row[2] for row in collect_sorted_rows(audit)] == [
        *listing_outcomes.values(),
        *quote_outcomes.values(),
    ]
    stock_rows = read_output_rows(tmp_path / "out/stock_report")
    assert sorted(row["ticker"] for row in stock_rows) == ["A", "B"]
    assert read_output_lines(tmp_path / "out/industry_report")[1:] == [
        "CHIPS;TECH;2020;0.0;A;0.0;A;1200"
    ]
    assert len(read_output_rows(tmp_path / "out/quarantine")) == 5
