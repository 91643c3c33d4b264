"""Tests for validating and transforming raw downloads. Malformed dates and lines are synthetic."""

from datetime import date

import pytest

from closingbell import schemas
from closingbell.operators import cleaning, feed
from closingbell.plans import preparation, reports
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    make_raw_quote,
    read_output_lines,
)

RAW_LISTINGS_CSV = """\
ticker,exchange,name,sector,industry
NA,X,"Baker&#39;s ""Best"", Inc. &amp; Co",TECH,CHIPS
NA,X,,N/A,N/A
"""
RAW_QUOTES_CSV = """\
ticker,open,close,adj_close,low,high,volume,date
NA,1,10,5,1,11,3000000000,2024-10-01
NA,1,8,4,2,9,1000000000,2024-2-29
NA,1,1,1,1,1,1,2023-02-29
NAX,1,1,1,1,1,1,2024-01-02
"""


@pytest.fixture
def download(tmp_path):
    (tmp_path / "listings.csv").write_text(RAW_LISTINGS_CSV)
    (tmp_path / "quotes.csv").write_text(RAW_QUOTES_CSV)
    return str(tmp_path / "listings.csv"), str(tmp_path / "quotes.csv")


def test_assigns_first_matching_rejection_reason(spark):
    dates_by_reason = {
        None: [
            "2020-01-31",
            "2020-2-3",
            "2020-02-29",
            "2000-02-29",
            "1582-10-10",
            "0001-1-1",
        ],
        "bad_day": ["2019-02-29", "1900-02-29", "2020-04-31", "2020-01-00"],
        "bad_month": ["2020-13-01", "2020-14-35", "0000-00-00"],
        "bad_format": [
            "2020/01/05",
            "2020",
            "",
            None,
            "20-01-05",
            "2020-01-05\n",
            "２020-01-05",
        ],
    }
    expected = [
        ("A", text, reason)
        for reason, dates in dates_by_reason.items()
        for text in dates
    ]
    expected += [
        (ticker, "never", "unknown_ticker") for ticker in ("AX", "a", "A ", None)
    ]
    raw_quotes = make_df(
        spark, [make_raw_quote(*case[:2]) for case in expected], schemas.RAW_QUOTES
    )
    listings = make_df(
        spark, [listing("A"), listing("A"), listing(None)], schemas.LISTINGS
    )

    result = cleaning.add_rejection_reason(raw_quotes, listings)

    assert_same_rows(result.select("ticker", "date", "reason"), expected)


def test_validation_preserves_raw_schema_and_can_reject_leap_days(
    spark, download, tmp_path
):
    preparation.validate_download(spark, *download, str(tmp_path), allow_leap_day=False)

    assert read_output_lines(tmp_path / "reduced") == [
        "ticker,open,close,adj_close,low,high,volume,date",
        "NA,1.0,10.0,5.0,1.0,11.0,3000000000,2024-10-01",
    ]
    reasons = [
        line.rpartition(",")[2] for line in read_output_lines(tmp_path / "quarantine")
    ]
    assert reasons == ["reason", "bad_day", "bad_day", "unknown_ticker"]


def test_reports_from_download_is_idempotent(spark, download, tmp_path):
    for _ in range(2):
        stock_report, industry_report = reports.reports_from_download(
            spark, *download, str(tmp_path)
        )

    name = 'Baker\'s "Best", Inc. &amp; Co'
    assert stock_report.collect() == [("NA", name, 2024, 25.0, 1.0, 11.0, 2e9)]
    assert industry_report.collect() == [
        ("CHIPS", "TECH", 2024, 25.0, "NA", 25.0, "NA", 4_000_000_000)
    ]
    assert read_output_lines(tmp_path / "quotes") == [
        "ticker;open;close;low;high;volume;date;year",
        "NA;1.0;10.0;1.0;11.0;3000000000;2024-10-01;2024",
        "NA;1.0;8.0;2.0;9.0;1000000000;2024-02-29;2024",
    ]
    assert read_output_lines(tmp_path / "listings")[2] == "NA;X;;N/A;N/A"
    assert len(read_output_lines(tmp_path / "quarantine")) == 3
    assert (tmp_path / "quotes.csv").read_text() == RAW_QUOTES_CSV


def test_schema_inference_keeps_ticker_and_date_as_strings(spark, tmp_path):
    header = RAW_QUOTES_CSV.splitlines()[0]
    (tmp_path / "in.csv").write_text(f"{header}\n0700,1,2.5,2,,4,5,2024-02-05\n")

    adjusted = preparation.adjust_quote_files(
        spark, str(tmp_path / "in.csv"), str(tmp_path)
    )

    expected_types = [
        "string",
        "double",
        "double",
        "double",
        "double",
        "bigint",
        "string",
        "int",
    ]
    assert adjusted.dtypes == list(zip(schemas.QUOTES.names, expected_types))
    assert adjusted.collect() == [("0700", 1.0, 2.5, None, 4.0, 5, "2024-02-05", 2024)]


def test_feed_lines_are_routed_by_record_type(spark):
    raw_lines = [
        'A;NYSE;"Alpha; ""Inc.""";TECH;CHIPS\r',
        "E;NYSE; Empty Fund;;",
        '\t"A";1;2.5e1;;-3;4000000000;2014-2-3;2015',
        "ticker;exchange;name;sector;industry",
        "A;NYSE;short",
        'A;NYSE;5" Disks;TECH;CHIPS',
        "A;1;12,5;1;1;many;2014-02-03;2014",
        " \r",
    ]
    lines = make_df(
        spark, [(i, "f", text) for i, text in enumerate(raw_lines)], schemas.FEED_LINES
    )

    parsed = feed.parse_lines(lines)

    listings, quotes = feed.route_records(parsed)
    assert listings.collect() == [
        (0, "A", "NYSE", 'Alpha; "Inc."', "TECH", "CHIPS"),
        (1, "E", "NYSE", " Empty Fund", None, None),
    ]
    assert quotes.collect() == [
        (2, "A", 1.0, 25.0, None, -3.0, 4e9, date(2014, 2, 3), 2015)
    ]
    assert feed.get_malformed_records(parsed).drop(
        "file_name", "line_text"
    ).collect() == [
        (4, "field_count", 3, None),
        (5, "bad_quoting", None, None),
        (6, "bad_value", 8, "close"),
        (7, "blank", None, None),
    ]
