"""Query tests with hand-calculated expected results for synthetic boundary inputs."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from closingbell.queries.names import get_named_queries
from closingbell.sources.tables import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_date,
    listing,
    make_quote,
    make_raw_quote,
    update,
)

CHIPS = ("CHIPS", "TECH")


def nth_day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Friday, 1 January 2021."""
    return date(2020, 12, 31) + timedelta(day_number)


def make_daily_quotes(ticker: str, closes: list[float]) -> list[tuple]:
    return [
        make_quote(ticker, nth_day(day), close)
        for day, close in enumerate(closes, start=1)
    ]


def year(
    ticker: str,
    quote_year: int,
    first_close: float,
    last_close: float,
    volume: int = 100,
) -> list[tuple]:
    return [
        make_quote(ticker, f"{quote_year}-01-05", first_close, volume),
        make_quote(ticker, f"{quote_year}-12-05", last_close, 0),
    ]


def make_case(
    expected: list[tuple], quotes=(), listed="ABC", **tables
) -> tuple[list[tuple], dict]:
    return expected, {
        "stock_quotes": quotes,
        "stock_listings": [*map(listing, listed)],
        **tables,
    }


EDGE_CASE_QUOTES = [
    make_quote("A", nth_day(1), None, -5),
    *[make_quote("A", nth_day(2), 4.0)] * 2,
    make_quote("A", nth_day(2), 0.0),
    make_quote("A", nth_day(3), 5.0, None),
    make_quote("A", None, 9.0, year=2021),
    make_quote("B", nth_day(4), 7.0, None),
]
PEER_QUOTES = [
    *year("A", 2021, 10, 20, 60),
    *year("B", 2021, 30, 60, 20),
    *year("C", 2021, 60, 30, 20),
]

CASES = {
    "yearly_trading_span": make_case(
        [
            ("A", 2021, nth_day(1), nth_day(3), 6, 3, 395),
            ("B", 2021, nth_day(4), nth_day(4), 1, 1, None),
        ],
        EDGE_CASE_QUOTES,
    ),
    "boundary_quotes": make_case(
        [
            ("A", 2021, "first", nth_day(1), None),
            ("A", 2021, "last", nth_day(3), 5.0),
            *[("B", 2021, boundary, nth_day(4), 7.0) for boundary in ("first", "last")]
            * 2,
        ],
        EDGE_CASE_QUOTES + EDGE_CASE_QUOTES[-1:],
    ),
    "boundary_close_pairs": make_case(
        [
            ("A", 2021, 4.0, 5.0, 2, 25.0),
            ("A", 2021, 0.0, 5.0, 1, None),
            ("B", 2021, 7.0, 7.0, 1, 0.0),
        ],
        EDGE_CASE_QUOTES,
    ),
    "max_drawdown": make_case(
        [
            ("A", 50.0, nth_day(1), 10.0, nth_day(3), 5.0, nth_day(6)),
            ("B", 0.0, None, None, None, None, None),
        ],
        make_daily_quotes("A", [10, 10, 5, 9, 5, 10, 12, 6])
        + make_daily_quotes("B", [1, 1, 2]),
    ),
    # The first close is still in the lookback window after 364 days and drops out after 365.
    "market_breadth": make_case(
        [
            ("X", nth_day(1), 1, 0, 0, 0, 0, 0, 0),
            ("X", nth_day(2), 1, 0, 1, 0, 0, 1, -1),
            ("X", nth_day(365), 1, 1, 0, 0, 0, 0, 0),
            ("X", nth_day(366), 1, 1, 0, 0, 1, 0, 1),
            ("X", nth_day(367), 1, 0, 0, 1, 0, 0, 1),
        ],
        [
            make_quote("A", nth_day(day), close)
            for day, close in {1: 9, 2: 1, 365: 2, 366: 3, 367: 3}.items()
        ],
    ),
    # The market return is a third of A's. C is excluded: its 59 returns are one below the minimum.
    "stock_beta": make_case(
        [
            ("A", 2021, 60, 3.0, 1.0),
            ("B", 2021, 60, 0.0, None),
            ("D", 2021, 60, 0.0, None),
        ],
        [
            *make_daily_quotes("A", [10, 11] * 30 + [10]),
            *make_daily_quotes("B", [5] * 61),
            *make_daily_quotes("D", [5] * 61 + [50]),
            *(make_quote("C", nth_day(100 + offset), 5) for offset in range(60)),
        ],
    ),
    "momentum_quintiles": make_case(
        [
            (2021, 1, 1, -50.0, -50.0, 1, 1, 10.0),
            (2021, 2, 1, 100.0, 100.0, 1, 0, 20.0),
            (2021, 4, 1, 100.0, 100.0, 0, 0, None),
            (2022, 1, 1, 10.0, 10.0, 0, 0, None),
            (2022, 3, 1, 20.0, 20.0, 0, 0, None),
        ],
        PEER_QUOTES + year("A", 2022, 10, 12) + year("C", 2022, 10, 11),
    ),
    "listing_history": make_case(
        [
            ("A", 1, "X", "Made-up Co", "TECH", "CHIPS", None, nth_day(5)),
            ("A", 2, "X", "Later", "TECH", "CHIPS", nth_day(5), None),
            ("N", 1, "X", "New", "TECH", "CHIPS", nth_day(9), None),
        ],
        listed="A",
        listing_updates=[
            (9, nth_day(2), *listing("A")),
            (2, nth_day(5), *listing("A", "Later")),
            (1, nth_day(5), *listing("A", "Sooner")),
            (3, nth_day(9), *listing("N", "New")),
        ],
    ),
    "report_restatements": make_case(
        [
            ("A", 2021, "restated", 1.0, 1.0, 2.0, 4.0, 200, 200),
            ("B", 2021, "removed", 5.0, None, 5.0, None, 100, None),
            ("N", 2021, "added", None, 7.0, None, 7.0, None, 100),
        ],
        make_daily_quotes("A", [1, 2])
        + make_daily_quotes("B", [5])
        + make_daily_quotes("C", [1, 2, 3]),
        quote_updates=[
            update(2, "A", nth_day(2), 4.0),
            update(1, "A", nth_day(2), 3.0),
            update(3, "B", nth_day(1), withdrawn=True),
            update(4, "C", nth_day(2), 9.0),
            update(5, "N", nth_day(1), 7.0),
        ],
    ),
    # An eight-day interval counts as a gap; a seven-day interval does not.
    "trading_gaps": make_case(
        [("A", nth_day(8), nth_day(16), 8, 5, 50.0)],
        [
            make_quote("A", nth_day(1), 1),
            make_quote("A", nth_day(8), 2),
            make_quote("A", nth_day(12), 0),
            make_quote("A", nth_day(16), 3),
        ],
    ),
    # A spike must exceed five times the baseline, and 19 days are too few to compute a baseline.
    "volume_spikes": make_case(
        [("B", nth_day(21), 501, 100.0, 5.01)],
        [
            *make_daily_quotes("A", [1] * 20),
            *make_daily_quotes("B", [1] * 20),
            *make_daily_quotes("C", [1] * 19),
            *(
                make_quote(ticker, nth_day(21), 1, volume)
                for ticker, volume in zip("ABC", (500, 501, 900))
            ),
        ],
    ),
    # The 80% cumulative volume threshold is inclusive.
    "volume_concentration": make_case(
        [(*CHIPS, 2021, 3, 100, 0.6, 0.44, 2), (*CHIPS, 2022, 2, 100, 0.79, 0.6682, 2)],
        PEER_QUOTES
        + year("A", 2022, 1, 1, 79)
        + year("B", 2022, 1, 1, 21)
        + year("C", 2022, 1, 1, 0),
    ),
    "stock_lifetime_summary": make_case(
        [("A", 2018, 2022, 4, -50.0, 2, 1, 2018, 100.0, 2022, -75.0)],
        [
            *year("A", 2018, 2, 4),
            *year("A", 2019, 5, 10),
            *year("A", 2020, 0, 3),
            *year("A", 2022, 4, 1),
        ],
    ),
    "weekday_filled_closes": make_case(
        [
            ("A", nth_day(1), 1.0, nth_day(1), False),
            ("A", nth_day(4), 2.0, nth_day(2), True),
            ("A", nth_day(5), 3.0, nth_day(5), False),
        ],
        make_daily_quotes("A", [1, 2, 0, 0, 3]),
    ),
    "monthly_bars": make_case(
        [
            ("A", nth_day(1), 2.0, 4.0, 2.0, 8.0, 300, 2, None),
            ("A", nth_day(32), 5.0, 5.0, 5.0, 5.0, 100, 1, 25.0),
            ("A", parse_date("2021-04-01"), 6.0, 6.0, 6.0, 6.0, 100, 1, None),
        ],
        [
            make_quote("A", nth_day(day), close)
            for day, close in [(1, 2), (31, 8), (31, 4), (32, 5), (95, 6)]
        ],
    ),
    "yearly_volatility": make_case(
        [
            ("A", 2021, 3, math.sqrt(252), 1.0, -1.0, 1, 1),
            ("A", 2022, 1, None, 0.0, 0.0, 0, 0),
        ],
        [
            *make_daily_quotes("A", [1, math.e, math.e, 1]),
            make_quote("A", nth_day(400), 1),
        ],
    ),
    "moving_average_crossings": make_case(
        [("A", nth_day(203), "down", 2.0, 9.84, 9.96)],
        make_daily_quotes("A", [10] * 200 + [14, 6, 2]),
    ),
    "industry_daily_index": make_case(
        [(*CHIPS, nth_day(2), 1, 2.0, 200.0), (*CHIPS, nth_day(3), 2, 0.75, 150.0)],
        make_daily_quotes("A", [1, 2, 4]) + make_daily_quotes("B", [6, 0, 2]),
    ),
    "adjusted_yearly_growth": make_case(
        [
            (
                "A",
                2024,
                parse_date("2024-02-01"),
                parse_date("2024-10-01"),
                -40.0,
                20.0,
                True,
            )
        ],
        raw_quotes=[
            make_raw_quote("A", "2024-2-1", 10.0, 5.0),
            make_raw_quote("A", "2024-10-1", 6.0),
            make_raw_quote("A", "2024-10-01", 7.0, 1.0),
            make_raw_quote("A", "2024-11-31", 1.0),
        ],
    ),
    "suspected_splits": make_case(
        [
            ("A", nth_day(2), "split", 1.25, nth_day(1), 5.0, 4.0),
            ("A", nth_day(3), "reverse", 0.8, nth_day(2), 4.0, 5.0),
        ],
        raw_quotes=[
            make_raw_quote("A", str(nth_day(day)), close, 4.0)
            for day, close in enumerate([5, 4, 5, 6], 1)
        ],
    ),
    "same_trend_groups": make_case(
        [("A", 2020, -1, 1, 0, 2, "A"), ("B", 2020, -1, 1, 0, 2, "A")],
        [
            *(
                row
                for offset, last_close in enumerate([99.9, 110, 100])
                for row in year("A", 2020 + offset, 100, last_close)
            ),
            *(
                row
                for offset, last_close in enumerate([90, 119, 109])
                for row in year("B", 2020 + offset, 100, last_close)
            ),
            *(
                row
                for quote_year in (2020, 2021, 2023)
                for row in year("C", quote_year, 1, 1)
            ),
        ],
    ),
    "market_sector_rollup": make_case(
        [
            (*level, 2021, 3, 10.0, 100.0, 100)
            for level in (
                ("industry", "TECH", "CHIPS"),
                ("sector", "TECH", ""),
                ("market", "", ""),
            )
        ],
        PEER_QUOTES + year("UNLISTED", 2021, 1, 9),
    ),
    "exchange_top_movers": make_case(
        [
            *(
                ("X", 2021, "gainer", rank, ticker, "Made-up Co", 100.0)
                for rank, ticker in enumerate("ABCDEFGHIJ", 1)
            ),
            ("X", 2021, "loser", 1, "L", "Made-up Co", -50.0),
        ],
        [
            row
            for ticker in "ABCDEFGHIJKLM"
            for row in year(ticker, 2021, 2, {"L": 1, "M": 2}.get(ticker, 4))
        ],
        listed="ABCDEFGHIJKLM",
    ),
    "industry_growth_attribution": make_case(
        [
            ("A", 2021, *CHIPS, 100.0, 1, 3, 10.0),
            ("B", 2021, *CHIPS, 100.0, 1, 3, 30.0),
            ("C", 2021, *CHIPS, -50.0, 3, 3, -30.0),
        ],
        PEER_QUOTES,
    ),
    "volume_leader_reigns": make_case(
        [
            (*CHIPS, 2020, 2021, "A", 2, 60, "B"),
            (*CHIPS, 2022, 2022, "B", 1, 100, None),
            (*CHIPS, 2024, 2024, "B", 1, 100, None),
        ],
        [
            *PEER_QUOTES,
            *year("A", 2020, 1, 1, 0),
            *(
                row
                for ticker, quote_year in (("B", 2022), ("C", 2022), ("B", 2024))
                for row in year(ticker, quote_year, 1, 1)
            ),
        ],
    ),
    # A listing change applies only if it takes effect on or before the date of the year's last close.
    "industry_growth_point_in_time": make_case(
        [("OIL", "TECH", 2021, 1, 1, 100.0), (*CHIPS, 2021, 2, 0, 0.0)],
        PEER_QUOTES,
        listing_updates=[
            (1, parse_date("2021-12-05"), *listing("A", industry="OIL")),
            (2, parse_date("2021-12-06"), *listing("B", industry="OIL")),
        ],
    ),
    "reconcile_raw_with_history": make_case(
        [
            ("A", nth_day(3), "only_history", None, 3.0, 0, 1),
            ("A", nth_day(4), "only_raw", 2.0, None, 1, 0),
            ("A", nth_day(5), "differs", 2.0, 5.0, 2, 1),
        ],
        [*make_daily_quotes("A", [1, 2, 3]), make_quote("A", nth_day(5), 5)],
        raw_quotes=[
            make_raw_quote("A", str(nth_day(day)), 2.0) for day in (2, 4, 5, 5, 6)
        ],
    ),
    "quote_quality_audit": make_case(
        [(2021, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2)],
        [
            *[make_quote("A", nth_day(1), 1)] * 2,
            make_quote("A", nth_day(1), 2, low=3.0),
            make_quote("a", nth_day(2), 0, -1),
            make_quote(None, None, None, year=2021),
        ],
    ),
    "ticker_coverage": make_case(
        [
            ("A", "matched", 2, 2, nth_day(1), nth_day(2), None),
            ("B", "no_quotes", 1, 0, None, None, None),
            (" a", "unlisted", 0, 1, nth_day(1), nth_day(1), "A"),
            ("AB", "unlisted", 0, 1, nth_day(1), nth_day(1), None),
        ],
        make_daily_quotes("A", [1, 2])
        + make_daily_quotes(" a", [1])
        + make_daily_quotes("AB", [1]),
        listed="AAB",
    ),
    "dedupe_listings": make_case(
        [("A", "Y", "b", "Sector:None", "OIL", False, 4, 3)],
        stock_listings=[
            *[listing("A", "Z")] * 2,
            listing("A", None),
            listing("A", "b", "N/A", "OIL", "Y"),
        ],
    ),
    "infer_feed_field_types": make_case(
        [
            ("f", 5, 1, "bigint", 0, 2, 0, 0, 0),
            ("f", 5, 2, "double", 0, 1, 1, 0, 0),
            ("f", 5, 3, "date", 1, 0, 0, 1, 0),
            ("f", 5, 4, "string", 0, 0, 0, 1, 1),
            ("f", 5, 5, "string", 2, 0, 0, 0, 0),
        ],
        feed_lines=[
            (1, "f", "1;2;2014-2-3;2014-2-3;"),
            (2, "f", '-1;2e3;"";2013-02-30;'),
        ],
    ),
    # A close equal to the prior high triggers no entry; one exactly 10% below the peak triggers an exit.
    "breakout_backtest": make_case(
        [
            ("A", nth_day(52), 16.0, nth_day(55), 18.0, True, 12.5, 112.5),
            ("A", nth_day(56), 25.0, nth_day(57), 50.0, False, 100.0, 225.0),
        ],
        make_daily_quotes("A", [10] * 51 + [16, 20, 18.01, 18, 25, 50])
        + make_daily_quotes("B", [10] * 49 + [11]),
    ),
    # Historical losses are 50%, 20% and 10%; a loss equal to the VaR estimate is not a breach.
    "daily_value_at_risk": make_case(
        [
            ("A", nth_day(252), 10.0, 10.0, 80 / 3, False, 0),
            ("A", nth_day(253), 50.0, 10.0, 40 / 3, True, 1),
        ],
        make_daily_quotes("A", [2000, 1000, 800] + [720] * 248 + [648, 324]),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, data_dir) -> list:
        for table, schema in TABLE_SCHEMAS.items():
            rows = CASES[name][1].get(table, ())
            pq.write_table(
                make_arrow_table(rows, schema), data_dir / f"{table}.parquet"
            )
        return get_named_queries()[name](spark, str(data_dir)).collect()

    tests = (test for test in request.session.items if test.module is request.module)
    with ThreadPoolExecutor(4) as pool:
        names = (test.callspec.params["name"] for test in tests)
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][0])
