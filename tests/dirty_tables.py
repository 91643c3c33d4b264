"""Generate test tables with nulls, duplicates, ties and edge-case strings.

All data is synthetic, including the malformed lines and invalid dates.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from closingbell.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, listing, make_quote, weekdays

REGULAR_TICKERS = [f"S{number}" for number in range(8)]
EDGE_CASE_TICKERS = [
    "NA",
    "na",
    " NA",
    "",
    "A;B",
    'Q"T',
    "L\nF",
    "#1",
    "0700",
    "Ａ",
    "\U0001f600",
    None,
]
NAMES = [
    "O&#39;Neil &amp; Sons",
    "o'neil &amp; sons ",
    'The "Best", Inc.; Class A',
    "back\\slash\\",
    "two\r\nlines",
    "straße",
    "STRASSE",
    "x" * 5_000,
    "  ",
    "",
    None,
]
SECTORS = [
    "TECH",
    "TECH",
    "TECH",
    "FUEL",
    "FUEL",
    "tech ",
    "N/A",
    "Industry:None",
    "",
    None,
]
INDUSTRIES = [
    "CHIPS",
    "CHIPS",
    "CHIPS",
    "CHIPS",
    "OIL; GAS",
    "N/A",
    "Sector:None",
    "",
    None,
]
PRICES = [None, 0.0, -1.0, 0.5, 2.0, 2.0, 8.0, 9.5, 10.5, 100.0, 123_456.75]
VOLUMES = [None, 0, 0, -5, 100, 100, 100, 3_000_000_000]
DATES = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    *(date(year, 1, 2) for year in range(2019, 2025)),
    *(date(year, 12, 31) for year in range(2019, 2024)),
    date(2020, 2, 29),
    None,
]
TEXT_DATES = [
    *(str(day) for day in DATES if day),
    *("2024-2-5", "2024-10-1", "2024-2-29", "2024-02-29", "2023-02-29", "1900-02-29"),
    *("2000-02-29", "2024-13-05", "2024-0-5", "2024-04-31", "2024-01-00", "0000-00-00"),
    *(
        "2024/01/05",
        "2024",
        "24-01-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
    ),
    *("２024-01-05", "12024-01-05", "+024-01-05", "unknown", "", None),
]
FEED_FIELDS = {
    "ticker": [
        "S0",
        "S1",
        "S1X",
        "NA",
        '"S0"',
        '"A;B"',
        '"Q""T"',
        '""""',
        "ticker",
        "",
        '""',
    ],
    "text": [
        "TECH",
        "TECH",
        '"TECH"',
        "N/A",
        '"a;""b"";"',
        '";"',
        "in\rside",
        " x, y",
        "",
        '""',
    ],
    "price": [
        *["1.5", "2", "8.25"] * 8,
        "0",
        "-1",
        "1.5e+01",
        '"9.5"',
        "",
        "NaN",
        "12,5",
        ".5",
    ],
    "volume": [*["100"] * 8, "3000000000", "-5", '"7"', "", "1.2M", "9" * 19, "+1"],
    "date": [
        *["2014-1-2", "2014-10-01", "2015-12-31"] * 3,
        '"2014-2-3"',
        "",
        "2013-02-30",
        "2014",
    ],
    "year": [*["2014", "2015"] * 4, '"2014"', "", "14"],
}
MALFORMED_LINES = [
    "ticker;exchange;name;sector;industry",
    " ticker;open;close;low;high;volume;date;year\r",
    "ticker;open;close;low;high;volume;date;year;",
    *(
        "",
        " \t\r",
        ";;;;",
        ";;;;;;;",
        "S0;X;short",
        '"S0;X;open;T;C',
        'S0;X;in"side;T;C',
    ),
    *(
        'S0;X;"a"b;T;C',
        'S0;X; "a";T;C',
        'S0;X;"a""',
        '"',
        '""',
        "S0,1,2,3,4,5,2014-01-02,2014",
    ),
    '"a";' * 10_000,
    'S2;X;"' + '""' * 10_000 + '";TECH;CHIPS',
    "S0;X;Zero;TECH;CHIPS",
    "S1;X;zzz;TECH;CHIPS",
]


def write_dirty_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    quotes = _generate_correlated_quotes(rng) + [_random_quote(rng) for _ in range(600)]
    tables = {
        "stock_listings": _listings(rng),
        "stock_quotes": quotes
        + [make_quote("S0", "2021-12-31", 8.0)] * (len(quotes) // 2),
        "raw_quotes": [_random_raw_quote(rng) for _ in range(900)],
        "quote_updates": [
            _random_update(rng, update_id, quotes)
            for update_id in rng.sample(range(900), 300)
        ],
        "listing_updates": [
            (
                update_id,
                rng.choice(DATES[2:-1]),
                *_random_listing(rng, ["S0", "S1", "NEW", *EDGE_CASE_TICKERS]),
            )
            for update_id in rng.sample(range(200), 40)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    lines = MALFORMED_LINES + [_random_feed_line(rng) for _ in range(500)]
    tables["feed_lines"] = [
        (i, rng.choice("abc") + ".csv", line) for i, line in enumerate(lines)
    ]
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )


def _listings(rng: random.Random) -> list[tuple]:
    fixed_listings = [
        listing(ticker, f"Co {ticker}")
        for ticker in [*REGULAR_TICKERS[:5], "TWIN", "FLAT", "IDLE"]
    ]
    fixed_listings += [listing("S5", industry="WIRES"), listing("S6", "Co S1", "FUEL")]
    fixed_listings += [listing("S7", None, exchange=None)]
    return fixed_listings + [
        _random_listing(rng, EDGE_CASE_TICKERS[:1] + EDGE_CASE_TICKERS[3:])
        for _ in range(24)
    ]


def _random_listing(rng: random.Random, tickers: list) -> tuple:
    choices = (tickers, ["X", "X", "Y", "", None], NAMES, SECTORS, INDUSTRIES)
    return tuple(rng.choice(options) for options in choices)


def _generate_correlated_quotes(rng: random.Random) -> list[tuple]:
    """Generate correlated price histories with trading halts, splits and volume spikes.

    Includes a ticker that duplicates another's history and one with a flat price and zero volume.
    """
    days = weekdays("2020-01-01", 790)
    market_returns = [rng.gauss(0, 0.012) for _ in days]
    rows = [make_quote("FLAT", day, 3.3, 0) for day in days]
    for ticker in REGULAR_TICKERS:
        close, halt_start = 50.0, rng.randrange(len(days))
        for i, day in enumerate(days):
            split_factor = 0.5 if rng.random() < 0.003 else 1
            close = round(
                close * split_factor * math.exp(market_returns[i] + rng.gauss(0, 0.01)),
                2,
            )
            volume = rng.randrange(1_000) * (9 if rng.random() < 0.03 else 1)
            if not halt_start <= i < halt_start + 9 and rng.random() > 0.05:
                rows.append(
                    make_quote(
                        ticker, day, close, volume, low=close - 1, high=close + 1
                    )
                )
    return rows + [("TWIN", *row[1:]) for row in rows if row[0] == "S4"]


def _random_measures(rng: random.Random, prices: int = 4) -> tuple:
    return *rng.choices(PRICES, k=prices), rng.choice(VOLUMES)


def _random_ticker(rng: random.Random) -> str | None:
    return rng.choice([*EDGE_CASE_TICKERS, *REGULAR_TICKERS[:2], "s1 "])


def _random_quote(rng: random.Random) -> tuple:
    day = rng.choice(DATES)
    year = day.year if day and rng.random() < 0.85 else rng.choice([None, 2018, 2021])
    return _random_ticker(rng), *_random_measures(rng), day, year


def _random_raw_quote(rng: random.Random) -> tuple:
    return _random_ticker(rng), *_random_measures(rng, prices=5), rng.choice(TEXT_DATES)


def _random_update(rng: random.Random, update_id: int, quotes: list[tuple]) -> tuple:
    ticker, *_, day, _ = (
        rng.choice(quotes) if rng.random() < 0.6 else _random_quote(rng)
    )
    sent_at = datetime(2023, 12, 31, 22) + timedelta(
        minutes=rng.choice([0, 59, 60, 120, 121, 3_000])
    )
    return update_id, sent_at, rng.random() < 0.4, ticker, *_random_measures(rng), day


def _random_feed_line(rng: random.Random) -> str:
    listing_fields = ["ticker", *["text"] * 4]
    quote_fields = ["ticker", *["price"] * 4, "volume", "date", "year"]
    fields = listing_fields if rng.random() < 0.08 else quote_fields
    return ";".join(rng.choice(FEED_FIELDS[field]) for field in fields) + rng.choice(
        ["", "\r", "\t "]
    )
