"""Synthetic stock market data, small enough to verify by hand, and the expected reports."""

from pathlib import Path

LISTINGS_CSV = """\
ticker;exchange;name;sector;industry
A;NYSE;Alpha, Inc.;TECH;CHIPS
AA;NYSE;Double A;TECH;CHIPS
AA;NYSE;AA Holdings;TECH;CHIPS
B-C;NASDAQ;"Baker's; Corp";TECH;CHIPS
D;NYSE;Delta;ENERGY;CHIPS
E;NYSE;Empty Fund;;
NA;NYSE;Not Classified;N/A;N/A
Q;NYSE;No Quotes;TECH;CHIPS
Z;NYSE;Zero Ltd;ENERGY;OIL
"""

# Edge cases by ticker:
# A: out-of-order dates, and prices that sort incorrectly as strings.
# AA: ties with A, and has a duplicate listing.
# AAX: has no matching listing, but has a listed ticker as a prefix.
# D: two close prices on its first trading day, and a volume that overflows a signed 32-bit integer.
# E: a null close price.
# Z: a first close price of 0 and zero volume.
QUOTES_CSV = """\
ticker;open;close;low;high;volume;date;year
A;14;15;10.5;100;300;2020-12-31;2020
A;10;10;9.5;11;100;2020-01-02;2020
A;12;12;11;13;200;2020-02-29;2020
A;15;16;14;17;50;2021-01-04;2021
AA;20;20;19;21;400;2020-01-02;2020
AA;29;30;28;31;200;2020-12-30;2020
AAX;1;1;1;1;1;2020-01-02;2020
B-C;70;70;69;71;10;2020-06-01;2020
B-C;66;63;62;67;20;2020-12-31;2020
D;10;10;9;11;1;2020-01-02;2020
D;8;8;7;9;3000000000;2020-01-02;2020
D;12;12;11;13;2;2020-12-31;2020
E;5;;4;6;;2020-01-02;2020
E;5;5;4;6;7;2020-03-02;2020
NA;5;5;4;6;9;2020-03-02;2020
Z;0;0;0;1;0;2020-01-02;2020
Z;2;2;1;3;0;2020-12-31;2020
"""

STOCK_REPORT = [
    ("A", "Alpha, Inc.", 2020, 50.0, 9.5, 100.0, 200.0),
    ("A", "Alpha, Inc.", 2021, 0.0, 14.0, 17.0, 50.0),
    ("AA", "Double A", 2020, 50.0, 19.0, 31.0, 300.0),
    ("B-C", "Baker's; Corp", 2020, -10.0, 62.0, 71.0, 15.0),
    ("D", "Delta", 2020, 50.0, 7.0, 13.0, 1_000_000_001.0),
    ("E", "Empty Fund", 2020, 0.0, 4.0, 6.0, 7.0),
    ("NA", "Not Classified", 2020, 0.0, 4.0, 6.0, 9.0),
    ("Z", "Zero Ltd", 2020, None, 0.0, 3.0, 0.0),
]
UNLISTED_ROW = ("AAX", None, 2020, 0.0, 1.0, 1.0, 1.0)

# TECH's price-weighted growth in 2020 is 8%, whereas the unweighted mean across its stocks is 30%.
INDUSTRY_REPORT = [
    ("CHIPS", "ENERGY", 2020, 50.0, "D", 50.0, "D", 3_000_000_003),
    ("CHIPS", "TECH", 2020, 8.0, "A", 50.0, "A", 600),
    ("CHIPS", "TECH", 2021, 0.0, "A", 0.0, "A", 50),
    ("OIL", "ENERGY", 2020, None, None, None, "Z", 0),
]
INDUSTRY_REPORT_ALL_TIES = [
    *INDUSTRY_REPORT[:3],
    ("CHIPS", "TECH", 2020, 8.0, "A", 50.0, "AA", 600),
    ("CHIPS", "TECH", 2020, 8.0, "AA", 50.0, "A", 600),
    ("CHIPS", "TECH", 2020, 8.0, "AA", 50.0, "AA", 600),
]


def write_files(output_dir: Path) -> tuple[str, str]:
    """Write the listings and quotes CSV files and return their paths."""
    listings_path = output_dir / "listings.csv"
    quotes_path = output_dir / "quotes.csv"
    listings_path.write_text(LISTINGS_CSV)
    quotes_path.write_text(QUOTES_CSV)
    return str(listings_path), str(quotes_path)
