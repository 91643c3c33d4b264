"""Schemas and grouping keys for the input data and reports."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
DATE = DateType()
BOOLEAN = BooleanType()

PRICE_COLUMNS = ("open", "close", "low", "high")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
LISTING_ATTRIBUTES = ("exchange", "name", "sector", "industry")

STOCK_DAY_KEYS = ("ticker", "date")
STOCK_YEAR_KEYS = ("ticker", "year")
INDUSTRY_KEYS = ("industry", "sector")
INDUSTRY_YEAR_KEYS = (*INDUSTRY_KEYS, "year")


def build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from `base_fields` followed by one nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(*field) for field in fields.items())]
    )


_MEASURE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, DOUBLE), "volume": LONG}
_LISTING_TYPES = dict.fromkeys(("ticker", *LISTING_ATTRIBUTES), TEXT)

LISTINGS = build_schema(**_LISTING_TYPES)
QUOTES = build_schema(ticker=TEXT, **_MEASURE_TYPES, date=DATE, year=INT)
RAW_QUOTES = build_schema(
    ticker=TEXT,
    open=DOUBLE,
    close=DOUBLE,
    adj_close=DOUBLE,
    low=DOUBLE,
    high=DOUBLE,
    volume=LONG,
    date=TEXT,
)
REJECTED_QUOTES = build_schema(*RAW_QUOTES, reason=TEXT)
FEED_LINES = build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
QUOTE_UPDATES = build_schema(
    update_id=LONG,
    sent_at=TimestampNTZType(),
    withdrawn=BOOLEAN,
    ticker=TEXT,
    **_MEASURE_TYPES,
    date=DATE,
)
LISTING_UPDATES = build_schema(change_id=LONG, effective_date=DATE, **_LISTING_TYPES)

STOCK_REPORT = build_schema(
    ticker=TEXT,
    name=TEXT,
    year=INT,
    perc_dif=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    avg_volume=DOUBLE,
)
TICKER_YEAR_SUMMARY = build_schema(
    industry=TEXT,
    sector=TEXT,
    year=INT,
    ticker=TEXT,
    first_close_price=DOUBLE,
    last_close_price=DOUBLE,
    volume=LONG,
)
INDUSTRY_REPORT = build_schema(
    industry=TEXT,
    sector=TEXT,
    year=INT,
    industry_growth=DOUBLE,
    best_grown_stock=TEXT,
    stock_growth=DOUBLE,
    best_volume_stock=TEXT,
    volume=LONG,
)
