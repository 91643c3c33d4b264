"""Convert a raw download to curated quotes: validate tickers and dates, then apply the schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, year

from closingbell import schemas
from closingbell.functions.dates import (
    date_error_reason,
    extract_year_prefix,
    parse_date,
)
from closingbell.functions.text import empty_as_null
from closingbell.operators.listings import flag_listed, repair_names

_NUMERIC_TYPES = {
    **dict.fromkeys((*schemas.PRICE_COLUMNS, "adj_close"), schemas.DOUBLE),
    "volume": schemas.LONG,
    "year": schemas.INT,
}


class ValidationResult(NamedTuple):
    """Raw quotes split into valid rows and rejected rows with a `reason`."""

    valid: DataFrame
    rejected: DataFrame


class PreparedDataset(NamedTuple):
    """The curated dataset that the reports read, plus the rejected raw quotes."""

    quotes: DataFrame
    listings: DataFrame
    rejected: DataFrame


def nullify_empty_text(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as reading delimited files does."""
    return df.withColumns(
        {
            name: empty_as_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def cast_prices(quotes: DataFrame) -> DataFrame:
    """Cast any numeric columns present to their target types. Unparseable values become null."""
    return quotes.withColumns(
        {
            name: col(name).try_cast(dtype)
            for name, dtype in _NUMERIC_TYPES.items()
            if name in quotes.columns
        }
    )


def drop_adj_close(raw_quotes: DataFrame) -> DataFrame:
    """Remove the adjusted close, which the reports do not use."""
    return raw_quotes.drop("adj_close")


def add_year(quotes: DataFrame) -> DataFrame:
    """Add `year` from `date`, using the first four digits if `date` is still a string."""
    is_string = quotes.schema["date"].dataType == schemas.TEXT
    return quotes.withColumn(
        "year", extract_year_prefix(col("date")) if is_string else year("date")
    )


def adjust_columns(raw_quotes: DataFrame) -> DataFrame:
    """Project raw quotes to the columns that the reports expect, without validation."""
    return add_year(drop_adj_close(raw_quotes)).select(*schemas.QUOTES.names)


def filter_valid_dates(raw_quotes: DataFrame, allow_leap_day: bool = True) -> DataFrame:
    """Keep rows with a valid date string. February 29 is rejected if `allow_leap_day` is false."""
    return raw_quotes.filter(date_error_reason(col("date"), allow_leap_day).isNull())


def parse_dates(raw_quotes: DataFrame) -> DataFrame:
    """Parse the `date` strings; invalid dates become null."""
    return raw_quotes.withColumn("date", parse_date(col("date")))


def add_rejection_reason(
    raw_quotes: DataFrame, listings: DataFrame, allow_leap_day: bool = True
) -> DataFrame:
    """Add `reason`: `unknown_ticker` if unlisted, otherwise the date error, or null if valid."""
    reason = when(
        col("listed"), date_error_reason(col("date"), allow_leap_day)
    ).otherwise("unknown_ticker")
    return flag_listed(raw_quotes, listings).select(
        *raw_quotes.columns, reason.alias("reason")
    )


def split_valid_and_rejected(checked_quotes: DataFrame) -> ValidationResult:
    """Split the output of `add_rejection_reason` into valid and rejected rows, dropping none."""
    is_valid = col("reason").isNull()
    return ValidationResult(
        checked_quotes.filter(is_valid).drop("reason"), checked_quotes.filter(~is_valid)
    )


def validate_prices(
    raw_quotes: DataFrame, listings: DataFrame, allow_leap_day: bool = True
) -> ValidationResult:
    """Split raw quotes into valid rows (listed ticker and valid date) and rejected rows."""
    return split_valid_and_rejected(
        add_rejection_reason(raw_quotes, listings, allow_leap_day)
    )


def to_typed_quotes(valid_quotes: DataFrame) -> DataFrame:
    """Convert validated raw quotes to typed quotes."""
    return adjust_columns(cast_prices(parse_dates(valid_quotes)))


def prepare_dataset(raw_quotes: DataFrame, listings: DataFrame) -> PreparedDataset:
    """Validate a download's quotes, convert them to the quote schema and repair company names."""
    valid, rejected = validate_prices(raw_quotes, listings)
    return PreparedDataset(to_typed_quotes(valid), repair_names(listings), rejected)
