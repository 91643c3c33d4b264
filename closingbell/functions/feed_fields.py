"""Column expressions for parsing the feed and other delimited files.

Fields are delimited by a semicolon or a comma. A field either contains no double quotes or is fully
quoted. In a quoted field, the delimiter is literal text and a quote is escaped by doubling it.
Empty fields are parsed as null.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from closingbell import schemas
from closingbell.functions.text import matches_pattern

# Header lines for listing files and quote files.
HEADERS = (";".join(schemas.LISTINGS.names), ";".join(schemas.QUOTES.names))

# Required formats for the numeric fields of a quote line.
NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]{1,2})?"
INTEGER_PATTERN = "-?[0-9]{1,18}"
YEAR_PATTERN = "[0-9]{4}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def strip_line(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line endings."""
    return btrim(line, lit(" \t\r\n"))


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a stripped line into fields without enclosing quotes; null if quoting is malformed."""
    escaped_sep = re.escape(sep)
    field_pattern = (
        f'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^"{escaped_sep}]*+)"?+{escaped_sep}'
    )
    fields = regexp_extract_all(concat(line, lit(sep)), lit(field_pattern), 1)
    unquoted_case = when(~line.contains('"'), split(line, escaped_sep))
    return unquoted_case.when(
        matches_pattern(line, _build_record_pattern(escaped_sep)), fields
    )


def split_records(text: Column, sep: str) -> Column:
    """Split file contents into lines, keeping well-formed multiline records intact."""
    record_pattern = _build_record_pattern(re.escape(sep), never_unquoted=r"\n")
    pattern = rf"(?:\A\uFEFF)?+(?!\z)({record_pattern}\r?|[^\n]*+)(?:\n|\z)"
    is_plain = text.endswith("\n") & ~text.startswith("\ufeff") & ~text.contains('"')
    lines = split(left(text, length(text) - 1), "\n")
    return when(is_plain, lines).otherwise(regexp_extract_all(text, lit(pattern), 1))


def _build_record_pattern(escaped_sep: str, never_unquoted: str = "") -> str:
    field_pattern = (
        f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{escaped_sep}{never_unquoted}]*+)'
    )
    return f"{field_pattern}(?:{escaped_sep}{field_pattern})*+"


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, which would
    split each line dozens of times. The generator acts as an optimizer barrier.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def parse_text(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_fields`, returning null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_number(text: Column) -> Column:
    """Parse the text as a double if it matches `NUMBER_PATTERN`, otherwise return null."""
    return when(matches_pattern(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse the text as a long if it matches `INTEGER_PATTERN`, otherwise return null."""
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("long"))


def strip_zero_decimals(text: Column) -> Column:
    """Strip an all-zero fractional part, so `1200.0` becomes `1200`.

    Tools that store nullable integer columns as floats write integers in this format.
    """
    return regexp_replace(text, r"(?<=[0-9])\.0+\z", "")


def parse_year(text: Column) -> Column:
    """Parse the text as an int if it is four digits, otherwise return null."""
    return when(matches_pattern(text, YEAR_PATTERN), text.try_cast("int"))
