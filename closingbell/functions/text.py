"""Column expressions for tickers, names and other strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, translate, trim, when

ESCAPED_APOSTROPHE = "&#39;"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike `$`, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def unescape_apostrophes(name: Column) -> Column:
    """Unescape `&#39;`, the only HTML escape the downloads add. Other entities are unchanged."""
    return replace(name, lit(ESCAPED_APOSTROPHE), lit("'"))


def normalize_key(text: Column) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase.

    Non-ASCII letters are unchanged because Unicode case mapping would merge distinct spellings.
    """
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
