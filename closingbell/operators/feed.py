"""Parse a mixed text feed and classify each line as a listing, quote, header or malformed."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    substring,
    when,
)

from closingbell import schemas
from closingbell.functions.dates import parse_date
from closingbell.functions.feed_fields import (
    HEADERS,
    compute_once,
    parse_integer,
    parse_number,
    parse_text,
    parse_year,
    split_fields,
    strip_line,
    strip_zero_decimals,
)
from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import dedupe_companies, is_known

_LISTING_FIELD_COUNT = len(schemas.LISTINGS)
_QUOTE_FIELD_COUNT = len(schemas.QUOTES)

# Parsers for the quote fields after the ticker, in field order.
_QUOTE_PARSERS = {
    **dict.fromkeys(schemas.PRICE_COLUMNS, parse_number),
    "volume": parse_integer,
    "date": parse_date,
    "year": parse_year,
}
_ERROR_COLUMNS = ("line_text", "reason", "n_fields", "bad_column")


class FeedRecords(NamedTuple):
    """A feed's valid records as two typed DataFrames, each with a `line_id` column."""

    listings: DataFrame
    quotes: DataFrame


def parse_lines(
    lines: DataFrame,
    expected_field_count: Column | None = None,
    decimal_volumes: bool = False,
) -> DataFrame:
    """Parse each line into a row with a `kind` of `header`, `listing`, `quote` or `malformed`.

    Listings and quotes get typed fields. A malformed line keeps its raw text and gets a `reason`:
    `blank`, `bad_quoting`, `field_count`, or `bad_value` with the first `bad_column`.
    If a file's record type is known, `expected_field_count` sets the required number of fields.
    With `decimal_volumes`, volumes formatted like `1200.0` are accepted.
    """
    n_fields, kind = col("n_fields"), col("kind")
    raw_values = {
        name: get("fields", index) for index, name in enumerate(_QUOTE_PARSERS, start=1)
    }
    if decimal_volumes:
        raw_values["volume"] = strip_zero_decimals(raw_values["volume"])
    valid_field_counts = (
        [_LISTING_FIELD_COUNT, _QUOTE_FIELD_COUNT]
        if expected_field_count is None
        else [expected_field_count]
    )
    typed = compute_once(
        _split_lines(lines),
        **{name: parse(raw_values[name]) for name, parse in _QUOTE_PARSERS.items()},
    )
    parse_failures = [
        when(isnull(name) & (text != ""), name) for name, text in raw_values.items()
    ]
    bad_column = when(n_fields == _QUOTE_FIELD_COUNT, coalesce(*parse_failures))
    reason = (
        when(col("line") == "", "blank")
        .when(n_fields.isNull(), "bad_quoting")
        .when(~n_fields.isin(*valid_field_counts), "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    kind_expr = (
        when(_is_header(), "header")
        .when(col("reason").isNotNull(), "malformed")
        .when(n_fields == _LISTING_FIELD_COUNT, "listing")
        .otherwise("quote")
    )
    classified_lines = (
        compute_once(typed, bad_column=bad_column)
        .withColumn("reason", reason)
        .withColumn("kind", kind_expr)
    )
    is_listing = kind == "listing"
    is_quote = kind == "quote"
    is_malformed = kind == "malformed"
    return classified_lines.select(
        "line_id",
        "file_name",
        "kind",
        when(is_listing | is_quote, parse_text(get("fields", 0))).alias("ticker"),
        *(
            when(is_listing, parse_text(get("fields", index))).alias(name)
            for index, name in enumerate(schemas.LISTING_ATTRIBUTES, start=1)
        ),
        *(when(is_quote, col(name)).alias(name) for name in _QUOTE_PARSERS),
        *(when(is_malformed, col(name)).alias(name) for name in _ERROR_COLUMNS),
    )


def route_records(parsed: DataFrame) -> FeedRecords:
    """Split the output of `parse_lines` into listings and quotes."""
    return FeedRecords(
        parsed.filter(col("kind") == "listing").select(
            "line_id", *schemas.LISTINGS.names
        ),
        parsed.filter(col("kind") == "quote").select("line_id", *schemas.QUOTES.names),
    )


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_lines`, each with its rejection reason."""
    malformed = parsed.filter(col("kind") == "malformed")
    return malformed.select("line_id", "file_name", *_ERROR_COLUMNS)


def recover_quotes(malformed: DataFrame) -> DataFrame:
    """Try to repair `get_malformed_records` rows, adding `recovered`, `repairs` and quote columns.

    Three repairs handle unprepared input, in this order: `separator` replaces commas in a line
    with no semicolons, `layout` converts the raw layout to the curated one, and `volume` parses
    `1200.0` as 1200. If a line is still not a valid quote, all added columns except `recovered`
    are null.
    """
    line = strip_line(col("line_text"))
    input_fields = col("given")
    fields = col("fields")
    is_comma_delimited = ~line.contains(";")
    normalized_line = when(
        is_comma_delimited, replace(line, lit(","), lit(";"))
    ).otherwise(line)
    raw_quote = {
        name: get(input_fields, index)
        for index, name in enumerate(schemas.RAW_QUOTES.names)
    }
    raw_quote["year"] = substring(raw_quote["date"], 1, 4)
    is_raw_layout = parse_date(raw_quote["date"]).isNotNull()
    curated_fields = when(
        is_raw_layout, array(*map(raw_quote.get, schemas.QUOTES.names))
    ).otherwise(input_fields)
    field_values = {
        name: get(fields, index) for index, name in enumerate(schemas.QUOTES.names)
    }
    cleaned_values = field_values | {
        "volume": strip_zero_decimals(field_values["volume"])
    }
    typed = compute_once(
        compute_once(
            compute_once(malformed, given=split_fields(normalized_line)),
            fields=curated_fields,
        ),
        ticker=parse_text(field_values["ticker"]),
        **{name: parse(cleaned_values[name]) for name, parse in _QUOTE_PARSERS.items()},
    )
    field_checks = (
        isnotnull(name) | (field_values[name] == "") for name in _QUOTE_PARSERS
    )
    is_quote = reduce(
        and_, field_checks, array_size(input_fields).eqNullSafe(_QUOTE_FIELD_COUNT)
    )
    repair_flags = {
        "separator": is_comma_delimited,
        "layout": is_raw_layout,
        "volume": cleaned_values["volume"] != field_values["volume"],
    }
    repairs = concat_ws(",", *(when(flag, name) for name, flag in repair_flags.items()))
    output_columns = {
        "repairs": repairs,
        **{name: col(name) for name in schemas.QUOTES.names},
    }
    return compute_once(typed, recovered=is_quote).select(
        *malformed.columns,
        "recovered",
        *(
            when(col("recovered"), value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def audit_lines(parsed: DataFrame) -> DataFrame:
    """Label each line from `parse_lines` with its `outcome` in the yearly reports.

    Non-quote lines get `header`, `listing` or their rejection reason. Quotes get `used` (in both
    reports), `unclassified` (stock report only), or `no_key` or `unlisted` (in neither report).
    """
    companies = dedupe_companies(route_records(parsed).listings)
    is_classified = (is_known("sector") & is_known("industry")).alias("classified")
    is_quote = col("kind") == "quote"
    outcome = (
        when(~is_quote, coalesce("reason", "kind"))
        .when(~all_not_null(*schemas.STOCK_YEAR_KEYS), "no_key")
        .when(isnull("classified"), "unlisted")
        .when(col("classified"), "used")
        .otherwise("unclassified")
    )
    return join_lookup(
        parsed, companies.select("ticker", is_classified), ["ticker"], "left"
    ).select(
        "file_name",
        col("line_id").alias("line_number"),
        outcome.alias("outcome"),
        when(is_quote, col("ticker")).alias("ticker"),
        "year",
        "volume",
        strip_line(col("line_text")).alias("rejected_text"),
    )


def compute_control_totals(parsed: DataFrame) -> DataFrame:
    """Compute line counts by kind, total quote volume and the quote date range for each file."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        count_if(col("kind") == "header").alias("n_headers"),
        count_if(col("kind") == "listing").alias("n_listings"),
        count_if(col("kind") == "quote").alias("n_quotes"),
        count_if(col("kind") == "malformed").alias("n_malformed"),
        F.sum("volume").alias("total_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def merge_control_totals(totals: DataFrame) -> DataFrame:
    """Merge partial results of `compute_control_totals` into one row per file."""
    agg_funcs = {"first_date": F.min, "last_date": F.max}
    metrics = [column for column in totals.columns if column != "file_name"]
    return totals.groupBy("file_name").agg(
        *(agg_funcs.get(metric, F.sum)(metric).alias(metric) for metric in metrics)
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Count values by type and infer their common type per file, field count and position.

    This shows where a few bad values would cause schema inference to read numbers as strings.
    """
    values = (
        _split_lines(lines)
        .filter(
            ~_is_header()
            & col("n_fields").isin(_LISTING_FIELD_COUNT, _QUOTE_FIELD_COUNT)
        )
        .select("file_name", "n_fields", posexplode("fields").alias("at", "value"))
        .withColumn("position", col("at") + 1)
    )
    value = col("value")
    value_type = (
        when(value == "", "null")
        .when(parse_integer(value).isNotNull(), "integer")
        .when(parse_number(value).isNotNull(), "number")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("text")
    )
    type_counts = {
        f"n_{name}": count_if(col("fit") == name)
        for name in ("null", "integer", "number", "date", "text")
    }
    n_numeric = col("n_integer") + col("n_number")
    n_non_empty = n_numeric + col("n_date") + col("n_text")
    inferred_type = (
        when(n_non_empty == 0, "string")
        .when(n_non_empty == col("n_integer"), "bigint")
        .when(n_non_empty == n_numeric, "double")
        .when(n_non_empty == col("n_date"), "date")
        .otherwise("string")
    )
    return (
        values.withColumn("fit", value_type)
        .groupBy("file_name", "n_fields", "position")
        .agg(*(count.alias(name) for name, count in type_counts.items()))
        .select(
            "file_name",
            "n_fields",
            "position",
            inferred_type.alias("inferred_type"),
            *type_counts,
        )
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    line = col("line")
    return compute_once(
        lines.withColumn("line", strip_line(col("line_text"))),
        fields=when(line != "", split_fields(line)),
    ).withColumn("n_fields", array_size("fields"))


def _is_header() -> Column:
    return col("line").isin(*HEADERS)
