"""Read and write delimited text with headers: commas for raw data, semicolons for curated data.

Only an empty field is null, so the ticker `NA` and the sector `N/A` remain strings. Whitespace is
preserved, and a quoted field may contain separators and quotes.

Each line is one record, whether it ends in LF or CRLF. Files of any size are therefore splittable,
and a corrupt line never affects the next one. With `multiline`, a quoted field may also contain
line breaks; each file is then read by a single task, and ids count records instead of lines.

Every line is classified as a header, a row, or malformed with a `reason`. `intake` reports
malformed lines and continues, while the other readers fail on the first one.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    raise_error,
    rtrim,
    size,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, StructType

from closingbell import schemas
from closingbell.concurrency import alongside, run_concurrently
from closingbell.functions.dates import parse_date
from closingbell.functions.feed_fields import (
    compute_once,
    parse_text,
    split_fields,
    split_records,
    strip_zero_decimals,
)
from closingbell.operators.joins import union_all
from closingbell.sources.folders import OutputFolder
from closingbell.sources.lines import add_line_ids, read_lines, renumbered
from closingbell.sources.scratch import stashed

RAW_SEPARATOR = ","
CURATED_SEPARATOR = ";"

# Keeps each output file small enough for a single task to read.
_ROWS_PER_FILE = 500_000
_DEFAULT_COLUMN_TYPES = {
    field.name: field.dataType
    for field in (*schemas.QUOTES, *schemas.RAW_QUOTES, *schemas.LISTINGS)
}

_log = logging.getLogger(__name__)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = RAW_SEPARATOR,
    multiline: bool = False,
) -> DataFrame:
    """Read raw CSV files, using `infer_schema` if no schema is given."""
    schema = schema or infer_schema(spark, path, sep, multiline)
    return _get_rows_or_raise(_read_records(spark, path, schema, sep, multiline))


def read_curated_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read semicolon-delimited files. All columns are strings if no schema is given."""
    schema = schema or _read_header_schema(spark, path, CURATED_SEPARATOR)
    return _get_rows_or_raise(
        _read_records(spark, path, schema, CURATED_SEPARATOR, multiline)
    )


@contextmanager
def intake(
    spark: SparkSession,
    inputs: Sequence[tuple[str, StructType]],
    sep: str,
    folder: OutputFolder | None,
    multiline: bool = False,
    name: str = "malformed",
) -> Iterator[list[DataFrame]]:
    """Yield the well-formed rows of each input and write all malformed lines to the output `name`.

    Without a folder, log a warning with their count and the first few instead. The files are parsed
    once and materialized as Parquet, so the rows are cheap to reread within the `with` block.
    """

    def load_records(path: str, schema: StructType) -> DataFrame:
        records = _read_records(spark, path, schema, sep, multiline)
        return stack.enter_context(materialize_records(records))

    def report_malformed_lines() -> None:
        with get_malformed_lines(
            union_all(*(df.drop("row") for df in record_dfs))
        ) as lines:
            if folder:
                publish_csv(lines, folder, name)
            elif sample := lines.orderBy("file_name", "line_id").take(3):
                _log.warning(
                    "%d malformed lines were left out, such as %s",
                    lines.count(),
                    sample,
                )

    with ExitStack() as stack:
        record_dfs = run_concurrently(
            spark, *(partial(load_records, *source) for source in inputs)
        )
        with alongside(spark, report_malformed_lines):
            yield [get_well_formed_rows(df) for df in record_dfs]


def infer_schema(
    spark: SparkSession, path: str, sep: str, multiline: bool = False
) -> StructType:
    """Infer each column's type as the first that fits all values: default, long, double or string.

    Identifiers and unvalidated dates default to string, so the ticker `0700` is not read as 700.
    """
    string_schema = _read_header_schema(spark, path, sep)
    candidates = {
        name: (
            _DEFAULT_COLUMN_TYPES.get(name, schemas.LONG),
            schemas.LONG,
            schemas.DOUBLE,
            schemas.TEXT,
        )
        for name in string_schema.names
    }

    def infer_type_index(name: str) -> Column:
        text = col("row")[name]
        matches = (
            when(_parse_field(text, dtype).isNotNull(), i)
            for i, dtype in enumerate(candidates[name])
        )
        return F.max(coalesce(*matches))

    records = _read_records(spark, path, string_schema, sep, multiline).filter(
        isnull("reason")
    )
    type_indices = records.agg(*map(infer_type_index, candidates)).first()
    return schemas.build_schema(
        **{name: candidates[name][i or 0] for name, i in zip(candidates, type_indices)}
    )


def parse_records(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Parse each batch or streaming line into a `row` or a failure `reason`; headers get neither.

    The reason is `blank`, `bad_quoting`, `field_count`, or `bad_value` with the first `bad_column`.
    A header for a different schema raises an error, since raw and curated quotes both have eight
    fields and their rows could be mistaken for each other.
    """
    text = col("line_text")
    line = when(text.endswith("\r"), rtrim(text, lit("\r"))).otherwise(text)
    fields = col("fields")
    n_fields = array_size("fields")
    row = col("row")
    raw_values = {name: get(fields, i) for i, name in enumerate(schema.names)}
    values = (
        _parse_field(raw_values[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    bad_columns = (
        when(row[name].isNull() & (text != ""), name)
        for name, text in raw_values.items()
    )
    has_bad_value = isnotnull("bad_column")
    is_all_text = all(field.dataType == schemas.TEXT for field in schema)
    may_be_header = n_fields == len(schema) if is_all_text else has_bad_value
    line_kind = (
        when(when(may_be_header, _is_header(fields, schema)), "header")
        .when(n_fields.isNull(), "bad_quoting")
        .when(
            n_fields != len(schema), when(line == "", "blank").otherwise("field_count")
        )
        .when(has_bad_value, "bad_value")
    )
    parsed_df = compute_once(lines, fields=split_fields(line, sep))
    parsed_df = compute_once(parsed_df, row=struct(*values))
    parsed_df = compute_once(
        parsed_df, bad_column=when(n_fields == len(schema), coalesce(*bad_columns))
    )
    return compute_once(parsed_df, kind=line_kind).select(
        *lines.columns,
        nullif("kind", lit("header")).alias("reason"),
        when(col("kind") != "blank", n_fields).alias("n_fields"),
        "bad_column",
        when(isnull("kind"), row).alias("row"),
    )


def get_well_formed_rows(records: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from the output of `parse_records`."""
    return records.filter(col("row").isNotNull()).select("row.*")


def materialize_records(records: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize `parse_records` output for a `with` block; only malformed lines keep raw text."""
    diagnostic_columns = {
        name: when(isnotnull("reason"), col(name))
        for name in ("file_name", "line_text")
    }
    return stashed(records.sparkSession, records.withColumns(diagnostic_columns))


def get_malformed_lines(records: DataFrame) -> AbstractContextManager[DataFrame]:
    """Yield the malformed lines from the output of `materialize_records`, with line numbers."""
    malformed_df = records.filter(isnotnull("reason"))
    if malformed_df.count():
        return renumbered(malformed_df, records)
    return nullcontext(malformed_df.drop("split").limit(0))


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = CURATED_SEPARATOR,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write CSV files with headers to a new folder and return a DataFrame that reads them back."""
    _write(df, path, sep, partition_by)
    return _read_back(df, path, sep)


def publish_csv(
    df: DataFrame,
    folder: OutputFolder,
    name: str,
    sep: str = CURATED_SEPARATOR,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like `write_csv`, but stage the files and replace any previous output on success."""
    with folder.replacing(name) as staging_path:
        _write(df, staging_path, sep, partition_by)
    return _read_back(df, folder.claim(name), sep)


def _write(df: DataFrame, path: str, sep: str, partition_by: Sequence[str]) -> None:
    df.write.partitionBy(*partition_by).option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        sep=sep,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_back(df: DataFrame, path: str, sep: str) -> DataFrame:
    """Read new output with Spark's multiline parser; the files are well-formed and size-limited."""
    reader = df.sparkSession.read.options(escape='"', charToEscapeQuoteEscaping='"')
    return reader.csv(path, df.schema, sep, header=True, multiLine=True)


def _read_records(
    spark: SparkSession, path: str, schema: StructType, sep: str, multiline: bool
) -> DataFrame:
    lines = read_lines(spark, [path], whole_files=multiline)
    if multiline:
        lines = lines.withColumn(
            "line_text", explode(split_records(col("line_text"), sep))
        )
    return parse_records(add_line_ids(lines), schema, sep)


def _get_rows_or_raise(records: DataFrame) -> DataFrame:
    error_msg = format_string(
        "malformed line (%s) in %s: %s", "reason", "file_name", "line_text"
    )
    row = when(col("reason").isNotNull(), raise_error(error_msg)).otherwise(col("row"))
    validated_df = compute_once(records, checked=row)
    return get_well_formed_rows(validated_df.select(col("checked").alias("row")))


def _read_header_schema(spark: SparkSession, path: str, sep: str) -> StructType:
    return spark.read.csv(path, sep=sep, header=True, escape='"').schema


def _is_header(fields: Column, schema: StructType) -> Column:
    expected = lit([name.lower() for name in schema.names])
    # Lowercasing with `transform` would disable whole-stage codegen for the entire parse.
    actual = split(lower(array_join(fields, "\n")), "\n")
    error_msg = format_string(
        "header in %s does not conform to %s: %s",
        "file_name",
        expected.cast("string"),
        "line_text",
    )
    is_mismatched_header = 2 * size(array_intersect(actual, expected)) > len(schema)
    return when(actual == expected, True).when(
        is_mismatched_header, raise_error(error_msg)
    )


def _parse_field(text: Column, dtype: DataType) -> Column:
    """Parse a field as `dtype`, returning null if it is empty or invalid."""
    if dtype == schemas.TEXT:
        return parse_text(text)
    if dtype == schemas.DATE:
        return parse_date(text)
    if dtype == schemas.DOUBLE:
        # The cast alone would also accept `NaN`, `Infinity`, `2d` and `2f`.
        return when(substring(text, -1, 1) <= "9", text.try_cast(dtype))
    if dtype in (schemas.LONG, schemas.INT):
        return coalesce(text.try_cast(dtype), strip_zero_decimals(text).try_cast(dtype))
    return text.try_cast(dtype)
