"""Helpers for building small inputs and comparing results. All companies and quotes are synthetic."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closingbell.sources.tables import TABLE_SCHEMAS

# Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def parse_date(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def make_quote(ticker, on, close, volume=100, **overrides) -> tuple:
    """Build a quote history row, defaulting all prices to `close` and deriving the year from the date."""
    on = parse_date(on)
    row = {"ticker": ticker, "open": close, "close": close, "low": close, "high": close}
    row |= {"volume": volume, "date": on, "year": on and on.year, **overrides}
    return tuple(row.values())


def make_raw_quote(ticker, on, close=10.0, adj_close=None, volume=100) -> tuple:
    return ticker, close, close, adj_close or close, close, close, volume, on


def update(
    update_id, ticker, on, close=None, withdrawn=False, sent_at="2024-01-02T10:00"
) -> tuple:
    prices = (close, close, close, close)
    volume = None if withdrawn else 100
    return (
        update_id,
        datetime.fromisoformat(sent_at),
        withdrawn,
        ticker,
        *prices,
        volume,
        parse_date(on),
    )


def listing(
    ticker, name="Made-up Co", sector="TECH", industry="CHIPS", exchange="X"
) -> tuple:
    return ticker, exchange, name, sector, industry


def weekdays(start: str, n: int) -> list[date]:
    days = (parse_date(start) + timedelta(offset) for offset in range(2 * n + 7))
    return [day for day in days if day.weekday() < 5][:n]


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates floating-point error."""
    rows = [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]
    column_indices = range(len(rows[0])) if rows else ()
    float_indices = [
        i for i in column_indices if any(isinstance(row[i], float) for row in rows)
    ]
    non_float_indices = [i for i in column_indices if i not in float_indices]

    def sort_key(row: tuple) -> list:
        rounded = (
            None if row[i] is None else float(f"{row[i]:.6g}") for i in float_indices
        )
        return [
            (value is not None, value)
            for value in (*(row[i] for i in non_float_indices), *rounded)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    return run_sql(sql, tables_dir)[1]


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, tables_dir)
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected_rows)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the text part files in a Spark output directory, in filename order."""
    files = sorted(output_dir.glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: type, method: str, at_call: int = 1) -> Iterator[None]:
    """Patch a method to raise `Stop` instead of running on call number `at_call`."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == at_call:
            raise Stop
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]
