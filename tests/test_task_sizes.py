"""Tests that tasks avoid sorting or buffering a whole input split, without affecting results."""

import io
import math
import re
import sys
from contextlib import redirect_stdout
from datetime import date
from itertools import pairwise
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name
from closingbell.functions.measures import first_price, last_price
from closingbell.queries.names import get_named_queries
from tests.support import make_df


@pytest.fixture
def plans_of(spark, dirty_tables, monkeypatch):
    """Provide a function that runs a named query and returns its write and result plans."""
    plans, lock = [], Lock()

    def capture_plan(df):
        with lock, redirect_stdout(io.StringIO()) as stdout:
            df.explain()
        plans.append(stdout.getvalue())

    def spy_write(df):
        capture_plan(df)
        return DataFrameWriter(df)

    def spy_partition_by(writer, *columns, partition_by=DataFrameWriter.partitionBy):
        if columns:
            # Reproduce the sort that Spark adds to a partitioned write.
            capture_plan(writer._df.sortWithinPartitions(*columns))
        return partition_by(writer, *columns)

    def run_query(name):
        capture_plan(get_named_queries()[name](spark, dirty_tables))
        return "\n".join(plans)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return run_query


def count_rows_per_file(history):
    return history.ledger.read().groupBy(input_file_name()).count().toPandas()["count"]


def assert_quotes_are_shuffled_before_counting(plans):
    aggregate_inputs = re.findall(
        r"keys=\[ticker#.* AS open#.*partial_count.*\n(.*)", plans
    )
    assert aggregate_inputs and all(
        "REPARTITION_BY_NUM" in line for line in aggregate_inputs
    )


def assert_closes_use_hash_aggregation(plans):
    aggregate_types = re.findall(
        r"(\w+)Aggregate\(keys?=\[ticker#\d+, year#.*partial_min", plans
    )
    assert set(aggregate_types) == {"Hash"}


def test_first_and_last_price_break_ties_by_lowest_close_for_adjacent_doubles(spark):
    magnitudes = [
        0.0,
        0.1,
        12.34,
        sys.float_info.max,
        *(2.0**power for power in range(-1074, 1024)),
    ]
    neighbours = {
        math.nextafter(value, target)
        for value in magnitudes
        for target in (0.0, value, math.inf)
    }
    pairs = list(
        pairwise(sorted({sign * value for value in neighbours for sign in (1, -1)}))
    )
    rows = [
        (pair_id, quote_date, close)
        for pair_id, pair in enumerate(pairs)
        for quote_date in (date.min, date.max)
        for close in (pair[1], pair[0], pair[1], None)
    ]
    non_boundary_dates = (date(1, 1, 2), date(9999, 12, 30), None)
    rows += [
        (pair_id, quote_date, -math.inf)
        for pair_id in range(len(pairs))
        for quote_date in non_boundary_dates
    ]

    closes_df = make_df(spark, rows, "pair int, date date, close double")
    result_df = closes_df.groupBy("pair").agg(first_price("close"), last_price("close"))

    assert sorted(result_df.collect()) == [
        (pair_id, low, low) for pair_id, (low, _) in enumerate(pairs)
    ]


def test_report_restatements_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("report_restatements"))


def test_staged_stock_report_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("stock_report_staged_tables"))


def test_stock_yearly_report_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("stock_yearly_report"))


def test_quality_audit_repartitions_quotes_before_counting(plans_of):
    assert_quotes_are_shuffled_before_counting(plans_of("quote_quality_audit"))


def test_industry_report_all_ties_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("industry_report_all_ties"))


def test_stock_report_preview_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("stock_report_preview"))


def test_stock_report_with_unlisted_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("stock_report_with_unlisted"))


def test_ticker_year_summary_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("ticker_year_summary"))


def test_top_growth_stock_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("top_growth_stock"))


def test_top_volume_stock_uses_hash_aggregation(plans_of):
    assert_closes_use_hash_aggregation(plans_of("top_volume_stock"))
