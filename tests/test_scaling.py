"""Tests for the query plans and code paths used at scale, forced on small inputs."""

import random
import statistics
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, when

from closingbell.operators import cleaning, correlation, joins, ranking
from closingbell.operators.components import group_linked_tickers
from closingbell.operators.industry import industry_yearly_report
from closingbell.operators.yearly import stock_yearly_report
from closingbell.queries import (
    companies,
    comparisons,
    similarity,
    stock_reports,
    time_series,
)
from closingbell.queries.names import get_equivalent_sql
from closingbell.sources.tables import Tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.mark.parametrize(
    "query",
    [
        comparisons.momentum_quintiles,
        comparisons.market_sector_rollup,
        comparisons.industry_growth_attribution,
        comparisons.volume_concentration,
        stock_reports.boundary_close_pairs,
        companies.issuer_groups,
    ],
)
def test_results_are_independent_of_partitioning(spark, dirty_tables, query):
    assert_matches_sql(
        query(spark, dirty_tables), get_equivalent_sql(query), dirty_tables
    )


@pytest.mark.parametrize("report", [stock_yearly_report, industry_yearly_report])
def test_report_scans_quotes_once_and_partially_aggregates_before_shuffle(
    spark, dirty_tables, report
):
    tables = Tables(spark, dirty_tables)
    plan = get_executed_plan(report(tables.quotes, tables.listings)).splitlines()

    [scan_index] = [
        i for i, line in enumerate(plan) if "FileScan" in line and "volume#" in line
    ]
    assert "open#" not in plan[scan_index]
    assert "IsNotNull(year)" in plan[scan_index]
    first_shuffle_index = max(i for i in range(scan_index) if "Exchange" in plan[i])
    assert "partial_min" in plan[first_shuffle_index + 1]
    assert not any(
        keyword in line
        for line in plan
        for keyword in ("Python", "Cartesian", "Broadcast")
    )


def test_top_movers_apply_window_group_limit_before_shuffle(spark, dirty_tables):
    plan = get_executed_plan(comparisons.exchange_top_movers(spark, dirty_tables))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query", [time_series.max_drawdown, time_series.moving_average_crossings]
)
def test_daily_series_windows_add_no_shuffle(spark, dirty_tables, query):
    assert get_executed_plan(query(spark, dirty_tables)).count("Exchange") == 2


def test_hot_ticker_uses_skew_join_when_listings_are_too_large_to_broadcast(spark):
    ticker = when(col("id") % 2 == 0, "HOT").otherwise(col("id").cast("string"))
    raw_df = spark.range(40_000, numPartitions=8).select(
        ticker.alias("ticker"), md5(col("id").cast("string")).alias("date")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        plan = get_executed_plan(
            cleaning.add_rejection_reason(raw_df, raw_df.select("ticker"))
        )
    assert "skew=true" in plan


def test_running_totals_and_medians_are_correct_across_partitions(spark):
    rng = random.Random(5)
    values = [None, 0.0, 0.0, 0.0, *(rng.random() for _ in range(20))]
    rows = [
        (rng.choice("aaaaaabc"), row_id, rng.choice(values)) for row_id in range(900)
    ]
    rows += [("d", 900, None), ("e", 901, 2.0)]
    source_df = make_df(spark, rows, "name string, id int, value double")

    running_df = ranking.add_running_totals(
        source_df, ["name"], [desc("id")], col("id")
    )
    medians_df = (
        ranking.add_positions(source_df, ["name"], "value", "id")
        .groupBy("name")
        .agg(ranking.median_by_position("value"))
    )

    expected_running, expected_medians = [], []
    for name in "abcde":
        ids = [row_id for group, row_id, _ in reversed(rows) if group == name]
        expected_running += [
            (row_id, running_total, sum(ids))
            for row_id, running_total in zip(ids, accumulate(ids))
        ]
        non_null_values = [
            value for group, _, value in rows if group == name and value is not None
        ]
        expected_medians.append(
            (name, statistics.median(non_null_values) if non_null_values else None)
        )
    assert_same_rows(running_df.select("id", "running", "total"), expected_running)
    assert_same_rows(medians_df, expected_medians)


def test_tiled_join_bounds_tile_size_and_emits_each_pair_once(spark):
    left_df = make_df(spark, [(min(i, 3), i) for i in range(120)], "key int, a int")
    right_df = make_df(
        spark, [(min(i, 3), i) for i in range(2, 60)] + [(9, 9)], "key int, b int"
    )

    for tiled_df in joins.tile_groups(left_df, right_df, ["key"], block_rows=10):
        assert (
            tiled_df.groupBy("key", *joins.TILE_KEYS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 20
        )
    assert_same_rows(
        joins.join_in_tiles(left_df, right_df, ["key"], 10),
        left_df.join(right_df, "key"),
    )


def test_correlations_are_independent_of_tile_size(spark, dirty_tables):
    tables = Tables(spark, dirty_tables)

    pairs_df = correlation.peer_correlations(
        tables.quotes, tables.listings, block_stocks=1
    )
    clusters_df = correlation.comovement_clusters(
        tables.quotes, tables.listings, block_stocks=2
    )

    assert_matches_sql(pairs_df, similarity.PEER_CORRELATIONS_SQL, dirty_tables)
    assert_matches_sql(clusters_df, similarity.COMOVEMENT_CLUSTERS_SQL, dirty_tables)


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = [f"c{i:04d}" for i in random.Random(2).sample(range(2_000), 2_000)]
    star = [f"s{i:04d}" for i in range(1_000)]
    edges = [*pairwise(chain), *((leaf, star[-1]) for leaf in star), ("alone", "alone")]
    tickers_df = make_df(
        spark, [(ticker,) for ticker in (*chain, *star, "alone")], "ticker string"
    )

    components_df = group_linked_tickers(
        tickers_df, make_df(spark, edges * 2, "one string, other string")
    )

    expected = (
        dict.fromkeys(chain, "c0000")
        | dict.fromkeys(star, "s0000")
        | {"alone": "alone"}
    )
    assert_same_rows(components_df, expected.items())
