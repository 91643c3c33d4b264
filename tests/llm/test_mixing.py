import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from closingbell.llm import queries
from closingbell.llm.mixing import cycled_weights, plan_mix, apply_mix
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped_sources:
        scale = remaining_budget / sum(weights[source] for source in uncapped_sources)
        targets |= {source: scale * weights[source] for source in uncapped_sources}
        over_cap = {
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        remaining_budget -= sum(targets[source] for source in over_cap)
        uncapped_sources -= over_cap
    return targets


def assert_meets_targets(rows, weights: dict, budget: float, max_epochs: float) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, weights, budget, max_epochs
    ).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        full_epochs = int(source_rows[0].target // max(sizes[source], 1))
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, max_epochs),
        }


@pytest.mark.parametrize("budget", [0.4, 1.5, 5.0])
def test_sources_meet_targets_using_full_epochs_first(spark, budget):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "b", "", None, "unwanted"], [9, 1, 3, 2, 2, 1], k=500
    )
    docs = documents(
        spark, ((i, prose(rng, i % 40), source) for i, source in enumerate(sources))
    )
    weights = {"hot": 1.0, "a": 6.0, "b": 2.0, "": 0.5, None: 3.0, "absent": 4.0}
    with settings(spark, CLUSTER_LIKE_CONF):
        mix_plan = plan_mix(
            docs, make_df(spark, weights.items(), WEIGHTS_SCHEMA), budget, max_epochs=3
        )
        rows = mix_plan.collect()
    assert_meets_targets(rows, weights, budget, 3)
    assert collect_sorted_rows(apply_mix(mix_plan).select("doc_id", "epoch")) == sorted(
        (row.doc_id, epoch) for row in rows for epoch in range(row.copies)
    )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs = documents(spark, ((i, f"word{i}") for i in range(4000)))
    weights = make_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    quality = lit([None, 0.0, 1.0, 3.0])[(col("doc_id") % 4).cast("int")]
    sample, repartitioned_sample = (
        collect_sorted_rows(
            apply_mix(plan_mix(df, weights, 0.1, quality=quality)).select("doc_id")
        )
        for df in (docs, docs.repartition(5))
    )
    sampling_rates = [
        sum(doc_id % 4 == bucket for (doc_id,) in sample) / 1000 for bucket in range(4)
    ]
    assert (
        sample == repartitioned_sample
        and len(sample) == 400
        and sampling_rates[:2] == [0, 0]
    )
    assert 1 - sampling_rates[3] == pytest.approx(
        (1 - sampling_rates[2]) ** 3, abs=0.07
    )


@pytest.mark.parametrize("budget, repeats_taken", [(0.05, 0), (0.3, 300)])
def test_large_duplicate_group_is_sampled_only_if_half_fits_budget(
    spark, budget, repeats_taken
):
    docs = documents(
        spark, [*[(0, "same")] * 300, *((i, f"word{i}") for i in range(1, 601))]
    )
    quality = when(col("doc_id") == 0, 1e100).otherwise(1.0)
    mix_plan = plan_mix(
        docs, make_df(spark, [("web", 1.0)], WEIGHTS_SCHEMA), budget, quality=quality
    )
    assert (
        collect_sorted_rows(apply_mix(mix_plan).select("doc_id"))
        == [(0,)] * repeats_taken
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark, ((1, "x", source) for source in [None, "😀", "￿", "a", "B", "", "a"])
    )
    assert dict(cycled_weights(docs, (5, 2, 1)).collect()) == {
        **{"": 5, "B": 2, "a": 1},
        **{"￿": 5, "😀": 2, None: 1},
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(spark, [*edge_case_rows(), (1, None, "silent")])
    mix_plan = queries.plan_default_mix(
        with_conflicting_columns(docs, "size", "Target", "weight")
    )
    rows = mix_plan.drop("text").collect()
    assert sorted(row["size"] for row in rows) == sorted(
        [0, *(len((text or "").encode().split()) for _, text in edge_case_rows())]
    )
    assert len({row.copies for row in rows if row.doc_id == 900_004}) == 1
    assert [(row.target, row.copies) for row in rows if row.source == "silent"] == [
        (0, 0)
    ]
    assert_extra_columns_preserved(mix_plan)
    assert queries.plan_default_mix(docs.limit(0)).count() == 0


def test_query_meets_default_targets_without_python_udfs(spark, sample_tables):
    result = queries.source_mix(spark, sample_tables)
    rows = result.collect()
    sources = sorted({row.source for row in rows})
    assert_meets_targets(
        rows, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5, 2
    )
    assert all(row.taken == row["size"] * row.copies for row in rows)
    assert "Python" not in get_executed_plan(result)
