import numpy as np
import pytest

from closingbell.llm import queries, search
from closingbell.llm.search import top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import CLUSTER_LIKE_CONF, make_df, collect_sorted_rows, settings

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    def get_valid_vectors(rows: list[tuple]) -> set[tuple]:
        non_null = {
            (vec_id, tuple(v))
            for vec_id, v in rows
            if None not in (vec_id, v) and None not in v
        }
        return {(vec_id, v) for vec_id, v in non_null if sum(x * x for x in v) < 2**63}

    results = []
    data_vectors = get_valid_vectors(data_rows)
    for query_id, query in get_valid_vectors(query_rows):
        candidates = ((vec_id, v) for vec_id, v in data_vectors if vec_id != query_id)
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def generate_clustered_vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[np.arange(n) % 8] + rng.normal(0, 4, (n, 6))
    return list(enumerate(points.astype(int).tolist()))


def test_clustered_vectors_have_low_replication_factor(spark, monkeypatch):
    rows = generate_clustered_vectors(1600)
    candidate_counts = []
    original_tile_groups = search.tile_groups

    def tile_groups_spy(query_df, candidate_df, *args):
        candidate_counts.append(candidate_df.count())
        return original_tile_groups(query_df, candidate_df, *args)

    monkeypatch.setattr(search, "tile_groups", tile_groups_spy)
    result = top_inner_products(
        make_df(spark, rows[::9], VECTORS_SCHEMA),
        make_df(spark, rows, VECTORS_SCHEMA),
        5,
    )
    assert collect_sorted_rows(result) == brute_force_knn(rows[::9], rows, 5)
    assert candidate_counts[0] <= 1.5 * len(rows)


@pytest.mark.parametrize(
    "extreme", [[], [(2000, [2**31 + 1, 1]), (2001, [2**31 - 1, 3])]]
)
def test_handles_ties_skew_and_edge_case_rows(spark, extreme):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-3, 4, (300, 3)).tolist()))
    rows += [(vec_id, [2, 2, 1]) for vec_id in range(300, 500)]
    edge_cases = [
        (1000, None),
        (None, [1, 1, 1]),
        (1001, [1, None, 1]),
        (1002, []),
        (1003, [0, 0, 0]),
    ]
    edge_cases += [
        (1004, [5]),
        (1004, [5]),
        (1005, [1, 9, 0, 7]),
        (1005, [-9, 0, 0]),
        (1006, [2**62]),
    ]
    query_rows = rows[::7] + edge_cases + extreme
    data_rows = rows + edge_cases + extreme
    dfs = (
        with_conflicting_columns(make_df(spark, side, VECTORS_SCHEMA), "cell")
        for side in (query_rows, data_rows)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        result = top_inner_products(*dfs, k=4, pivots=20, block_rows=64)
        assert collect_sorted_rows(result) == brute_force_knn(query_rows, data_rows, 4)


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    rows = [(1, [1, 0]), (2, [-1, 0]), (3, [0, 0])]
    df = make_df(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == brute_force_knn(
        rows, rows, 5
    )
    assert top_inner_products(df.limit(0), df, 5).count() == 0
    assert top_inner_products(df, df.limit(0), 5).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (2, [float("nan"), 1.0]),
        (3, [float("inf"), 1.0]),
    ]
    embeddings = make_df(
        spark, [*rows, (50, [None, 1.0])], "vec_id long, embedding array<float>"
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 256)
    ]


def test_query_matches_brute_force(spark, sample_tables):
    rows = [
        (row.vec_id, np.floor(256 * np.array(row.embedding)).astype(int).tolist())
        for row in spark.read.parquet(f"{sample_tables}/embeddings.parquet").collect()
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, sample_tables)
    ) == brute_force_knn(query_rows, rows, 5)
