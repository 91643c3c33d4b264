"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Data vectors are projected onto a sphere by adding a coordinate, and queries are normalised onto the
same sphere, so the highest inner product corresponds to the shortest distance. Both sides are
partitioned into cells by nearest pivot. Per-cell statistics bound the search radius of each cell's
queries, and a data vector is replicated only to the cells whose radius covers it. Each cell is then
searched in tiles.

How well the bounds prune depends on how clustered the vectors are, but the result is always exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    xxhash64,
)

from closingbell.llm.frames import bounded_sample, with_struct_fields
from closingbell.operators.joins import TILE_KEYS, tile_groups
from closingbell.sources.scratch import IterationCheckpointer, stash

MAX_PIVOTS = 1024
BLOCK_ROWS = 8192

_MIN_PIVOTS = 8
_QUERIES_PER_PIVOT = 512
_SAMPLE_PER_PIVOT = 16
_QUERIES_AT_ONCE = 256
# Tolerance well above the floating-point error of a distance on the unit sphere.
_MARGIN = 1e-6
_RESULT = ("query_id", "query_hash", "vec_id", "score")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` data rows for each query as query_id, rank, vec_id and score.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Rows with the
    query's own id are excluded, and ties go to the smaller id. By default, `pivots` scales with the
    number of queries. Pivots are fitted on a sample of 16 data rows per pivot.

    A row is dropped if its id, its vector or a component is null, or if its squared norm does not
    fit in 63 bits. Short and empty vectors are zero-padded. Rows are deduplicated, but different
    vectors with the same id are kept separate. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    checkpointer = IterationCheckpointer()
    queries = stash(_filter_valid_vectors(queries))
    data = checkpointer.stash(_filter_valid_vectors(data))
    (n_queries, query_width, _), (n_data, data_width, radius) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(data)
    if not n_queries or not n_data:
        empty_result = data.limit(0).select(
            *(col("vec_id").alias(name) for name in _RESULT)
        )
        return _rank_top_k(empty_result, k)

    projection = _SphereProjection(max(query_width, data_width), radius or 1.0)
    pivots = pivots or min(
        max(_MIN_PIVOTS, n_queries // _QUERIES_PER_PIVOT), MAX_PIVOTS
    )
    sample = bounded_sample(
        data, _SAMPLE_PER_PIVOT * pivots, "vec_id", "vector"
    ).toArrow()
    centroids = _fit_pivots(projection.place_data(sample["vector"]), pivots)
    queries = stash(
        with_struct_fields(queries, _nearest_pivot(centroids, projection.place_queries))
    )
    data = checkpointer.stash(
        with_struct_fields(data, _nearest_pivot(centroids, projection.place_data))
    )

    candidate_cells = _candidate_groups(
        projection, centroids, *_group_bounds(queries, data, centroids, k)
    )
    data = checkpointer.stash(
        data.select("vec_id", "vector", candidate_cells.alias("cells"))
    )
    query_tiles, data_tiles = tile_groups(
        queries.select(
            "cell", "vec_id", "vector", xxhash64("vector").alias("query_hash")
        ),
        data.select(explode("cells").alias("cell"), "vec_id", "vector"),
        ["cell"],
        block_rows,
    )
    candidates = query_tiles.groupBy("cell", *TILE_KEYS).cogroup(
        data_tiles.groupBy("cell", *TILE_KEYS)
    )
    candidates = candidates.applyInArrow(
        lambda query_tile, data_tile: _search_tile(
            query_tile, data_tile, projection.width, k
        ),
        ", ".join(f"{name} long" for name in _RESULT),
    )
    return _rank_top_k(candidates, k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(col("vec_id").isNotNull() & (_squared_norm() < 9.2e18)).distinct()


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    return df.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(_squared_norm()))
    ).first()


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere. `radius` is the largest norm of any data vector."""

    width: int
    radius: float

    def place_data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def place_queries(self, vectors: pa.Array) -> np.ndarray:
        """Normalise queries. A zero vector stays at the origin, equidistant from all data."""
        points = _to_padded_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with farthest-first initialisation followed by a few k-means iterations."""
    seed_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(seed_indices) < count and min_distances.max() > _MARGIN:
        seed_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[seed_indices[-1]], axis=1)
        )
    centroids = sample[seed_indices]
    for _ in range(5):
        cells = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centroids


def _nearest_pivot(
    centroids: np.ndarray, place: Callable[[pa.Array], np.ndarray]
) -> Column:
    @arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(place(vectors), centroids)
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        return pa.record_batch(nearest).to_struct_array()

    return find_nearest_pivot("vector")


def _group_bounds(
    queries: DataFrame, data: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cell upper bounds on a query's distance to its pivot and to its k-th neighbour.

    Both are -inf for cells without queries. Each data cell is summarised by the distances of the
    k + 1 ids closest to its pivot, since one of them may be the query's own id.
    """
    cell_radii = np.full(len(centroids), -np.inf)
    for cell, distance in queries.groupBy("cell").agg(F.max("distance")).collect():
        cell_radii[cell] = distance + _MARGIN
    nearest_by_id = data.groupBy("vec_id").agg(
        F.min(struct("distance", "cell")).alias("own")
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = (
        nearest_by_id.select("own.*")
        .withColumn("place", rank)
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    if len(closest) <= k:
        return cell_radii, cell_radii + 2.0
    cells = closest["cell"].to_numpy()
    distances = closest["distance"].to_numpy()
    distance_bounds = _pairwise_distances(centroids, centroids)[:, cells] + distances
    return cell_radii, cell_radii + np.partition(distance_bounds, k, axis=1)[:, k]


def _candidate_groups(
    projection: _SphereProjection,
    centroids: np.ndarray,
    cell_radii: np.ndarray,
    reach: np.ndarray,
) -> Column:
    """Return the query cells that each data vector must be replicated to.

    A cell's queries lie both in a ball around its pivot and on that pivot's side of the hyperplane
    midway to the vector's nearest pivot. The vector must be within the search radius (`reach`) of
    both regions.
    """
    pivot_distances = _pairwise_distances(centroids, centroids)

    @arrow_udf("array<long>")
    def find_candidate_cells(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(projection.place_data(vectors), centroids)
        min_distances = distances.min(axis=1, keepdims=True)
        plane_distances = (distances**2 - min_distances**2) / (
            2 * pivot_distances[distances.argmin(axis=1)] + _MARGIN
        )
        is_candidate = (distances <= cell_radii + reach) & (plane_distances <= reach)
        offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.nonzero(is_candidate)[1])

    return find_candidate_cells("vector")


def _search_tile(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top `k` rows in this tile. Data is sorted so ties go to the lowest id."""
    results = [np.zeros((len(_RESULT), 0), np.int64)]
    data = data.sort_by("vec_id")
    data_ids = data["vec_id"].to_numpy()
    data_matrix = _to_padded_matrix(data["vector"], width)
    masked_score = np.iinfo(np.int64).min
    for batch in queries.to_batches(_QUERIES_AT_ONCE):
        query_ids = batch["vec_id"].to_numpy()
        row_idx = np.arange(len(batch))
        scores = _inner_products(_to_padded_matrix(batch["vector"], width), data_matrix)
        scores[query_ids[:, None] == data_ids] = masked_score
        for _ in range(min(k, len(data_ids))):
            best_idx = scores.argmax(axis=1)
            result = np.stack(
                [
                    query_ids,
                    batch["query_hash"],
                    data_ids[best_idx],
                    scores[row_idx, best_idx],
                ]
            )
            results.append(result[:, result[-1] != masked_score])
            scores[row_idx, best_idx] = masked_score
    return pa.table(dict(zip(_RESULT, np.hstack(results))))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 if no sum can exceed 53 bits."""
    max_norms = (
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    dtype = np.float64 if np.prod(list(max_norms)) < 2**52 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    rank = row_number().over(score_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
