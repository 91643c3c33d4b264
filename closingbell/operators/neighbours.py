"""Market-wide k-nearest-neighbour search over the monthly return vectors (paths) of each year.

Each year's paths are partitioned into cells by splitting the highest-variance months at their
means, and oversized cells are split recursively. Each stock first searches its own cell to get a
search radius, then probes every other cell within that radius. Splits are stored as DataFrames, so
neither the cell count nor the candidate count is fixed, and the algorithm is the same at any scale.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    greatest,
    lit,
    log,
    log2,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    year,
)

from closingbell.functions.measures import last_price
from closingbell.functions.nulls import all_not_null
from closingbell.operators.joins import TILE_KEYS, join_lookup, tile_groups
from closingbell.schemas import STOCK_DAY_KEYS, STOCK_YEAR_KEYS
from closingbell.sources.scratch import IterationCheckpointer, stash

_MONTHS = 12
_CELL_PATHS = 4_000
_BLOCK_PATHS = 4_000
_SEEKERS_AT_ONCE = 500
_CELL = ("year", "cell")
_FOUND = "ticker string, year int, neighbour string, distance double"


def build_monthly_return_vectors(quotes: DataFrame) -> DataFrame:
    """Build a vector of 11 monthly log returns for each stock-year with a close in every month."""
    closes = sort_array(collect_list(struct("month", "close")))["close"]
    log_returns = (
        log(col("closes")[i] / col("closes")[i - 1]) for i in range(1, _MONTHS)
    )
    return (
        quotes.filter(all_not_null(*STOCK_DAY_KEYS))
        .filter(col("close") > 0)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(last_price("close").alias("close"))
        .groupBy("ticker", year("month").alias("year"))
        .agg(closes.alias("closes"))
        .filter(size("closes") == _MONTHS)
        .select(*STOCK_YEAR_KEYS, array(*log_returns).alias("path"))
    )


def find_nearest_neighbours(
    paths: DataFrame, k: int = 5, reach: float = 1.0, cell_paths: int = _CELL_PATHS
) -> DataFrame:
    """Find each stock's k nearest neighbours in the same year by Euclidean distance between paths.

    With a `reach` of 1 the search is exact. A smaller value prunes cells beyond that fraction of
    the search radius. This is faster but approximate: each returned neighbour is at most
    1 / reach times as far away as the true one. Reported distances are always exact.
    """
    paths = stash(paths).withColumns({"cell": lit(""), "radius": lit(np.inf)})
    candidates, levels = _partition_into_cells(
        _cap_duplicate_candidates(paths, k), max(cell_paths, k + 1)
    )
    assigned_paths = stash(_find_cells_within_radius(paths, levels, lit(0.0)))
    same_cell_matches = stash(
        _rank_top_k(_search_cells(assigned_paths, candidates, k), k)
    )
    radii = same_cell_matches.filter(col("position") == k).select(
        *STOCK_YEAR_KEYS, col("distance").alias("radius")
    )
    queries = (
        assigned_paths.drop("radius")
        .join(radii, list(STOCK_YEAR_KEYS), "left")
        .fillna(np.inf, ["radius"])
        .withColumns({"home": col("cell"), "cell": lit("")})
    )
    probes = _find_cells_within_radius(queries, levels, reach * col("radius"))
    probes = stash(probes.filter(col("cell") != col("home")).drop("home"))
    cross_cell_matches = _search_cells(probes, candidates, k)
    return _rank_top_k(
        same_cell_matches.drop("position").unionByName(cross_cell_matches), k
    )


def _partition_into_cells(
    candidates: DataFrame, cell_paths: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates assigned to leaf cells, and the splits (`cuts`) of each tree level.

    Each year's root cell is split on at least two months. A cell is split on one month for each
    halving needed to reduce its size to `cell_paths`.
    """
    cell_size = col("n")
    is_root = col("cell") == ""
    n_splits = greatest(ceil(log2(cell_size / cell_paths)), when(is_root, 2)).cast(
        "int"
    )

    def build_split(month: int) -> Column:
        value = col("path")[month]
        # Decimal sums do not depend on row order. The threshold lies in (min, max], so both sides
        # of the split are non-empty whenever the paths differ in this month.
        mean, mean_square = (
            avg(expr.cast("decimal(24,12)")).cast("double")
            for expr in (value, value**2)
        )
        min_value, max_value = F.min(value), F.max(value)
        threshold = when((mean > min_value) & (mean <= max_value), mean).otherwise(
            max_value
        )
        sort_keys = (min_value < max_value).alias("divides"), (
            mean_square - mean**2
        ).alias("variance")
        return struct(*sort_keys, lit(month).alias("month"), threshold.alias("border"))

    checkpointer, levels = IterationCheckpointer(), []
    while True:
        candidates = checkpointer.stash(candidates)
        ranked_splits = sort_array(
            array(*map(build_split, range(_MONTHS - 1))), asc=False
        )
        level = stash(
            candidates.groupBy(*_CELL)
            .agg(count("*").alias("n"), ranked_splits.alias("months"))
            .filter(is_root | (cell_size > cell_paths))
            .select(*_CELL, F.slice("months", 1, n_splits).alias("cuts"))
        )
        if level.isEmpty():
            return candidates, levels
        levels.append(level)
        candidates = _find_cells_within_radius(candidates, [level], lit(0.0))


def _find_cells_within_radius(
    paths: DataFrame, levels: list[DataFrame], radius: Column
) -> DataFrame:
    """Emit a row for each path's own `cell` and for every other cell closer than `radius`.

    The sum of squared distances to the split boundaries crossed on one level is a lower bound on
    the squared distance to a cell, so cells beyond several boundaries are pruned early.
    """

    def build_child(index: Column, lower_bound: Column) -> Column:
        return struct(index.alias("number"), lower_bound.alias("gap"))

    def apply_split(children: Column, split: Column) -> Column:
        offset = col("path")[split["month"]] - split["border"]
        side = (offset >= 0).cast("int")
        near = transform(
            children,
            lambda child: build_child(2 * child["number"] + side, child["gap"]),
        )
        far = transform(
            F.filter(children, lambda child: child["gap"] + offset**2 < radius**2),
            lambda child: build_child(
                2 * child["number"] + 1 - side, child["gap"] + offset**2
            ),
        )
        return concat(near, far)

    children = aggregate("cuts", array(build_child(lit(0), lit(0.0))), apply_split)
    for level in levels:
        paths = (
            join_lookup(paths, level, _CELL, "left")
            .select(*paths.columns, explode_outer(children["number"]).alias("part"))
            .withColumn("cell", concat_ws("/", "cell", "part"))
            .drop("part")
        )
    return paths


def _cap_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Cap identical paths (e.g. dormant stocks) at k + 1 per year, which is enough for any query."""
    path_window = Window.partitionBy("year", "path").orderBy("ticker")
    numbered = candidates.withColumn("twin", row_number().over(path_window))
    return numbered.filter(col("twin") <= k + 1).drop("twin", "radius")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy(*STOCK_YEAR_KEYS).orderBy(
        "distance", "neighbour"
    )
    return matches.select(
        *STOCK_YEAR_KEYS,
        row_number().over(distance_window).alias("position"),
        "neighbour",
        "distance",
    ).filter(col("position") <= k)


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find the nearest candidates within each query's `radius`, for each tile of its cell."""

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        candidate_vectors = _as_matrix(candidate_tile["path"])
        offsets = range(0, max(len(query_tile), 1), _SEEKERS_AT_ONCE)
        batches = (query_tile.slice(offset, _SEEKERS_AT_ONCE) for offset in offsets)
        return pa.concat_tables(
            [
                search_batch(batch, candidate_vectors, candidate_tile["ticker"])
                for batch in batches
            ]
        )

    def search_batch(
        query_batch: pa.Table, candidate_vectors: np.ndarray, tickers: pa.ChunkedArray
    ) -> pa.Table:
        query_vectors = _as_matrix(query_batch["path"])
        radius = query_batch["radius"].to_numpy()
        sq_distances = _squared_distances(query_vectors, candidate_vectors)
        in_radius_idx = np.flatnonzero(
            sq_distances.min(axis=1, initial=np.inf) < radius**2
        )
        # Take k + 1 because a stock may match itself.
        n_nearest = min(k + 1, len(candidate_vectors))
        query_idx = in_radius_idx.repeat(n_nearest)
        nearest_idx = np.argpartition(sq_distances[in_radius_idx], n_nearest - 1)[
            :, :n_nearest
        ].ravel()
        distance = np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[nearest_idx], axis=1
        )
        matches = query_batch.select(STOCK_YEAR_KEYS).take(query_idx)
        matches = matches.append_column("neighbour", tickers.take(nearest_idx))
        return matches.append_column("distance", [distance]).filter(
            distance < radius[query_idx]
        )

    left, right = (
        side.groupBy(*_CELL, *TILE_KEYS)
        for side in tile_groups(queries, candidates, _CELL, _BLOCK_PATHS)
    )
    return (
        left.cogroup(right)
        .applyInArrow(search_tile, _FOUND)
        .filter(col("neighbour") != col("ticker"))
    )


def _as_matrix(paths: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(paths).to_numpy().reshape(len(paths), _MONTHS - 1)


def _squared_distances(a_vectors: np.ndarray, b_vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, |a|^2 - 2ab + |b|^2, as a single matrix product."""
    left = np.column_stack(
        [(a_vectors**2).sum(axis=1), a_vectors, np.ones(len(a_vectors))]
    )
    right = np.column_stack(
        [np.ones(len(b_vectors)), -2 * b_vectors, (b_vectors**2).sum(axis=1)]
    )
    return left @ right.T
