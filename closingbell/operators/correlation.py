"""Find stocks with correlated returns.

Each stock's returns are packed into one row. Peer groups are split into tiles of bounded size.
Each tile's correlations are computed with a few matrix products, and only pairs that meet the
threshold are emitted. Every candidate pair is evaluated without being materialised as a row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    size,
    struct,
    unix_date,
    year,
)

from closingbell.operators.components import group_linked_tickers, spanning_stars
from closingbell.operators.daily import compute_filtered_returns
from closingbell.operators.joins import TILE_KEYS, join_lookup, tile_groups
from closingbell.operators.listings import dedupe_companies, filter_classified
from closingbell.sources.scratch import stash

_BLOCK_STOCKS = 500
# If the ratio of variance to sum of squares is below this value, the matrix products have lost too
# much precision to cancellation and the pair's correlation is recomputed directly.
_MIN_RELIABLE_VARIANCE = 1e-4


def peer_correlations(
    quotes: DataFrame,
    listings: DataFrame,
    threshold: float = 0.5,
    min_days: int = 60,
    block_stocks: int = _BLOCK_STOCKS,
) -> DataFrame:
    """Return pairs per exchange, industry and year whose return correlation meets `threshold`."""

    def correlate(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = _find_correlated_pairs(left, right, threshold, min_days)
        return pairs.add_column(2, "year", left["year"].take(np.zeros(len(pairs), int)))

    returns = compute_filtered_returns(quotes).withColumn("year", year("date"))
    series = _pack_series(returns, ["ticker", "year"], min_days).join(
        _get_peer_companies(listings), "ticker"
    )
    schema = (
        "ticker_a string, ticker_b string, year int, n_days long, correlation double"
    )
    group_keys = ["exchange", "sector", "industry", "year"]
    return _compare_within_groups(series, group_keys, block_stocks, correlate, schema)


def comovement_clusters(
    quotes: DataFrame,
    listings: DataFrame,
    threshold: float = 0.6,
    min_days: int = 60,
    block_stocks: int = _BLOCK_STOCKS,
) -> DataFrame:
    """Cluster stocks per exchange and sector as connected components of the correlation graph.

    Every classified company has a row; one without quotes or an exchange is a singleton cluster.
    """

    def build_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = _find_correlated_pairs(left, right, threshold, min_days)
        return spanning_stars(pairs["ticker_a"], pairs["ticker_b"])

    returns = compute_filtered_returns(quotes)
    series = _pack_series(returns, ["ticker"], min_days).join(
        _get_peer_companies(listings), "ticker"
    )
    edges = _compare_within_groups(
        series,
        ["exchange", "sector"],
        block_stocks,
        build_edges,
        "node string, parent string",
    )
    classified = filter_classified(dedupe_companies(listings))
    members = group_linked_tickers(classified.select("ticker"), edges)
    cluster_sizes = members.groupBy("root").agg(count("*").alias("cluster_size"))
    return join_lookup(members, cluster_sizes, ["root"]).select(
        "ticker", col("root").alias("cluster_ticker"), "cluster_size"
    )


def _get_peer_companies(listings: DataFrame) -> DataFrame:
    companies = filter_classified(dedupe_companies(listings))
    return companies.filter(col("exchange").isNotNull()).drop("name")


def _pack_series(returns: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Pack each series into one row, dropping short or constant series, which cannot correlate."""
    point = struct(unix_date("date").alias("day"), "log_return")
    return (
        returns.groupBy(*keys)
        .agg(collect_list(point).alias("points"))
        .select(
            *keys,
            col("points.day").alias("days"),
            col("points.log_return").alias("moves")
        )
        .filter((size("days") >= min_days) & (array_min("moves") < array_max("moves")))
    )


def _compare_within_groups(
    series: DataFrame,
    group_keys: Sequence[str],
    block_stocks: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `compare` on the upper triangle of each group's tiles; the rest follows by symmetry."""
    materialized = stash(series)
    left, right = (
        side.filter(col(TILE_KEYS[0]) <= col(TILE_KEYS[1])).groupBy(
            *group_keys, *TILE_KEYS
        )
        for side in tile_groups(materialized, materialized, group_keys, block_stocks)
    )
    return left.cogroup(right).applyInArrow(compare, schema)


def _find_correlated_pairs(
    left: pa.Table, right: pa.Table, threshold: float, min_days: int
) -> pa.Table:
    """Return the pairs in a tile whose correlation over overlapping days meets `threshold`."""
    calendar = np.union1d(
        *(pc.list_flatten(side["days"]).unique() for side in (left, right))
    )
    x = _series_to_matrix(left, calendar)
    y = _series_to_matrix(right, calendar)
    n_days, correlation = _pearson(x, y, min_days)
    left_idx, right_idx = np.nonzero(correlation >= threshold)
    left_tickers = left["ticker"].take(left_idx)
    right_tickers = right["ticker"].take(right_idx)
    pairs = pa.table(
        {
            "ticker_a": pc.min_element_wise(left_tickers, right_tickers),
            "ticker_b": pc.max_element_wise(left_tickers, right_tickers),
            "n_days": n_days[left_idx, right_idx].astype(np.int64),
            "correlation": correlation[left_idx, right_idx],
        }
    )
    # Diagonal tiles compare a block with itself, so drop their duplicate pairs and self-pairs.
    off_diagonal = pc.not_equal(left[TILE_KEYS[0]], left[TILE_KEYS[1]]).take(left_idx)
    return pairs.filter(pc.or_(off_diagonal, pc.less(left_tickers, right_tickers)))


def _series_to_matrix(series: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day; missing returns are NaN."""
    matrix = np.full((len(series), len(calendar)), np.nan)
    rows = pc.list_parent_indices(series["days"]).to_numpy()
    columns = np.searchsorted(calendar, pc.list_flatten(series["days"]).to_numpy())
    matrix[rows, columns] = pc.list_flatten(series["moves"]).to_numpy()
    return matrix


def _pearson(
    x: np.ndarray, y: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and Pearson correlations for each row of x with each row of y.

    The correlation is NaN if it is undefined or fewer than `min_days` days overlap.
    """
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    # Centring preserves precision for nearly constant series, so few pairs need to be recomputed.
    x0, y0 = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (x, y)
    )
    n = has_x @ has_y.T
    sum_x, sum_y = x0 @ has_y.T, has_x @ y0.T
    squares_x = n * (x0**2 @ has_y.T)
    squares_y = n * (has_x @ (y0**2).T)
    var_x = squares_x - sum_x**2
    var_y = squares_y - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = (n * (x0 @ y0.T) - sum_x * sum_y) / np.sqrt(var_x * var_y)
        variance_ratio = np.minimum(var_x / squares_x, var_y / squares_y)
    for i, j in np.argwhere(
        (n >= min_days) & (variance_ratio < _MIN_RELIABLE_VARIANCE)
    ):
        overlap = np.stack([x[i], y[j]])[:, np.isfinite(x[i] + y[j])]
        correlation[i, j] = (
            np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan
        )
    return n, np.where(n >= min_days, correlation.clip(-1, 1), np.nan)
