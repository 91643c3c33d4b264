"""Principal component analysis of daily sector returns.

Sector names are free text, so their cardinality is unbounded, while the calendar limits the number
of days. The sectors therefore stay distributed, each as a sparse series, and the day-by-day Gram
matrix is decomposed with a block Lanczos iteration in which Spark computes each matrix product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    signum,
    struct,
    try_divide,
    unix_date,
)

from closingbell.operators.daily import compute_filtered_returns
from closingbell.operators.listings import attach_company, filter_classified
from closingbell.schemas import INDUSTRY_KEYS
from closingbell.sources.scratch import stash

_BLOCK_SIZE = 32
# Values at or below this fraction of the largest variance are treated as rounding error.
_NOISE_TOLERANCE = 1e-11


def sector_return_factors(
    quotes: DataFrame, listings: DataFrame, factors: int = 3
) -> DataFrame:
    """Compute the leading principal components of the sectors' mean daily returns.

    Missing daily returns are treated as zero. Each component has unit norm and is signed so that
    its largest-magnitude loading is positive. Once all variance is explained, the remaining
    components are arbitrary orthonormal vectors.
    """
    series = stash(
        filter_classified(
            attach_company(compute_filtered_returns(quotes), listings, INDUSTRY_KEYS)
        )
        .groupBy("sector", unix_date("date").alias("day"))
        .agg(avg("log_return").alias("value"))
        .groupBy("sector")
        .agg(collect_list(struct("day", "value")).alias("returns"))
    )
    calendar = series.select(explode("returns.day").alias("day")).distinct()
    days = np.sort(calendar.toArrow()["day"].to_numpy())
    first_sectors = [
        row.sector for row in series.select("sector").orderBy("sector").take(factors)
    ]
    variances, eigenvectors, total_variance = _top_eigenpairs(
        series, days, len(first_sectors)
    )
    weights = eigenvectors / np.sqrt(variances)

    @arrow_udf("array<double>")
    def compute_loadings(returns: pa.Array) -> pa.Array:
        return pa.array(
            [centred @ weights for centred in _centre_returns(returns, days)],
            pa.list_(pa.float64()),
        )

    loadings = stash(
        series.select("sector", compute_loadings("returns").alias("loadings"))
    )
    complement = _orthogonal_complement(loadings, first_sectors, len(variances))
    entries = loadings.select(
        "sector", posexplode(concat("loadings", complement)).alias("at", "x")
    )
    dominant_loading = max_by("x", struct(F.abs("x"), "sector"))
    signs = [
        sign
        for _, sign in sorted(
            entries.groupBy("at").agg(signum(dominant_loading)).collect()
        )
    ]
    explained_variance = coalesce(_lookup_element(variances.tolist()), lit(0.0))
    return entries.select(
        (col("at") + 1).alias("component"),
        "sector",
        (col("x") * _lookup_element(signs)).alias("loading"),
        try_divide(explained_variance, lit(total_variance)).alias("explained_share"),
    )


def _lookup_element(values: list[float]) -> Column:
    return get(lit(values).cast("array<double>"), "at")


def _centre_returns(returns: pa.Array, days: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each sparse series as a dense, mean-centred vector over all days."""
    for sector_returns in returns:
        day, value = (field.to_numpy() for field in sector_returns.values.flatten())
        yield np.bincount(
            np.searchsorted(days, day), value, len(days)
        ) - value.sum() / len(days)


def _top_eigenpairs(
    series: DataFrame, days: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the top positive eigenvalues, eigenvectors and trace of the day-by-day Gram matrix."""
    basis = gram_basis = np.zeros((len(days), 0))
    if len(days) < 2:
        return np.zeros(0), basis, 0.0
    block = np.random.default_rng(0).normal(
        size=(len(days), max(_BLOCK_SIZE, n_components))
    )
    while True:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        gram_block, trace = _multiply_by_gram(series, days, block)
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_block])
        block = gram_block
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_basis)
        eigvals = eigvals[::-1][:n_components]
        eigvecs = eigvecs[:, ::-1][:, :n_components]
        residual_norm = np.linalg.norm(gram_basis @ eigvecs - basis @ eigvecs * eigvals)
        if residual_norm <= _NOISE_TOLERANCE * eigvals[0] or basis.shape[1] == len(
            days
        ):
            is_nonzero = eigvals > _NOISE_TOLERANCE * eigvals[0]
            return eigvals[is_nonzero], basis @ eigvecs[:, is_nonzero], trace


def _multiply_by_gram(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the Gram matrix times `block`, and the Gram matrix's trace, by summing over sectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(block.size + 1)
        for batch in batches:
            for centred in _centre_returns(batch["returns"], days):
                sums += np.append(np.outer(centred, centred @ block), centred @ centred)
        yield pa.record_batch({"at": np.arange(len(sums)), "value": sums})

    partial_sums = series.select("returns").mapInArrow(
        sum_partition, "at long, value double"
    )
    sums = (
        partial_sums.groupBy("at")
        .agg(F.sum("value"))
        .toArrow()
        .sort_by("at")[1]
        .to_numpy()
    )
    return sums[:-1].reshape(block.shape), float(sums[-1])


def _orthogonal_complement(
    loadings: DataFrame, sectors: list[str], n_components: int
) -> Column:
    """Return loadings for unit vectors over `sectors` that are orthogonal to existing components."""
    if n_components == len(sectors):
        return array().cast("array<double>")
    loading_rows = (
        loadings.filter(col("sector").isin(sectors)).orderBy("sector").collect()
    )
    basis, _ = np.linalg.qr(
        np.array([row.loadings for row in loading_rows]), mode="complete"
    )
    sector_index = array_position(lit(sectors), col("sector")).cast("int") - 1
    entries = (
        get(lit(vector.tolist()), sector_index) for vector in basis.T[n_components:]
    )
    return array(*(coalesce(entry, lit(0.0)) for entry in entries))
