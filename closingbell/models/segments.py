"""Cluster stock-years into segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_samp,
    struct,
    year,
)

from closingbell.operators.daily import compute_filtered_returns
from closingbell.operators.sampling import DEFAULT_SEED
from closingbell.schemas import STOCK_YEAR_KEYS
from closingbell.sources.scratch import stash

_FEATURE_COLUMNS = ("volatility", "up_share", "log_price")
_MAX_ITERATIONS = 100
# K-means has converged once no centroid moves more than this many standard deviations.
_TOLERANCE = 0.01


def cluster_stock_years(
    quotes: DataFrame,
    n_segments: int = 5,
    min_returns: int = 60,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each stock-year a `segment` based on volatility, share of up days and price level.

    The features are first standardised across all stock-years so that they have equal weight.
    """
    profiles = stash(
        compute_filtered_returns(quotes)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").alias("n_returns"),
            stddev_samp("log_return").alias("volatility"),
            avg((col("log_return") > 0).cast("int")).alias("up_share"),
            log(avg("close")).alias("log_price"),
        )
        .filter(col("n_returns") >= min_returns)
        .select(*STOCK_YEAR_KEYS, *_FEATURE_COLUMNS)
    )
    n_profiles, *feature_stats = profiles.select(
        count("*"),
        *(struct(avg(feature), stddev_samp(feature)) for feature in _FEATURE_COLUMNS)
    ).first()
    if n_profiles == 0:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
