"""Compute an anomaly score for each quote against the baselines of its stock and its peers.

Baselines are estimated from medians and quartiles, which are robust to bad quotes:

- The close is compared with the stock's price level on the preceding and on the following days,
  both adjusted for peer returns. Only the smaller difference counts. A bad price is far from both
  levels; a split or a real jump is near one; a sector-wide move is near both.
- Volume and the high-low range are compared with the stock's medians.

Differences are scaled by the stock's robust standard deviation. For short histories this estimate
is shrunk towards that of its peers, the stocks in the same sector.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from closingbell import schemas
from closingbell.functions.nulls import all_not_null
from closingbell.operators.daily import (
    LARGEST_ORDINARY_RETURN,
    ticker_date_window,
    get_daily_closes,
)
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import attach_company_left, fill_classification
from closingbell.operators.quality import invalid_value_conditions
from closingbell.schemas import INDUSTRY_KEYS, STOCK_DAY_KEYS
from closingbell.sources.scratch import stash

# The score of an invalid or incomplete quote. All scores are capped at this value.
CERTAIN_ANOMALY_SCORE = 100.0

# Lower bound on each metric's deviation, in log units, so that a dormant stock's first small move
# is not flagged.
_MIN_DEVIATION = {"price": 0.005, "volume": 0.5, "range": 0.005}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_QUARTILES = (0.25, 0.5, 0.75)
# Histogram bins are log-spaced, each about 1% wider than the previous one.
_BINS_PER_LOG_UNIT = 100
_SMALLEST_BIN = 1e-4
# The weight of the peer deviation, as an equivalent number of the stock's own observations.
_PEER_WEIGHT = 20


def score_suspect_quotes(
    quotes: DataFrame, listings: DataFrame, threshold: float = 10.0
) -> DataFrame:
    """Return every quote with price, volume and range anomaly scores and their maximum as `score`.

    Scores are in standard deviations. At or above `threshold`, a quote is `suspect` and has a
    `reason`: a validation rule that it fails, `unusual_price`, `unusual_volume` or `unusual_range`.
    """
    price = col("log_price")
    residuals = {
        "price": least(
            F.abs(price - col("level_before")), F.abs(price - col("level_after"))
        ),
        **{
            name: F.abs(metric - col(f"usual_{name}"))
            for name, metric in _baseline_metrics().items()
        },
    }
    with_baselines = join_lookup(
        join_lookup(
            quotes, _expected_price_levels(quotes, listings), STOCK_DAY_KEYS, "left"
        ),
        stash(_compute_baselines(quotes, listings)),
        ["ticker"],
        "left",
    )
    scores = {name: col(f"{name}_score") for name in residuals}
    rules = {
        "incomplete": ~all_not_null(*STOCK_DAY_KEYS, "close"),
        **invalid_value_conditions(),
    }
    max_score = col("highest")
    broken_rule = col("broken_rule")
    violations = (when(rule, name) for name, rule in rules.items())
    anomaly_reasons = (
        when(score == max_score, f"unusual_{name}") for name, score in scores.items()
    )
    return (
        with_baselines.withColumn("log_price", log("close"))
        .select(
            *schemas.QUOTES.names,
            *(
                (residual / col(f"{name}_deviation")).alias(f"{name}_score")
                for name, residual in residuals.items()
            ),
        )
        .withColumn("highest", greatest(*scores.values(), lit(0.0)))
        .withColumn("broken_rule", coalesce(*violations))
        .withColumn(
            "score",
            least(when(broken_rule.isNull(), max_score), lit(CERTAIN_ANOMALY_SCORE)),
        )
        .withColumn("suspect", col("score") >= threshold)
        .withColumn(
            "reason", when(col("suspect"), coalesce(broken_rule, *anomaly_reasons))
        )
        .drop("highest", "broken_rule")
    )


def _expected_price_levels(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate each stock-day's expected log prices from nearby days, and its price deviation."""
    change = col("log_price") - lag("log_price").over(ticker_date_window())
    daily_changes = _with_sector(
        get_daily_closes(quotes)
        .withColumn("log_price", log("close"))
        .withColumn("change", when(F.abs(change) <= LARGEST_ORDINARY_RETURN, change)),
        listings,
    )
    daily_sector_stats = daily_changes.groupBy("sector", "date").agg(
        F.sum("change").alias("sector_change"),
        count("change").alias("n_changes"),
        stddev_samp("change").alias("peer_deviation"),
    )
    peer_change = try_divide(
        col("sector_change") - coalesce("change", lit(0.0)),
        col("n_changes") - isnotnull("change").cast("int"),
    )

    def estimate_level(direction: int) -> Column:
        """Use the median of the three nearest days in `direction`, or the nearest day if fewer."""
        a, b, c = (
            lead("own_price", direction * step).over(ticker_date_window())
            for step in (1, 2, 3)
        )
        median = greatest(least(a, b), least(greatest(a, b), c))
        return when(c.isNull(), a).otherwise(median) + col("peer_index")

    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    residual_change = col("change") - col("peer_change")
    stock_stddev = _robust_stddev(
        percentile(residual_change, _QUARTILES).over(full_window)
    )
    return (
        join_lookup(daily_changes, stash(daily_sector_stats), ["sector", "date"])
        .withColumn("peer_change", coalesce(peer_change, lit(0.0)))
        .withColumn("peer_index", F.sum("peer_change").over(cumulative_window))
        .withColumn("own_price", col("log_price") - col("peer_index"))
        .select(
            *STOCK_DAY_KEYS,
            estimate_level(-1).alias("level_before"),
            estimate_level(1).alias("level_after"),
            _blend_deviation(
                "price",
                stock_stddev,
                count("change").over(full_window),
                col("peer_deviation"),
            ),
        )
    )


def _baseline_metrics() -> dict[str, Column]:
    """Return log-scale expressions for volume and high-low range; null for invalid values."""
    low = col("low")
    high = col("high")
    volume = col("volume")
    return {
        "volume": when(volume >= 0, log1p(volume)),
        "range": when((low > 0) & (high >= low), log(try_divide(high, low))),
    }


def _compute_baselines(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the per-stock median and deviation of each metric in `_baseline_metrics`."""
    metrics = _baseline_metrics()
    quartiles = _approx_quartiles(
        quotes.filter(col("ticker").isNotNull()), "ticker", metrics
    )
    stocks = stash(_with_sector(quartiles, listings))
    peers = _approx_quartiles(
        stocks, "sector", {name: _robust_stddev(col(name)) for name in metrics}
    )
    peers = peers.select(
        "sector", *(col(name)[1].alias(f"peer_{name}") for name in metrics)
    )
    return join_lookup(stocks, peers, ["sector"]).select(
        "ticker",
        *(col(name)[1].alias(f"usual_{name}") for name in metrics),
        *(
            _blend_deviation(
                name, _robust_stddev(col(name)), col("n"), col(f"peer_{name}")
            )
            for name in metrics
        ),
    )


def _with_sector(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `sector`, placing unlisted and unclassified stocks in a single peer group."""
    return fill_classification(attach_company_left(df, listings, INDUSTRY_KEYS)).drop(
        "industry"
    )


def _approx_quartiles(
    df: DataFrame, group_key: str, metrics: dict[str, Column]
) -> DataFrame:
    """Return the row count `n` and the approximate quartiles of each metric per group.

    Metrics must be non-negative. A fixed-bin histogram makes the result independent of row order.
    """
    log_values = (log1p(metric / _SMALLEST_BIN) for metric in metrics.values())
    bins = array(*(rint(_BINS_PER_LOG_UNIT * log_value) for log_value in log_values))
    bin_count = when(col("bin").isNotNull(), col("count"))
    metric_window = Window.partitionBy(group_key, "at")
    cdf = F.sum(bin_count).over(metric_window.orderBy("bin")) / F.sum(bin_count).over(
        metric_window
    )

    def estimate_quantile(index: int, probability: float) -> Column:
        first_bin = F.min(
            when((col("at") == index) & (col("reached") >= probability), col("bin"))
        )
        return _SMALLEST_BIN * expm1(first_bin / _BINS_PER_LOG_UNIT)

    quartiles = (
        array(
            *(estimate_quantile(index, probability) for probability in _QUARTILES)
        ).alias(name)
        for index, name in enumerate(metrics)
    )
    return (
        df.select(group_key, posexplode(bins).alias("at", "bin"))
        .groupBy(group_key, "at", "bin")
        .count()
        .withColumn("reached", cdf)
        .groupBy(group_key)
        .agg((F.sum("count") / len(metrics)).alias("n"), *quartiles)
    )


def _robust_stddev(quartiles: Column) -> Column:
    return (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV


def _blend_deviation(
    metric: str, stock_stddev: Column, n_obs: Column, peer_stddev: Column
) -> Column:
    blended = (n_obs * stock_stddev + _PEER_WEIGHT * peer_stddev) / (
        n_obs + _PEER_WEIGHT
    )
    stddev = coalesce(blended, stock_stddev, peer_stddev)
    return greatest(stddev, lit(_MIN_DEVIATION[metric])).alias(f"{metric}_deviation")
