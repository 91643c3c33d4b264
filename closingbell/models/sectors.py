"""Predict a company's sector from the stocks that its price co-moves with.

A stock's daily residual return is its standardised return minus the market return. A sector's
signal is the sum of its members' residual returns. Each stock is assigned the sector whose signal
it fits best. The stock is first excluded from its own sector's signal (leave-one-out), so a known
sector is predicted as if it were unknown, and accuracy on known sectors is free of label leakage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from closingbell.functions.measures import argmax
from closingbell.operators.daily import (
    LARGEST_ORDINARY_RETURN,
    ticker_date_window,
    compute_close_changes,
)
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import attach_company, is_known
from closingbell.sources.scratch import stash

# Returns are quantised to thousandths of a standard deviation. Integer sums are exact, so excluding
# a stock from a signal leaves no rounding error and results are deterministic.
_STEPS_PER_DEVIATION = 1_000


def predict_sectors(
    quotes: DataFrame, listings: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return `known_sector` and `predicted_sector` per listed stock with enough daily closes."""
    returns = stash(_standardize_returns(quotes, listings, min_returns))
    stocks = stash(returns.select("ticker", "known_sector").distinct())
    best_fit = (
        _score_sector_fit(_subtract_market_returns(returns))
        .groupBy("ticker")
        .agg(argmax("sector", col("fit")).alias("best_fit"))
    )
    return (
        _with_fallback_sector(stocks)
        .join(best_fit, "ticker", "left")
        .select(
            "ticker",
            "known_sector",
            coalesce("best_fit", "commonest").alias("predicted_sector"),
        )
    )


def _standardize_returns(
    quotes: DataFrame, listings: DataFrame, min_returns: int
) -> DataFrame:
    """Scale returns by each stock's deviation and quantise; null for jumps and constant prices."""
    full_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filtered_return = when(
        F.abs("log_return") <= LARGEST_ORDINARY_RETURN, col("log_return")
    )
    deviation = sqrt(avg(filtered_return * filtered_return).over(full_window))
    returns = (
        compute_close_changes(quotes)
        .select(
            "ticker",
            "date",
            rint(try_divide(_STEPS_PER_DEVIATION * filtered_return, deviation))
            .cast("long")
            .alias("move"),
            count("*").over(full_window).alias("n_returns"),
        )
        .filter(col("n_returns") >= min_returns)
    )
    return attach_company(returns, listings, ["sector"]).select(
        "ticker",
        when(is_known("sector"), col("sector")).alias("known_sector"),
        "date",
        "move",
    )


def _subtract_market_returns(returns: DataFrame) -> DataFrame:
    valid_returns = returns.filter(col("move").isNotNull())
    market = valid_returns.groupBy("date").agg(
        rint(avg("move")).cast("long").alias("market")
    )
    # Safe to broadcast: the market aggregate has only one row per date.
    return valid_returns.join(broadcast(market), "date").withColumn(
        "move", col("move") - col("market")
    )


def _score_sector_fit(returns: DataFrame) -> DataFrame:
    """Score each stock against each sector's signal, relative to the fit expected by chance."""
    signals = (
        returns.filter(col("known_sector").isNotNull())
        .groupBy("date", col("known_sector").alias("sector"))
        .agg(F.sum("move").alias("signal"))
        .groupBy("date")
        .agg(collect_list(struct("sector", "signal")).alias("signals"))
    )
    own_contribution = when(
        col("sector") == col("known_sector"), col("move")
    ).otherwise(0)
    peer_signal = (col("signal") - own_contribution).cast("double")
    fit = try_divide(
        F.sum(col("move") * peer_signal), sqrt(F.sum(peer_signal * peer_signal))
    )
    return (
        join_lookup(returns, stash(signals), ["date"])
        .select("ticker", "known_sector", "move", inline("signals"))
        .groupBy("ticker", "sector")
        .agg(fit.alias("fit"))
    )


def _with_fallback_sector(stocks: DataFrame) -> DataFrame:
    """Add the fallback for a stock that fits no signal: the other stocks' most common sector."""
    sector_counts = stocks.dropna().groupBy("known_sector").count()
    candidates = [
        struct(
            (col("known_sector").eqNullSafe(sector).cast("long") - size).alias(
                "rarity"
            ),
            lit(sector).alias("sector"),
        )
        for sector, size in sector_counts.orderBy(desc("count"), "known_sector").take(2)
    ]
    null_candidate = struct(
        lit(0).cast("long").alias("rarity"), lit(None).cast("string").alias("sector")
    )
    return stocks.withColumn(
        "commonest", array_min(array(null_candidate, *candidates))["sector"]
    )
