"""Yearly cross-sectional comparisons of stocks within an industry, sector or exchange.

Functions that take a `summary` expect the output of `ticker_year_summary`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    stack,
    try_divide,
    when,
)

from closingbell.functions.measures import price_sum, integer_divide
from closingbell.operators.industry import (
    stock_growth,
    top_volume_stock,
    weighted_growth,
)
from closingbell.operators.joins import join_lookup
from closingbell.operators.listings import attach_company, filter_classified
from closingbell.operators.ranking import (
    median_by_position,
    add_positions,
    add_running_totals,
)
from closingbell.operators.yearly import (
    compute_yearly_stock_growth,
    compute_yearly_total_volume,
)
from closingbell.schemas import INDUSTRY_KEYS, INDUSTRY_YEAR_KEYS, STOCK_YEAR_KEYS
from closingbell.sources.scratch import stash


def _classified_stock_growth(summary: DataFrame) -> DataFrame:
    return (
        filter_classified(summary)
        .filter(col("first_close_price").isNotNull())
        .withColumn("growth", stock_growth())
    )


def market_rollup(summary: DataFrame) -> DataFrame:
    """Compute yearly growth, exact median growth and volume by industry, by sector and overall."""
    empty_string = lit("")
    levels = stack(
        lit(3),
        *(lit("industry"), "sector", "industry"),
        *(lit("sector"), "sector", empty_string),
        *(lit("market"), empty_string, empty_string),
    )
    constituents = _classified_stock_growth(summary)
    constituents_by_level = constituents.select(
        levels.alias("level", "sector", "industry"),
        *constituents.drop(*INDUSTRY_KEYS).columns,
    )
    group_keys = ["level", "sector", "industry", "year"]
    return (
        add_positions(constituents_by_level, group_keys, "growth", "ticker")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_stocks"),
            weighted_growth().alias("growth"),
            median_by_position("growth").alias("median_growth"),
            F.sum("volume").alias("volume"),
        )
    )


def top_movers(quotes: DataFrame, listings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` gainers and losers per exchange and year.

    Spark applies the top-n limit within each task before shuffling for the ranking.
    """
    growth = col("growth")
    rank_window = Window.partitionBy("exchange", "year", "side").orderBy(
        desc("move"), "ticker"
    )
    return (
        attach_company(
            compute_yearly_stock_growth(quotes), listings, ["exchange", "name"]
        )
        .filter(col("exchange").isNotNull() & (growth != 0))
        .withColumns(
            {
                "side": when(growth > 0, "gainer").otherwise("loser"),
                "move": F.abs(growth),
            }
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .select("exchange", "year", "side", "position", "ticker", "name", "growth")
    )


def growth_attribution(summary: DataFrame) -> DataFrame:
    """Compute each stock's rank and percentage-point contribution to yearly industry growth."""
    constituents = stash(_classified_stock_growth(summary).drop("volume"))
    industry_totals = constituents.groupBy(*INDUSTRY_YEAR_KEYS).agg(
        count("*").alias("n_stocks"), price_sum("first_close_price").alias("base")
    )
    rank_keys = [*INDUSTRY_YEAR_KEYS, "growth"]
    tie_counts = (
        constituents.filter(col("growth").isNotNull()).groupBy(*rank_keys).count()
    )
    ranks = add_running_totals(
        tie_counts, INDUSTRY_YEAR_KEYS, [desc("growth")], col("count")
    ).select(*rank_keys, (col("running") - col("count") + 1).alias("growth_rank"))
    price_change = col("last_close_price") - col("first_close_price")
    return join_lookup(
        join_lookup(constituents, ranks, rank_keys, "left"),
        industry_totals,
        INDUSTRY_YEAR_KEYS,
    ).select(
        *STOCK_YEAR_KEYS,
        *INDUSTRY_KEYS,
        "growth",
        "growth_rank",
        "n_stocks",
        try_divide(100 * price_change, "base").alias("contribution"),
    )


def volume_concentration(summary: DataFrame) -> DataFrame:
    """Measure trading volume concentration per industry and year.

    The metrics are the largest share, the Herfindahl-Hirschman index and the minimum number of
    stocks that account for 80% of the volume.
    """
    volume, total = col("volume"), col("total")
    traded_stocks = (
        filter_classified(summary)
        .filter(volume > 0)
        .select(*INDUSTRY_YEAR_KEYS, "ticker", "volume")
    )
    share = volume / total
    volume_threshold = total - integer_divide(total, 5)
    return (
        add_running_totals(
            traded_stocks, INDUSTRY_YEAR_KEYS, [desc("volume"), asc("ticker")], volume
        )
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(
            count("*").alias("n_stocks"),
            F.max(total).alias("total_volume"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("hhi"),
            count_if(col("running") - volume < volume_threshold).alias("stocks_for_80"),
        )
    )


def volume_leader_reigns(summary: DataFrame) -> DataFrame:
    """Find streaks of consecutive years as industry volume leader, with each one's successor."""
    year_window = Window.partitionBy(*INDUSTRY_KEYS).orderBy("year")
    year = col("year").cast("long")

    def get_adjacent_leader(offset: int) -> Column:
        is_adjacent = lead("year", offset).over(year_window) == year + offset
        return when(is_adjacent, lead("ticker", offset).over(year_window))

    return (
        top_volume_stock(summary)
        .withColumnRenamed("best_volume_stock", "ticker")
        .withColumns(
            {
                "takes_over": ~col("ticker").eqNullSafe(get_adjacent_leader(-1)),
                "successor": get_adjacent_leader(1),
            }
        )
        .withColumn(
            "first_year", F.max(when(col("takes_over"), col("year"))).over(year_window)
        )
        .groupBy(*INDUSTRY_KEYS, "first_year")
        .agg(
            F.max("year").alias("last_year"),
            F.max("ticker").alias("ticker"),
            count("*").cast("int").alias("n_years"),
            F.sum("volume").alias("volume"),
            max_by("successor", "year").alias("successor"),
        )
    )


def capped_sector_weights(
    quotes: DataFrame, listings: DataFrame, cap: float = 0.1
) -> DataFrame:
    """Compute yearly volume weights per exchange and sector, capped at max(cap, 1/n).

    Iteratively redistributing excess weight converges to min(cap, k * volume). With the m largest
    stocks capped, the candidate k is (1 - m * cap) / (uncapped volume), and the actual k is the
    largest candidate. Fewer than 1 / cap stocks can be capped, so a top-k replaces the iteration.
    """
    group_keys = ["exchange", "sector", "year"]
    volume = col("volume")
    stocks = attach_company(
        compute_yearly_total_volume(quotes), listings, ["exchange", *INDUSTRY_KEYS]
    )
    constituents = stash(
        filter_classified(stocks)
        .filter(col("exchange").isNotNull() & (volume > 0))
        .select("ticker", *group_keys, "volume")
    )
    totals = constituents.groupBy(*group_keys).agg(
        F.sum(volume).alias("total"), greatest(lit(cap), 1 / count("*")).alias("cap")
    )
    volume_window = Window.partitionBy(*group_keys).orderBy(desc("volume"), "ticker")
    uncapped_volume = col("total") - col("capped_volume")
    candidate_scale = (1 - (col("place") - 1) * col("cap")) / uncapped_volume
    scale_factors = (
        constituents.withColumn("place", row_number().over(volume_window))
        .filter(col("place") <= int(1 / cap) + 1)
        .withColumn("capped_volume", F.sum(volume).over(volume_window) - volume)
        .join(totals, group_keys)
        .groupBy(*group_keys, "total", "cap")
        .agg(F.max(candidate_scale).alias("scale"))
    )
    return join_lookup(constituents, scale_factors, group_keys).select(
        *STOCK_YEAR_KEYS,
        "exchange",
        "sector",
        "volume",
        (volume / col("total")).alias("raw_weight"),
        least("cap", col("scale") * volume).alias("weight"),
    )
