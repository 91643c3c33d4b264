"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEYS = ("left_block", "right_block")
_PAIRING_BLOCK_ROWS = 1_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    The lookup can be any size. Spark broadcasts it only if it is below
    `spark.sql.autoBroadcastJoinThreshold`; otherwise both sides are shuffled and adaptive query
    execution (AQE) splits skewed partitions across tasks. This requires both join inputs to come
    directly from a shuffle, which is not the case for a lookup just aggregated by its key. The
    rebalance hint restores that plan shape. For the same reason, do not group the result by the
    join keys: aggregate before the join instead.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def combine_metrics(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join metric DataFrames on `keys`."""
    return reduce(lambda left, right: left.join(right, list(keys)), dfs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def tile_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join to split each group into tiles of bounded size.

    Each side of a group is hashed into blocks of about `block_rows` rows and replicated once per
    block of the other side. Every left-right row pair in a group then falls in exactly one tile,
    identified by `keys` and `TILE_KEYS`. A small group is a single tile and is not replicated.

    Both sides are read twice, so pass materialized DataFrames.
    """
    tagged_keys = union_all(
        left.select(*keys, lit(TILE_KEYS[0]).alias("side")),
        right.select(*keys, lit(TILE_KEYS[1]).alias("side")),
    )
    block_counts = [
        ceil(count_if(col("side") == block_col) / block_rows)
        .cast("int")
        .alias(f"{block_col}s")
        for block_col in TILE_KEYS
    ]
    large_groups = (
        tagged_keys.groupBy(*keys)
        .agg(*block_counts)
        .filter(greatest("left_blocks", "right_blocks") > 1)
    )
    # Tiles are small on disk but expensive to process, so AQE must not coalesce them by size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        n_own_blocks, n_other_blocks = (
            greatest(f"{block_col}s", lit(1)) for block_col in (own_col, other_col)
        )
        tiled = join_lookup(df, large_groups, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_own_blocks).cast("int").alias(own_col),
            explode(sequence(lit(0), n_other_blocks - 1)).alias(other_col),
        )
        # Re-alias the columns to avoid ambiguous references in a self-join.
        return tiled.toDF(*tiled.columns).repartition(num_partitions, *keys, *TILE_KEYS)

    return assign_tiles(left, *TILE_KEYS), assign_tiles(right, *reversed(TILE_KEYS))


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int = _PAIRING_BLOCK_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, spreading the output of skewed keys across partitions."""
    left_tiles, right_tiles = tile_groups(left, right, keys, block_rows)
    return left_tiles.join(right_tiles, [*keys, *TILE_KEYS]).drop(*TILE_KEYS)
