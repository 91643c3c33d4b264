"""Partition a corpus into shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are ordered by text hash and range
partitioned into contiguous shards: a binary search finds the smallest capacity at which greedy
packing fits the whole corpus.

The search works on the total sizes of key ranges, so it never has to collect every group. It
assumes a range can be split anywhere, a relaxation that can only lower the capacity. Spark then
subdivides the ranges near the shard boundaries, and the search repeats until every boundary falls
between two groups. That solution is exact.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from closingbell.llm.frames import get_shuffle_partitions, temp_column_names
from closingbell.sources.scratch import stash, stashed

# Each refinement pass collects at most this many totals, or two for each key range it splits.
_TOTALS_AT_ONCE = 1 << 14
# Boundaries shift slightly with each pass, so also split this many key ranges on either side.
_RUNS_BESIDE_A_CUT = 8
_LANES_PER_PARTITION = 8


class _KeyRange(NamedTuple):
    """A range of groups whose keys share a bit prefix."""

    first_key: int
    last_key: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.first_key == self.last_key


def assign_shards(
    documents: DataFrame, n_shards: int, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add each document's `size`, zero-based `shard` and consecutive zero-based `slot` within it.

    The size defaults to the text's UTF-8 byte length plus one for a separator; a null size or one
    below 1 counts as 1. Null texts form one group, and empty texts another. A group that exceeds
    the capacity gets its own shard, so one huge group does not skew the rest. With few groups, the
    last shards stay empty. Slots are ordered by a seeded hash of id and text, which spreads
    duplicate texts across their shard; duplicate rows get adjacent slots. Empty input gives an
    empty result. Texts are never truncated, and existing `size`, `shard` and `slot` columns are
    overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_cols = temp_column_names(documents, "key", "place", "shard", "lane", "offset")
    key_col, sort_key_col, shard_col, lane_col, offset_col = temp_cols
    size = octet_length("text") + 1 if size is None else size
    text_hash = xxhash64(lit(seed), isnull("text"), "text")
    # A lane is a sort-key bucket within a shard, small enough for one task to assign row numbers.
    n_lanes = _LANES_PER_PARTITION * get_shuffle_partitions(documents)
    lane_bits = max(1, (n_lanes // n_shards).bit_length())
    keyed = (
        documents.withColumns(
            {
                "size": greatest(size.cast("long"), lit(1)),
                key_col: shiftrightunsigned(text_hash, 1),
            }
        )
        .withColumn(sort_key_col, xxhash64("doc_id", key_col))
        .withColumn(lane_col, shiftright(sort_key_col, 64 - lane_bits))
    )
    doc_metadata = keyed.select(
        col(key_col).alias("key"), col(lane_col).alias("lane"), "size"
    )
    with stashed(documents.sparkSession, doc_metadata) as doc_metadata:
        boundary_keys = _find_shard_boundaries(doc_metadata, n_shards)
        offsets = stash(
            _lane_offsets(doc_metadata, boundary_keys).toDF(
                shard_col, lane_col, offset_col
            )
        )
    lane_row_number = row_number().over(
        Window.partitionBy(shard_col, lane_col).orderBy(sort_key_col, "doc_id")
    )
    return (
        keyed.withColumn(shard_col, _lookup_shard(col(key_col), boundary_keys))
        # Safe to broadcast: one row per lane, bounded by the shard and shuffle partition counts.
        .join(broadcast(offsets), [shard_col, lane_col])
        .withColumns(
            {"shard": col(shard_col), "slot": col(offset_col) + lane_row_number - 1}
        )
        .drop(*temp_cols)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(doc_metadata: DataFrame, n_shards: int) -> list[int]:
    """Return the starting key of each shard after the first."""
    key_ranges = _split_key_ranges(doc_metadata, [_KeyRange(0, 2**63 - 1, 0)])
    while key_ranges:
        end_offsets = list(accumulate(key_range.size for key_range in key_ranges))
        boundaries = [
            end
            for end in _pack_at_min_capacity(key_ranges, end_offsets, n_shards)
            if end < end_offsets[-1]
        ]
        boundary_indices = [
            bisect_right(end_offsets, boundary) for boundary in boundaries
        ]
        if set(boundaries) <= set(end_offsets):
            return [key_ranges[i].first_key for i in boundary_indices]
        splittable_indices = [
            i for i, key_range in enumerate(key_ranges) if not key_range.is_one_group
        ]
        ranges_to_split = set()
        for middle in (bisect_left(splittable_indices, i) for i in boundary_indices):
            first, last = (
                max(0, middle - _RUNS_BESIDE_A_CUT),
                middle + _RUNS_BESIDE_A_CUT,
            )
            ranges_to_split.update(
                key_ranges[i] for i in splittable_indices[first : last + 1]
            )
        key_ranges = sorted(
            [
                *(set(key_ranges) - ranges_to_split),
                *_split_key_ranges(doc_metadata, sorted(ranges_to_split)),
            ]
        )
    return []


def _pack_at_min_capacity(
    key_ranges: list[_KeyRange], end_offsets: list[int], n_shards: int
) -> list[int]:
    """Return each shard's end offset at the smallest capacity that fits all the data."""
    total_size = end_offsets[-1]

    def pack_shards(capacity: int) -> list[int]:
        boundaries = [0]
        for _ in range(n_shards):
            boundary = min(boundaries[-1] + capacity, total_size)
            i = bisect_right(end_offsets, boundary)
            if boundary < total_size and key_ranges[i].is_one_group:
                group_start = end_offsets[i] - key_ranges[i].size
                boundary = (
                    group_start if group_start > boundaries[-1] else end_offsets[i]
                )
            boundaries.append(boundary)
        return boundaries[1:]

    return pack_shards(
        bisect_left(
            range(total_size),
            True,
            lo=1,
            key=lambda size: pack_shards(size)[-1] == total_size,
        )
    )


def _split_key_ranges(
    doc_metadata: DataFrame, key_ranges: list[_KeyRange]
) -> list[_KeyRange]:
    """Subdivide the key ranges by extending their bit prefixes, in a single aggregation."""
    split_bits = max(1, (_TOTALS_AT_ONCE // len(key_ranges)).bit_length() - 1)
    prefixes_by_suffix_bits = defaultdict(list)
    for key_range in key_ranges:
        suffix_bits = (key_range.first_key ^ key_range.last_key).bit_length()
        prefixes_by_suffix_bits[suffix_bits].append(key_range.first_key >> suffix_bits)
    subrange_keys = [
        when(
            expr(f"shiftright(key, {suffix_bits}) IN ({_long_literals(prefixes)})"),
            col("key").bitwiseAND(-(1 << max(0, suffix_bits - split_bits))),
        )
        for suffix_bits, prefixes in prefixes_by_suffix_bits.items()
    ]
    totals = (
        doc_metadata.withColumn("part", coalesce(*subrange_keys))
        .filter(col("part").isNotNull())
        .groupBy("part")
        .agg(F.min("key"), F.max("key"), F.sum("size"))
        .drop("part")
    )
    return sorted(_KeyRange(*row) for row in totals.collect())


def _long_literals(values: list[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def _lookup_shard(key: Column, boundary_keys: list[int]) -> Column:
    """Return the shard index: the number of sorted `boundary_keys` <= `key`, by binary search."""
    if not boundary_keys:
        return lit(0)
    boundaries = expr(f"array({_long_literals(boundary_keys)})")
    steps = lit([1 << bit for bit in range(len(boundary_keys).bit_length(), -1, -1)])

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(boundaries, position + step - 1) <= key, position + step
        ).otherwise(position)

    return coalesce(aggregate(steps, lit(0), advance), lit(0))


def _lane_offsets(doc_metadata: DataFrame, boundary_keys: list[int]) -> DataFrame:
    """Return each lane's starting offset: the number of documents in its shard's earlier lanes."""
    lane_counts = doc_metadata.groupBy(
        _lookup_shard(col("key"), boundary_keys).alias("shard"), "lane"
    ).count()
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    return lane_counts.select("shard", "lane", cumulative_count - col("count"))
