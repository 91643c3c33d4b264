"""Find the connected components of a graph, such as groups of transitively linked tickers.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shorten long paths in few iterations. Before each iteration
every task also collapses the edges in its own partition, which usually does most of the work.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from closingbell.operators.joins import join_lookup
from closingbell.sources.scratch import IterationCheckpointer

# A task collapses this many Arrow batches at a time, which bounds its memory.
_BATCHES_PER_CHUNK = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.stash(_collapse_partitions(edges))
    while not _has_converged(edges):
        edges = checkpointer.stash(
            _collapse_partitions(_small_star(checkpointer.stash(_large_star(edges))))
        )
    return edges.distinct().toDF("node", "root")


def group_linked_tickers(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root` to each ticker: the smallest ticker reachable through the two-column `edges`."""
    roots = connected_components(edges).toDF("ticker", "root")
    return tickers.join(roots, "ticker", "left").withColumn(
        "root", coalesce("root", "ticker")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest parent of its parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        join_lookup(edges, grandparents, ["parent"], "left")
        .select("node", coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        join_lookup(edges, _min_parents(edges), ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    with_self_loops = edges.unionByName(
        edges.select(col("parent").alias("node"), "parent")
    )
    return (
        with_self_loops.distinct()
        .groupBy("node")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def _collapse_partitions(edges: DataFrame) -> DataFrame:
    # Rebalancing co-locates edges with the same parent while splitting skewed partitions.
    rebalanced = edges.hint("rebalance", "parent")
    return rebalanced.mapInArrow(_collapse_batches, edges.schema.toNullable())


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        yield from spanning_stars(edges["node"], edges["parent"]).to_batches()


def spanning_stars(src: pa.ChunkedArray, dst: pa.ChunkedArray) -> pa.Table:
    """Reduce local edges to one per non-root `node`, with its component's minimum as `parent`."""
    nodes = pa.chunked_array([*src.chunks, *dst.chunks], src.type).unique().sort()
    endpoints = np.stack([pc.index_in(side, nodes).to_numpy() for side in (src, dst)])
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(children), "parent": nodes.take(parent[children])}
    )
