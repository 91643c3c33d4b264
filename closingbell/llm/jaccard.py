"""Group near-duplicate documents with an exact Jaccard self-join on their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates are never compared.
2. Cluster the sets into neighbourhoods connected by shared probes (`shingles.compute_probes`).
   Matches never cross neighbourhoods, and most sets belong to none. This keeps the number of tiles
   from growing quadratically with the corpus.
3. Partition each neighbourhood into size bands, and each band into bounded blocks. A tile is a pair
   of blocks from the same or adjacent bands. Within a tile, popcounts of hashed bitmaps give an
   upper bound on each overlap, and the remaining candidate pairs are intersected as sorted arrays
   (`shingles.find_similar_sets`).
4. Emit one row per matched set from each tile, rather than one per matching pair, and merge the
   tile results with connected components.

Comparisons are quadratic only within a neighbourhood, where the number of matches can be too.
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from closingbell.llm.frames import (
    get_shuffle_partitions,
    temp_column_names,
    with_struct_fields,
)
from closingbell.llm.shingles import (
    Threshold,
    find_similar_sets,
    compute_probes,
    shingle_sets,
    max_skippable_probes,
)
from closingbell.llm.words import apply_text_udf
from closingbell.operators.components import connected_components, spanning_stars
from closingbell.operators.joins import join_lookup
from closingbell.sources.scratch import releasing_shuffles, stash, stashed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_SETS = 1024

# Approximate limit on shingles per block, so blocks of long texts hold fewer sets.
_BLOCK_SHINGLES = 1 << 21
_PROFILE_SCHEMA = (
    "fingerprint binary, n_shingles long, band int, spare int, probes array<long>"
)
_TILE_RESULT_SCHEMA = "fingerprint binary, parent binary, partners long"


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return one row per document with its near-duplicate group.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `similarity`. The output columns are:

    - `doc_id`: the only column retained from the input.
    - `n_shingles`: the shingle set size. A text shorter than `shingle_words` is a single shingle.
    - `component_id`: the smallest id in the document's connected component, including its own.
    - `n_links`: the number of other rows it links to directly, including exact duplicates.
    - `text_hash`: distinguishes rows that share an id.
    - `group_key`: a key shared by all rows in a component.

    Null and blank texts have no shingles, no links and a null `group_key`. Every row counts as a
    document, including duplicate rows and ids. Rows with a null id link normally but never supply
    the component id. Texts are never truncated, and empty input returns an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = documents.sparkSession
    threshold = Threshold.of(similarity)
    texts = documents.select(_row_key().alias("row"), "text")
    with releasing_shuffles(spark), ExitStack() as stack:

        def stash_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(stashed(spark, df))

        profile = apply_text_udf(
            lambda chunk: _profile_texts(chunk, shingle_words, threshold),
            _PROFILE_SCHEMA,
        )
        with stashed(
            spark, with_struct_fields(texts, profile).drop("text")
        ) as profiles:
            doc_fingerprints = stash(profiles.drop("spare", "probes"))
            set_probes = profiles.select(
                _set_id().alias("set"), "spare", explode("probes").alias("probe")
            )
            neighbourhoods = connected_components(
                _build_probe_edges(
                    set_probes, stash_scoped(_find_shared_probes(set_probes))
                )
            )
        distinct_sets = stash_scoped(
            doc_fingerprints.filter(col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles", "band")
            .agg(
                count("*").alias("copies"),
                F.min("row").alias("row"),
                F.min("row.doc_id").alias("first_id"),
            )
        )
        tile_assignments = stash_scoped(
            _assign_tiles(
                stash_scoped(_select_candidate_sets(distinct_sets, neighbourhoods)),
                block_sets,
            )
        )
        tile_results = stash_scoped(
            _compare_candidates(tile_assignments, texts, shingle_words, threshold)
        )
        groups = stash(
            _assign_group_ids(stash_scoped(_group_sets(distinct_sets, tile_results)))
        )
    return join_lookup(doc_fingerprints, groups, ["fingerprint"], "left").select(
        "row.doc_id",
        "n_shingles",
        coalesce("component_id", "row.doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "row.text_hash",
        "group_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_groups` group, with all its columns.

    Texts without words have no matches and are retained. Rows with the same id and text are
    deduplicated.
    """
    (key_col,) = temp_column_names(documents, "key")
    row_key = struct("doc_id", "text_hash")
    singleton_key = when(col("group_key").isNull(), row_key).alias("alone")
    representative_keys = (
        jaccard_groups(documents, shingle_words, similarity)
        .groupBy("group_key", singleton_key)
        .agg(min_by(row_key, struct(isnull("doc_id"), row_key)).alias(key_col))
        .select(key_col)
    )
    # Duplicates are dropped map-side before the shuffle, so a hot key does not cause skew.
    deduplicated = documents.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return deduplicated.join(
        representative_keys.hint("merge"), key_col, "left_semi"
    ).drop(key_col)


def _row_key() -> Column:
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _set_id() -> Column:
    """Return a 64-bit set id. A hash collision only puts two sets in the same neighbourhood."""
    return xxhash64("fingerprint")


def _compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _to_long_arrays(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.view(np.int64) for array in arrays], pa.list_(pa.int64()))


def _profile_texts(
    texts: pa.Array, shingle_words: int, threshold: Threshold
) -> pa.Array:
    sets = list(shingle_sets(texts, shingle_words))
    sizes = [len(shingles) for shingles in sets]
    columns = {
        "fingerprint": _compute_fingerprints(sets),
        "n_shingles": pa.array(sizes, pa.int64()),
        "band": np.searchsorted(threshold.band_starts(), sizes, side="right").astype(
            np.int32
        ),
        "spare": pa.array(
            [max_skippable_probes(size, threshold) for size in sizes], pa.int32()
        ),
        "probes": _to_long_arrays(
            [compute_probes(shingles, threshold) for shingles in sets]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_shared_probes(set_probes: DataFrame) -> DataFrame:
    """Return probes in multiple sets, with their count (`holders`) and lowest set id (`first`)."""
    return (
        set_probes.groupBy("probe")
        .agg(
            count("*").alias("holders"),
            F.min("set").alias("first"),
            F.max("set").alias("last"),
        )
        .filter(col("first") != col("last"))
        .drop("last")
    )


def _build_probe_edges(set_probes: DataFrame, shared_probes: DataFrame) -> DataFrame:
    """Build an edge from each set to the lowest set id of each of its shared probes.

    Each set skips its `spare` most frequent probes. Matching sets still retain their rarest shared
    probe, while texts that share only boilerplate stay disconnected.
    """
    probes_by_frequency = sort_array(collect_set(struct("holders", "probe", "first")))
    target_ids = F.slice("firsts", 1, greatest(F.size("firsts") - col("spare"), lit(0)))
    return (
        join_lookup(set_probes, shared_probes.hint("shuffle_hash"), ["probe"])
        .groupBy("set", "spare")
        .agg(probes_by_frequency["first"].alias("firsts"))
        .select("set", explode(array_distinct(target_ids)).alias("first"))
    )


def _select_candidate_sets(sets: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return the sets that belong to a neighbourhood."""
    memberships = neighbourhoods.select(
        explode(F.array("node", "root")).alias("set"),
        col("root").alias("neighbourhood"),
    ).distinct()
    return (
        sets.withColumn("set", _set_id())
        .join(memberships, "set")
        .drop("set", "first_id")
    )


def _assign_tiles(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a `block` and the same- or adjacent-band blocks to compare with (`meets`)."""
    required_blocks = greatest(
        count("*") / block_sets, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    block_numbers = sequence(lit(0), col("n_blocks") - 1)
    blocks = transform(
        block_numbers, lambda number: struct("band", number.alias("number"))
    )
    band_window = (
        Window.partitionBy("neighbourhood").orderBy("band").rangeBetween(-1, 1)
    )
    bands = (
        candidates.groupBy("neighbourhood", "band")
        .agg(ceil(required_blocks).alias("n_blocks"), count("*").alias("n_sets"))
        .withColumn("meets", flatten(collect_list(blocks).over(band_window)))
        .withColumn("n_sets", F.sum("n_sets").over(band_window))
        .filter(col("n_sets") > 1)
    )
    block = struct("band", pmod(_set_id(), col("n_blocks")).alias("number"))
    return join_lookup(candidates, bands, ["neighbourhood", "band"]).select(
        "row", "fingerprint", "copies", "neighbourhood", block.alias("block"), "meets"
    )


def _compare_candidates(
    tile_assignments: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Threshold,
) -> DataFrame:
    """Compare the candidate sets tile by tile.

    Shingles are recomputed from one text per candidate set, which is cheaper than storing all sets.
    """
    candidate_texts = join_lookup(texts, tile_assignments.hint("shuffle_hash"), ["row"])
    shingles = apply_text_udf(
        lambda chunk: _to_long_arrays(list(shingle_sets(chunk, shingle_words))),
        "array<long>",
    )
    tile_keys = ("neighbourhood", "left_block", "right_block")
    tile_rows = (
        candidate_texts.dropDuplicates(["fingerprint"])
        .withColumn("shingles", shingles)
        .withColumn("other", explode("meets"))
        .select(
            "neighbourhood",
            least("block", "other").alias("left_block"),
            greatest("block", "other").alias("right_block"),
            (col("block") <= col("other")).alias("on_left"),
            (col("block") >= col("other")).alias("on_right"),
            "fingerprint",
            "copies",
            "shingles",
        )
    )
    # Tiles are small on disk but compute-heavy, so Spark must not coalesce partitions by size.
    tiles = tile_rows.repartition(
        get_shuffle_partitions(tile_rows), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _TILE_RESULT_SCHEMA
    )


def _compare_tile(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return each matched set with its `parent` and matching document count (`partners`).

    The parent is a set in the same connected component of this tile, or else the set itself.
    """
    shingle_lists = tile["shingles"].combine_chunks()
    end_offsets = np.cumsum(pc.list_value_length(shingle_lists).to_numpy())
    sets = np.split(
        shingle_lists.flatten().to_numpy().view(np.uint64), end_offsets[:-1]
    )
    left_indices, right_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    left_sets = [sets[i] for i in left_indices]
    right_sets = (
        left_sets
        if np.array_equal(left_indices, right_indices)
        else [sets[i] for i in right_indices]
    )
    matches = (
        list(find_similar_sets(left_sets, right_sets, threshold))
        if left_sets and right_sets
        else []
    )
    src = np.repeat(
        left_indices[[i for i, _ in matches]],
        [len(match_indices) for _, match_indices in matches],
    )
    dst = right_indices[
        np.concatenate(
            [left_indices[:0], *(match_indices for _, match_indices in matches)]
        )
    ]

    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, src, copies[dst])
    np.add.at(match_counts, dst, copies[src])
    parents = np.arange(len(tile))
    star_edges = spanning_stars(pa.chunked_array([src]), pa.chunked_array([dst]))
    parents[star_edges["node"].to_numpy()] = star_edges["parent"].to_numpy()
    fingerprints = tile["fingerprint"]
    result = pa.table(
        {
            "fingerprint": fingerprints,
            "parent": fingerprints.take(parents),
            "partners": match_counts,
        }
    )
    return result.filter(match_counts > 0)


def _group_sets(sets: DataFrame, tile_results: DataFrame) -> DataFrame:
    roots = connected_components(tile_results.select("fingerprint", "parent"))
    match_counts = tile_results.groupBy("fingerprint").agg(
        F.sum("partners").alias("partners")
    )
    return (
        sets.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        .join(match_counts, "fingerprint", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("root", "fingerprint").alias("group_key"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
    )


def _assign_group_ids(grouped_sets: DataFrame) -> DataFrame:
    component_ids = grouped_sets.groupBy("group_key").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(grouped_sets, component_ids, ["group_key"]).drop("first_id")
