"""Mix sources to target weights by repeating and sampling their documents.

Each source first contributes as many complete epochs as fit in its target. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document's sampling key is
an exponential draw divided by its quality, and documents are selected in ascending key order until
the target is met.

Only sizes and keys are sorted. This yields one cutoff key per source, against which each document's
key is compared, so the texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from closingbell.llm.frames import temp_column_names, hash_to_uniform
from closingbell.operators.joins import join_lookup
from closingbell.operators.ranking import add_running_totals
from closingbell.sources.scratch import stash, stashed

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` in words, the source's `source_size` and `target`, and the number of `copies`.

    A total of `budget` times the corpus size is allocated using the `source` and `weight` columns
    of `weights`. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed to the other sources up to their caps. Each source's output is within half a
    document of its target.

    A null source is treated as a regular source. Sources without a positive weight get no copies,
    and the maximum is used if a source has several weights. Null and blank texts have size 0.
    `quality` defaults to lexical diversity; documents without a positive quality are sampled last.
    Rows with the same id, source and text share a sampling key and count as one document of their
    combined size. Empty input returns an empty result. Texts are never truncated, and input columns
    with the same name as an output column are overwritten.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    words_col, source_key_col, sampling_key_col, allocation_col = temp_column_names(
        documents, "words", "tag", "key", "share"
    )
    quality = _lexical_diversity(col(words_col)) if quality is None else quality
    keyed_documents = (
        documents.withColumn(
            words_col,
            regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0),
        )
        .withColumns(
            {
                "size": size(words_col).cast("long"),
                source_key_col: _source_join_key(),
                sampling_key_col: _weighted_sampling_key(quality, seed),
            }
        )
        .drop(words_col)
    )
    doc_sizes = keyed_documents.select(
        col(source_key_col).alias("tag"), col(sampling_key_col).alias("key"), "size"
    )
    with stashed(documents.sparkSession, doc_sizes) as doc_sizes:
        targets = stash(_compute_source_targets(doc_sizes, weights, budget, max_epochs))
        allocations = targets.join(
            _compute_cutoff_keys(doc_sizes, targets), "tag", "left"
        )
        allocations = stash(
            allocations.select(
                col("tag").alias(source_key_col),
                struct("source_size", "target", "epochs", "last_key").alias(
                    allocation_col
                ),
            )
        )
    allocation = col(allocation_col)
    extra_copy = when(col(sampling_key_col) <= allocation["last_key"], 1).otherwise(0)
    return (
        join_lookup(keyed_documents, allocations, [source_key_col])
        .withColumns({name: allocation[name] for name in ("source_size", "target")})
        .withColumn("copies", allocation["epochs"] + extra_copy)
        .drop(source_key_col, sampling_key_col, allocation_col)
    )


def apply_mix(mix_plan: DataFrame) -> DataFrame:
    """Repeat each `plan_mix` row `copies` times, numbering the copies with a zero-based `epoch`."""
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mix_plan.withColumn("epoch", explode(epochs))


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with null last."""
    sources = documents.select("source").distinct().withColumn("corpus", lit(0))
    ranked = add_running_totals(sources, ["corpus"], [asc_nulls_last("source")], lit(1))
    cycle_index = ((col("running") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C: 1 if all words are unique, lower with repetition, at any text length."""
    return log(size(array_distinct(words)) + 2) / log(size(words) + 2)


def _weighted_sampling_key(quality: Column, seed: int) -> Column:
    exponential = -log(hash_to_uniform(lit(seed), "doc_id", "text"))
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(1e-300))
    return exponential / least(rate, lit(1e200))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, split into complete `epochs` and a remainder (`rest`).

    Uses water-filling: a target is the weight times a common scale factor, up to the source's cap.
    Sources reach their caps in order of cap / weight. Each source gives a candidate scale factor by
    assuming that all earlier sources are capped. No candidate exceeds the true value and one equals
    it, so the maximum is correct.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    valid_weights = valid_weights.groupBy(_source_join_key().alias("tag")).agg(
        F.max("weight").alias("claim")
    )
    sources = stash(
        doc_sizes.groupBy("tag")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "tag", "left")
        .withColumn("claim", coalesce(col("claim").cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    total_target = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter(col("claim") > 0).withColumn("corpus", lit(0))
    sort_keys = [col("cap") / col("claim"), col("tag")]
    weighted_sources = add_running_totals(
        weighted_sources, ["corpus"], sort_keys, col("cap")
    ).select(
        *weighted_sources.columns,
        (total_target - (col("running") - col("cap"))).alias("left_over")
    )
    uncapped_weight = col("total") - col("running") + col("claim")
    cumulative_weights = add_running_totals(
        weighted_sources, ["corpus"], sort_keys, col("claim")
    )
    scale_factor = (
        cumulative_weights.agg(F.max(try_divide("left_over", uncapped_weight))).first()[
            0
        ]
        or 0.0
    )
    target = least("cap", scale_factor * col("claim"))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "tag",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * col("source_size")).alias("rest"),
    )


def _compute_cutoff_keys(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling key included in each source's partial epoch.

    Duplicate rows share a key, which neither a cutoff nor a range partition can split, so they are
    aggregated first.
    """
    remainders = targets.filter(col("rest") > 0).select("tag", "rest")
    sizes_by_key = doc_sizes.groupBy("tag", "key").agg(F.sum("size").alias("size"))
    cumulative_sizes = add_running_totals(
        join_lookup(sizes_by_key, remainders, ["tag"]),
        ["tag"],
        [col("key")],
        col("size"),
    )
    midpoint_within_target = col("running") - col("size") / 2 < col("rest")
    return (
        cumulative_sizes.filter(midpoint_within_target)
        .groupBy("tag")
        .agg(F.max("key").alias("last_key"))
    )
