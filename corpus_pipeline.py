"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last return their input columns.

Extra columns are preserved under any name, except that the last stage overwrites `size`, `shard`
and `slot`. Texts are never truncated, and empty input gives empty output. The first stage drops
null and blank texts and the second drops duplicate rows; later stages do not special-case them.
Rows are never dropped because of a null id, language or source.

Usage: `python corpus_pipeline.py --tables DIR --output DIR`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from closingbell.llm import queries
from closingbell.llm.decontamination import find_contamination, remove_contamination
from closingbell.llm.frames import apply_preserving_columns
from closingbell.llm.jaccard import drop_near_duplicates
from closingbell.llm.mixing import apply_mix
from closingbell.llm.sharding import assign_shards, write_shards
from closingbell.llm.tables import Corpus
from closingbell.session import build_session
from closingbell.sources.folders import OutputFolder
from closingbell.sources.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""

    def filter_by_score(documents: DataFrame) -> DataFrame:
        scored = queries.score_document_quality(documents, Corpus(spark, sf_dir).labels)
        return scored.filter(col("score") >= queries.MIN_QUALITY)

    return apply_preserving_columns(docs, filter_by_score)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return apply_preserving_columns(docs, drop_near_duplicates)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that are more than half contaminated.

    `n_chars` is recomputed for modified texts.
    """

    def remove_benchmark_overlap(documents: DataFrame) -> DataFrame:
        decontaminated = remove_contamination(
            find_contamination(documents, Corpus(spark, sf_dir).benchmark)
        )
        n_chars = when(col("n_hit") > 0, length("text")).otherwise(col("n_chars"))
        return decontaminated.withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, remove_benchmark_overlap)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id."""
    return apply_preserving_columns(
        docs, lambda documents: apply_mix(queries.plan_default_mix(documents))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `size` in bytes, its `shard` and its `slot` within that shard."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents` in order, checkpointing each result to Parquet."""
    docs = Corpus(spark, sf_dir).documents
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.stash(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write one Parquet folder for each shard to `<output>/shards`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("closingbell corpus")
    with OutputFolder(spark, options.output, [options.tables]).replacing(
        "shards"
    ) as staging_path:
        write_shards(run(spark, options.tables), staging_path)


if __name__ == "__main__":
    main()
