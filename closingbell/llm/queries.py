"""Named queries that run the corpus operators on a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from closingbell.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    pii,
    quality,
    search,
    secret_scan,
    sharding,
    toxicity,
)
from closingbell.llm.pii_patterns import PATTERN_KINDS
from closingbell.llm.pii_surrogates import generate_surrogate_examples
from closingbell.llm.tables import Corpus

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def minimax_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating duplicate texts."""
    return sharding.assign_shards(
        Corpus(spark, sf_dir).documents.withColumn("text_crc32", crc32("text")), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    documents = Corpus(spark, sf_dir).documents
    groups = jaccard.jaccard_groups(documents, shingle_words=3, similarity=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest for the three generic kinds."""
    findings = secret_scan.find_secrets(Corpus(spark, sf_dir).documents)
    kinds = ("assign", "access", "hex")
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
    return findings.select(
        "doc_id", *_span_report_columns(generic_spans, col("secrets"), kinds)
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all documents."""
    corpus = Corpus(spark, sf_dir)
    return language.identify_languages(
        corpus.pages, language.fit_language_model(corpus.documents)
    )


def plan_default_mix(documents: DataFrame) -> DataFrame:
    """Plan the source mix with the default weights, budget and epoch limit."""
    weights = mixing.cycled_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, MIX_BUDGET, MAX_EPOCHS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document adds to the default mix, and its source's target."""
    sampled_words = col("size") * col("copies")
    return plan_default_mix(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels outside the holdout set."""
    corpus = Corpus(spark, sf_dir)
    model = toxicity.fit_toxicity_model(
        corpus.documents, corpus.labels.filter(~_is_held_out())
    )
    return _build_score_report(
        toxicity.score_toxicity(corpus.documents, model), MIN_TOXICITY
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th id, quantising components to steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vector = transform("embedding", quantise)
    vectors = Corpus(spark, sf_dir).embeddings.select("vec_id", vector.alias("vector"))
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def score_document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score`, training on the positive labels outside the holdout set."""
    trusted = labels.filter((col("quality") == 1) & ~_is_held_out())
    return quality.score_quality(
        documents, quality.fit_quality_model(documents, trusted)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on positive examples and the unlabelled corpus."""
    corpus = Corpus(spark, sf_dir)
    return _build_score_report(
        score_document_quality(corpus.documents, corpus.labels), MIN_QUALITY
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    corpus = Corpus(spark, sf_dir)
    return decontamination.find_contamination(
        corpus.documents, corpus.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document, with counts and a digest for the pattern-matched spans."""
    documents = Corpus(spark, sf_dir).documents
    findings = pii.find_pii(
        documents, pii.fit_pii_model(generate_surrogate_examples(documents))
    )
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])
    return findings.select(
        "doc_id", *_span_report_columns(pattern_spans, col("pii"), PATTERN_KINDS)
    )


def _is_held_out() -> Column:
    """Flag the deterministic 20% of ids whose labels are held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _build_score_report(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of `base_spans`, followed by `all_spans` as a string."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
