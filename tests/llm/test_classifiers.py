"""Tests for the quality and toxicity classifiers, using synthetic insults, junk text and labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from closingbell.llm import queries, toxicity
from closingbell.llm.boosting import fit_boosted_trees, fit_isotonic
from closingbell.llm.quality import fit_quality_model, score_quality
from closingbell.llm.tables import Corpus
from closingbell.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["idiot", "1d10t", "moooron", "grzmak", "plonzig", "wurbix"]


def accuracy(scored, true_labels: dict, threshold: float) -> float:
    rows = [
        row
        for row in scored.select("doc_id", "score").collect()
        if row.doc_id in true_labels
    ]
    return np.mean(
        [(row.score >= threshold) == true_labels[row.doc_id] for row in rows]
    )


def assert_scores_edge_case_rows(spark, score_fn, model) -> None:
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "SCORE")
    rows = score_fn(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert len({row.score for row in rows if row.doc_id == 900_004}) == 1
    assert_extra_columns_preserved(score_fn(docs, model))
    assert score_fn(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("good_share", [0.4, 0.85])
def test_learns_quality_and_class_prior_without_negative_labels(spark, good_share):
    rng = random.Random(0)
    true_labels = {doc_id: rng.random() < good_share for doc_id in range(2000)}
    rows = [
        (doc_id, (prose if is_good else junk)(rng, 20 + doc_id % 200))
        for doc_id, is_good in true_labels.items()
    ]
    positive_ids = [(doc_id,) for doc_id in range(600) if true_labels[doc_id]] * 2 + [
        (None,),
        (123_456,),
    ]
    docs = documents(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs, make_df(spark, positive_ids, "doc_id long"), max_unlabelled=1500
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    held_out_labels = {
        doc_id: is_good for doc_id, is_good in true_labels.items() if doc_id >= 600
    }
    assert (
        accuracy(score_quality(docs, model), held_out_labels, queries.MIN_QUALITY)
        > 0.98
    )
    assert_scores_edge_case_rows(spark, score_quality, model)


def test_toxicity_model_learns_unknown_and_obfuscated_words(spark):
    rng, rows = random.Random(1), []
    true_labels = {doc_id: rng.random() < 0.15 for doc_id in range(1500)}
    for doc_id, is_toxic in true_labels.items():
        words = prose(rng, 20 + doc_id % 300).split(" ")
        for insult in rng.sample(INSULTS, 2 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    # Duplicates of one toxic text must not add its benign words to the lexicon.
    duplicates = [
        (2000 + i, f"grzmak {' '.join(f'rider{x}z' for x in 'abcdefghij')}")
        for i in range(20)
    ]
    labels = [
        (doc_id, int(true_labels.get(doc_id, True)))
        for doc_id, _ in rows[:1000] + duplicates
    ]
    labels += [
        (None, 1),
        (1, None),
        (123_456, 1),
        (900_001, 0),
        (900_005, 0),
        labels[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + duplicates + edge_case_rows()), "toxic", "fold"
    )
    model = fit_toxicity_model(docs, make_df(spark, labels, "doc_id long, toxic int"))
    assert set(model.lexicon) == {"idiot", "moron", "grzmak", "plonzig", "wurbix"}
    held_out_labels = {
        doc_id: is_toxic for doc_id, is_toxic in true_labels.items() if doc_id >= 1000
    }
    assert accuracy(score_toxicity(docs, model), held_out_labels, 0.5) > 0.99
    toxic_suffix_doc = documents(spark, [(1, prose(rng, 50_000) + " plonzig wurbix")])
    assert score_toxicity(toxic_suffix_doc, model).first().score > 0.5
    assert_scores_edge_case_rows(spark, score_toxicity, model)


def test_models_trained_without_labels_accept_all_documents(spark):
    docs = documents(spark, [(1, "Some words.")])
    labels = make_df(spark, [], "doc_id long, toxic int")
    for train_docs in (docs, docs.limit(0)):
        assert (
            score_toxicity(docs, fit_toxicity_model(train_docs, labels)).first().score
            == 0
        )
        assert (
            score_quality(docs, fit_quality_model(train_docs, labels)).first().score
            > 0.99
        )


def test_boosted_trees_detect_targeted_insults_by_word_proximity():
    rng, texts = random.Random(2), []
    for i in range(400):
        filler = prose(rng, 30)
        texts.append(f"{filler} you’re trash" if i % 2 else f"you’re {filler} trash")
    features = toxicity.extract_text_features(pa.array(texts), {})
    is_targeted = np.arange(400) % 2
    trees = fit_boosted_trees(features[:200], is_targeted[:200])
    assert ((trees.margins(features[200:]) > 0) == is_targeted[200:]).all()


def test_isotonic_calibration_pools_adjacent_violators():
    margins, probabilities = fit_isotonic(
        np.array([4.0, 1, 2, 3, 5, 5]), np.array([0, 0, 1, 0, 1, 1])
    )
    assert margins.tolist() == [1, 3, 5] and probabilities.tolist() == [0, 1 / 3, 1]


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_queries_predict_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path, query, label, least
):
    corpus = Corpus(spark, sample_tables)
    result = query(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    true_labels = {row.doc_id: row[label] for row in corpus.labels.collect()}
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= least
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out_rows]).cast("int")
    flipped_labels = corpus.labels.withColumn(label, col(label).bitwiseXOR(is_held_out))
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = corpus.documents.select("doc_id", "text").repartition(5)
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        result
    )
