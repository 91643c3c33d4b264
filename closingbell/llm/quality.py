"""Score text quality with positive-unlabelled (PU) learning, using trusted examples as positives.

The unlabelled corpus mixes good (positive) and bad (negative) texts. Subtracting the positive
contribution, estimated from the trusted examples, gives an unbiased estimate of the risk on
negatives. That estimate is clipped at zero, since negative values would reward overfitting (Kiryo
et al., 2017). The class prior is estimated from the fraction of the corpus that scores as high as
the trusted examples (Garg et al., 2021).

The features are text statistics that do not depend on vocabulary, so they transfer across languages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from closingbell.llm.descent import minimize_with_adam, sigmoid
from closingbell.llm.frames import bounded_sample
from closingbell.llm.words import (
    NOT_SPACE,
    matrix_to_lists,
    lists_to_matrix,
    byte_class,
    apply_text_udf,
    sorted_distinct,
    split_words,
)
from closingbell.sources.scratch import stashed

MAX_POSITIVES = 20_000
MAX_UNLABELLED = 20_000

# Uppercase letters, digits, common punctuation, ! and ?, symbols that are rare in prose, newlines.
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#$%&*+/<=>@\[\\\]^_{|}~]",
        rb"\n",
    )
]
_N_FEATURES = len(_BYTE_CLASSES) + 6
# Smooth ratios as if each text had this many extra plain words, to stabilise very short texts.
_PADDING_WORDS = 2
_PADDING_BYTES = 6 * _PADDING_WORDS
_WEIGHT_DECAY = 3e-4
_SIGNIFICANCE_LEVEL = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Linear model over each feature's positive and negative deviation from the trusted median."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the decision margin for each text; positive values indicate good quality."""
        return (_deviations(features, self.centre, self.scale) * self.weights).sum(
            axis=1
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> QualityModel:
    """Fit a model using the `doc_id` values in `trusted` as positives; no negatives are needed.

    The weights are fitted on deterministic samples of at most `max_positives` trusted and
    `max_unlabelled` arbitrary documents. The prior is estimated over all documents. Duplicate ids
    count as one example, and null or unmatched ids are ignored. With fewer than two positives,
    training is skipped and the model accepts every non-blank text.
    """
    features = apply_text_udf(
        lambda texts: matrix_to_lists(extract_text_features(texts)), "array<float>"
    )
    doc_features = documents.select("doc_id", features.alias("features"))
    with stashed(documents.sparkSession, doc_features) as doc_features:
        positive_ids = bounded_sample(
            trusted.select("doc_id").distinct(), max_positives, "doc_id"
        )
        positives_by_id = doc_features.join(broadcast(positive_ids), "doc_id").groupBy(
            "doc_id"
        )
        positives = _collect_features(
            positives_by_id.agg(F.min("features").alias("features"))
        )
        if len(positives) < 2:
            accept_all_weights = np.append(np.zeros(2 * _N_FEATURES), 10.0)
            return QualityModel(
                np.zeros(_N_FEATURES), np.ones(_N_FEATURES), accept_all_weights, 1.0
            )
        unlabelled = _collect_features(
            bounded_sample(doc_features, max_unlabelled, "doc_id", "features")
        )
        ranker = _fit_ranker(positives[::2], unlabelled)
        prior = _estimate_prior(ranker, positives[1::2], doc_features)
    return _minimise_pu_risk(ranker, positives, unlabelled, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 that depends only on the text; higher is better.

    Null and blank texts score 0. Duplicate rows get the same score, and empty input gives an empty
    result. Texts are never truncated, and an existing `score` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        is_blank = pc.equal(pc.ascii_trim_whitespace(texts), "")
        return pc.if_else(
            is_blank, 0.0, sigmoid(model.margins(extract_text_features(texts)))
        )

    return documents.withColumn("score", apply_text_udf(score_batch, "double"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class and word-type ratios, word length and repetition for each text."""
    words = split_words(texts, NOT_SPACE)
    n_words = words.counts()
    text_indices = words.owners()
    padded_bytes = np.diff(words.joined.borders) + _PADDING_BYTES
    padded_words = n_words + _PADDING_WORDS
    text_word_keys = text_indices << 32 | words.codes
    n_distinct = np.bincount(
        sorted_distinct(text_word_keys) >> 32, minlength=len(texts)
    )
    has_letter = pc.match_substring_regex(words.vocabulary, r"[a-z]|[^\x00-\x7F]")
    lengths = words.ends - words.starts
    word_masks = (
        ~has_letter.to_numpy(zero_copy_only=False)[words.codes],
        np.diff(text_word_keys, prepend=-1) == 0,
        lengths <= 3,
        lengths > 30,
    )
    columns = [
        *(
            np.sqrt(words.joined.count_bytes(byte_mask) / padded_bytes)
            for byte_mask in _BYTE_CLASSES
        ),
        *(words.totals(word_mask) / padded_words for word_mask in word_masks),
        np.log(padded_bytes / padded_words),
        np.log(n_distinct + _PADDING_WORDS) / np.log(padded_words),
    ]
    return np.column_stack(columns).astype(np.float32)


def _collect_features(sample: DataFrame) -> np.ndarray:
    """Collect a sample's feature matrix to the driver, sorted by hash for a deterministic order."""
    table = sample.select(
        xxhash64("doc_id", "features").alias("draw"), "features"
    ).toArrow()
    return lists_to_matrix(table["features"], _N_FEATURES)[
        np.argsort(table["draw"].to_numpy())
    ]


def _deviations(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    scaled = np.arcsinh((features - centre) / scale)
    hinge_features = np.maximum(np.hstack([scaled, -scaled]) - 1, 0)
    return np.column_stack([hinge_features, np.ones(len(features))])


def _fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a positive-vs-unlabelled logistic regression, which ranks texts without a class prior."""
    centre = np.median(positives, axis=0)
    scale = positives.std(axis=0) + 0.1 * unlabelled.std(axis=0) + 1e-3
    x_positive, x_unlabelled = (
        _deviations(x, centre, scale) for x in (positives, unlabelled)
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_term = (
            sigmoid(x_unlabelled @ weights) @ x_unlabelled / len(x_unlabelled)
        )
        positive_term = sigmoid(-(x_positive @ weights)) @ x_positive / len(x_positive)
        return (
            unlabelled_term
            - positive_term
            + _weight_decay_gradient(weights, len(x_positive))
        )

    weights = minimize_with_adam(
        gradient, np.zeros(x_positive.shape[1]), steps=200, rate=0.1
    )
    return QualityModel(centre, scale, weights, 1.0)


def _estimate_prior(
    ranker: QualityModel, held_out_positives: np.ndarray, doc_features: DataFrame
) -> float:
    """Estimate the class prior as the ratio of corpus to held-out positive pass rates.

    At any threshold, negatives that pass bias the ratio upwards, so the threshold with the lowest
    upper confidence bound is used.
    """
    margins = np.sort(ranker.margins(held_out_positives))
    thresholds = np.unique(
        np.quantile(margins, np.linspace(0, 0.9, 181), method="lower")
    )

    @arrow_udf("long")
    def assign_margin_bin(features: pa.Array) -> pa.Array:
        batch_margins = ranker.margins(lists_to_matrix(features, _N_FEATURES))
        return pa.array(np.searchsorted(thresholds, batch_margins, side="right"))

    histogram = np.zeros(len(thresholds) + 1)
    for bin_idx, count in (
        doc_features.groupBy(assign_margin_bin("features")).count().collect()
    ):
        histogram[bin_idx] = count
    corpus_pass_rate = 1 - histogram.cumsum()[:-1] / histogram.sum()
    positive_pass_rate = 1 - np.searchsorted(margins, thresholds) / len(margins)
    error_bound = sum(
        np.sqrt(np.log(4 / _SIGNIFICANCE_LEVEL) / (2 * n))
        for n in (len(margins), histogram.sum())
    )
    best_idx = np.argmin((corpus_pass_rate + error_bound) / positive_pass_rate)
    return float(
        np.clip(corpus_pass_rate[best_idx] / positive_pass_rate[best_idx], 0.01, 1.0)
    )


def _minimise_pu_risk(
    initial_model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> QualityModel:
    """Minimise prior * risk on positives + max(0, risk on negatives), with the sigmoid loss."""
    x_positive, x_unlabelled = (
        _deviations(x, initial_model.centre, initial_model.scale)
        for x in (positives, unlabelled)
    )

    def compute_mean_score_and_grad(
        x: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(x @ weights)
        return scores.mean(), (scores * (1 - scores)) @ x / len(x)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_mean, positive_grad = compute_mean_score_and_grad(x_positive, weights)
        unlabelled_mean, unlabelled_grad = compute_mean_score_and_grad(
            x_unlabelled, weights
        )
        grad = -prior * positive_grad + _weight_decay_gradient(weights, len(x_positive))
        if unlabelled_mean > prior * positive_mean:
            grad += unlabelled_grad - prior * positive_grad
        return grad

    weights = minimize_with_adam(gradient, initial_model.weights, steps=400, rate=0.1)
    return QualityModel(initial_model.centre, initial_model.scale, weights, prior)


def _weight_decay_gradient(weights: np.ndarray, n_examples: int) -> np.ndarray:
    """Return the gradient of the L2 penalty, which excludes the intercept (the last weight)."""
    return (_WEIGHT_DECAY + 0.1 / n_examples) * np.append(weights[:-1], 0)
