"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are the match rates of a fixed English lexicon and of one learned from the labels,
which covers the corpus's other languages; the proximity of those words to a second-person pronoun;
and the rates of capitals, punctuation and obfuscated spellings.

Both the lexicon and the trees are cross-fitted to prevent target leakage. The trees are trained on
out-of-fold lexicon features, and the isotonic calibration on out-of-fold margins, so neither stage
overestimates how well the previous one generalises to unseen texts.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, pmod, xxhash64

from closingbell.llm.boosting import BoostedTrees, fit_boosted_trees, fit_isotonic
from closingbell.llm.frames import bounded_sample
from closingbell.llm.words import (
    TokenizedTexts,
    matrix_to_lists,
    lists_to_matrix,
    byte_class,
    apply_text_udf,
    sorted_distinct,
    split_words,
)
from closingbell.operators.joins import union_all
from closingbell.sources.scratch import stashed

MAX_EXAMPLES = 20_000
MAX_LEXICON = 20_000

# Common English insults, profanities and threatening words.
FIXED_LEXICONS = (
    frozenset(
        "clown coward creep disgusting dumb fool freak idiot imbecile jerk liar loser moron "
        "pathetic scum stupid trash ugly useless vile worthless".split()
    ),
    frozenset(
        "asshole bastard bitch bullshit crap damn dick fuck fucking piss shit slut".split()
    ),
    frozenset("choke destroy hate hurt kill murder punch shoot stab strangle".split()),
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu toi vous votre du dich dir dein euch tú usted vosotros".split()
)

_N_FOLDS = 5
_N_FEATURES = len(FIXED_LEXICONS) + 13
_WORD_BYTES = byte_class(rb"[0-9A-Za-z@$*\x80-\xFF]")
_CAPITALS, _PUNCTUATION, _EMPHASIS = map(
    byte_class, (rb"[A-Z]", rb"[!-/:-@\[-`{-~]", rb"[!?]")
)
_LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
_REPEATED_CHAR_PATTERN = re.compile(r"(\w)\1{2,}")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")
_OBFUSCATION_PATTERN = re.compile(
    r"[a-z][0-9@$*]{1,3}[a-z]|^[0-9@$][a-z]{3}|([a-z])\1\1"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicon weights, boosted trees, and the margin-to-probability calibration curve."""

    lexicon: Mapping[str, float]
    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_lexicon: int = MAX_LEXICON,
) -> ToxicityModel:
    """Fit the model on a deterministic sample of at most `max_examples` (`doc_id`, `toxic`) labels.

    Labels with a null or no matching document are ignored. Duplicate ids count as one example,
    which is toxic if any of its labels is. With no examples, the model scores every text 0.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    examples = (
        documents.select("doc_id", "text")
        .join(
            broadcast(bounded_sample(deduped_labels, max_examples, "doc_id")), "doc_id"
        )
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS)))
    )
    with stashed(documents.sparkSession, examples) as examples:
        occurrences = _collect_toxic_word_occurrences(examples, max_lexicon)

        def featurize_fold(fold: int) -> DataFrame:
            lexicon = _learn_lexicon(occurrences.filter(pc.field("fold") != fold))
            features = apply_text_udf(
                lambda texts: matrix_to_lists(extract_text_features(texts, lexicon)),
                "array<float>",
            )
            fold_examples = examples.filter(col("fold") == fold)
            return fold_examples.withColumn("features", features).drop("text")

        sample = (
            union_all(*map(featurize_fold, range(_N_FOLDS))).toArrow().sort_by("doc_id")
        )
    feature_matrix = lists_to_matrix(sample["features"], _N_FEATURES)
    toxic = sample["toxic"].to_numpy()
    folds = sample["fold"].to_numpy()
    margins = np.zeros(len(feature_matrix))
    for held_out in (folds == fold for fold in np.unique(folds)):
        margins[held_out] = fit_boosted_trees(
            feature_matrix[~held_out], toxic[~held_out]
        ).margins(feature_matrix[held_out])
    calibration = (
        fit_isotonic(margins, toxic)
        if len(feature_matrix)
        else (np.zeros(1), np.zeros(1))
    )
    return ToxicityModel(
        _learn_lexicon(occurrences),
        fit_boosted_trees(feature_matrix, toxic),
        calibration,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the calibrated toxicity probability, computed only from each row's full text.

    Null and blank texts score 0. Duplicate rows get the same score, and empty input gives empty
    output. Texts are never truncated, and an existing `score` column is overwritten.
    """
    return documents.withColumn(
        "score", apply_text_udf(partial(_score_texts, model), "double")
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    margins = model.trees.margins(extract_text_features(texts, model.lexicon))
    is_blank = pc.equal(pc.ascii_trim_whitespace(texts), "")
    return pc.if_else(is_blank, 0.0, np.interp(margins, *model.calibration))


def extract_text_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return a dense feature vector for each text, given the learned lexicon weights."""
    words = _tokenize(texts)
    raw_vocab = words.vocabulary.to_pylist()
    normalized_vocab = [_normalize_word(word) for word in raw_vocab]
    text_indices = words.owners()
    n_words = words.counts() + 1
    n_bytes = np.diff(words.joined.borders)

    def match_terms(terms: frozenset[str]) -> np.ndarray:
        return np.fromiter(map(terms.__contains__, normalized_vocab), bool)[words.codes]

    fixed_masks = [
        match_terms(terms | {f"{word}s" for word in terms}) for terms in FIXED_LEXICONS
    ]
    weights = np.array([lexicon.get(word, 0.0) for word in normalized_vocab])
    is_learned = (weights > 0)[words.codes]
    is_fixed = np.logical_or.reduce(fixed_masks)
    is_pronoun = match_terms(SECOND_PERSON)
    is_obfuscated = [
        old != new and bool(_OBFUSCATION_PATTERN.search(old))
        for old, new in zip(raw_vocab, normalized_vocab)
    ]
    is_obfuscated = np.array(is_obfuscated, bool)[words.codes]

    learned_keys = sorted_distinct(
        text_indices[is_learned] << 32 | words.codes[is_learned]
    )
    learned_text_indices = learned_keys >> 32
    learned_weights = weights[learned_keys & 0xFFFFFFFF]
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, learned_text_indices, learned_weights)
    columns = [
        words.totals(is_fixed),
        *(
            words.totals(mask) / n_words
            for mask in (*fixed_masks, is_learned, is_pronoun, is_obfuscated)
        ),
        max_weights,
        np.bincount(learned_text_indices, learned_weights, len(texts)),
        np.bincount(learned_text_indices, minlength=len(texts)),
        _proximity(is_fixed | is_learned, is_pronoun, text_indices, len(texts)),
        words.totals(is_obfuscated & (is_fixed | is_learned)),
        *(
            words.joined.count_bytes(byte_table) / n_bytes
            for byte_table in (_CAPITALS, _PUNCTUATION, _EMPHASIS)
        ),
        np.log(n_words),
    ]
    return np.column_stack(columns).astype(np.float32)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, also treating non-ASCII quotes and dashes as separators."""
    cleaned = pc.replace_substring_regex(
        texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
    )
    return split_words(cleaned, _WORD_BYTES)


def _normalize_word(word: str) -> str:
    """Lowercase a word, decode leetspeak, drop asterisks and collapse runs of 3+ of a character."""
    if not word.isalpha() and _LETTER_PATTERN.search(word):
        word = word.replace("*", "").rstrip("@$").translate(_LEETSPEAK_MAP)
    word = word.lower()
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        if _REPEATED_CHAR_PATTERN.search(word)
        else word
    )


def _proximity(
    is_offensive: np.ndarray,
    is_pronoun: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return each text's inverse minimum distance from an offensive word to a pronoun, or 0."""
    positions = np.flatnonzero(is_offensive | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_pair = (text_indices[left] == text_indices[right]) & (
        is_offensive[left] != is_offensive[right]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(proximity, text_indices[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    normalized = pa.array(
        map(_normalize_word, words.vocabulary.to_pylist()), pa.string()
    )
    normalized = normalized.dictionary_encode()
    text_word_keys = sorted_distinct(
        words.owners() << 32 | normalized.indices.to_numpy()[words.codes]
    )
    offsets = np.searchsorted(text_word_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, normalized.dictionary.take(text_word_keys & 0xFFFFFFFF)
    )


def _collect_toxic_word_occurrences(examples: DataFrame, max_lexicon: int) -> pa.Table:
    """Collect (example, word) rows for words found in at least as many toxic as clean examples."""
    tokenized = examples.withColumn(
        "words", apply_text_udf(_distinct_words, "array<string>")
    )
    occurrences = tokenized.select(
        "doc_id", "toxic", "fold", explode("words").alias("word")
    )
    toxic_minus_clean = F.sum(2 * col("toxic") - 1).alias("lead")
    candidate_words = (
        occurrences.groupBy("word")
        .agg(toxic_minus_clean, F.sum("toxic").alias("in_toxic"))
        .filter((col("in_toxic") >= 2) & (col("lead") >= 0))
        .orderBy(desc("lead"), "word")
        .limit(max_lexicon)
    )
    matched = occurrences.join(
        broadcast(candidate_words), "word", "left_semi"
    ).toArrow()
    return matched.sort_by([("word", "ascending"), ("doc_id", "ascending")])


def _learn_lexicon(occurrences: pa.Table) -> dict[str, float]:
    """Learn each word's weight: the number of toxic examples attributed to it.

    Each toxic example splits one unit of weight among its words that are rare in clean examples.
    Every iteration redistributes it in proportion to the current weights. Incidental words, such
    as those in a heavily duplicated toxic text, lose weight to words that also occur elsewhere.
    """
    encoded = occurrences["word"].combine_chunks().dictionary_encode()
    word_ids, is_toxic = (
        encoded.indices.to_numpy(),
        occurrences["toxic"].to_numpy() == 1,
    )
    vocab_size = len(encoded.dictionary)
    toxic_counts, clean_counts = (
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )
    is_eligible = (
        is_toxic & ((toxic_counts >= 2) & (toxic_counts >= 4 * clean_counts))[word_ids]
    )
    word_ids = word_ids[is_eligible]
    _, doc_indices = np.unique(
        occurrences["doc_id"].to_numpy()[is_eligible], return_inverse=True
    )
    weights = np.ones(vocab_size)
    for _ in range(5):
        row_weights = weights[word_ids]
        weights = np.bincount(
            word_ids,
            row_weights / np.bincount(doc_indices, row_weights)[doc_indices],
            vocab_size,
        )
    return {
        word: weight
        for word, weight in zip(encoded.dictionary.to_pylist(), weights)
        if weight >= 0.25
    }
