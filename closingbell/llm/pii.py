"""Detect PII with regex patterns and a skip-chain conditional random field (CRF).

The patterns detect fixed-format PII. The CRF adds entities that require context: names, street
addresses and phone numbers in local format. Its skip edges keep labels consistent across a text, so
a name introduced once with a title is also detected where it appears without one.

Lowercase words outside any pattern match are assumed not to be PII. They provide context for their
neighbours but are not CRF nodes, which limits the graph to about a tenth of the tokens.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from closingbell.llm.frames import bounded_sample
from closingbell.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from closingbell.llm.skip_chain import SkipChainCRF, Graph, fit_crf
from closingbell.llm.words import (
    byte_class,
    hash_strings,
    apply_text_udf,
    mix_bits,
    split_words,
)

PII_KINDS = (*PATTERN_KINDS, "person", "address")
MAX_EXAMPLES = 2_000
MAX_EXAMPLE_CHARS = 2_000

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# Length of the case-insensitive prefix used to match tokens for skip edges.
_STEM_LENGTH = 6
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, `end`: int, by_pattern: boolean>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> SkipChainCRF:
    """Fit a CRF on texts whose `spans` annotate the `kind`, `start` and `end` of each PII entity.

    Pattern matches need not be annotated. Training uses a deterministic sample of at most
    `max_examples` texts, skipping those longer than `max_chars` characters. Null texts are ignored,
    and null spans are treated as empty. Without examples, the CRF adds nothing to the patterns.
    """
    short_examples = examples.select("text", "spans").filter(
        length("text") <= max_chars
    )
    sample = bounded_sample(short_examples, max_examples, "text").toArrow()
    tokens = _Tokens(sample["text"].combine_chunks().cast(pa.string()))
    annotated_spans = [
        [Span(span["kind"], span["start"], span["end"]) for span in spans or ()]
        for spans in sample["spans"].to_pylist()
    ]
    labels = np.maximum(tokens.labels_of(annotated_spans), tokens.by_pattern)
    return fit_crf(tokens.graph(), labels[tokens.nodes], len(PII_KINDS) + 1)


def find_pii(
    documents: DataFrame, field: SkipChainCRF, min_chance: float = 0.8
) -> DataFrame:
    """Add a `pii` column with the `kind`, `start` and exclusive `end` of each finding.

    Offsets are zero-based character positions. Findings are sorted by kind in `PII_KINDS` order,
    then by start. `by_pattern` is true for pattern matches, which are always kept and may overlap
    across kinds, and false for spans that the CRF `field` predicts with a probability of at least
    `min_chance`. Null and empty texts have no findings, duplicate rows are processed independently,
    and empty input returns an empty result. Texts are never truncated, and an existing `pii` column
    is overwritten.
    """
    return documents.withColumn(
        "pii",
        apply_text_udf(partial(_detect_pii_batch, field, min_chance), _FINDINGS_SCHEMA),
    )


def _detect_pii_batch(
    field: SkipChainCRF, min_chance: float, texts: pa.Array
) -> pa.Array:
    tokens = _Tokens(texts)
    labels = np.zeros_like(tokens.by_pattern)
    is_confident = np.zeros_like(tokens.by_pattern, bool)
    probabilities = field.marginals(tokens.graph())
    labels[tokens.nodes] = probabilities.argmax(axis=1)
    is_confident[tokens.nodes] = probabilities.max(axis=1) >= min_chance
    findings = [[(*span, True) for span in spans] for spans in tokens.matches]
    for text_index, span in tokens.spans_of(
        np.where(tokens.by_pattern > 0, 0, labels), is_confident
    ):
        findings[text_index].append((*span, False))
    for spans in findings:
        spans.sort(key=lambda span: (PII_KINDS.index(span[0]), span[1]))
    return pa.array(findings, _FINDINGS_ARROW_TYPE)


class _Tokens:
    """A batch of texts tokenised for the CRF. Label 0 is non-PII; `PII_KINDS` labels start at 1."""

    def __init__(self, texts: pa.Array) -> None:
        # Split on typographic quotes and dashes too. Replacing one for one keeps character offsets.
        normalised = pc.replace_substring_regex(
            texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", "'"
        )
        self._words = words = split_words(normalised, _WORD_BYTES, fold_case=False)
        self._owners = words.owners()
        self.matches = [list(find_pattern_spans(text)) for text in texts.to_pylist()]
        self.by_pattern = self.labels_of(self.matches)
        is_lower_alpha = pc.and_(
            pc.utf8_is_lower(words.vocabulary), pc.utf8_is_alpha(words.vocabulary)
        )
        is_lower_alpha = is_lower_alpha.to_numpy(zero_copy_only=False)[words.codes]
        self.nodes = np.flatnonzero(~is_lower_alpha | (self.by_pattern > 0))

    def labels_of(self, spans_by_text: Sequence[Sequence[Span]]) -> np.ndarray:
        """Label each token with the kind of an overlapping span in its text, or 0 if none."""
        labels = np.zeros(len(self._owners), np.int8)
        for text_index, spans in enumerate(spans_by_text):
            if spans:
                starts, ends = self._character_ranges(text_index)
                text_labels = labels[self._words.borders[text_index] :]
                for kind, start, end in spans:
                    span_slice = slice(
                        ends.searchsorted(start, "right"), starts.searchsorted(end)
                    )
                    text_labels[span_slice] = PII_KINDS.index(kind) + 1
        return labels

    def spans_of(
        self, labels: np.ndarray, is_confident: np.ndarray
    ) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each run of one PII label that has a confident token."""
        for text_index in np.unique(self._owners[labels > 0]).tolist():
            text_slice = slice(*self._words.borders[text_index : text_index + 2])
            text_labels = labels[text_slice]
            starts, ends = self._character_ranges(text_index)
            run_boundaries = np.flatnonzero(np.diff(text_labels, prepend=0, append=0))
            for run_start, run_end in pairwise(run_boundaries):
                if (
                    text_labels[run_start]
                    and is_confident[text_slice][run_start:run_end].any()
                ):
                    yield text_index, Span(
                        PII_KINDS[text_labels[run_start] - 1],
                        int(starts[run_start]),
                        int(ends[run_end - 1]),
                    )

    def _character_ranges(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        words = self._words
        start_byte, end_byte = words.joined.borders[text_index : text_index + 2]
        data = np.frombuffer(words.joined.data, np.uint8)[start_byte:end_byte]
        byte_to_char = np.cumsum(data >> 6 != 0b10) - 1
        text_slice = slice(*words.borders[text_index : text_index + 2])
        return (
            byte_to_char[words.starts[text_slice] - start_byte],
            byte_to_char[words.ends[text_slice] - start_byte],
        )

    def graph(self) -> Graph:
        """Build the CRF graph of node features, chain edges and skip edges.

        Skip edges link each token only to the next with the same stem, so the edge count is linear
        in the text length.
        """
        nodes = self.nodes
        text_indices = self._owners[self.nodes]
        lowercase_vocabulary = pc.utf8_lower(self._words.vocabulary)
        chain_indices = np.flatnonzero(
            (np.diff(nodes) == 1) & (np.diff(text_indices) == 0)
        )
        stems = (
            pc.utf8_slice_codeunits(lowercase_vocabulary, 0, _STEM_LENGTH)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_keys = text_indices << 32 | stems[self._words.codes[nodes]]
        order = np.argsort(stem_keys, kind="stable")
        skip_indices = np.flatnonzero(
            (np.diff(stem_keys[order]) == 0) & (np.diff(nodes[order]) > 1)
        )
        edges = np.stack([chain_indices, chain_indices + 1]), np.stack(
            [order[skip_indices], order[skip_indices + 1]]
        )
        return Graph(
            self._features(hash_strings(lowercase_vocabulary.to_pylist())),
            text_indices,
            edges,
        )

    def _features(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash combinations of the words, shapes and separators within two tokens of each node."""
        words, nodes = self._words, self.nodes
        data = np.frombuffer(words.joined.data, np.uint8)
        shapes = _encode_word_shapes(words.vocabulary)
        word, shape, sep = {}, {}, {}
        for offset in range(-2, 3):
            positions = np.clip(nodes + offset, 0, len(self._owners) - 1)
            in_bounds = (positions == nodes + offset) & (
                self._owners[positions] == self._owners[nodes]
            )
            word[offset] = word_hashes[words.codes[positions]] * in_bounds
            shape[offset] = shapes[words.codes[positions]] * in_bounds
            if offset:
                # Encode the first and last byte of the context token's separator facing the node.
                right_positions = np.clip(
                    positions + (offset < 0), 0, len(self._owners) - 1
                )
                first_byte = data[words.ends[right_positions - 1]]
                last_byte = data[words.starts[right_positions] - 1]
                sep[offset] = (
                    first_byte.astype(np.uint64) << 8 | last_byte
                ) * in_bounds
        templates = [
            (self.by_pattern[nodes],),
            (word[0],),
            (shape[0],),
            (shape[0], sep[-1], sep[1]),
            (shape[0], word[-1] == word[0], word[1] == word[0]),
            (word[-1], sep[-1]),
            (word[-2], sep[-2], shape[-1]),
            (sep[1], word[1]),
            (shape[0], word[-1]),
            (shape[0], word[1]),
            (shape[0], word[-2], word[-1]),
            (shape[0], word[-2], shape[-1]),
            (shape[0], shape[1], word[2]),
            (shape[-1], sep[-1], shape[0]),
            (shape[0], sep[1], shape[1]),
            (shape[-2], sep[-2], shape[-1], sep[-1], shape[0]),
            (shape[-1], sep[-1], shape[0], sep[1], shape[1]),
            (shape[0], sep[1], shape[1], sep[2], shape[2]),
        ]
        features = np.empty((len(nodes), len(templates)), np.uint64, order="F")
        for template_index, parts in enumerate(templates):
            digest = np.full(len(nodes), template_index + 1, np.uint64)
            for part in parts:
                digest = mix_bits(digest) + part.astype(np.uint64)
            features[:, template_index] = digest
        return features


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's case and length (capped at 20 for numbers, else 3) as a positive code."""
    predicates = (
        pc.ascii_is_decimal,
        pc.utf8_is_alpha,
        pc.utf8_is_title,
        pc.utf8_is_upper,
    )
    flags = [
        predicate(vocabulary).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    lengths = np.minimum(
        pc.utf8_length(vocabulary).to_numpy(), np.where(flags[0], 20, 3)
    )
    return (lengths + sum(flag * (32 << bit) for bit, flag in enumerate(flags))).astype(
        np.uint64
    )
