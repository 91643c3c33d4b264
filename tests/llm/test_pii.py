"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from closingbell.llm import queries
from closingbell.llm.pii import find_pii, fit_pii_model
from closingbell.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from closingbell.llm.pii_surrogates import generate_surrogate_examples
from closingbell.llm.skip_chain import SkipChainCRF, Graph
from closingbell.llm.tables import Corpus
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def brute_force_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(match: str) -> bool:
        weighted_digits = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_plain_documents(spark, seed: int, n: int):
    rng = random.Random(seed)
    return documents(spark, ((i, prose(rng, 60)) for i in range(n)))


@pytest.fixture(scope="module")
def field(spark):
    return fit_pii_model(
        generate_surrogate_examples(generate_plain_documents(spark, 0, 1000))
    )


def test_pattern_spans_match_brute_force():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a_.@+-( é٣",
        "..",
        "1",
        "25",
        "256",
        "007",
        ".1",
        "1.2.3",
        "a@b.c",
        "+44",
        "0000",
        "4242",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 4), k=10))
        assert list(find_pattern_spans(text)) == brute_force_pii_spans(text), text
        seen_kinds.update(kind for kind, *_ in brute_force_pii_spans(text))
    assert seen_kinds == set(PATTERN_KINDS)
    assert not list(
        find_pattern_spans("@ " + "a" * 10**6 + " " + "9" * 10**5 + ".1.1.1")
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    edges = np.array([[0, 1, 2], [1, 2, 3]]), np.array([[0], [3]])
    graph = Graph(np.arange(4)[:, None], np.zeros(4, int), edges)
    model = SkipChainCRF(
        np.arange(4), rng.normal(size=(5, 3)), rng.normal(0, 0.7, (2, 3, 3))
    )
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_score = sum(
            weights[tuple(labels[endpoints])].sum()
            for weights, endpoints in zip(model.by_edge, edges)
        )
        exact[range(4), labels] += np.exp(
            model.by_feature[range(4), labels].sum() + edge_score
        )
    assert model.marginals(graph) == pytest.approx(exact / exact[0].sum(), abs=0.03)


def test_skip_edges_propagate_name_label_to_surname_only_mentions(spark, field):
    filler = prose(random.Random(1), 2000)
    suffix = f" today. {filler} so Quorble left and Zanthem stayed. {filler} and Quorble came back"
    docs = documents(
        spark, [(1, f"é😀 we met Dr. Ysolde Quorble{suffix}"), (2, f"we met{suffix}")]
    )

    def extract_mentions(model: SkipChainCRF) -> dict:
        rows = find_pii(docs, model).collect()
        return {
            row.doc_id: [row.text[span.start : span.end] for span in row.pii]
            for row in rows
        }

    assert extract_mentions(field) == {
        1: ["Ysolde Quorble", "Quorble", "Quorble"],
        2: [],
    }
    linear_chain_model = replace(
        field, by_edge=field.by_edge * np.float32([[[1]], [[0]]])
    )
    assert "Quorble" not in extract_mentions(linear_chain_model)[1]


def test_precision_and_recall_on_unseen_surrogates(spark, field):
    rows = find_pii(
        generate_surrogate_examples(generate_plain_documents(spark, 2, 300)), field
    ).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    predicted = {(row.text, *span[:3]) for row in rows for span in row.pii}
    assert len(expected & predicted) > 0.95 * len(predicted) and len(
        expected & predicted
    ) > 0.8 * len(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, field):
    rows = [*edge_case_rows(), (1, "’é’ x@example.org, 10.0.0.1 +1 (000) 555-0100")]
    findings = find_pii(with_conflicting_columns(documents(spark, rows), "PII"), field)
    results = findings.collect()
    assert len(results) == len(rows)
    for row in results:
        assert [
            span[:3] for span in row.pii if span.by_pattern
        ] == brute_force_pii_spans(row.text or "")
    assert all(row.pii == [] for row in results if not row.text)
    assert_extra_columns_preserved(findings)


def test_untrained_model_still_returns_pattern_matches(spark):
    docs = documents(spark, [(1, "Dr. Quorble, x@example.org"), (2, None)])
    untrained_model = fit_pii_model(generate_surrogate_examples(docs.limit(0)))
    rows = (
        find_pii(docs, untrained_model).orderBy("doc_id").select("pii.kind").collect()
    )
    assert [row.kind for row in rows] == [["email"], []]
    assert find_pii(docs.limit(0), untrained_model).count() == 0


def test_query_reports_all_pattern_matches_with_few_false_positives(
    spark, sample_tables
):
    texts = dict(
        Corpus(spark, sample_tables).documents.select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample_tables).collect()
    num_docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = brute_force_pii_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        num_docs_with_extra_spans += row.spans != ",".join(serialized_spans)
    assert num_docs_with_extra_spans < 0.005 * len(rows)
