"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, size

from closingbell.llm import queries
from closingbell.llm.secret_scan import RULES, Rule, find_secrets, build_trigram_index
from closingbell.llm.tables import Corpus
from closingbell.llm.trigram_queries import ANY_TEXT, build_trigram_query
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

TEXT_FRAGMENTS = [
    *"PassWord passwd SECRET token api_key ApiKey toKen = = : \" ' AKIA 😀 é abc".split(),
    *(" ", " ", "\n", "x" * 6, "Q7" * 8, "0a" * 6, "0a" * 12, "token: ", "secret='"),
    " ghp_" + "x" * 36,
    " glpat-" + "x" * 20,
    " xoxb-" + "0" * 12,
    " sk_live_" + "x" * 16,
    " AIzaSy" + "x" * 33,
    " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    " ftp://nobody:madeup@example.org",
    "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
]


def brute_force_secret_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


@pytest.mark.parametrize(
    "pattern, alternatives",
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("(?i)abc|wxyz", ["abc", "wxy xyz"]),
        ("ab_?c", ["abc", "ab_ b_c"]),
        (r"\bk[ae]y\s*end", ["kay end", "key end"]),
        ("(?:abc)*xyz(?:def)+", ["xyz def"]),
        ("a{3,}", ["aaa"]),
    ],
)
def test_extracts_required_trigrams(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(trigrams.split()) for trigrams in alternatives
    }


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "abc|x", r"\p{L}abc", "[a-c&&[b]]xy", "(?iu)key"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == ANY_TEXT


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        if depth == 0:
            return rng.choice(
                ["a", "b", "ab", "Bca", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]
            )
        left = generate_pattern(depth - 1)
        right = generate_pattern(depth - 1)
        quantifier = rng.choice(["?", "*", "+", "{2}", "{0}", "{1,2}", "{4}"])
        return rng.choice(
            [left + right, left + right, f"({left}|{right})", f"(?:{left}){quantifier}"]
        )

    texts = ["".join(rng.choices("aabbBc é", k=12)) for _ in range(200)]
    for pattern in (generate_pattern(3) for _ in range(600)):
        query = build_trigram_query(pattern)
        for text in filter(re.compile(pattern).search, texts):
            assert any(
                all(t in text.lower() for t in trigrams) for trigrams in query
            ), (pattern, text)


def test_findings_match_full_scan(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 25))) for i in range(600)]
    rows += [
        (600, "token: token: abcdefg"),
        (601, "token=abcdef " * 20_000),
        *edge_case_rows(),
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        findings = find_secrets(
            with_conflicting_columns(documents(spark, rows), "Secrets", "held")
        )
        results = findings.collect()
    assert len(results) == len(rows)
    for row in results:
        assert list(map(tuple, row.secrets)) == brute_force_secret_spans(row.text)
    assert {span.kind for row in results for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert_extra_columns_preserved(findings)
    assert find_secrets(documents(spark, [])).count() == 0


def test_prebuilt_index_determines_candidate_documents(spark):
    rules = [Rule("pin", r"PIN \d{4}"), Rule("digits", r"\d{4}")]
    docs = documents(spark, [(1, "my PIN 0000"), (2, "pin 1111"), (3, "your PIN 2222")])
    findings = find_secrets(
        docs, rules, build_trigram_index(docs.filter(col("doc_id") < 3))
    )
    assert collect_sorted_rows(findings.select("doc_id", "secrets.kind")) == [
        (1, ["pin", "digits"]),
        (2, ["digits"]),
        (3, ["digits"]),
    ]
    assert find_secrets(docs, rules[1:]).filter(size("secrets") == 1).count() == 3


def test_query_hashes_findings_without_python_udfs(spark, sample_tables):
    expected = []
    for row in Corpus(spark, sample_tables).documents.collect():
        base_spans = brute_force_secret_spans(row.text, RULES[:3])
        counts = (
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in RULES[:3]
        )
        serialized_base, serialized_all = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in (base_spans, brute_force_secret_spans(row.text))
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_base.encode()).hexdigest(),
                serialized_all,
            )
        )
    result = queries.secret_findings(spark, sample_tables)
    assert collect_sorted_rows(result) == sorted(expected)
    assert "Python" not in get_executed_plan(result)
