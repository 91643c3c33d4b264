import hashlib
import random
import re
from collections import defaultdict

import pytest

from closingbell.llm import queries
from closingbell.llm.decontamination import find_contamination, remove_contamination
from closingbell.llm.suffix_automaton import WindowAutomaton
from closingbell.llm.tables import Corpus
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_contamination(items: list[tuple], window: int):
    def tokenize(text: str | None) -> tuple:
        return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))

    items_by_ngram = defaultdict(set)
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(tokens) - window + 1, bool(tokens))):
            items_by_ngram[tokens[i : i + window]].add(item_id)
    widths = set(map(len, items_by_ngram))

    def find_matches(text: str | None) -> tuple[int, set[int], list[str]]:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for i in range(len(tokens) - width + 1):
                if tokens[i : i + width] in items_by_ngram:
                    hit_positions.update(range(i, i + width))
                    item_ids |= items_by_ngram[tokens[i : i + width]]
        return len(tokens), hit_positions, sorted(map(str, item_ids - {None}))

    return find_matches


@pytest.mark.parametrize("window", [1, 2, 4, 7])
def test_automaton_finds_all_window_matches(window):
    rng = random.Random(window)
    for _ in range(200):
        items = [
            (item_id, rng.choices(range(3), k=rng.randrange(12)))
            for item_id in range(5)
        ]
        doc_tokens = rng.choices(range(4), [3, 3, 3, 1], k=60)
        automaton = WindowAutomaton(items, window)
        matches = {
            (start, end, item_id)
            for start, end, key in automaton.windows_in(doc_tokens)
            for item_id in automaton.items_of[key]
        }
        assert matches == {
            (start, start + width, item_id)
            for item_id, tokens in items
            if (width := min(window, len(tokens)))
            for i in range(len(tokens) - width + 1)
            for start in range(len(doc_tokens))
            if doc_tokens[start : start + width] == tokens[i : i + width]
        }


def test_matches_are_exact_regardless_of_benchmark_partitioning(spark):
    rng = random.Random(2)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["ab", "AB", "é", "É", "x1", "😀"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i * 7, generate_text(rng.randint(3, 9))) for i in range(16)]
    items += [
        items[0],
        (None, "a text without"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "one ID"),
    ]
    rows = [
        (doc_id, generate_text(doc_id % 60)) for doc_id in range(200)
    ] + edge_case_rows()
    docs = documents(spark, rows)
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    baseline = find_contamination(
        with_conflicting_columns(docs, "spans", "N_HIT"), benchmark, window=4
    )
    find_expected = brute_force_contamination(items, 4)
    results = baseline.collect()
    assert len(results) == len(rows)
    for row in results:
        positions = [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, set(positions), row.item_ids) == find_expected(
            row.text
        ) and len(positions) == row.n_hit
        word_offsets = [match.span() for match in WORD_PATTERN.finditer(row.text or "")]
        for span in row.spans:
            assert span[:2] == (
                word_offsets[span.first_word][0],
                word_offsets[span.end_word - 1][1],
            )
    assert_extra_columns_preserved(baseline)
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "spans")
    partitioned = find_contamination(docs, benchmark, window=4, part_bytes=150)
    assert collect_sorted_rows(partitioned.select(*columns)) == collect_sorted_rows(
        baseline.select(*columns)
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    benchmark = make_df(spark, [(1, "What is two plus two?")], BENCHMARK_SCHEMA)
    rows = [
        (1, "é😀 a b: WHAT is two, plus two! c d"),
        (2, "so what is two plus two"),
        (3, "fine"),
    ]
    contamination = find_contamination(documents(spark, [*rows, (4, None)]), benchmark)
    assert collect_sorted_rows(
        remove_contamination(contamination).select("doc_id", "text")
    ) == [
        (1, "é😀 a b: \n! c d"),
        (3, "fine"),
        (4, None),
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = make_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    unmatched = find_contamination(docs, benchmark.limit(0))
    assert collect_sorted_rows(unmatched.select("n_words", "n_hit")) == [(2, 0)]
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_benchmark_overlap_matches_brute_force(spark, sample_tables):
    corpus = Corpus(spark, sample_tables)
    expected = []
    find_matches = brute_force_contamination(collect_sorted_rows(corpus.benchmark), 10)
    for row in corpus.documents.collect():
        n_words, hit_positions, item_ids = find_matches(row.text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_rows(
        queries.benchmark_overlap(spark, sample_tables)
    ) == sorted(expected)
