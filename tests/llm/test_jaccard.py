import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from closingbell.llm import queries
from closingbell.llm.jaccard import drop_near_duplicates, jaccard_groups
from closingbell.llm.shingles import (
    Threshold,
    find_similar_sets,
    compute_probes,
    max_skippable_probes,
)
from closingbell.llm.tables import Corpus
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], width: int, similarity: str
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    numerator, denominator = Fraction(similarity).as_integer_ratio()
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap * denominator >= numerator * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((row[0] for row in rows), map(len, shingle_sets), component_ids, degrees)
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by small successive edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = random_words(rng, 12)
    for length in [0, 1, 2, 5, 9, 20, 45, 50, 60, 120, 235, 250]:
        words = random_words(rng, length + 1) + boilerplate * rng.randrange(2)
        for _ in range(30):
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
            edit_pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words = (
                words[:edit_pos]
                + random_words(rng, rng.randrange(2))
                + words[edit_pos + rng.randrange(2) :]
            )
    rng.shuffle(texts)
    return [
        (doc_id, text.upper() if doc_id % 5 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "width, similarity, block_sets", [(3, "0.9", 4), (5, "0.8", 1024)]
)
def test_groups_and_link_counts_are_exact(spark, width, similarity, block_sets):
    rows = generate_near_duplicates(width) + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "n_shingles", "fingerprint")
    with settings(spark, CLUSTER_LIKE_CONF):
        groups = jaccard_groups(docs, width, float(similarity), block_sets)
        assert_same_rows(
            groups.select(*COLUMNS), brute_force_components(rows, width, similarity)
        )


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.9, 0.97, 1.0])
def test_candidate_filters_keep_pairs_exactly_at_threshold(similarity):
    rng = np.random.default_rng(0)
    threshold = Threshold.of(similarity)
    for union_size in [*range(1, 300), 1100, 4200]:
        hashes = rng.integers(2**64, size=union_size + 1, dtype=np.uint64)
        overlap = threshold.smallest_partner(union_size)
        left_size = rng.choice([overlap, rng.integers(overlap, union_size + 1)])
        left, right = np.sort(hashes[:left_size]), np.sort(
            np.append(hashes[:overlap], hashes[left_size:union_size])
        )
        shared_probes = np.intersect1d(
            compute_probes(left, threshold), compute_probes(right, threshold)
        )
        assert len(shared_probes) > max(
            max_skippable_probes(len(shingles), threshold) for shingles in (left, right)
        )
        bands = np.searchsorted(
            threshold.band_starts(), [len(left), len(right)], side="right"
        )
        assert np.ptp(bands) <= 1
        assert [i for i, _ in find_similar_sets([left], [right], threshold)] == [0]
        below_threshold = np.sort(
            np.append(np.setdiff1d(right, hashes[:1]), hashes[union_size])
        )
        assert not list(find_similar_sets([left], [below_threshold], threshold))


def test_many_exact_and_near_duplicates_form_one_component(spark):
    base = " ".join(random_words(random.Random(3), 200))
    rows = [
        (doc_id, base if doc_id % 2 else f"{base} ending{doc_id}")
        for doc_id in range(1200)
    ]
    groups = jaccard_groups(documents(spark, rows), block_sets=128)
    assert collect_sorted_rows(groups.groupBy("component_id", "n_links").count()) == [
        (0, 1199, 1200)
    ]


def test_deduplication_keeps_one_document_per_group(spark):
    base = " ".join(random_words(random.Random(4), 80))
    rows = [
        (5, base),
        (3, f"{base} more"),
        (None, base),
        (8, "something else"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), {rows[1], rows[3], *edge_case_rows()}
    )
    assert_extra_columns_preserved(deduplicated)


def test_deduplication_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_jaccard_components_match_brute_force(spark, sample_tables):
    rows = collect_sorted_rows(
        Corpus(spark, sample_tables).documents.select("doc_id", "text")
    )
    assert_same_rows(
        queries.jaccard_components(spark, sample_tables),
        brute_force_components(rows, 3, "0.9"),
    )
