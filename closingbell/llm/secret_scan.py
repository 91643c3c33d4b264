"""Detect passwords, keys and tokens using a trigram inverted index.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting their posting lists
gives a small set of candidate texts, and the regex runs only on those, so adding an indexed rule is
cheap. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_zip,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    ifnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closingbell.llm.frames import temp_column_names
from closingbell.llm.trigram_queries import ANY_TEXT, Query, build_trigram_query
from closingbell.operators.joins import join_lookup
from closingbell.sources.scratch import stash


@dataclass(frozen=True)
class Rule:
    """A kind of secret and the Java regex that detects it, which must not match the empty string.

    Matches are leftmost and non-overlapping. A match is then discarded if capture group
    `secret_group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


# Assignments, cloud access keys and long hexadecimal strings, then published token formats.
RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*"
        r"[\"']?([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    Rule("slack_token", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_api_key", r"\bAIzaSy[\w-]{33}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,100}:[^\s/@]{3,200}@"),
)


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings that map each lowercase `trigram` to the `text_key` of texts containing it.

    If `trigrams` is omitted, all ASCII trigrams are indexed. Store the index sorted by trigram so
    that later scans read only the postings their rules need.
    """
    pattern = (
        r"[\x00-\x7F]{3}" if trigrams is None else _build_trigram_pattern(trigrams)
    )
    text_trigrams = regexp_extract_all(lower("text"), lit(f"(?=({pattern}))"), 1)
    if trigrams is None:
        text_trigrams = array_distinct(text_trigrams)
    else:
        text_trigrams = array_intersect(text_trigrams, lit(sorted(trigrams)))
    texts = documents.select(
        xxhash64("text").alias("text_key"), text_trigrams.alias("found")
    )
    # Use `explode_outer`: with `explode`, Spark infers a filter that evaluates the regex again.
    return texts.select(explode_outer("found").alias("trigram"), "text_key").dropna()


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start` and exclusive `end` of each match.

    Offsets are zero-based character positions. Matches are sorted by start, then by rule order, and
    matches from different rules may overlap. `index` is a stored `build_trigram_index` result for
    these documents. If omitted, an index is built for the rules' trigrams.

    Null and empty texts have no secrets, duplicate rows each get their matches, and empty input
    gives an empty result. Texts are never truncated, and an existing `secrets` column is
    overwritten.
    """
    key_col, rule_ids_col = temp_column_names(documents, "key", "suspected")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != ANY_TEXT
    }
    if queries:
        trigrams = {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
        postings = build_trigram_index(documents, trigrams) if index is None else index
        candidates = _find_candidates(
            postings.filter(col("trigram").isin(trigrams)), queries
        )
        keyed = documents.withColumn(key_col, xxhash64("text"))
        documents = join_lookup(
            keyed, stash(candidates.toDF(key_col, rule_ids_col)), [key_col], "left"
        )

    def apply_rule(rule_id: int, rule: Rule) -> Column:
        is_candidate = (
            array_contains(rule_ids_col, rule_id) if rule_id in queries else lit(True)
        )
        matches = when(
            col("text").rlike(rule.pattern), _find_rule_matches(rule_id, rule)
        )
        return when(is_candidate, matches)

    def resolve_kind(match: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[match["rule"]]
        return struct(
            kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
        )

    matches_by_rule = array_compact(
        array(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    secrets = transform(sort_array(flatten(matches_by_rule)), resolve_kind)
    return documents.withColumn("secrets", secrets).drop(key_col, rule_ids_col)


def _build_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build three character classes covering all the trigrams; much faster than an alternation."""
    char_classes = (sorted(set(chars)) for chars in zip(*trigrams))
    return "".join(
        "[" + "".join(rf"\x{ord(char):02x}" for char in chars) + "]"
        for chars in char_classes
    )


def _find_candidates(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return the texts that satisfy at least one trigram query, with the matching rule ids."""

    def build_predicate(query: Query) -> Column:
        clause_conditions = (
            [array_contains("held", trigram) for trigram in sorted(clause)]
            for clause in query
        )
        return reduce(
            or_, (reduce(and_, conditions) for conditions in clause_conditions)
        )

    rule_ids = array(
        *(when(build_predicate(query), rule_id) for rule_id, query in queries.items())
    )
    texts = postings.groupBy("text_key").agg(collect_set("trigram").alias("held"))
    texts = texts.select("text_key", array_compact(rule_ids).alias("numbers"))
    return texts.filter(size("numbers") > 0)


def _find_rule_matches(rule_id: int, rule: Rule) -> Column:
    """Return the rule's match spans. End offsets are prefix sums of the gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return transform(regexp_extract_all("text", lit(rule.pattern), group), length)

    def build_span(match: Column, end: Column) -> Column:
        start = end - match["whole"]
        span = struct(
            start.alias("start"), lit(rule_id).alias("rule"), end.alias("end")
        )
        return when(match["secret"] >= rule.min_length, span)

    gaps = split("text", rule.pattern)
    ends = _prefix_sums(
        zip_with(
            gaps,
            get_group_lengths(0),
            lambda gap, match_length: length(gap) + match_length,
        )
    )
    matches = arrays_zip(
        get_group_lengths(0).alias("whole"),
        get_group_lengths(rule.secret_group).alias("secret"),
    )
    return array_compact(zip_with(matches, ends, build_span))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, as appending one sum at a time is quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        updated = transform(
            sums, lambda x, i: x + ifnull(get(sums, i - stride), lit(0))
        )
        return when(stride < size(sums), updated).otherwise(sums)

    return aggregate(lit([1 << bit for bit in range(31)]), values, add_shifted)
