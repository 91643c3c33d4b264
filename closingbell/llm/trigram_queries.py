"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is an OR of
clauses, each a set of lowercase ASCII trigrams that must all occur. Unsupported syntax adds no
constraints, so a query can produce false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax

Query = frozenset[frozenset[str]]
# A subpattern's exact match set (None if unknown or too large) and any other trigram constraints.
_Analysis = tuple[set[str] | None, Query]

ANY_TEXT: Query = frozenset({frozenset()})

_MAX_CLASS = 5
_MAX_ALTERNATIVES = 32
# Syntax that Python accepts but interprets differently from Spark's Java regex engine: vertical
# whitespace, octal escapes, intersected or nested classes, and the Unicode and comment flags.
_AMBIGUOUS_SYNTAX = re.compile(r"\\[v0]|&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z-]*[uUx]")
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `ANY_TEXT` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        return _analysis_to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return ANY_TEXT


def _or_query(clauses: Iterable[frozenset[str]]) -> Query:
    distinct = set(clauses)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )


def _and_query(left_query: Query, right_query: Query) -> Query:
    if (
        min(len(left_query), len(right_query)) > 1
        and len(left_query) * len(right_query) > _MAX_ALTERNATIVES
    ):
        return min(left_query, right_query, key=len)
    return _or_query(left | right for left in left_query for right in right_query)


def _analysis_to_query(analysis: _Analysis) -> Query:
    strings, query = analysis
    if strings is None:
        return query
    trigrams = (
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    )
    return _and_query(query, _or_query(trigrams))


def _analyze_sequence(nodes: Iterable[tuple]) -> _Analysis:
    literals, query, is_exact = {""}, ANY_TEXT, True
    for node in nodes:
        strings, node_query = _analyze_node(*node)
        query = _and_query(query, node_query)
        if strings is not None and len(literals) * len(strings) <= _MAX_ALTERNATIVES:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            literals, query, is_exact = (
                strings or {""},
                _analysis_to_query((literals, query)),
                False,
            )
    return (
        (literals, query) if is_exact else (None, _analysis_to_query((literals, query)))
    )


def _analyze_node(opcode: int, operand) -> _Analysis:
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, operand)]), ANY_TEXT
    if opcode is syntax.IN:
        return _expand_char_class(operand), ANY_TEXT
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, ANY_TEXT
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in operand[1]]
        )
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = operand
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation(
                [_analyze_sequence([]), _analyze_sequence(body)]
            )
        prefix = _analyze_sequence(list(body) * min(min_repeats, 3))
        return (
            prefix
            if min_repeats == max_repeats <= 3
            else (None, _analysis_to_query(prefix))
        )
    return None, ANY_TEXT


def _analyze_alternation(branches: list[_Analysis]) -> _Analysis:
    if all(strings is not None for strings, _ in branches):
        return set().union(*(strings for strings, _ in branches)), ANY_TEXT
    return None, _or_query(
        clause for branch in branches for clause in _analysis_to_query(branch)
    )


def _expand_char_class(members: list[tuple]) -> set[str] | None:
    code_points = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = operand if opcode is syntax.RANGE else (operand, operand)
        if high > 127:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CLASS else None
