"""Compile a regular expression into a Boolean query over the trigrams that any match must contain (Cox 2012).

Trigrams are lower-cased printable ASCII. Unsupported constructs are treated as matching any text, so a query may
produce false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into its exact set of matching strings as long as the set does not exceed this size.
MAX_EXACT_STRINGS = 64
MAX_CLASS_SIZE = 8

# Java and Python differ on nested and intersected character classes, and on the comment and Unicode flags.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-zA-Z-]*[uUx]", re.DOTALL
)


@dataclass(frozen=True)
class AndQuery:
    parts: frozenset[Query]


@dataclass(frozen=True)
class OrQuery:
    parts: frozenset[Query]


Query = str | AndQuery | OrQuery
# Analysis result for a subpattern: the exact set of strings it matches, or a trigram query as a fallback.
_MatchInfo = set[str] | Query

MATCH_ALL = AndQuery(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern. Return ``MATCH_ALL`` if it has no required trigrams or uses Java-only syntax."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact_strings = [], {""}
    for match_info in map(_analyse_node, nodes):
        if (
            isinstance(match_info, set)
            and len(exact_strings) * len(match_info) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
        else:
            conjuncts += [exact_strings, match_info]
            exact_strings = match_info if isinstance(match_info, set) else {""}
    return (
        _build_and_query(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_node(node: tuple) -> _MatchInfo:
    match node:
        case (syntax.LITERAL, code):
            return _analyse_character_class([code])
        case (syntax.RANGE, (first, last)):
            return _analyse_character_class(range(first, last + 1))
        case (syntax.IN, members):
            return _merge_alternatives(
                list(map(_analyse_node, members)), MAX_CLASS_SIZE
            )
        case (syntax.BRANCH, (_, branches)):
            return _merge_alternatives(
                list(map(_analyse_sequence, branches)), MAX_EXACT_STRINGS
            )
        case (syntax.SUBPATTERN, (_, _, _, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyse_sequence(body)
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, body),
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives(
                    [{""}, _analyse_sequence(body)], MAX_EXACT_STRINGS
                )
            unrolled = _analyse_sequence(list(body) * min(min_count, 3))
            return unrolled if min_count == max_count <= 3 else _to_query(unrolled)
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
    return MATCH_ALL


def _analyse_character_class(codes: Iterable[int]) -> _MatchInfo:
    return (
        {chr(code).lower() for code in codes}
        if all(0x20 <= code < 0x7F for code in codes)
        else MATCH_ALL
    )


def _merge_alternatives(alternatives: list[_MatchInfo], limit: int) -> _MatchInfo:
    if (
        all(isinstance(alt, set) for alt in alternatives)
        and len(exact_strings := set().union(*alternatives)) <= limit
    ):
        return exact_strings
    return _build_or_query(map(_to_query, alternatives))


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _build_or_query(
        _build_and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _build_and_query(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AndQuery(parts)


def _build_or_query(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping any alternative that is subsumed by a less restrictive one."""
    alternatives = set(queries)
    parts = frozenset(
        alt
        for alt in alternatives
        if not any(_conjuncts(other) < _conjuncts(alt) for other in alternatives)
    )
    return next(iter(parts)) if len(parts) == 1 else OrQuery(parts)


def _conjuncts(query: Query) -> frozenset[Query]:
    return query.parts if isinstance(query, AndQuery) else frozenset([query])
