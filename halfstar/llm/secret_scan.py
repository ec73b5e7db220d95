"""Secret scanning for text, using only built-in Spark functions.

Each rule's regex is converted to a Boolean query on the trigram index, and the regex itself runs only on the documents
that satisfy the query. A rule with no required trigrams runs on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.corpus import bind_once, doc_id, sanitize_text
from halfstar.llm.trigram_index import (
    build_trigram_index,
    find_candidate_blocks,
    posting_position_columns,
)
from halfstar.llm.trigram_queries import MATCH_ALL, build_trigram_query
from halfstar.operators.lookup import Lookup
from halfstar.runtime import stash


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. Capture ``group`` needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic rules: a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of PEM private keys, JSON Web Tokens, and GitHub and Slack tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicate rows. Null and empty texts have no spans.

    A span covers a full match as (kind, start, end), in zero-based code points with an exclusive end. Each rule finds
    its leftmost non-overlapping matches and then drops those that are too short. Spans are sorted by start, then by
    rule order. ``index`` is an optional precomputed trigram index, which must cover all the documents.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    texts = docs.select(
        doc_id(), *posting_position_columns(), sanitize_text().alias("text")
    )
    if queries:
        blocks = find_candidate_blocks(
            build_trigram_index(docs) if index is None else index,
            list(queries.values()),
        )
        texts = Lookup(stash(blocks), "block").join(texts)

    is_candidate = {
        rule: F.col("candidates")[i].bitwiseAND(F.col("bit")) != 0
        for i, rule in enumerate(queries)
    }
    rule_spans = [
        F.when(is_candidate.get(rule, F.lit(True)), _find_match_spans(rule, i))
        for i, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _find_match_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's matches as (start, rule, end), deriving offsets from the lengths of the matches and gaps."""

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    def build_spans(sizes: Column) -> Column:
        ends = _prefix_sums(
            F.zip_with(
                F.split("text", rule.pattern),
                sizes,
                lambda gap, size: F.length(gap) + size,
            )
        )
        spans = F.zip_with(
            ends,
            sizes,
            lambda end, size: F.struct(
                (end - size).alias("start"),
                F.lit(rule_index).alias("rule"),
                end.alias("end"),
            ),
        )
        return F.array_compact(
            F.zip_with(
                spans,
                group_lengths(rule.group),
                lambda span, n: F.when(n >= rule.min_length, span),
            )
        )

    return bind_once(
        group_lengths(0), lambda sizes: F.when(F.size(sizes) > 0, build_spans(sizes))
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array one sum at a time would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(sums: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(sums)))), sums, scan_step
        )

    return bind_once(values, scan)
