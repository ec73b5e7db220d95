from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, scan_secrets
from halfstar.llm.trigram_index import (
    SEGMENT_BYTES,
    build_trigram_index,
    find_candidate_blocks,
)
from halfstar.llm.trigram_queries import (
    MATCH_ALL,
    AndQuery,
    OrQuery,
    build_trigram_query,
)
from halfstar.runtime import stash
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows, write_corpus
from tests.support import assert_rows_equal, get_query_plan, get_sample_data_dir

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f'🙂é token = "{HEX}" and AKIA{"X7" * 8}',
    "PassWord:hunter2hunter2 'API_KEY' : 'abc/def+ghi' apikey=12345678 passwd=1234567",
    "token: secret: abcdefghij",
    f"AKIA{'A' * 11} AKIAAKIA{'B' * 8} {HEX[1:]} {HEX.upper()} x{HEX}0g",
    "ſecret=abcdefghij toKen=abcdefghij",
    "." * (SEGMENT_BYTES - 2) + "secret=abcdefghij",
    f"{HEX} secret=ab " * 3000,
]
OTHER_SECRET_FORMATS = f"-----BEGIN RSA PRIVATE KEY----- ghp_{'Z' * 36} xoxb-0000000000 eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}"


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return [(row.doc_id, list(map(tuple, row.spans))) for row in df.collect()]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AndQuery) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_job_matches_reference_scan(spark, tmp_path):
    texts = read_table_rows(
        get_sample_data_dir("sf0.01"), "documents", "doc_id", "text"
    ) + list(enumerate(TEXTS_WITH_SECRETS, 5000))
    expected = []
    for doc_id, text in texts:
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    data_dir = write_corpus(
        spark, tmp_path, documents=[(*row, None, None, None) for row in texts]
    )
    assert_rows_equal(jobs.find_secrets(spark, data_dir), expected)


def test_scans_edge_case_rows_without_python_udfs(spark, no_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        (None, TEXTS_WITH_SECRETS[0]),
        (9, TEXTS_WITH_SECRETS[1]),
        (9, TEXTS_WITH_SECRETS[1]),
        (-1, TEXTS_WITH_SECRETS[3]),
    ]
    result = scan_secrets(documents(spark, texts))
    assert_rows_equal(
        collect_spans(result),
        [(doc_id, reference_spans(text)) for doc_id, text in texts],
    )
    plans = get_query_plan(result) + get_query_plan(
        build_trigram_index(documents(spark, texts))
    )
    assert not re.search("Python|Arrow|Pandas", plans)


def test_detects_additional_secret_formats(spark):
    (row,) = scan_secrets(documents(spark, [(1, OTHER_SECRET_FORMATS)])).collect()
    assert [span.kind for span in row.spans] == [
        "private_key",
        "github",
        "slack",
        "jwt",
    ]
    assert (
        " ".join(OTHER_SECRET_FORMATS[span.start : span.end] for span in row.spans)
        == OTHER_SECRET_FORMATS
    )


def test_posting_lists_contain_exactly_the_documents_with_each_trigram(spark):
    index = build_trigram_index(
        documents(
            spark, [(0, "ABcd"), (2, "bcdé"), (63, "bcd"), (64, "abc"), (5, "ab")]
        )
    )
    expected = [
        ("abc", 0, 1),
        ("bcd", 0, 1 + 4 - 2**63),
        ("cd\x7f", 0, 4),
        ("abc", 1, 1),
    ]
    assert_rows_equal(index, expected)
    assert_rows_equal(
        find_candidate_blocks(
            index, [build_trigram_query("abcd"), build_trigram_query("abc|xyz")]
        ),
        [(0, [1, 1]), (1, [0, 1])],
    )


def test_stored_index_prunes_documents_for_new_rules(spark):
    docs = documents(spark, [(1, "pin 1234"), (2, "pin 5678"), (3, "pin none")])
    index = stash(build_trigram_index(docs.where("doc_id != 2")))
    result = scan_secrets(
        docs, [SecretRule("pin", r"pin \d+"), SecretRule("digits", r"\d+")], index
    )
    assert_rows_equal(
        collect_spans(result),
        [(1, [("pin", 0, 8), ("digits", 4, 8)]), (2, [("digits", 4, 8)]), (3, [])],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_trigram_query_follows_regex_structure():
    assert build_trigram_query("AKIA[A-Z]+") == AndQuery(frozenset({"aki", "kia"}))
    assert build_trigram_query("ab[cd].*xyz") == AndQuery(
        frozenset({OrQuery(frozenset({"abc", "abd"})), "xyz"})
    )
    assert build_trigram_query("abc(def)?") == "abc"
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", "a[^b]c", r"\p{L}abc", "(?iu)secret", "[a[b]]cde", "äöü"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "({}|{})",
                "({})?{}",
                "({})+{}",
                "{}({})*",
                "({}){{2}}{}",
                "{}({}){{2,5}}",
            ]
        ),
        inner,
        inner,
    ),
    max_leaves=7,
)


@given(PATTERNS, st.data())
@settings(deadline=None, max_examples=300)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
