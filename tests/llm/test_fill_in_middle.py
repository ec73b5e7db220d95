from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.fenwick import FenwickTree
from halfstar.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from halfstar.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows_equal, get_query_plan, get_sample_data_dir

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *((20 + i, "é🙂\n\n数据\r\n last line") for i in range(12)),
    *(
        (40 + i, text)
        for i, text in enumerate(
            ["\n", "\n\n\n", "a <M> b\nc", "<P\n>\n<S", "a\n[.]\n", "<\nM>\n<<"]
        )
    ),
    (50, generate_text(50, 30_000).replace(" ", "\n")),
]


def reference_fim_example(doc_id, text, config=InfillingConfig()):
    units = re.findall(UNIT_PATTERNS[config.unit], text := text or "")
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, format_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = (
        marker + part for marker, part in zip(config.markers, parts)
    )
    fim_format, output = (
        ("spm", suffix + prefix)
        if format_hash % 100 < config.spm_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), fim_format, len(parts[0]), len(parts[1]), output + middle


def test_job_matches_reference_without_shuffle(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        *metadata, output = reference_fim_example(doc_id, text)
        expected.append(
            (
                *metadata,
                sha256(output.encode()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    result_df = jobs.make_infilling_examples(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_query_plan(result_df)


@pytest.mark.parametrize(
    ("infilling", "block_bytes"),
    [
        (InfillingConfig(), 128),
        (InfillingConfig(seed=-3), 1),
        (InfillingConfig("word", percent=60, spm_percent=100), 7),
        (
            InfillingConfig(
                "character", spm_percent=0, markers=("[.]", "(🙂|", "\\E$")
            ),
            3,
        ),
    ],
)
def test_edge_case_texts_split_on_unit_boundaries_and_round_trip(
    spark, infilling, block_bytes
):
    examples_df = fill_in_middle(documents(spark, TEXTS), infilling, block_bytes)
    expected = [
        (*reference_fim_example(doc_id, text, infilling), text or "")
        for doc_id, text in TEXTS
    ]
    assert_rows_equal(
        examples_df.select("*", restore_text(infilling=infilling)), expected
    )


def test_malformed_example_restores_to_null(spark):
    examples_df = create_small_dataframe(
        spark,
        [("<P>a<S>b", "psm"), ("a", "other"), (None, "spm")],
        "output string, form string",
    )
    assert examples_df.select(restore_text()).collect() == [(None,)] * 3


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, texts):
    assert_rows_equal(
        fill_in_middle(documents(spark, texts)),
        [reference_fim_example(*row) for row in texts],
    )


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("#P#", "<M>", "<S>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="can overlap"):
        InfillingConfig(markers=markers)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
@settings(deadline=None)
def test_fenwick_tree_prefix_sums_and_search_match_numpy(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (tree.sums(np.arange(len(prefix_sums))) == prefix_sums).all()
    limits = np.arange(prefix_sums[-1, 0] + 2)
    n_rows, totals = tree.descend(0, limits)
    assert (
        n_rows == np.searchsorted(prefix_sums[:, 0], limits, side="right") - 1
    ).all()
    assert (totals == prefix_sums[n_rows]).all()
