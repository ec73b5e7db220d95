from __future__ import annotations

import hashlib
import textwrap

import pytest

import corpus_pipeline
from halfstar import cli, llm
from halfstar.llm import jobs
from halfstar.llm.corpus import read_table
from halfstar.runtime import stash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

LONG_TEXT = dict(EDGE_CASE_TEXTS)[6]
LATER_DUPLICATES = [(8, generate_text(7, 60)), (None, generate_text(9, 60))]


def make_document_rows(texts):
    return [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {
        n: f"{generate_text(n, 300)}\n{generate_text(100 + n, 30)}" for n in range(20)
    }
    # Synthetic spam documents.
    spam = {n: "WIN!! $$$ " * (50 + n) for n in range(30, 35)}
    question = generate_text(99, 25)
    dirty = {
        40: f"{generate_text(40, 100)}\n{generate_text(100, 30).upper()}.",
        41: textwrap.fill(clean[1]),
        42: f"{generate_text(42, 100)} {question} {generate_text(43, 100)}",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=make_document_rows((clean | spam | dirty).items()),
        labels=[(n, int(n not in spam)) for n in clean | spam | dirty],
        benchmark=[(0, question)],
    )
    line_deduped = dirty | {40: generate_text(40, 100)}
    expected = [
        dirty,
        line_deduped,
        {n: line_deduped[n] for n in (40, 42)},
        {40: line_deduped[40]},
    ]

    docs = source = read_table(spark, data_dir, "documents")
    for (_, stage), remaining in zip(
        corpus_pipeline.STAGES[:-1], expected, strict=True
    ):
        docs = stash(stage(spark, add_conflicting_columns(docs), data_dir))
        assert docs.schema == source.schema
        assert_rows_equal(docs, make_document_rows((clean | remaining).items()))


@pytest.mark.parametrize(
    ("stage", "dropped", "emptied"),
    [
        (corpus_pipeline.select_by_quality, EDGE_CASE_TEXTS[:3], []),
        (corpus_pipeline.remove_recurring_lines, [], LATER_DUPLICATES),
        # This stage keeps the blank text because shingling treats its no-break space as a word.
        (
            corpus_pipeline.remove_near_duplicates,
            [(2, ""), *LATER_DUPLICATES, (9, generate_text(9, 60))],
            [],
        ),
        (
            corpus_pipeline.remove_benchmark_leaks,
            [(6, LONG_TEXT), *((n, generate_text(9, 60)) for n in (9, 9, None))],
            [],
        ),
    ],
)
def test_each_stage_handles_edge_case_rows(
    spark, tmp_path, no_broadcasts, stage, dropped, emptied
):
    benchmark_items = [
        (1, None),
        (2, " "),
        (3, " ".join(LONG_TEXT.split()[-20:])),
        (None, generate_text(9, 60)),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=make_document_rows(EDGE_CASE_TEXTS),
        labels=[(None, None)],
        benchmark=benchmark_items,
    )
    unchanged = list(EDGE_CASE_TEXTS)
    for row in [*dropped, *emptied]:
        unchanged.remove(row)
    result = stage(
        spark,
        add_conflicting_columns(read_table(spark, data_dir, "documents")),
        data_dir,
    )
    assert_rows_equal(
        result,
        [
            *make_document_rows(unchanged),
            *((doc_id, "", None, None, 0) for doc_id, _ in emptied),
        ],
    )


def test_keeps_long_dissimilar_lines_and_drops_heavily_contaminated_documents(
    spark, tmp_path
):
    words = LONG_TEXT.split()[:20_000]
    # Swapping the halves of a line preserves its n-grams, so only edit distance distinguishes the two.
    texts = [
        (1, " ".join(words)),
        (2, " ".join(words[10_000:] + words[:10_000])),
        (3, generate_text(3, 50)),
    ]
    benchmark_items = [
        (start, " ".join(words[start : start + 10])) for start in range(0, 20_000, 10)
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=make_document_rows(texts), benchmark=benchmark_items
    )
    docs = read_table(spark, data_dir, "documents")
    assert_rows_equal(
        corpus_pipeline.remove_recurring_lines(spark, docs, data_dir),
        make_document_rows(texts),
    )
    assert_rows_equal(
        corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir),
        make_document_rows(texts[2:]),
    )


def test_pipeline_tokenizes_each_distinct_edge_case_text_once(spark, tmp_path):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=make_document_rows(EDGE_CASE_TEXTS),
        labels=[],
        benchmark=[(None, None)],
    )
    texts = {"", *(text for _, text in EDGE_CASE_TEXTS if text and text.strip())}
    digests = (
        corpus_pipeline.run(spark, data_dir)
        .filter("n_tokens = size(token_ids)")
        .select("decoded_sha256")
    )
    assert_rows_equal(
        digests, [[hashlib.sha256(text.encode()).hexdigest()] for text in texts]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_corpus_jobs_run_from_cli(spark, sample_dir, tmp_path):
    result_path = str(tmp_path / "shards")
    cli.main(
        [
            "shard_documents",
            "--data-dir",
            sample_dir,
            "--n-shards",
            "3",
            "--result",
            result_path,
        ],
        [jobs],
        llm,
    )
    assert_rows_equal(
        spark.read.parquet(result_path).select("shard").distinct(), [[0], [1], [2]]
    )
