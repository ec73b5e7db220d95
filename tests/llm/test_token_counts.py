from __future__ import annotations

from halfstar.llm import jobs
from halfstar.llm.bpe import Vocabulary
from halfstar.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from halfstar.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, add_conflicting_columns
from tests.llm.test_bpe import SINGLE_BYTE_VOCAB, make_tiktoken_encoder
from tests.support import assert_rows_equal, stop_before_publishing

TOKEN_COUNT_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens bigint"
)


def reference_token_counts(rows, vocabulary):
    """Aggregate (source, lang, text) rows into document and token counts by source, language and tokenizer version."""
    encode = make_tiktoken_encoder(vocabulary)
    groups = {}
    for source, lang, text in rows:
        groups.setdefault((source, lang, vocabulary.version), []).append(
            len(encode(text or ""))
        )
    return [(*group, len(counts), sum(counts)) for group, counts in groups.items()]


def test_job_is_idempotent_per_batch(spark, sample_dir, output):
    expected = reference_token_counts(
        read_table_rows(sample_dir, "documents", "source", "lang", "text"),
        Vocabulary.load(),
    )
    for _ in range(2):
        assert_rows_equal(
            jobs.add_to_token_totals(spark, sample_dir, "first", output.path), expected
        )


def test_counts_edge_case_rows_separately_per_tokenizer(spark, output):
    rows = [
        (row[0], None if n % 3 else "web", None if n % 2 else "en", row[1])
        for n, row in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "doc_id bigint, source string, lang string, text string"
        )
    )
    rollup = TokenRollup(output.table("totals"))
    expected = []
    for vocabulary in (Vocabulary.load(), Vocabulary("bytes", SINGLE_BYTE_VOCAB)):
        rollup.commit(
            build_insert_deltas(count_tokens(docs, vocabulary)), vocabulary.version
        )
        expected += reference_token_counts([row[1:] for row in rows], vocabulary)
    assert_rows_equal(rollup.totals(), expected)


def test_inserts_deletes_and_updates_are_idempotent_under_replay(spark, output):
    def make_counts(*rows):
        return create_small_dataframe(
            spark,
            [(source, "en", "v1", n_tokens) for source, n_tokens in rows],
            TOKEN_COUNT_SCHEMA,
        )

    rollup = TokenRollup(output.table("totals"))
    assert rollup.totals().collect() == []
    batches = {
        "a/1": build_insert_deltas(
            make_counts(("web", 10), ("web", 10), ("books", 7), (None, None))
        ),
        0: build_update_deltas(
            make_counts(("web", 10), ("books", 7)),
            make_counts(("web", 12), ("news", 7)),
        ),
        "": build_delete_deltas(make_counts(("web", 10))),
        "nothing": build_insert_deltas(make_counts()),
    }
    for batch_id in ("a/1", "a/1", 0, "a/1", "", 0, "nothing", "", "a/1"):
        rollup.commit(batches[batch_id], batch_id)
    assert_rows_equal(
        rollup.totals().drop("lang", "tokenizer_version"),
        [("web", 1, 12), ("news", 1, 7), (None, 1, 0)],
    )


def test_interrupted_commit_is_applied_exactly_once_after_retry(spark, output):
    rollup = TokenRollup(output.table("totals"))
    deltas = build_insert_deltas(
        create_small_dataframe(spark, [("web", "en", "v1", 5)], TOKEN_COUNT_SCHEMA)
    )
    rollup.commit(deltas, 1)
    with stop_before_publishing("totals"):
        rollup.commit(deltas, 2)
    assert rollup.has(1) and not rollup.has(2)
    with stop_before_publishing("totals", just_after=True):
        rollup.commit(deltas, 2)
    for batch_id in (2, 1):
        TokenRollup(output.table("totals")).commit(deltas, batch_id)
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 2, 10)])


def test_commit_works_as_foreach_batch_sink(spark, output, tmp_path):
    for n_tokens in (3, 4):
        create_small_dataframe(
            spark, [("web", "en", "v1", n_tokens)], TOKEN_COUNT_SCHEMA
        ).write.parquet(f"{tmp_path}/in", mode="append")
    rollup = TokenRollup(output.table("totals"))
    deltas = build_insert_deltas(
        spark.readStream.schema(TOKEN_COUNT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    writer = deltas.writeStream.foreachBatch(rollup.commit).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 2, 7)])
