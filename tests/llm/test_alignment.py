from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import alignment, bitmaps, jobs
from halfstar.llm.alignment import PairIndex, align_documents
from halfstar.llm.tokenizer_pair import ChunkEncoder, TokenizerPair, split_chunks
from halfstar.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    read_table_rows,
)
from tests.support import assert_rows_equal, session_settings

TEXTS = [
    *EDGE_CASE_TEXTS,
    *enumerate(
        [
            " ",
            "end ",
            " start",
            "a  b   c \n d",
            "a\xa0 b　  c\x85 d",
            "x" + " " * 70 + "y",
        ],
        20,
    ),
    *enumerate(
        [
            "<|endoftext|> <s></s> <unk> <0x41>",
            "a mark ▁ of spaces",
            "a mark",
            "it's  'll",
            "z" * 3000,
        ],
        30,
    ),
]


@cache
def libraries():
    pair = TokenizerPair.load()
    tokenizer_a = Tokenizer.from_str(pair.a)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=pair.b), ChunkEncoder(pair)


def tokenize_full_text(text):
    """Encode the text without chunking and return (token ID, end byte offset) lists for tokenizers A and B."""
    tokenizer_a, tokenizer_b, _ = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            tokenizer_b.id_to_piece(token_id).replace("▁", " "),
            tokenizer_b.is_byte(token_id),
        )
        for token_id in b_ids
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.encode()
        for piece, is_byte in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    return list(zip(a_encoding.ids, accumulate(map(len, a_encoding.tokens)))), list(
        zip(b_ids, accumulate(map(len, piece_bytes)))
    )


def reference_alignment(text):
    """Align both token sequences with a two-pointer scan and return the counts, serialized groups and links."""
    a_tokens, b_tokens = tokenize_full_text(text)
    links, groups, i, j, starts = [], [], 0, 0, (0, 0)
    while i < len(a_tokens):
        (a_id, a_end), (b_id, b_end) = a_tokens[i], b_tokens[j]
        links.append((a_id, b_id))
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        if a_end == b_end:
            groups.append(
                "|".join(
                    ",".join(str(token_id) for token_id, _ in span)
                    for span in (a_tokens[starts[0] : i], b_tokens[starts[1] : j])
                )
            )
            starts = i, j
    return (
        (len(a_tokens), len(b_tokens), len(groups), len(links)),
        ";".join(groups),
        links,
    )


def reference_agreement(texts):
    """Return the expected per-document rows and per-token-pair counts.

    Each document row holds its ID, counts, groups, number of best links and sum of corpus-wide link counts.
    """
    alignments = [reference_alignment(text) for _, text in texts]
    link_counts = Counter(pair for *_, links in alignments for pair in links)
    doc_counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_count_by_b_id = defaultdict(int)
    for (_, b_id), count in link_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    is_best = {
        pair: count == max_count_by_b_id[pair[1]] for pair, count in link_counts.items()
    }
    rows = [
        (
            doc_id,
            *counts,
            groups,
            sum(map(is_best.get, links)),
            sum(map(link_counts.get, links)),
        )
        for (doc_id, _), (counts, groups, links) in zip(texts, alignments)
    ]
    return rows, [
        (*pair, doc_counts[pair], count, is_best[pair])
        for pair, count in link_counts.items()
    ]


def test_job_matches_reference_alignment(spark, sample_dir):
    rows, _ = reference_agreement(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row[:5], *row[6:], row[5] and sha256(row[5].encode()).hexdigest())
        for row in rows
    ]
    assert_rows_equal(jobs.align_tokenizers(spark, sample_dir), expected)


def test_index_matches_reference_for_edge_cases_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", bitmaps.DOCS_PER_BLOCK)
    expected_rows, expected_pairs = reference_agreement(TEXTS)
    assert {(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id in (1, 2, 31)} <= set(
        expected_rows
    )
    assert (
        max(
            Counter(b_id for _, b_id, *_, is_best in expected_pairs if is_best).values()
        )
        > 1
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        index = PairIndex.build(documents(spark, TEXTS), TokenizerPair.load(), "groups")
        assert_rows_equal(index.pairs, expected_pairs)
        assert_rows_equal(index.agreement(), expected_rows)
    assert_rows_equal(
        align_documents(documents(spark, TEXTS), TokenizerPair.load()),
        [row[:6] for row in expected_rows],
    )


def test_postings_apply_custom_scores_across_multiple_blocks(spark):
    docs_df = spark.range(9000, numPartitions=1).selectExpr(
        "id AS doc_id", "'cat' || repeat(' the', id % 7) AS text"
    )
    _, token_pair = reference_alignment("cat the")[2]
    scores_df = create_small_dataframe(
        spark, [(*token_pair, -3)], "a int, b int, score bigint"
    )
    scored_df = PairIndex.build(docs_df, TokenizerPair.load()).score(scores_df)
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        [(doc_id, -3 * (doc_id % 7)) for doc_id in range(9000)],
    )


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "▁")]])
def test_handles_input_without_tokens(spark, texts):
    index = PairIndex.build(
        documents(spark, texts).repartition(2), TokenizerPair.load(), "groups"
    )
    assert_rows_equal(index.agreement(), reference_agreement(texts)[0])


def test_rejects_tokenizer_with_normalizer(tmp_path):
    lowercase_config = json.loads(TokenizerPair.load().a) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "a.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        TokenizerPair.load(str(tmp_path / "a.json"))


@given(
    st.lists(
        st.text(
            st.sampled_from(list("  ast'1.\n\r\t\x1c\x85\xa0à "))
            | st.characters(codec="utf-8")
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_deduplicated_chunk_encoding_matches_full_text_encoding(texts):
    texts = [text for text in texts if "▁" not in text]
    chunks, offsets = split_chunks(pa.array(texts, pa.string()))
    bounds, encodings = libraries()[2].encode(chunks.dictionary)
    for text, chunk_indices in zip(
        texts, np.split(chunks.indices.to_numpy(), offsets[1:])
    ):
        for encoding, expected in zip(encodings, tokenize_full_text(text)):
            ids_by_chunk = np.split(
                encoding.ids, np.searchsorted(encoding.ends, bounds[1:], side="right")
            )
            assert [
                token_id
                for chunk_index in chunk_indices
                for token_id in ids_by_chunk[chunk_index]
            ] == [token_id for token_id, _ in expected]


def test_sparse_and_bitmap_planes_match_dense_count_matrix():
    rng = np.random.default_rng(2)
    counts = np.zeros((8, bitmaps.DOCS_PER_BLOCK), np.int64)
    for row, (n_docs, max_count) in zip(
        counts,
        [
            (1, 1),
            (1, 2**40),
            (9, 9),
            (255, 1),
            (256, 1),
            (257, 1),
            (600, 5),
            (4096, 900),
        ],
    ):
        row[rng.choice(len(row), n_docs, replace=False)] = (
            rng.integers(max_count, size=n_docs) + 1 if n_docs > 1 else max_count
        )
    planes = bitmaps.build_count_planes(*np.nonzero(counts), counts[counts > 0])
    weights = rng.integers(-9, 9, (2, 8))
    assert [len(planes[row][0].as_py()) for row in (0, 3, 4, 5)] == [2, 510, 512, 512]
    assert np.array_equal(
        bitmaps.sum_count_planes(planes), [(counts > 0).sum(axis=1), counts.sum(axis=1)]
    )
    assert np.array_equal(
        bitmaps.weighted_sums(planes[2:], weights[:, 2:]), weights[:, 2:] @ counts[2:]
    )
