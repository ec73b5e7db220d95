from __future__ import annotations

import hashlib
import random
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from halfstar.llm import jobs
from halfstar.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from halfstar.runtime import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import assert_rows_equal, get_query_plan

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def make_tiktoken_encoder(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_job_digests_match_tiktoken(spark, sample_dir, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = encode(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(jobs.tokenize_documents(spark, sample_dir), expected)


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aeht  \n\r\t'sld07.!é数🙂 \x1c\x85", k=rng.randint(1, 80)))
        for _ in range(300)
    ]
    pathological_texts = [
        "a" * 70_001,
        " " * 5000 + "x",
        "".join(rng.choices("etaoinsh", k=20_000)),
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, *enumerate([*random_texts, *pathological_texts], 100)]
    encoded_df = encode_documents(documents(spark, texts), vocabulary)
    encode = make_tiktoken_encoder(vocabulary)
    assert_rows_equal(
        encoded_df, [(doc_id, encode(text or "")) for doc_id, text in texts]
    )
    assert_rows_equal(
        decode_documents(encoded_df, vocabulary),
        [(doc_id, (text or "").encode()) for doc_id, text in texts],
    )
    assert "Exchange" not in get_query_plan(encoded_df)


def test_pretokenization_matches_tiktoken_for_new_unicode_letters_and_digits(
    spark, vocabulary
):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    words = [
        f"a{char}'s"
        for char in alphanumeric_chars
        if unicodedata.category(char) == "Cn"
    ]
    texts = [
        (start, " ".join(words[start : start + 200]))
        for start in range(0, len(words), 200)
    ]
    encode = make_tiktoken_encoder(vocabulary)
    assert_rows_equal(
        encode_documents(documents(spark, texts), vocabulary),
        [(doc_id, encode(text)) for doc_id, text in texts],
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    tiny_vocab = Vocabulary(
        "tiny", SINGLE_BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258, b"aaaa": 259}
    )
    encoded_df = encode_documents(
        documents(spark, enumerate(["abc", "aaa", "aaaaa", "aab"])), tiny_vocab
    )
    assert_rows_equal(
        encoded_df, enumerate([[97, 256], [257, 97], [259, 97], [257, 98]])
    )


def test_piece_in_vocabulary_encodes_as_one_token_without_merge_path(spark):
    tiny_vocab = Vocabulary("tiny", SINGLE_BYTE_VOCAB | {b"xyz": 256})
    texts = list(enumerate(["xyz", "xyzx"]))
    assert_rows_equal(
        encode_documents(documents(spark, texts), tiny_vocab),
        [(doc_id, make_tiktoken_encoder(tiny_vocab)(text)) for doc_id, text in texts],
    )


def test_unknown_token_ids_decode_to_null(spark):
    token_ids = [[104, 0xC3], [], None, [104, None], [-1], [256], [300]]
    decoded_df = decode_documents(
        create_small_dataframe(
            spark, enumerate(token_ids), "doc_id bigint, token_ids array<int>"
        ),
        Vocabulary("gapped", SINGLE_BYTE_VOCAB | {b"ab": 257}),
    )
    assert_rows_equal(
        decoded_df, enumerate([b"h\xc3", b"", None, None, None, None, None])
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert round_trip_documents(docs_df, vocabulary).first().decoded == "a�b".encode()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert round_trip_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="not byte-level"):
        encode_documents(documents(spark, []), Vocabulary("letters", {b"a": 0}))
