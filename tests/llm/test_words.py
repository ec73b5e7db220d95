from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import (
    slice_by_size,
    compute_simhash,
    counts_to_offsets,
    rebatch_by_key,
)
from halfstar.llm.words import WordSpans
from tests.llm.support import normal_words

TEXTS = st.lists(st.text("aabZÉß数7́ \n .—🙂\x00", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_normalised_words_match_regex_reference_and_hash_by_content(texts):
    words = WordSpans.normalised(pa.array(["skipped", *texts])[1:])
    expected = list(map(normal_words, texts))
    assert words.joined().to_pylist() == list(map(" ".join, expected))
    all_words = list(chain(*expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    texts = [
        "x" * 999 + "y",
        "x" * 1000,
        "x" * 999,
        "".join(chunks),
        chunks[0] + chunks[2] + chunks[1],
    ]
    assert len(set(WordSpans.normalised(pa.array(texts)).hashes())) == len(texts)


def test_with_symbols_preserves_symbols_and_case():
    assert WordSpans.with_symbols(
        pa.array(["Buy NOW!! —only $5"])
    ).joined().to_pylist() == ["Buy NOW !! — only $ 5"]


def test_simhash_matches_per_bit_majority_vote():
    sizes = np.array([0, 1, 2, 0, 255, 256, 1000, 4, 0])
    offsets = counts_to_offsets(sizes)
    hashes = np.random.default_rng(1).integers(
        0, 2**64, sizes.sum(), np.uint64
    ) | np.uint64(1 << 63 | 1)
    groups = [group.tolist() for group in np.split(hashes, offsets[1:-1])]
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in group) > len(group)
        )
        for group in groups
    ]
    assert compute_simhash(hashes, offsets).tolist() == expected


def test_slice_by_size_covers_all_rows_and_respects_limit():
    sizes = np.array([1, 50, 0, 3, 3, 3, 3, 3, 9, 9, 1])
    chunks = [sizes[row_slice] for row_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(chunks).tolist() == sizes.tolist()
    assert all(chunk[1:].sum() < 10 for chunk in chunks)
    assert list(slice_by_size(sizes[:0], 10)) == []


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]
