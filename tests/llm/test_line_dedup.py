from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import edit_distance, jobs, line_links, line_search
from halfstar.llm.arrays import binary_to_records
from halfstar.llm.edit_distance import (
    prefix_lower_bounds,
    encode_prefixes,
    is_similar,
    levenshtein,
    ngram_lower_bound,
    is_within_distance,
)
from halfstar.llm.line_dedup import LineMatchConfig, dedup_lines, sketch_lines
from halfstar.llm.line_search import SearchLayout, LineSearch
from halfstar.llm.line_sketches import (
    SKETCH_DTYPE,
    LineNormaliser,
    LineSketcher,
    hamming_distances,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    documents,
    find_connected_components,
    normal_words,
    collect_with_passthrough_check,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, session_settings


def reference_edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row = offsets
    codepoints = np.array(list(map(ord, right)))
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (codepoints != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_is_similar(left, right):
    """Check edit similarity only. The prefilters are lossless: each chunk with no nearby match needs a separate edit."""
    max_edits = max(len(left), len(right)) // 5

    def count_unmatched_chunks(size):
        starts = range(0, len(left), size)
        return sum(
            left[pos : pos + size]
            not in right[max(pos - max_edits, 0) : pos + size + max_edits]
            for pos in starts
        )

    is_candidate = (
        abs(len(left) - len(right)) <= max_edits
        and count_unmatched_chunks(4) <= max_edits
        and count_unmatched_chunks(3) <= max_edits
    )
    return (
        is_candidate
        and levenshtein(left, right) <= max_edits
        and reference_edit_distance(left, right) <= max_edits
    )


def brute_force_line_dedup(texts):
    """Deduplicate lines by all-pairs comparison. Return the resulting texts and the number of edges between distinct lines."""
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts
        for line_no, line in enumerate(text.split("\n"))
    }
    normalised = {
        line_key: " ".join(normal_words(line)) for line_key, line in lines.items()
    }
    distinct_lines = set(normalised.values()) - {""}
    edges, unvisited = [], set(distinct_lines)
    while unvisited:
        queue = [unvisited.pop()]
        for current in queue:
            neighbours = [
                candidate
                for candidate in unvisited
                if reference_is_similar(current, candidate)
            ]
            edges += [(current, neighbour) for neighbour in neighbours]
            queue += neighbours
            unvisited.difference_update(neighbours)
    components = find_connected_components(distinct_lines, edges)
    seen = set()
    retained_by_doc = {doc_id: [] for doc_id, _ in texts}
    for line_key in sorted(lines):
        if normalised[line_key] not in seen:
            retained_by_doc[line_key[0]].append(lines[line_key])
            seen |= components.get(normalised[line_key], set())
    return [
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in retained_by_doc.items()
    ], len(edges)


def test_job_matches_brute_force_dedup(spark, sample_dir):
    expected, _ = brute_force_line_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    result = jobs.remove_recurring_lines(spark, sample_dir)
    assert_rows_equal(
        result.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected],
    )


def test_tiling_large_near_duplicate_cluster_preserves_matches(spark):
    rng = random.Random(2)
    template = generate_text(1, 50).split()

    def make_variant(n):
        words = list(template)
        for pos in rng.sample(range(50), rng.randint(1, 6)):
            words[pos] += str(n)
        return " ".join(words)

    texts = [
        (n, f"{generate_text(n + 10, 8)}\n{make_variant(n)}\nShare this page")
        for n in range(150)
    ]
    # These lines hash to the same buckets as the cluster, but their words are rotated too far to match it.
    texts += [
        (
            150 + n,
            f"{generate_text(n + 200, 8)}\n{' '.join(template[n:] + template[:n])}",
        )
        for n in range(10, 50, 10)
    ]
    expected, n_edges = brute_force_line_dedup(texts)
    assert n_edges > 100 and sum(text.count("\n") for _, text in expected) > 5
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert_rows_equal(
            dedup_lines(documents(spark, texts), tile_rows=4).select("doc_id", "text"),
            expected,
        )


def test_similar_lines_match_at_every_hamming_distance_within_radius(spark):
    texts = [
        (n, f"{generate_text(n, 50)}\n{generate_text(n, 49)} changed")
        for n in range(60)
    ]
    fingerprints = {
        (row.doc_id, row.line_no): row.fingerprint
        for row in sketch_lines(documents(spark, texts)).collect()
    }
    distances = {
        n: ((fingerprints[n, 0] ^ fingerprints[n, 1]) % 2**64).bit_count()
        for n, _ in texts
    }
    assert {4, 5, 6} <= set(distances.values())
    unchanged_rows = (
        dedup_lines(documents(spark, texts)).filter("n_removed_lines = 0").collect()
    )
    assert [
        row.doc_id
        for row in unchanged_rows
        if distances[row.doc_id] <= LineMatchConfig().max_distance
    ] == []


def test_similarity_threshold_is_exact_across_line_lengths(spark, monkeypatch):
    monkeypatch.setattr(line_search, "_ROWS_PER_PASS", 6000)
    rng, texts, expected = random.Random(3), [], []
    # Synthetic lines, deliberately corrupted one word at a time. Each substituted digit costs exactly one edit.
    for n, n_words in enumerate([3, 5, 10, 20, 36, 50, 100] * 20):
        line, word_ranks = generate_text(n, n_words), rng.sample(
            range(n_words), n_words
        )
        edit_order = sorted(
            (word_ranks[line.count(" ", 0, pos)], pos)
            for pos in range(len(line))
            if line[pos] != " "
        )
        corrupted = list(line)
        for _, pos in edit_order[: len(line) // 5 + (n % 4 == 0)]:
            corrupted[pos] = str(rng.randrange(10))
        texts.append((n, f"{line}\n{''.join(corrupted)}"))
        expected.append((n, line) if n % 4 else texts[-1])
    assert_rows_equal(
        dedup_lines(documents(spark, texts)).select("doc_id", "text"), expected
    )


def test_lines_with_scattered_typos_match(spark):
    rng, texts = random.Random(6), []
    # Synthetic lines with one character in sixteen deliberately corrupted.
    for n, n_words in enumerate([3, 10, 30, 50, 120] * 20):
        line = generate_text(n, n_words)
        typo_positions = set(rng.sample(range(len(line)), len(line) // 16))
        texts.append(
            (
                n,
                line
                + "\n"
                + "".join(
                    "7" if pos in typo_positions else char
                    for pos, char in enumerate(line)
                ),
            )
        )
    assert_rows_equal(
        dedup_lines(documents(spark, texts)).select("doc_id", "n_removed_lines"),
        [(n, 1) for n, _ in texts],
    )


def test_dissimilar_lines_with_shared_passage_are_retained_and_yield_few_candidates(
    spark,
):
    texts = [
        (
            n,
            f"{generate_text(n, 20 + n % 7)} {generate_text(-1, 50)} {generate_text(5000 + n, 15)}",
        )
        for n in range(2, 602)
    ]
    docs = documents(spark, [*texts, (999, texts[0][1] + " again")])
    points = sketch_lines(docs).selectExpr(
        "doc_id AS id", "length", "band", "sketches[0] AS sketch"
    )
    cluster_sizes = (
        LineSearch(points, LineMatchConfig()).clusters().groupBy("cluster").count()
    )
    assert cluster_sizes.selectExpr("sum(count * (count - 1) / 2)").first()[
        0
    ] < 2 * len(texts)
    assert_rows_equal(dedup_lines(docs).select("doc_id", "text"), [*texts, (999, "")])


@pytest.mark.parametrize("n_lines", [10**3, 10**6, 8 * 10**6, 10**8, 10**11])
def test_the_tables_for_any_corpus_cover_their_radius_and_most_lines_with_a_tenth_of_their_words_changed(
    n_lines,
):
    layout = SearchLayout.plan({0: n_lines}, LineMatchConfig())
    n_bits = layout.bucket_bits[0]
    rng = np.random.default_rng(7)
    assert n_lines >> n_bits <= line_search.TILE_ROWS

    def detect_collisions(xor_diffs):
        collides = np.zeros(xor_diffs.shape[1], bool)
        for route in layout.routes:
            key_matches = [
                xor_diffs[word] & mask == 0
                for word, mask in route.keys(n_lines >> n_bits)
            ]
            collides |= (
                xor_diffs[route.word] & route.bucket_mask(n_bits) == 0
            ) & np.any(key_matches, axis=0)
        return collides

    diffs_at_radius = np.full((8, 2000), 2**64 - 1, np.uint64)
    diffs_at_radius[0] = [
        sum(1 << bit for bit in rng.choice(64, 6, replace=False).tolist())
        for _ in range(2000)
    ]
    assert detect_collisions(diffs_at_radius).all()

    lines = [generate_text(n, 60) for n in range(300)] + [
        f"{generate_text(n, 54)} {generate_text(900 + n, 6)}" for n in range(300)
    ]
    sketch_words = binary_to_records(
        LineSketcher(1).sketches(lines).values, SKETCH_DTYPE
    )[0]["words"]
    assert detect_collisions((sketch_words[:300] ^ sketch_words[300:]).T).mean() > 0.9


def test_sketch_hamming_distance_approximates_ngram_angular_distance():
    lines = [generate_text(1, 80)] + [
        f"{generate_text(1, 80 - n)} {generate_text(100 + n, n)}" for n in range(1, 80)
    ]
    ngram_sets = [
        {f"\n\n\n\n{line}\n\n\n\n"[pos : pos + 5] for pos in range(len(line) + 4)}
        for line in lines
    ]
    angles = (
        np.arccos(
            [
                len(ngram_sets[0] & ngrams) / (len(ngram_sets[0]) * len(ngrams)) ** 0.5
                for ngrams in ngram_sets
            ]
        )
        / np.pi
    )
    sketch_words = binary_to_records(
        LineSketcher(1).sketches(lines).values, SKETCH_DTYPE
    )[0]["words"]
    assert (
        np.abs(hamming_distances(sketch_words, sketch_words[0]) / 512 - angles).max()
        < 0.07
    )


def test_keeps_first_occurrence_verbatim_and_ignores_fingerprint_only_matches(spark):
    words = generate_text(1, 400).split()
    line = " ".join(words)
    typo_line = " ".join([*words[:-1], "typo"])
    reversed_line = " ".join(reversed(words))
    texts = [
        (
            2,
            f"all rights reserved\r\n\n{typo_line}\n{reversed_line}\n---\nOwn line\nown  LINE!\n",
        ),
        (1, f"All Rights — Reserved.\n---\n\n{line}"),
    ]
    expected = [(2, f"\n{reversed_line}\n---\nOwn line\n", 3), (*texts[1], 0)]
    assert_rows_equal(
        dedup_lines(documents(spark, texts)).select(
            "doc_id", "text", "n_removed_lines"
        ),
        expected,
    )


def test_edge_case_rows_preserve_passthrough_columns(spark, no_broadcasts):
    large_doc = (20, "\n".join(map(str, range(100_000, 130_000))))
    duplicate_docs = {(8, generate_text(7, 60)), (None, generate_text(9, 60))}
    expected = [
        (doc_id, "" if (doc_id, text) in duplicate_docs else text)
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    # Numbers that differ in one of six digits are similar, so these form a single connected component.
    expected.append((20, "100000"))
    result = dedup_lines(documents(spark, [*EDGE_CASE_TEXTS, large_doc]))
    assert_rows_equal(
        collect_with_passthrough_check(result.drop("n_removed_lines")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


@given(
    st.text("abé ", max_size=90),
    st.text("abé ", max_size=90),
    st.sampled_from([0, 5, 8, 10]),
)
@settings(deadline=None)
def test_bit_parallel_levenshtein_matches_reference(left, right, threshold_tenths):
    distance = reference_edit_distance(left, right)
    assert levenshtein(left, right) == distance
    assert is_similar(left, right, threshold_tenths / 10) == (
        10 * distance <= (10 - threshold_tenths) * max(len(left), len(right))
    )


@given(
    st.text("abé ", max_size=90),
    st.text("abé ", max_size=90),
    st.text("abé ", max_size=40),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=500)
def test_banded_distance_matches_full_matrix_and_lower_bounds_hold(
    left, right, shared, strip_columns
):
    left = left[:7] + shared + left[7:]
    right = right[:3] + shared + right[3:]
    distance = int(reference_edit_distance(left, right))
    with mock.patch.object(edit_distance, "STRIP_COLUMNS", strip_columns):
        for max_edits in {
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 5,
        }:
            assert is_within_distance(left, right, max_edits) == (distance <= max_edits)
    assert ngram_lower_bound(left, right, distance) <= distance

    shorter, longer = sorted([left, right], key=len)
    length_args = np.array([len(longer)]), np.array([len(longer) - len(shorter)])
    (bound,) = prefix_lower_bounds(
        encode_prefixes([longer]), encode_prefixes([shorter]), *length_args
    )
    assert (
        bound == distance
        if len(longer) <= edit_distance.PREFIX_CHARACTERS
        else bound <= distance
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_vectorised_similarity_matches_reference(percent):
    rng = random.Random(percent)
    edit_rate = (100 - percent) / 80
    lines = ["".join(rng.choices("abé ", k=rng.randint(0, 300))) for _ in range(300)]
    # Synthetic lines, deliberately corrupted with roughly the maximum allowed number of edits.
    edited_chars = [
        [
            rng.choice(["", c + "a", "b"]) if rng.random() < edit_rate else c
            for c in line
        ]
        for line in lines
    ]
    pairs = list(zip(lines, map("".join, edited_chars)))
    expected = [
        100 * reference_edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in pairs
    ]
    assert edit_distance.are_similar(pairs, percent / 100).tolist() == expected


def test_long_dissimilar_lines_are_rejected_after_computing_few_matrix_cells():
    rng = random.Random(5)
    vocabulary = generate_text(1, 500).split()
    left, right = (
        " ".join(rng.choices(vocabulary, k=20_000))[:150_000] for _ in range(2)
    )
    with mock.patch.object(
        edit_distance, "_advance", wraps=edit_distance._advance
    ) as advance_spy:
        assert (
            not is_similar(left, generate_text(2, 20_000), 0.8)
            and not advance_spy.called
        )
        assert not is_similar(left, right, 0.8)
        n_cells = sum(
            call.args[2] * len(call.args[4]) for call in advance_spy.call_args_list
        )
    assert 0 < n_cells < len(left) * len(right) / 30
    assert is_similar(left[:15_000], left[1000:16_000].replace("e", "3"), 0.8)


@given(
    st.lists(
        st.text(
            st.sampled_from(list(" \n-İßΣé9")) | st.characters(max_codepoint=0x52F)
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_line_normaliser_matches_reference(texts):
    expected = [
        " ".join(normal_words(line)) for text in texts for line in text.split("\n")
    ]
    assert LineNormaliser().lines(texts) == expected


@pytest.mark.parametrize("n_lines", [12 * 10**6, 30 * 10**6])
def test_tens_of_millions_of_lines_need_only_seven_shuffles_per_fingerprint(n_lines):
    assert len(SearchLayout.plan({0: n_lines}, LineMatchConfig()).routes) == 3 * 7
    test_the_tables_for_any_corpus_cover_their_radius_and_most_lines_with_a_tenth_of_their_words_changed(
        n_lines
    )


def test_similar_lines_match_despite_false_positives_with_closer_sketches(spark):
    rng, texts, expected = random.Random(4), [], []
    # Synthetic lines with one character in twelve deliberately corrupted. The hard negatives contain the words of the
    # original or the corrupted line in reverse order.
    for n in range(30):
        line = generate_text(n, 25)
        typo_positions = set(rng.sample(range(len(line)), len(line) // 12))
        corrupted = "".join(
            "7" if pos in typo_positions else char for pos, char in enumerate(line)
        )
        hard_negatives = [
            " ".join(reversed(text.split())) for text in (line, corrupted)
        ]
        texts.append((n, "\n".join([line, corrupted, *hard_negatives])))
        expected += brute_force_line_dedup(texts[-1:])[0]
    assert_rows_equal(
        dedup_lines(documents(spark, texts)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("cell_rows", [1000, 200])
def test_dissimilar_lines_with_shared_passage_are_compared_without_materialising_pairs(
    spark, monkeypatch, cell_rows
):
    # Synthetic lines. Ten have a copy with one character in sixteen deliberately corrupted, and half of those are
    # hard negatives containing the words of the other half in reverse order.
    lines = [f"{generate_text(1, 20)} {generate_text(100 + n, 20)}" for n in range(290)]
    originals = [generate_text(10 + n, 25) for n in range(5)]
    for batch in originals, [
        "".join(char if pos % 16 else "7" for pos, char in enumerate(line))
        for line in originals
    ]:
        lines += batch + [" ".join(reversed(line.split())) for line in batch]
    docs = documents(spark, list(enumerate(lines)))
    expected = {
        300 + n
        for n in range(10)
        if reference_is_similar(lines[290 + n], lines[300 + n])
    }
    row_counts, map_groups = [], line_links.map_groups

    def counting_map_groups(*args):
        df = map_groups(*args)
        if len(df.columns) == 2:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(line_search, "CELL_ROWS", cell_rows, raising=False)
    for module in (line_search, line_links):
        monkeypatch.setattr(module, "map_groups", counting_map_groups)
    removed_ids = {
        row.doc_id for row in dedup_lines(docs).filter("text = ''").collect()
    }
    assert removed_ids == expected and len(expected) == 8
    assert 0 < sum(row_counts) < len(lines)


def test_vectorised_similarity_prunes_dissimilar_pairs_early(monkeypatch):
    fetch_sizes = []
    place_windows = edit_distance._place_windows

    class CountingWindows:
        def __init__(self, *args):
            self.windows = place_windows(*args)

        def __getitem__(self, indices):
            fetch_sizes.append(indices.size)
            return self.windows[indices]

    monkeypatch.setattr(edit_distance, "_place_windows", CountingWindows)
    lines = [generate_text(n, 400)[:1000] for n in range(21)]
    pairs = [*zip(lines, lines[1:]), (lines[0], lines[0][100:])]
    assert edit_distance.are_similar(pairs, 0.8).tolist() == [False] * 20 + [True]
    assert 0 < sum(fetch_sizes) < 1000 * len(pairs) / 2


def test_vectorised_similarity_is_exact_at_threshold_for_large_alphabets():
    rng, pairs = random.Random(8), []
    # Synthetic lines, deliberately corrupted with the maximum allowed number of edits or one more.
    for n in range(60):
        line = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300 + n))
        typo_positions = set(rng.sample(range(len(line)), len(line) // 5 + n % 2))
        pairs.append(
            (
                line,
                "".join(
                    rng.choice(["", "\U00020000"]) if pos in typo_positions else c
                    for pos, c in enumerate(line)
                ),
            )
        )
    assert edit_distance.are_similar(pairs, 0.8).tolist() == [
        n % 2 == 0 for n in range(60)
    ]


def test_tile_sorts_few_rows_but_compares_all_pairs_with_equal_key_and_similar_length(
    monkeypatch,
):
    rng, n_rows = np.random.default_rng(9), 4000
    sketches = np.zeros(n_rows, SKETCH_DTYPE)
    lengths = rng.integers(300, 1000, n_rows)
    sketches["words"] = rng.integers(0, 2**64, (n_rows, 8), np.uint64)
    sketches["words"][:100, 0] = 7
    neighbour_join = line_search.NeighbourJoin(sketches, lengths, LineMatchConfig())
    was_compared = np.eye(n_rows, dtype=bool)

    def record_comparison(left, right):
        was_compared[left, right] = was_compared[right, left] = True

    monkeypatch.setattr(neighbour_join, "_compare", record_comparison)
    monkeypatch.setattr(line_search, "_SORTED_ROWS", 10)
    with mock.patch.object(line_search, "_runs", wraps=line_search._runs) as runs_spy:
        neighbour_join.search([(0, 0xFFF)])
    keys = sketches["words"][:, 0] & 0xFFF
    left, right = np.nonzero(keys[:, None] == keys)
    has_similar_length = 5 * np.minimum(
        lengths[left], lengths[right]
    ) >= 4 * np.maximum(lengths[left], lengths[right])
    assert (
        was_compared[left, right][has_similar_length].all()
        and was_compared[left, right].sum() == was_compared.sum()
    )
    assert len(runs_spy.call_args.args[0]) < n_rows / 10
