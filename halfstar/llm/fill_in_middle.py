"""The fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al. 2022).

Each text is split at two random unit boundaries, and its middle is moved to the end after a marker. Split points are
located with a Fenwick tree over fixed-size text blocks (see ``fenwick``), so individual units are never materialized.
All randomness derives from the seed and the document id, so there is no shuffle and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    binary_to_records,
    records_to_binary,
    rebatch_by_text_bytes,
)
from halfstar.llm.corpus import bind_once, doc_id, sanitize_text
from halfstar.llm.fenwick import BLOCK_BYTES, BlockedText, is_code_point_start

PREFIX, MIDDLE, SUFFIX = range(3)
# Output order of the parts in each FIM format.
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_FORMAT = "plain"
UNIT_NAMES = ("line", "word", "character")

_EXAMPLE_SCHEMA = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first.

    A line includes its trailing newline, a word includes its trailing ASCII whitespace, and a character is a code
    point. ``markers`` are the sentinel strings that precede the prefix, middle and suffix.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_NAMES:
            raise ValueError(f"The unit must be one of {UNIT_NAMES}, not {self.unit!r}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("Percentages must lie from 0 to 100")
        # Overlapping markers could form a spurious marker at a part boundary, making the text impossible to restore.
        has_nested_marker = any(
            left in right for left, right in permutations(self.markers, 2)
        )
        marker_pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            left.endswith(right[:n])
            for left, right in marker_pairs
            for n in range(1, len(right))
        ):
            raise ValueError(f"The markers {self.markers} can overlap")


def fill_in_middle(
    docs_df: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and FIM ``output`` for every row.

    Four pseudorandom values are taken from the SHA-256 of 'seed:id', with a null id treated as an empty string. The
    first two select the split points among the unit boundaries, including both ends; if these coincide, the middle is
    empty. The other two select the format. A text stays 'plain', with null lengths, if it is not sampled, is null or
    empty, or contains a marker. Rows with the same id get the same random values. Runtime is linear in the text length.
    """
    digest = F.sha2(F.concat_ws("", F.lit(f"{infilling.seed}:"), doc_id()), 256)
    first_split_rand, second_split_rand, sample_rand, format_rand = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    )
    has_marker = reduce(
        or_, (F.col("text").contains(marker) for marker in infilling.markers)
    )
    fim_format = (
        F.when(
            (F.col("text") == "")
            | (sample_rand % 100 >= infilling.percent)
            | has_marker,
            PLAIN_FORMAT,
        )
        .when(format_rand % 100 < infilling.spm_percent, "spm")
        .otherwise("psm")
    )
    prepared_df = docs_df.select(doc_id(), sanitize_text().alias("text")).withColumns(
        dict(form=fim_format, first=first_split_rand, second=second_split_rand)
    )
    return prepared_df.mapInArrow(
        partial(_build_infilling_examples, infilling, block_bytes), _EXAMPLE_SCHEMA
    )


def restore_text(
    output_col: str = "output",
    format_col: str = "form",
    infilling: InfillingConfig = InfillingConfig(),
) -> Column:
    """Reconstruct the original text of a FIM example. Returns null if the format is unknown or a marker is missing."""
    marker_pattern = "|".join(
        "".join(rf"\x{{{ord(character):x}}}" for character in marker)
        for marker in infilling.markers
    )

    def reassemble(part_order: tuple[int, ...], segments: Column) -> Column:
        return F.concat(
            *(
                F.get(segments, 1 + part_order.index(part))
                for part in (PREFIX, MIDDLE, SUFFIX)
            )
        )

    restored = F.when(F.col(format_col) == PLAIN_FORMAT, F.col(output_col))
    for format_name, part_order in FIM_FORMATS.items():
        restored = restored.when(
            F.col(format_col) == format_name,
            bind_once(
                F.split(output_col, marker_pattern), partial(reassemble, part_order)
            ),
        )
    return restored


def _build_infilling_examples(
    infilling: InfillingConfig, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        data, text_offsets = binary_to_records(batch["text"], np.uint8)
        blocked_text = BlockedText(
            data, _mark_unit_starts(data, text_offsets, infilling.unit), block_bytes
        )
        units_before, chars_before = blocked_text.count_before(text_offsets)
        n_units = np.diff(units_before)
        split_points = np.sort(
            [
                batch[rand_col].to_numpy() % (n_units + 1)
                for rand_col in ("first", "second")
            ],
            axis=0,
        )
        (middle_byte, middle_char), (suffix_byte, suffix_char) = (
            blocked_text.locate(units_before[:-1] + split) for split in split_points
        )

        segment_offsets = np.append(
            np.stack([text_offsets[:-1], middle_byte, suffix_byte], axis=1), len(data)
        )
        segments = records_to_binary(data, segment_offsets).view(pa.string())
        parts = [
            segments.take(np.arange(part, len(segments), 3))
            for part in (PREFIX, MIDDLE, SUFFIX)
        ]
        output = batch["text"].cast(pa.string())
        for format_name, part_order in FIM_FORMATS.items():
            marked_parts = [
                segment
                for part in part_order
                for segment in (infilling.markers[part], parts[part])
            ]
            output = pc.if_else(
                pc.equal(batch["form"], format_name),
                pc.binary_join_element_wise(*marked_parts, ""),
                output,
            )

        is_plain = pc.equal(batch["form"], PLAIN_FORMAT).to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "form": batch["form"],
                "prefix_chars": pa.array(
                    middle_char - chars_before[:-1], mask=is_plain
                ),
                "middle_chars": pa.array(suffix_char - middle_char, mask=is_plain),
                "output": output,
            }
        )


def _mark_unit_starts(
    data: np.ndarray, text_offsets: np.ndarray, unit: str
) -> np.ndarray:
    if unit == "line":
        is_unit_start = np.roll(data == ord("\n"), 1)
    elif unit == "word":
        is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
        is_unit_start = np.roll(is_space, 1) & ~is_space
    else:
        is_unit_start = is_code_point_start(data)
    is_unit_start[text_offsets[text_offsets < len(data)]] = True
    return is_unit_start
