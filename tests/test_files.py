"""Tests for reading folders of text and zip files. All file contents, valid or corrupt, are synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from pathlib import Path

import pytest

from halfstar import cli
from halfstar.errors import DataCheckError
from halfstar.plans import ingestion
from halfstar.plans.analysis import analyse_archive_folder
from halfstar.plans.preparation_sql import IMPLAUSIBLE_RELEASE_YEARS
from halfstar.plans.profiling_sql import DATASET_CHECKS
from halfstar.plans.screening_sql import PREDICTOR_MEANS_AND_EFFECTS
from halfstar.plans.splitting_sql import SPLIT_LABELS
from halfstar.plans.training_sql import (
    NESTED_MODEL_ERRORS,
    TUNING_CURVE,
    VALIDATION_ERROR,
)
from halfstar.runtime import create_small_dataframe
from halfstar.sources import archives
from halfstar.sources.tables import SCHEMAS, read_overrides, table_path
from halfstar.sources.text import read_ratings
from tests.odd_tables import OVERRIDES, make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    run_sql,
    stop_before_publishing,
    write_tables,
    make_zip_bytes,
)

ARCHIVES = make_edge_case_tables()["rating_archives"]
RATINGS = "export/ratings.dat"
MOVIES = "export/movies.dat"
READABLE_ARCHIVE_IDS = (1, 2, 3, 4, 5)
STAGES = (
    "catalogue",
    "prepared",
    "rejects",
    "split",
    "year_audit",
    "data_checks",
    "model",
    "model_comparison",
    "tuning_curve",
    "screening",
    "year_curve",
    "year_effect_histogram",
    "age_curves",
    "age_regression",
    "age_effect_histogram",
)


def read_member_lines(member):
    """Yield (archive_id, line_no, line) for the member in each readable archive, decoding it without chunking."""
    for archive_id, _, content in ARCHIVES:
        if (
            archive_id in READABLE_ARCHIVE_IDS
            and member in (archive := zipfile.ZipFile(io.BytesIO(content))).namelist()
        ):
            lines = re.split(
                "\r\n|\r|\n", archive.read(member).decode(errors="replace")
            )
            yield from (
                (archive_id, line_no, line)
                for line_no, line in enumerate(
                    lines if lines[-1] else lines[:-1], start=1
                )
            )


def number(field, kind=int):
    return (
        kind(field)
        if re.fullmatch(
            r" *-?[0-9]{1,18}" + (r"(\.[0-9]+)? *" if kind is float else " *"), field
        )
        else None
    )


def expected_catalogue():
    fields = (
        (line.split("::", 2) + ["", ""])[:3] for _, _, line in read_member_lines(MOVIES)
    )
    return {
        number(item): (title, genres)
        for item, title, genres in fields
        if number(item) is not None
    }


def expected_ratings():
    return [
        (archive_id, line_no, *map(number, line.split("::"), (int, int, float, int)))
        for archive_id, line_no, line in read_member_lines(RATINGS)
        if len(line.split("::")) == 4
    ]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "zip files"
    for _, path, content in ARCHIVES:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    (folder / "notes.txt").write_text("not an archive")
    return str(folder)


def test_load_rating_files_casts_fields_and_records_reject_file_names(
    spark, tmp_path, output
):
    (tmp_path / "in" / "drop").mkdir(parents=True)
    (tmp_path / "in" / "a.dat").write_bytes(
        b'1::2::3.5::4\r\n1::2::3.5::4\n\n"5":: 6 ::NA::-1'
    )
    (tmp_path / "in" / "drop" / "b.dat").write_bytes(b"1,2,3,4\n")
    loaded_df = ingestion.load_rating_files(spark, str(tmp_path / "in"), output.path)
    assert_rows_equal(loaded_df, [(1, 2, 3.5, 4), (1, 2, 3.5, 4), (None, 6, None, -1)])
    rejects = output.table("rejected_lines").read().collect()
    assert_rows_equal(
        [(Path(name).name, line) for name, line in rejects],
        [("a.dat", ""), ("b.dat", "1,2,3,4")],
    )


def test_read_overrides_parses_csv_and_rejects_malformed_values(spark, tmp_path):
    (tmp_path / "good.csv").write_text("Entry,Movie,Year\n1,20,1995\n")
    (tmp_path / "bad.csv").write_text("Entry,Movie,Year\n1,20,199S\n")
    assert_rows_equal(
        read_overrides(spark, str(tmp_path / "good.csv")), [(1, 20, 1995)]
    )
    with pytest.raises(DataCheckError, match="release_year"):
        read_overrides(spark, str(tmp_path / "bad.csv"))


def test_read_ratings_treats_separator_as_literal(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1|2|3.5|4\n")
    assert_rows_equal(read_ratings(spark, str(tmp_path), sep="|"), [(1, 2, 3.5, 4)])


def test_load_movie_files_handles_missing_fields_and_extra_separators(spark, tmp_path):
    (tmp_path / "movies.dat").write_text(
        '3::1492: "Gamma", Été::A::B\n70::Eta (2018)\n\nx:::y\n', encoding="utf-8"
    )
    expected = [
        (3, '1492: "Gamma", Été', "A::B"),
        (70, "Eta (2018)", ""),
        (None, "", ""),
        (None, ":y", ""),
    ]
    assert_rows_equal(ingestion.load_movie_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("chunk_characters", [1, 100, 1 << 18])
def test_archive_lines_are_independent_of_chunk_boundaries(
    spark, odd_dir, output, monkeypatch, chunk_characters
):
    monkeypatch.setattr(archives, "CHUNK_CHARACTERS", chunk_characters)
    monkeypatch.setattr(archives, "BATCH_CHARACTERS", 50 * chunk_characters)
    expected = [
        (archive_id, member, line_no, line)
        for member in (RATINGS, MOVIES)
        for archive_id, line_no, line in read_member_lines(member)
    ]
    assert_rows_equal(
        ingestion.read_archive_lines(spark, odd_dir, output.path), expected
    )
    assert_rows_equal(
        output.table("unreadable_archives").read(),
        [row[:2] for row in ARCHIVES if row[0] not in READABLE_ARCHIVE_IDS],
    )


def test_unpack_archives_tolerates_corruption_at_any_offset(spark):
    valid_zip = make_zip_bytes(
        {RATINGS: b"1::2::3::4\n" * 50, MOVIES: b"2::Title::Genre\n"}
    )
    corrupt_zips = [
        valid_zip[:i] + bytes([valid_zip[i] ^ mask]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for mask in (1, 4, 255)
    ]
    archives_df = create_small_dataframe(
        spark,
        [(i, "", content) for i, content in enumerate(corrupt_zips)],
        SCHEMAS["rating_archives"],
    )
    unpacked = archives.unpack_archives(archives_df)
    assert unpacked.statuses.count() == len(corrupt_zips)
    assert_rows_equal(
        unpacked.lines.select("line").distinct(), [["1::2::3::4"], ["2::Title::Genre"]]
    )


def test_intake_report(spark, odd_dir):
    expected = []
    for archive_id, path, _ in ARCHIVES:
        ratings, movies = (
            [
                line
                for source_id, _, line in read_member_lines(member)
                if source_id == archive_id
            ]
            for member in (RATINGS, MOVIES)
        )
        counts = (
            len(ratings),
            sum(len(line.split("::")) != 4 for line in ratings),
            len(movies),
        )
        status = "incomplete" if archive_id in (4, 5) else "ok"
        expected.append(
            (
                archive_id,
                path,
                *(
                    (status, *counts)
                    if archive_id in READABLE_ARCHIVE_IDS
                    else ("unreadable", None, None, None)
                ),
            )
        )
    assert_rows_equal(ingestion.archive_intake_report(spark, odd_dir), expected)


def test_load_archive_folder_is_idempotent(spark, inbox, output):
    catalogue = expected_catalogue()
    expected = [
        (*row, *catalogue.get(row[3], (None, None))) for row in expected_ratings()
    ]
    for _ in range(2):
        assert_rows_equal(
            ingestion.load_archive_folder(spark, inbox, output.path), expected
        )
    assert_rows_equal(
        output.table("unreadable_archives").read().select("archive_id"),
        [[6], [7], [8], [9]],
    )
    rejects = [
        row for row in read_member_lines(RATINGS) if len(row[2].split("::")) != 4
    ]
    assert_rows_equal(output.table("archive_rejects").read(), rejects)


@pytest.mark.parametrize(
    "names",
    [["b-2.zip", "a-10.zip", "é + 100%.x y.ZIP", "plain.zip"], ["a-7.zip", "b-7.zip"]],
)
def test_archives_get_sequential_ids_when_file_names_lack_unique_ids(
    spark, tmp_path, names
):
    for size, name in enumerate(names):
        (tmp_path / name).write_bytes(bytes(size))
    actual = archives.read_archives(spark, str(tmp_path)).collect()
    expected = [(size + 1, name, size) for size, name in enumerate(names)]
    assert_rows_equal(
        [
            (archive_id, Path(path).name, len(content))
            for archive_id, path, content in actual
        ],
        expected,
    )


@pytest.mark.parametrize("name", ["export.zip", "download"])
def test_cli_loads_single_unnumbered_archive_with_custom_members(
    spark, tmp_path, output, name
):
    (tmp_path / name).write_bytes(
        make_zip_bytes(
            {"data/r.txt": b"1::2::3.5::4\n", "data/m.txt": b"2::Title::Genre\n"}
        )
    )
    member_args = ["--ratings-member", "data/r.txt", "--movies-member", "data/m.txt"]
    cli.main(
        [
            "load_archive_folder",
            "--folder",
            str(tmp_path / name),
            "--output-dir",
            output.path,
            *member_args,
        ]
    )
    loaded_df = output.table("archive_ratings").read()
    assert_rows_equal(loaded_df, [(1, 1, 1, 2, 3.5, 4, "Title", "Genre")])


def test_full_analysis_resumes_after_interruption_and_matches_sql(
    spark, odd_dir, inbox, output, tmp_path
):
    def run_analysis():
        return analyse_archive_folder(
            spark, inbox, table_path(odd_dir, "year_overrides"), output.path
        )

    with stop_before_publishing("archive_validation"):
        run_analysis()
    tables = [
        output.table("unreadable_archives"),
        *(output.table(f"archive_{name}") for name in STAGES),
    ]
    manifests_before = [table.manifest() for table in tables]
    result = run_analysis().first()
    assert all(manifests_before) and manifests_before == [
        table.manifest() for table in tables
    ]
    assert not any(output.table(name).exists() for name in STAGES)

    movies = [(item, *fields) for item, fields in expected_catalogue().items()]
    data_dir = write_tables(
        tmp_path / "loaded", {"movies": movies, "year_overrides": OVERRIDES}
    )
    rows = expected_ratings()
    ratings = make_arrow_table("ratings", [row[1:] for row in rows]).set_column(
        0,
        "rating_id",
        [[f"{archive_id}-{line_no}" for archive_id, line_no, *_ in rows]],
    )
    reference_queries = {
        "year_audit": IMPLAUSIBLE_RELEASE_YEARS,
        "data_checks": DATASET_CHECKS,
        "model_comparison": NESTED_MODEL_ERRORS,
        "tuning_curve": TUNING_CURVE,
        "screening": PREDICTOR_MEANS_AND_EFFECTS,
    }
    for name, sql in reference_queries.items():
        assert_rows_equal(
            output.table(f"archive_{name}").read(),
            run_sql(sql, data_dir, ratings=ratings),
        )
    labels = run_sql(SPLIT_LABELS, data_dir, ratings=ratings)["split"].to_pylist()
    (metrics,) = run_sql(VALIDATION_ERROR, data_dir, ratings=ratings).to_pylist()
    split_sizes = [labels.count(name) for name in ("train", "test", "validation")]
    assert_rows_equal(
        [result], [(*split_sizes, metrics["mu"], metrics["n_scored"], metrics["rmse"])]
    )
