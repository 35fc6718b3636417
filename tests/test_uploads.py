from __future__ import annotations

import csv
import io
import os
from itertools import product

import pytest

from larder.models.naive_bayes import NaiveBayesModel
from larder.operators import uploads
from larder.plans import ingest
from larder.plans.scoring import train_from_uploads
from larder.plans.study import Study
from larder.queries import uploads as upload_queries
from larder.sources import versioned
from larder.sources.csv_files import land_upload_files, read_upload_files
from larder.sources.tables import RECIPES, UPLOAD_LINES, read_table
from larder.sources.versioned import VersionedFolder, write_named_table
from tests.awkward_data import BOM, EDGE_CASE_LINES, START
from tests.compare import collect_sorted_rows
from tests.frames import make_df


def make_upload_lines_df(spark, lines):
    rows = [(i, "a.csv", START, i + 1, line) for i, line in enumerate(lines)]
    return make_df(spark, rows, UPLOAD_LINES)


def test_parse_lines_assigns_expected_status_to_edge_cases(spark):
    parsed_df = uploads.parse_lines(
        make_upload_lines_df(spark, [line for line, _ in EDGE_CASE_LINES])
    )
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "line_id", "line", "status")
    ] == EDGE_CASE_LINES


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_lines_round_trips_csv_writer_output(spark, quoting):
    field_values = [
        "".join(chars)
        for length in range(3)
        for chars in product('",\\ a', repeat=length)
    ]
    records = [
        (i, -i, a, b) for i, (a, b) in enumerate(product(field_values, repeat=2))
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    parsed_df = uploads.parse_lines(
        make_upload_lines_df(spark, buffer.getvalue().split("\n"))
    )
    valid_rows = collect_sorted_rows(
        uploads.get_valid_lines(parsed_df), "row_index", "id", "cuisine", "ingredients"
    )
    assert valid_rows == [
        (i, recipe_id, a or None, b or None) for i, recipe_id, a, b in records
    ]


def test_load_lines_is_idempotent_and_quarantines_raw_invalid_lines(spark, tmp_path):
    lines_df = make_upload_lines_df(spark, [line for line, _ in EDGE_CASE_LINES])
    ingest.load_lines(lines_df, "loaded_twice", str(tmp_path))
    first_load_rows = collect_sorted_rows(spark.table("loaded_twice"))
    ingest.load_lines(lines_df, "loaded_twice", str(tmp_path))
    assert collect_sorted_rows(spark.table("loaded_twice")) == first_load_rows
    assert len(first_load_rows) == sum(
        status == "good" for _, status in EDGE_CASE_LINES
    )
    quarantine_df = VersionedFolder(spark, str(tmp_path / "quarantine")).read()
    invalid_rows = sorted(pair for pair in EDGE_CASE_LINES if pair[1].startswith("bad"))
    assert collect_sorted_rows(quarantine_df, "line", "status") == invalid_rows


def test_ingest_preserves_lines_and_quarantine_lineage_for_edge_case_file_names(
    spark, tmp_path
):
    file_names = [
        "a.csv",
        "b.csv._COPYING_",
        "_hidden",
        ".dot",
        "a/../b",
        "",
        "é" * 400,
        "a?",
        "a*",
    ]
    lines = {
        1: "0,1,north,[]",
        7: '1,2,"cut off',
        9: None,
        60_000: "2,3,north,[]",
        60_001: "",
    }
    rows = [
        (0, name, START, line_number, line)
        for name in file_names
        for line_number, line in lines.items()
    ]
    landed_df = land_upload_files(
        make_df(spark, rows[::-1], UPLOAD_LINES), str(tmp_path / "files")
    )
    ingest.load_lines(landed_df, "awkward_names", str(tmp_path))
    assert spark.table("awkward_names").count() == 2 * len(file_names)
    quarantine_df = VersionedFolder(spark, str(tmp_path / "quarantine")).read()
    assert collect_sorted_rows(quarantine_df) == [
        (name, 7, lines[7], "bad_quoting") for name in sorted(file_names)
    ]


def test_upload_queries_do_not_leak_temporary_tables_in_catalog(spark, awkward_dir):
    tables_before = spark.catalog.listTables()
    assert not upload_queries.csv_upload_to_table(spark, awkward_dir).isEmpty()
    assert not upload_queries.merge_uploads_into_recipes(spark, awkward_dir).isEmpty()
    assert spark.catalog.listTables() == tables_before


def test_deduplication_keeps_last_line_of_latest_file_across_partitions(
    spark, tmp_path, set_conf
):
    (tmp_path / "new.csv").write_text(
        "".join(f"{i},1,new,\r\n" for i in range(300)), newline=""
    )
    (tmp_path / "old.csv").write_text(
        f"{BOM},id,cuisine,ingredients\n0,1,old,\n1,2,old,", "utf-8"
    )
    os.utime(tmp_path / "old.csv", (1, 1))
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    latest_df = uploads.get_latest_versions(
        uploads.parse_lines(read_upload_files(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(latest_df, "id", "row_index", "cuisine") == [
        (1, 299, "new"),
        (2, 1, "old"),
    ]


def test_merge_lines_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    original_rows = [(1, 0, "kept", "[]"), (2, 1, "replaced", "[]")]
    write_named_table(
        make_df(spark, original_rows, RECIPES), "merged", str(tmp_path / "table")
    )
    lines_df = make_upload_lines_df(
        spark, ["5,2,early,[]", "6,2,,", "7,3,added,[]", '8,1,"cut off']
    )

    def fail_before_table_commit(
        session, path, text, original_create_text=versioned.files.create_text
    ):
        if "/table/" in path:
            raise InterruptedError
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned.files, "create_text", fail_before_table_commit)
        ingest.merge_lines(lines_df, "merged", str(tmp_path))
    assert collect_sorted_rows(spark.table("merged")) == original_rows

    expected_rows = [(1, 0, "kept", "[]"), (2, 6, None, None), (3, 7, "added", "[]")]
    outcomes_df = ingest.merge_lines(lines_df, "merged", str(tmp_path))
    assert collect_sorted_rows(outcomes_df) == [(2, "replaced"), (3, "inserted")]
    assert collect_sorted_rows(spark.table("merged")) == expected_rows
    ingest.merge_lines(lines_df, "merged", str(tmp_path))
    assert collect_sorted_rows(spark.table("merged")) == expected_rows


def test_saved_model_reproduces_saved_predictions(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "upload_lines")
    report_df = train_from_uploads(lines_df, str(tmp_path), "uploaded")
    saved_predictions = collect_sorted_rows(
        VersionedFolder(spark, str(tmp_path / "predictions")).read()
    )
    model = NaiveBayesModel.load(spark, str(tmp_path / "model"))
    assert saved_predictions == collect_sorted_rows(
        model.predict(Study.of_table(spark, "uploaded").test).drop("tokens")
    )
    assert sum(row.n_true for row in report_df.collect()) == len(saved_predictions)
    assert not VersionedFolder(spark, str(tmp_path / "quarantine")).read().isEmpty()
