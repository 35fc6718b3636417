"""Compare each query with its DuckDB reference SQL, where one is defined."""

from __future__ import annotations

import pytest

from larder.queries.catalog import QUERIES
from tests.awkward_data import build_edge_case_tables, write_table
from tests.compare import assert_same_rows, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

QUERIES_WITH_LARGE_INPUT_PATH = [
    "cuisine_counts",
    "class_weights",
    "prepare_training_data",
    "exclude_blocked_lists",
    "blocklist_audit",
    "leaked_test_recipes",
    "holdout_features",
    "naive_bayes_model",
    "tuned_model_report",
]

QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "vocabulary_size",
    "recipe_profile_report",
    "distinct_row_counts",
    "cleaning_stage_counts",
    "split_leakage",
    "idf_weights",
    "hash_collision_report",
    "tuned_model_report",
    "tuning_metric_effect",
    "smoothing_curve",
]


def check_query(spark, name, data_dir):
    result = QUERIES[name].run(spark, str(data_dir))
    expected = run_sql(QUERIES[name].sql, data_dir)
    assert_same_rows(result, expected)
    assert expected.num_rows > 0
    return result


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_duckdb_on_edge_cases(awkward_result, awkward_dir, name):
    rows, plan = awkward_result(name)
    assert_same_rows(rows, run_sql(QUERIES[name].sql, awkward_dir))
    assert rows.num_rows > 0
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "name", ["ingredient_tokens", "untuned_model_report", "csv_upload_to_table"]
)
def test_query_matches_duckdb_on_sample_data(spark, sample_dir, name):
    check_query(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_INPUT_PATH)
def test_results_do_not_depend_on_size_limits(spark, awkward_dir, tiny_limits, name):
    check_query(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_ROWS_ON_EMPTY_INPUT)
def test_query_matches_duckdb_on_empty_tables(spark, tmp_path, name):
    for table in build_edge_case_tables():
        write_table(tmp_path, table, [])
    check_query(spark, name, tmp_path)


def test_report_handles_empty_training_set_after_cleaning(spark, tmp_path):
    write_table(
        tmp_path,
        "recipes",
        [(key, key, "ab"[key % 2], "['salt']") for key in range(30)],
    )
    (report,) = check_query(spark, "untuned_model_report", tmp_path).collect()
    assert (report.n_train, report.accuracy) == (0, None)
    assert report.n_test > 0
