"""Check physical plan properties that determine query cost on large inputs."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from larder.operators import splits
from larder.queries.catalog import QUERIES
from larder.runtime.execution import repartition_small_input
from tests.frames import get_physical_plan, recorded_plans


def get_final_plan(spark, name, data_dir):
    result = QUERIES[name].run(spark, data_dir)
    result.toArrow()
    return get_physical_plan(result)


@pytest.mark.parametrize(
    ("name", "parses", "shuffles"),
    [
        ("ingredient_occurrences", 1, 0),
        ("exclude_blocked_lists", 1, 0),
        ("tfidf_features", 0, 0),
        ("holdout_features", 0, 0),
        ("naive_bayes_predictions", 0, 0),
        ("label_conflicts", 1, 1),
        ("duplicates_any_cuisine", 1, 1),
        ("dedup_ingredient_lists", 1, 1),
        ("fold_assignment", 1, 1),
        ("csv_upload_validation", 1, 1),
    ],
)
def test_final_plan_parse_and_shuffle_counts(spark, sample_dir, name, parses, shuffles):
    plan = get_final_plan(spark, name, sample_dir)
    assert plan.count("regexp_extract_all") == parses
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "prepare_training_data",
        "untuned_model_report",
        "tuned_model_report",
        "full_study_run",
    ],
)
def test_study_parses_text_once_and_validates_split_once(
    spark, awkward_dir, monkeypatch, name
):
    check_disjoint_spy = Mock(wraps=splits.check_disjoint)
    monkeypatch.setattr(splits, "check_disjoint", check_disjoint_spy)
    with recorded_plans(spark) as plans:
        QUERIES[name].run(spark, awkward_dir).toArrow()
    assert sum(plan.count("regexp_extract_all") for plan in plans) == 1
    assert check_disjoint_spy.call_count == 1


def test_top_tokens_use_partial_window_group_limit_and_single_scan(spark, sample_dir):
    plan = get_final_plan(spark, "top_ingredients_by_cuisine", sample_dir)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_stratified_split_prunes_columns_and_pushes_down_null_filter(spark, sample_dir):
    plan = get_final_plan(spark, "stratified_split", sample_dir)
    assert "ReadSchema: struct<id:bigint,cuisine:string>" in plan
    assert "PushedFilters: [IsNotNull(cuisine)]" in plan


def test_large_inputs_are_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_small_input(large_df) is large_df
