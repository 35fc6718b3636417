"""Check how many times expensive steps run in the pipeline from raw recipes to a model."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from larder.models.naive_bayes import NaiveBayesModel
from larder.models.term_counts import count_training_terms
from larder.queries.catalog import QUERIES
from larder.queries.inputs import create_recipe_study
from larder.runtime import limits
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.frames import recorded_plans, make_training_set


def capture_query_plans(spark, name, data_dir):
    with recorded_plans(spark) as plans:
        QUERIES[name].run(spark, data_dir).toArrow()
    return plans


@pytest.mark.parametrize(
    ("name", "sets_of_recipes"),
    [
        ("tuned_model_report", 2),
        ("fill_missing_cuisines", 3),
        ("cross_validate_grid", 1),
        ("tuned_predictions", 2),
        ("holdout_confusion_matrices", 2),
    ],
)
def test_tuning_hashes_each_recipe_set_in_one_job(
    spark, awkward_dir, name, sets_of_recipes
):
    assert (
        sum("UDF(" in plan for plan in capture_query_plans(spark, name, awkward_dir))
        == sets_of_recipes
    )


def test_refit_reuses_grid_search_counts_without_scanning_recipes(spark, awkward_dir):
    study = create_recipe_study(spark, awkward_dir)
    num_features = study.grid[-1].num_features
    with recorded_plans(spark) as plans:
        cells = study.naive_bayes_at(num_features, 1).counts.cells()
    assert plans
    assert not any("buckets" in plan or "tokens" in plan for plan in plans)
    expected = count_training_terms(
        replace(study.training, num_features=num_features, stored=None)
    )
    assert collect_sorted_rows(cells, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_refit_includes_recipes_with_null_fold(spark):
    training = make_training_set(
        spark, [(key, "ab"[key % 2], [str(key % 3)]) for key in range(20)], 7
    )
    partial_folds_df = training.recipes.withColumn(
        "fold", F.expr("IF(id < 9, fold, NULL)")
    )
    prehashed = replace(training, recipes=partial_folds_df).hashed_for([3, 7])
    assert collect_sorted_rows(count_training_terms(prehashed)) == collect_sorted_rows(
        count_training_terms(training)
    )


def test_rare_buckets_are_found_in_one_pass_without_explode_or_shuffle(spark, set_conf):
    rows = [(key, "aabc"[key % 4], [str(key % 3), str(key % 23)]) for key in range(60)]
    training = make_training_set(spark, rows, 30)
    expected = NaiveBayesModel.fit(training).predict(training.recipes)
    set_conf(limits.MODEL_CELLS.key, 40)
    set_conf(limits.SMALL_TABLE_ROWS.key, 1)
    model = NaiveBayesModel.fit(training)
    with recorded_plans(spark) as plans:
        actual = model.predict(training.recipes)
    (lookup_plan,) = [plan for plan in plans if "UDF(" in plan]
    assert "hashpartitioning" not in lookup_plan
    assert "Generate" not in lookup_plan
    assert_same_rows(actual.drop("tokens"), expected.drop("tokens"))


def test_confusion_matrices_share_one_scan_of_test_split(awkward_result):
    _, plan = awkward_result("holdout_confusion_matrices")
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize("cells", [40, 10_000])
def test_multi_model_predictions_match_single_model_predictions(spark, set_conf, cells):
    set_conf(limits.MODEL_CELLS.key, cells)
    rows = [(key, "aabc"[key % 4], [str(key % 6), str(key % 11)]) for key in range(60)]
    training = make_training_set(spark, rows, 30)
    wide_model, narrow_model = (
        NaiveBayesModel.fit(replace(training, num_features=n)) for n in (30, 3)
    )
    other_models = {"smooth": replace(wide_model, smoothing=50), "narrow": narrow_model}
    recipes = training.recipes
    combined_df = wide_model.predict(recipes, **other_models)
    for name, model in {"predicted": wide_model, **other_models}.items():
        assert collect_sorted_rows(combined_df, "id", name) == collect_sorted_rows(
            model.predict(recipes), "id", "predicted"
        )
