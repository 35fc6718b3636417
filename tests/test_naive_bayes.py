from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from larder.models.naive_bayes import NaiveBayesModel
from larder.operators.metrics import count_confusion_cells
from larder.plans.study import Study, StudySettings
from larder.runtime.limits import MODEL_CELLS
from larder.runtime.scratch import materialize
from larder.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.frames import make_df, get_physical_plan, make_training_set

NUM_FEATURES = 120


@pytest.fixture(scope="module")
def train_rows(awkward_recipes):
    return [row for row in awkward_recipes[:250] if row[1] is not None]


@pytest.fixture(scope="module")
def training(spark, train_rows):
    return make_training_set(spark, train_rows, NUM_FEATURES)


@pytest.fixture(scope="module")
def model(training):
    return NaiveBayesModel.fit(training, smoothing=0.5)


def assert_predicts_like_brute_force(spark, model, train_rows, recipes):
    label_order = brute_force.get_label_order(train_rows)
    reference_model = brute_force.NaiveBayes(train_rows, label_order, NUM_FEATURES, 0.5)
    predictions = model.predict(make_df(spark, recipes)).collect()
    assert len(predictions) == len(recipes)
    for row in predictions:
        cuisine, score = reference_model.predict(row.tokens)
        assert (row.predicted, row.score) == (cuisine, pytest.approx(score, rel=1e-12))


def test_weighted_parameters_match_mllib(training, model):
    weights = [1 + label / 4 for label in range(len(training.classes))]
    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=NUM_FEATURES),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(smoothing=0.5, weightCol="weight"),
    ]
    recipes_df = training.recipes.selectExpr("*", "1 + label / 4 AS weight")
    _, idf, mllib_model = Pipeline(stages=stages).fit(recipes_df).stages
    idf = idf.idf
    log_priors = mllib_model.pi
    log_likelihoods = mllib_model.theta.toArray()
    rows = model.weighted(weights).parameters().collect()
    assert len(rows) == log_likelihoods.size
    for row in rows:
        expected = (
            idf[row.bucket],
            log_priors[row.label],
            log_likelihoods[row.label, row.bucket],
        )
        assert (row.idf, row.log_prior, row.log_likelihood) == pytest.approx(
            expected, rel=1e-10
        )


def test_predictions(spark, model, train_rows, awkward_recipes):
    assert model.counts.tail is None
    assert_predicts_like_brute_force(spark, model, train_rows, awkward_recipes)


@pytest.mark.parametrize("cells", [1, 200])
def test_predictions_when_model_exceeds_broadcast_limit(
    spark, training, train_rows, awkward_recipes, set_conf, cells
):
    set_conf(MODEL_CELLS.key, cells)
    model = NaiveBayesModel.fit(training, smoothing=0.5)
    assert model.counts.tail is not None
    assert model.counts.head.num_rows <= len(training.classes) + cells // 4
    assert_predicts_like_brute_force(spark, model, train_rows, awkward_recipes)

    predictions_df = model.predict(make_df(spark, awkward_recipes))
    predictions_df.collect()
    broadcast_joins = re.findall(
        r"BroadcastHashJoin .*", get_physical_plan(predictions_df)
    )
    assert all("_key_hash" in join for join in broadcast_joins)


def test_empty_class_is_skipped_without_shifting_labels(spark):
    rows = [(1, "a", ["leek"] * 9), (2, "c", ["plum"] * 9)]
    model = NaiveBayesModel.fit(make_training_set(spark, rows, 50, names="abc"))
    assert collect_sorted_rows(
        model.predict(make_df(spark, rows)), "id", "predicted"
    ) == [(1, "a"), (2, "c")]
    assert collect_sorted_rows(model.parameters().select("label").distinct()) == [
        (0,),
        (2,),
    ]


def test_evaluation_uses_single_arrow_udf_and_compact_head_counts(spark, training):
    model = NaiveBayesModel.fit(training)
    recipes_df = materialize(training.recipes.select("id", "cuisine", "tokens"))
    assert (
        get_physical_plan(count_confusion_cells(model.predict(recipes_df))).count(
            "ArrowEvalPython"
        )
        == 1
    )
    _, *count_arrays = model.counts.shared_head.value
    assert max(array.itemsize for array in count_arrays) <= 4


def test_fit_is_reused_across_smoothing_values_for_same_feature_count(
    spark, awkward_dir
):
    study = Study(read_table(spark, awkward_dir, "recipes"))
    low_smoothing_model, high_smoothing_model = (
        study.naive_bayes_at(17, smoothing) for smoothing in (1, 7)
    )
    assert (low_smoothing_model.smoothing, high_smoothing_model.smoothing) == (1, 7)
    assert low_smoothing_model.counts is high_smoothing_model.counts
    assert study.naive_bayes_at(18, 1).num_features == 18


def test_breaks_ties_by_lowest_label(spark):
    rows = [(1, "a", ["x"]), (2, "z", ["y"])]
    model = NaiveBayesModel.fit(make_training_set(spark, rows, 50, names="za"))
    tied_df = make_df(spark, [(1, None, []), (2, None, ["x", "y"])])
    assert collect_sorted_rows(model.predict(tied_df), "predicted") == [("z",), ("z",)]


def test_probabilities_sum_to_one_regardless_of_recipe_length(spark, model):
    recipes_df = make_df(
        spark, [(1, None, []), (2, None, ["spice 1", "unknown"] * 50_000)]
    )
    totals = defaultdict(float)
    probability_rows = collect_sorted_rows(
        model.probabilities(recipes_df), "id", "score", "probability"
    )
    for recipe_id, score, probability in probability_rows:
        totals[recipe_id] += probability
        assert probability == (
            pytest.approx(math.exp(score)) if recipe_id == 1 else round(probability)
        )
    assert totals == pytest.approx({1: 1.0, 2: 1.0})


def test_load_restores_latest_model_with_identical_predictions(
    spark, model, awkward_recipes, tmp_path
):
    weighted_model = model.weighted(model.counts.classes.weights())
    model.save(str(tmp_path))
    weighted_model.save(str(tmp_path))
    loaded_model = NaiveBayesModel.load(spark, str(tmp_path))
    recipes_df = make_df(spark, awkward_recipes)
    assert collect_sorted_rows(loaded_model.predict(recipes_df)) == collect_sorted_rows(
        weighted_model.predict(recipes_df)
    )


def test_holdout_data_does_not_leak_into_model(spark, awkward_recipes):
    def fit_parameters(rows):
        study = Study(
            make_df(spark, rows), StudySettings(num_features=40), F.col("tokens")
        )
        return study.untuned_model.parameters().drop("label")

    train_split = [
        row for row in awkward_recipes if brute_force.assign_split(row[0]) == "train"
    ]
    assert_same_rows(fit_parameters(awkward_recipes), fit_parameters(train_split))


def test_rejects_invalid_arguments(spark, model, tmp_path):
    with pytest.raises(ValueError, match="Smoothing must be positive"):
        NaiveBayesModel(model.counts, smoothing=0)
    with pytest.raises(ValueError, match="one weight for each class"):
        model.weighted([1.0])
    with pytest.raises(FileNotFoundError):
        NaiveBayesModel.load(spark, str(tmp_path))
