from __future__ import annotations

from statistics import mean

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.tuning import CrossValidator

from larder.models import tuning
from larder.models.term_counts import TermCounts, count_terms, count_terms_at_sizes
from larder.models.tuning import GridPoint
from larder.operators.features import hash_tokens, hash_tokens_at_sizes
from larder.runtime.limits import MODEL_CELLS
from tests import brute_force
from tests.awkward_data import CUISINES
from tests.compare import assert_same_rows
from tests.frames import get_physical_plan, make_training_set


def test_scores_match_mllib_cross_validator(spark, awkward_recipes):
    rows = [row for row in awkward_recipes if row[1] in CUISINES[:3]]
    training = make_training_set(spark, rows, 1, folds=2)
    idf = IDF(inputCol="counts", outputCol="features")
    hasher = HashingTF(inputCol="tokens", outputCol="counts")
    classifier = NaiveBayes()
    points = tuning.search_naive_bayes(training, [16, 200], [0.5, 6], folds=2)
    validator = CrossValidator(
        estimator=Pipeline(stages=[hasher, idf, classifier]),
        estimatorParamMaps=[
            {
                hasher.numFeatures: point.num_features,
                classifier.smoothing: point.smoothing,
            }
            for point in points
        ],
        evaluator=MulticlassClassificationEvaluator(metricName="weightedFMeasure"),
        numFolds=2,
        foldCol="fold",
        parallelism=4,
    )
    expected = validator.fit(training.recipes).avgMetrics
    assert [point.score for point in points] == pytest.approx(expected)


def test_search_skips_empty_folds_and_handles_missing_classes(spark, awkward_recipes):
    def get_fold(row):
        return brute_force.seeded_hash("fold", row[0]) % 5

    rows = [
        row for row in awkward_recipes[:70] if row[1] is not None and get_fold(row) != 2
    ]
    scores = []
    for fold in (0, 1, 3, 4):
        train_rows = [row for row in rows if get_fold(row) != fold]
        model = brute_force.NaiveBayes(
            train_rows, brute_force.get_label_order(rows), 90, smoothing=3
        )
        pairs = [
            (row[1], model.predict(row[2])[0]) for row in rows if get_fold(row) == fold
        ]
        scores.append(brute_force.weighted_f1(pairs))
    points = tuning.search_naive_bayes(
        make_training_set(spark, rows, 1), [90, 90], [3], folds=5
    )
    assert points == [(90, 3, pytest.approx(mean(scores)))]


def test_only_recipes_with_rare_tokens_are_joined_to_tail_counts(
    spark, set_conf, monkeypatch
):
    rows = [(key, "ab"[key % 2], ["salt", f"herb {key % 4}"]) for key in range(80)]
    rows += [
        (key, "ab"[key % 2], ["salt", f"slip {key % 10}"]) for key in range(80, 100)
    ]
    training = make_training_set(spark, rows, 1, folds=2)
    joined_ids = set()
    expected = tuning.search_naive_bayes(training, [1000], [1, 5], folds=2)

    def record_and_join(counts, vectors, original_join=TermCounts.with_kernel_input):
        assert counts.tail is not None
        joined_ids.update(row.id for row in vectors.select("id").collect())
        return original_join(counts, vectors)

    monkeypatch.setattr(TermCounts, "with_kernel_input", record_and_join)
    set_conf(MODEL_CELLS.key, 48)
    actual = tuning.search_naive_bayes(training, [1000], [1, 5], folds=2)
    assert actual == [
        (*point[:2], pytest.approx(point.score, abs=1e-12)) for point in expected
    ]
    assert joined_ids == set(range(80, 100))


def test_feature_sizes_share_one_hashing_pass_with_separate_term_counts(
    spark, awkward_recipes
):
    rows = [row for row in awkward_recipes if row[1] is not None]
    recipes = make_training_set(spark, rows, 1).recipes.repartition(2)
    feature_sizes = [3, 100, 2_000_000_011]
    udf_counts = [
        get_physical_plan(hash_tokens_at_sizes(recipes, sizes)).count("UDF(")
        for sizes in ([3], [3, 100])
    ]
    assert udf_counts[0] == udf_counts[1] > 0
    counts_df = count_terms_at_sizes(recipes, feature_sizes)
    for index, num_features in enumerate(feature_sizes):
        actual = counts_df.filter(counts_df["size_index"] == index).drop("size_index")
        assert_same_rows(
            actual, count_terms(hash_tokens(recipes, num_features), "fold", "label")
        )


@pytest.mark.parametrize("cells", [400, 1_000_000])
def test_one_vector_per_recipe_is_reused_for_all_feature_sizes(
    spark, awkward_recipes, set_conf, cells
):
    rows = [row for row in awkward_recipes[:120] if row[1] is not None]
    feature_sizes = [3, 40, 70]
    training = make_training_set(spark, rows, 1, folds=2)
    assert hash_tokens_at_sizes(training.recipes, feature_sizes).count() == len(rows)

    def score_fold(num_features, smoothing, fold):
        validation_rows = [
            row for row in rows if brute_force.seeded_hash("fold", row[0]) % 2 == fold
        ]
        train_rows = [row for row in rows if row not in validation_rows]
        label_order = brute_force.get_label_order(rows)
        model = brute_force.NaiveBayes(
            train_rows, label_order, num_features, smoothing=smoothing
        )
        return brute_force.weighted_f1(
            [(row[1], model.predict(row[2])[0]) for row in validation_rows]
        )

    set_conf(MODEL_CELLS.key, cells)
    for num_features, smoothing, actual in tuning.search_naive_bayes(
        training, feature_sizes, [1, 5], folds=2
    ):
        assert actual == pytest.approx(
            mean(score_fold(num_features, smoothing, fold) for fold in range(2))
        )


def test_best_point_breaks_ties_by_fewest_features_then_lowest_smoothing():
    points = [
        GridPoint(500, 1, 0.7 + 1e-13),
        GridPoint(100, 3, 0.7),
        GridPoint(100, 2, 0.7),
        GridPoint(100, 1, 0.6),
    ]
    assert tuning.best_point(points) == (100, 2, 0.7)
