from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from larder.operators import metrics
from larder.plans.matrices import read_square_matrix, store_square_matrices
from tests.compare import collect_sorted_rows
from tests.frames import make_df

# Class 2 is never predicted, and class 3 never appears as a true label.
PAIRS = [
    ("0", "0"),
    ("0", "0"),
    ("0", "1"),
    ("0", "3"),
    ("1", "1"),
    ("1", "0"),
    ("2", "1"),
]


def make_confusion_cells(spark, **pairs_by_model):
    rows = [(model, *pair) for model, pairs in pairs_by_model.items() for pair in pairs]
    predictions_df = make_df(
        spark, rows, "model string, cuisine string, predicted string"
    )
    return metrics.count_confusion_cells(predictions_df, "model")


def test_metrics_match_mllib(spark):
    numeric_pairs = [(float(label), float(prediction)) for label, prediction in PAIRS]
    predictions_df = make_df(spark, numeric_pairs, "label double, prediction double")
    (summary,) = metrics.summarize_metrics(
        make_confusion_cells(spark, m=[*PAIRS, (None, "0"), ("0", None)])
    ).collect()
    for metric, mllib_metric in {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "weightedFMeasure",
        "weighted_fpr": "weightedFalsePositiveRate",
    }.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
            predictions_df
        )
        assert summary[metric] == pytest.approx(expected)
    assert summary.macro_f1 == pytest.approx((4 / 7 + 2 / 5 + 0) / 3)
    assert (summary.n_pairs, summary.n_classes) == (7, 3)


def test_false_positive_rate_is_null_for_single_true_class(spark):
    confusion_df = make_confusion_cells(spark, m=[("a", "a"), ("a", "b")])
    assert collect_sorted_rows(
        metrics.summarize_metrics(confusion_df), "accuracy", "weighted_fpr"
    ) == [(0.5, None)]


def test_stored_confusion_matrices_have_one_column_per_true_class(spark, tmp_path):
    store_square_matrices(
        make_confusion_cells(spark, large=PAIRS, small=[("a", "a")]), str(tmp_path)
    )
    large_matrix_df = read_square_matrix(spark, str(tmp_path), "large")
    assert large_matrix_df.columns == [
        "model",
        "label",
        "cuisine",
        "n_other",
        "_1",
        "_2",
        "_3",
    ]
    assert collect_sorted_rows(large_matrix_df.drop("model", "label")) == [
        ("0", 1, 2, 1, 0),
        ("1", 0, 1, 1, 0),
        ("2", 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(read_square_matrix(spark, str(tmp_path), "small")) == [
        ("small", 0, "a", 0, 1)
    ]
