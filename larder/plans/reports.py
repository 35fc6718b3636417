"""Evaluation reports for a study's classifiers on the held-out test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.models import logistic, svm
from larder.models.classifiers import Model
from larder.models.naive_bayes import evaluate_variants
from larder.models.term_counts import TermCounts, count_terms
from larder.operators import metrics
from larder.operators.features import hash_tokens
from larder.operators.joins import union_tagged
from larder.operators.ranking import get_top_k
from larder.plans.study import Study
from larder.runtime.execution import run_concurrently


def _build_metrics_row(
    predictions: DataFrame, metadata: Mapping[str, object], metric_names: Sequence[str]
) -> DataFrame:
    """Build one row of ``metadata`` (Python values or columns) followed by the named metrics."""
    metadata_cols = [F.lit(value).alias(name) for name, value in metadata.items()]
    return metrics.summarize_metrics(metrics.count_confusion_cells(predictions)).select(
        *metadata_cols, *metric_names
    )


def _split_size_columns(n_train: int, n_test: int) -> dict[str, object]:
    return {
        "n_train": F.lit(n_train).cast("bigint"),
        "n_test": F.lit(n_test).cast("bigint"),
    }


def _build_test_vectors(study: Study) -> DataFrame:
    return hash_tokens(study.classes.with_label(study.test), study.num_features)


def build_untuned_report(study: Study) -> DataFrame:
    """Return one row with the untuned model's hyperparameters, split sizes and all metrics."""
    split_sizes, model = run_concurrently(
        study.spark, lambda: study.side_sizes, lambda: study.untuned_model
    )
    metadata = {"num_features": model.num_features, "smoothing": model.smoothing}
    metadata |= _split_size_columns(model.n_train, split_sizes.n_test)
    return _build_metrics_row(study.untuned_predictions, metadata, metrics.METRIC_NAMES)


def tuned_report(study: Study) -> DataFrame:
    """Return one row with the tuned model's hyperparameters, split sizes and all metrics.

    Also includes its cross-validation score, in a column such as ``cv_f1``.
    """
    split_sizes, model = run_concurrently(
        study.spark, lambda: study.side_sizes, lambda: study.tuned_model
    )
    best_point = study.best_point
    metadata = {
        "num_features": best_point.num_features,
        "smoothing": best_point.smoothing,
        f"cv_{metrics.short_metric_name(study.settings.metric)}": F.lit(
            best_point.score
        ).cast("double"),
    }
    metadata |= _split_size_columns(model.n_train, split_sizes.n_test)
    return _build_metrics_row(study.tuned_predictions, metadata, metrics.METRIC_NAMES)


def build_class_report(study: Study) -> DataFrame:
    """Report the untuned model's counts, scores and ``n_train`` per cuisine in the test set."""
    counts = study.untuned_model.counts
    class_sizes = {
        "cuisine": pa.array(counts.classes.names, pa.string()),
        "n_train": counts.sizes[0],
    }
    scores = metrics.compute_class_scores(
        metrics.count_confusion_cells(study.untuned_predictions)
    )
    return study.spark.createDataFrame(pa.table(class_sizes)).join(scores, "cuisine")


def build_model_report(study: Study, model: Model) -> DataFrame:
    """Return one row with the split sizes and all metrics for a model of any type."""
    size_cols = _split_size_columns(model.n_train, study.side_sizes.n_test)
    return _build_metrics_row(
        model.predict(study.test), size_cols, metrics.METRIC_NAMES
    )


def build_confusion_matrices(study: Study) -> DataFrame:
    """Return the non-zero confusion matrix cells for the ``tuned`` and ``untuned`` models."""
    return metrics.count_confusion_cells(study.predictions_by_model(), "model")


def smoothing_curve(study: Study) -> DataFrame:
    """Compute training and test macro F1 for each smoothing value. A gap indicates overfitting."""
    smoothing_values = sorted(set(study.settings.smoothing_grid))
    vectors_by_split = {
        "train": study.stored_training.vectors(),
        "test": _build_test_vectors(study),
    }
    counts = study.untuned_model.counts
    cells = {
        split: evaluate_variants(
            counts, vectors.withColumn("variant", F.lit(0)), smoothing_values
        )
        for split, vectors in vectors_by_split.items()
    }
    scores = metrics.summarize_metrics(union_tagged("side", cells), "smoothing", "side")
    curve = scores.groupBy("smoothing").agg(
        F.expr("max(macro_f1) FILTER (WHERE side = 'train') AS train_macro_f1"),
        F.expr("max(macro_f1) FILTER (WHERE side = 'test') AS test_macro_f1"),
    )
    smoothing_df = study.spark.range(1).select(
        F.explode(F.lit(smoothing_values)).alias("smoothing")
    )
    return smoothing_df.join(curve, "smoothing", "left")


def evaluate_class_weighting(study: Study) -> DataFrame:
    """Compare recall and F1 per test set cuisine with and without inverse-frequency weights."""
    baseline = study.untuned_model
    models = {"plain": baseline, "weighted": baseline.weighted(study.classes.weights())}
    predictions = union_tagged(
        "model", {name: m.predict(study.test) for name, m in models.items()}
    )
    scores = metrics.compute_class_scores(
        metrics.count_confusion_cells(predictions, "model"), "model"
    )
    return scores.groupBy("cuisine").agg(
        F.max("n_true").alias("n_true"),
        *[
            F.expr(f"max({metric}) FILTER (WHERE model = '{name}') AS {metric}_{name}")
            for metric in ("recall", "f1")
            for name in models
        ],
    )


def evaluate_cleaning_stages(study: Study) -> DataFrame:
    """Report test metrics for a model fitted at each cleaning stage of the training split."""
    stage_names = ["uncleaned", "no_conflicts", "cleaned"]
    counts = _count_terms_by_cleaning_stage(study)
    stage_cols = F.posexplode(constant_array(stage_names, "string")).alias(
        "variant", "training_set"
    )

    vectors = _build_test_vectors(study).select("*", stage_cols)
    cells = evaluate_variants(counts, vectors, [study.settings.smoothing])
    scores = metrics.summarize_metrics(cells, "variant")

    n_train = F.get(
        constant_array(counts.sizes.sum(axis=1).tolist(), "bigint"), "variant"
    )
    stages = study.spark.range(1).select(stage_cols).join(scores, "variant", "left")
    return stages.select(
        "training_set", n_train.alias("n_train"), *metrics.PRIMARY_METRICS
    )


def _count_terms_by_cleaning_stage(study: Study) -> TermCounts:
    """Count terms for three training variants: raw, conflicts removed, and also deduplicated."""
    training = study.training
    uncleaned = training.classes.with_label(study.uncleaned_train)
    raw_vectors = hash_tokens(uncleaned, training.num_features).withColumn(
        "variant", F.lit(0)
    )
    # Weight each clean recipe by n_copies to reconstruct the counts before deduplication.
    clean_vectors = training.vectors().selectExpr(
        "*", "stack(2, 1, n_copies, 2, 1L) AS (variant, copies)"
    )
    counts = count_terms(raw_vectors, "variant", "label").unionByName(
        count_terms(clean_vectors, "variant", "label", copies=F.col("copies"))
    )
    return TermCounts.from_counts(counts, training.classes, [training.num_features] * 3)


def compare_classifiers(study: Study) -> DataFrame:
    """Evaluate three classifiers on the same split and features, ranked by weighted F1."""
    training = study.stored_training
    trainers = {
        "naive_bayes": lambda: study.untuned_model,
        "logistic_regression": lambda: logistic.fit(training),
        "one_vs_rest_svm": lambda: svm.fit(training),
    }
    split_sizes, *models = run_concurrently(
        study.spark, lambda: study.side_sizes, *trainers.values()
    )
    size_cols = _split_size_columns(study.untuned_model.n_train, split_sizes.n_test)
    reports = {
        name: _build_metrics_row(
            model.predict(study.test), size_cols, metrics.PRIMARY_METRICS
        )
        for name, model in zip(trainers, models, strict=True)
    }
    order_by = [F.desc("weighted_f1"), "classifier"]
    return get_top_k(union_tagged("classifier", reports), order_by, len(reports))
