"""Cross-validation. The validation fold is always held out of feature and classifier fitting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models import gradient_fit
from larder.models.kernels.linear import Loss, hinge_loss
from larder.models.naive_bayes import evaluate_variants
from larder.models.term_counts import TermCounts, materialize_term_counts
from larder.models.training_set import TrainingSet
from larder.operators import metrics
from larder.operators.features import plan_shared_hash_sizes
from larder.operators.joins import union_all
from larder.operators.ranking import grand_total
from larder.runtime.scratch import materialize

DEFAULT_METRIC = "weighted_f1"

# Mean scores within this tolerance of the best score are treated as ties.
_TIE_TOLERANCE = 1e-12


class GridPoint(NamedTuple):
    """Naive Bayes hyperparameters and their mean ``score`` (None if no fold could be scored)."""

    num_features: int
    smoothing: float
    score: float | None


def search_naive_bayes(
    training: TrainingSet,
    feature_counts: Iterable[int],
    smoothings: Iterable[float],
    folds: int,
    metric: str = DEFAULT_METRIC,
) -> list[GridPoint]:
    """Grid search over feature count and smoothing, scoring each point by its mean ``metric``."""
    return search_by_metrics(training, feature_counts, smoothings, folds, [metric])[
        metric
    ]


def search_by_metrics(
    training: TrainingSet,
    feature_counts: Iterable[int],
    smoothings: Iterable[float],
    folds: int,
    metric_names: Sequence[str],
) -> dict[str, list[GridPoint]]:
    """Run the Naive Bayes grid search for several metrics at once.

    Takes two passes regardless of grid size. The first counts terms by fold; each fold's model is
    the sum of the other folds' counts. The second scores each recipe with every model it was held
    out from. Both read the same materialized vectors, since hashing is the most expensive step.
    """
    metrics.check_metric_names(*metric_names)
    sizes = sorted(set(feature_counts))
    smoothings = sorted(set(smoothings))
    stored = materialize_term_counts(training, sizes).stored
    vectors, by_fold = stored.vectors, stored.counts
    variant = F.expr(f"size_index * {folds} + fold")
    other_folds = F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
    counts = TermCounts.from_counts(
        by_fold.withColumn("fold", other_folds).withColumn("variant", variant),
        training.classes,
        [size for size in sizes for _ in range(folds)],
    )
    variant_groups = {
        min(group) * folds + fold: [index * folds + fold for index in group]
        for (_, group), fold in product(plan_shared_hash_sizes(sizes), range(folds))
    }
    cells = evaluate_variants(
        counts, vectors.withColumn("variant", variant), smoothings, variant_groups
    )
    fold_scores = metrics.summarize_metrics(cells, "variant", "smoothing")
    by_point = fold_scores.groupBy(F.expr(f"variant DIV {folds}"), "smoothing")
    mean_rows = by_point.agg(
        *(F.avg(name).alias(name) for name in metric_names)
    ).collect()
    means = {(sizes[row[0]], row.smoothing): row.asDict() for row in mean_rows}
    points = list(product(sizes, smoothings))
    return {
        name: [GridPoint(*point, means.get(point, {}).get(name)) for point in points]
        for name in metric_names
    }


def best_score_index(
    scores: Sequence[float | None], metric: str = DEFAULT_METRIC
) -> int:
    """Return the first index of the best score, skipping missing scores unless all are missing."""
    sign = -1 if metric in metrics.LOWER_IS_BETTER else 1
    signed_scores = [
        float("-inf") if score is None else sign * score for score in scores
    ]
    return [
        value >= max(signed_scores) - _TIE_TOLERANCE for value in signed_scores
    ].index(True)


def best_point(points: Sequence[GridPoint], metric: str = DEFAULT_METRIC) -> GridPoint:
    """Return the best-scoring point, breaking ties by fewer features, then less smoothing."""
    simplest_first = sorted(points, key=lambda point: point[:2])
    return simplest_first[
        best_score_index([point.score for point in simplest_first], metric)
    ]


def build_grid_table(
    spark: SparkSession, points: Sequence[GridPoint], metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Return one row per grid point, with a score column like ``mean_f1`` and an ``is_best`` flag."""
    best = best_point(points, metric)
    is_integer_smoothing = all(isinstance(point.smoothing, int) for point in points)
    schema = pa.schema(
        {
            "num_features": pa.int32(),
            "smoothing": pa.int32() if is_integer_smoothing else pa.float64(),
            f"mean_{metrics.short_metric_name(metric)}": pa.float64(),
            "is_best": pa.bool_(),
        }
    )
    rows = [dict(zip(schema.names, (*point, point == best))) for point in points]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def cross_validate_linear(
    training: TrainingSet,
    loss: Loss,
    grid: Sequence[gradient_fit.FitSettings],
    folds: int,
) -> DataFrame:
    """Compute all metrics for each ``point`` (an index into ``grid``) and scorable ``fold``."""
    point_folds = list(product(range(len(grid)), range(folds)))
    trials = [gradient_fit.Trial(grid[point], fold) for point, fold in point_folds]
    recipes = training.recipes
    predictions = union_all(
        model.predict(
            recipes.filter(F.col("fold") == fold).withColumn("point", F.lit(point))
        )
        for (point, fold), model in zip(
            point_folds, gradient_fit.fit_trials(training, loss, trials)
        )
    )
    cells = metrics.count_confusion_cells(predictions, "point", "fold")
    return materialize(metrics.summarize_metrics(cells, "point", "fold"))


def search_svm(
    training: TrainingSet, grid: Sequence[gradient_fit.FitSettings], folds: int
) -> DataFrame:
    """Grid search one-vs-rest SVMs, returning per-fold and mean ``weighted_f1`` for each point.

    Every non-empty fold gets a row. A fold whose training split is empty scores 0.
    """
    scores = cross_validate_linear(training, hinge_loss, grid, folds)
    fold_sizes = materialize(
        training.recipes.groupBy("fold").agg(F.count("*").alias("n"))
    )

    def summarize_point(point: int, settings: gradient_fit.FitSettings) -> DataFrame:
        point_scores = scores.filter(F.col("point") == point).select(
            "fold", "weighted_f1"
        )
        fold_scores = fold_sizes.join(point_scores, "fold", "left").fillna(
            {"weighted_f1": 0.0}
        )
        return fold_scores.select(
            F.lit(float(settings.reg_param)).alias("reg_param"),
            F.lit(settings.max_iter).alias("max_iter"),
            "fold",
            (grand_total(fold_sizes) - F.col("n")).alias("n_train"),
            F.col("n").alias("n_validation"),
            "weighted_f1",
            fold_scores.agg(F.avg("weighted_f1")).scalar().alias("mean_f1"),
        )

    return union_all(
        summarize_point(point, settings) for point, settings in enumerate(grid)
    )
