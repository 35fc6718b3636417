"""Evaluation metrics for multiclass predictions.

Predictions have a true label ``cuisine`` and a ``predicted`` label. They are scanned once to build
confusion matrix *cells*: the count ``n`` of each label pair. All other results are derived from
that small table. ``by`` names the grouping columns, such as model, fold or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import percent
from larder.operators.profile import TOP_K
from larder.operators.ranking import grand_total, get_top_k_per_group

METRIC_NAMES = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "weighted_fpr",
    "macro_f1",
)
PRIMARY_METRICS = ("accuracy", "weighted_f1", "macro_f1")
LOWER_IS_BETTER = ("weighted_fpr",)

# Salt the header join to spread one matrix's rows across tasks. Each bucket gets a header copy.
_HEADER_SALT_BUCKETS = 32


def check_metric_names(*names: str) -> None:
    """Raise ``ValueError`` if any name is not in ``METRIC_NAMES``."""
    if unknown := sorted(set(names) - set(METRIC_NAMES)):
        raise ValueError(f"Unknown measures {unknown}; choose from {METRIC_NAMES}")


def short_metric_name(metric: str) -> str:
    """Return the short form of a metric name, as used in column names such as ``mean_f1``."""
    return metric.removeprefix("weighted_")


def _has_label_and_prediction() -> Column:
    return F.expr("cuisine IS NOT NULL AND predicted IS NOT NULL")


def accuracy(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_right`` and ``accuracy_percent`` over the ``n_pairs`` complete label pairs.

    Rows with a null label or prediction are counted in ``n_skipped``.
    """
    counts = predictions.groupBy(*by).agg(
        F.count_if(_has_label_and_prediction()).alias("n_pairs"),
        F.count_if(~_has_label_and_prediction()).alias("n_skipped"),
        F.expr("count_if(cuisine = predicted)").alias("n_right"),
    )
    return counts.withColumn("accuracy_percent", percent("n_right", "n_pairs"))


def count_confusion_cells(predictions: DataFrame, *by: str) -> DataFrame:
    """Return the non-zero confusion matrix cells, ignoring rows with a null label or prediction."""
    valid_predictions = predictions.filter(_has_label_and_prediction())
    return valid_predictions.groupBy(*by, "cuisine", "predicted").agg(
        F.count("*").alias("n")
    )


def compute_class_scores(cells: DataFrame, *by: str) -> DataFrame:
    """Compute counts, ``precision``, ``recall`` and ``f1`` for each class with non-zero support."""
    # Each cell contributes once to its true class and once to its predicted class.
    contributions = cells.selectExpr(
        *by,
        """stack(2,
            cuisine,   n,  0L, IF(cuisine = predicted, n, 0L),
            predicted, 0L, n,  0L
        ) AS (cuisine, n_true, n_predicted, n_right)""",
    )
    counts = contributions.groupBy(*by, "cuisine").agg(
        *[F.sum(name).alias(name) for name in ("n_true", "n_predicted", "n_right")]
    )
    return counts.filter("n_true > 0").selectExpr(
        "*",
        "coalesce(try_divide(n_right, n_predicted), 0) AS precision",
        "n_right / n_true AS recall",
        "2 * n_right / (n_true + n_predicted) AS f1",
    )


def compute_class_metrics(cells: DataFrame, *by: str) -> DataFrame:
    """Compute class scores plus the false positive rate ``fpr`` (null with only one true class)."""
    scores = compute_class_scores(cells, *by)
    if by:
        totals = cells.groupBy(F.struct(*by).alias("_group")).agg(
            F.sum("n").alias("_n_pairs")
        )
        with_totals = scores.withColumn("_group", F.struct(*by)).join(
            totals, "_group", "left"
        )
    else:
        with_totals = scores.withColumn("_n_pairs", grand_total(cells))
    fpr = F.expr("try_divide(n_predicted - n_right, _n_pairs - n_true)")
    return with_totals.select(*scores.columns, fpr.alias("fpr"))


def summarize_metrics(cells: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_pairs``, ``n_classes`` and every metric in ``METRIC_NAMES``.

    Weighted metrics weight each class by its support. Without ``by`` the result always has one
    row, whose metrics are null if ``cells`` is empty.
    """
    agg_exprs = (
        "coalesce(sum(n_true), 0) AS n_pairs",
        "count(*) AS n_classes",
        "sum(n_right) / sum(n_true) AS accuracy",
        "sum(n_true * precision) / sum(n_true) AS weighted_precision",
        "sum(n_right) / sum(n_true) AS weighted_recall",
        "sum(n_true * f1) / sum(n_true) AS weighted_f1",
        "sum(n_true * fpr) / sum(n_true) AS weighted_fpr",
        "avg(f1) AS macro_f1",
    )
    return compute_class_metrics(cells, *by).groupBy(*by).agg(*map(F.expr, agg_exprs))


def top_misclassifications(cells: DataFrame, by: str, k: int = TOP_K) -> DataFrame:
    """Return each group's ``k`` largest off-diagonal cells, with their share of the true class."""
    class_size = F.sum("n").over(Window.partitionBy(by, "cuisine"))
    with_percent = cells.withColumn("percent_of_cuisine", percent("n", class_size))
    order_by = [F.desc("n"), "cuisine", "predicted"]
    return get_top_k_per_group(
        with_percent.filter("cuisine != predicted"), [by], order_by, k
    )


def _build_matrix_rows(cells: DataFrame, by: str) -> DataFrame:
    """Return each true class's support ``n_true`` and a map from predicted class to count."""
    counts = F.map_from_entries(F.collect_list(F.struct("predicted", "n")))
    return cells.groupBy(by, "cuisine").agg(
        F.sum("n").alias("n_true"), counts.alias("row")
    )


def _with_header(matrix_rows: DataFrame, headers: DataFrame, by: str) -> DataFrame:
    salted_headers = headers.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.lit(_HEADER_SALT_BUCKETS)))
    )
    salt = F.pmod(F.hash("cuisine"), F.lit(_HEADER_SALT_BUCKETS)) + 1
    return (
        matrix_rows.withColumn("_copy", salt)
        .join(salted_headers, [by, "_copy"])
        .drop("_copy")
    )


def build_dense_confusion_matrix(cells: DataFrame, by: str) -> DataFrame:
    """Fill missing cells with zero. Classes seen only in predictions also get a matrix column."""
    classes = cells.select(by, F.explode(F.array("cuisine", "predicted")).alias("name"))
    headers = classes.groupBy(by).agg(F.collect_set("name").alias("header"))
    matrix_rows = _with_header(_build_matrix_rows(cells, by), headers, by)
    exploded = matrix_rows.withColumn("predicted", F.explode("header"))
    return exploded.selectExpr(
        by, "cuisine", "predicted", "coalesce(row[predicted], 0) AS n"
    )


def build_square_confusion_matrix(cells: DataFrame, by: str) -> DataFrame:
    """Return one row per true class, with its ``label`` index and ``counts`` in label order.

    Labels are assigned by descending support. Classes seen only in predictions have no matrix
    column and are counted in ``n_other``.
    """
    sizes = cells.groupBy(by, "cuisine").agg((-F.sum("n")).alias("rank"))
    sorted_classes = F.sort_array(F.collect_list(F.struct("rank", "cuisine")))[
        "cuisine"
    ]
    matrix_rows = _with_header(
        _build_matrix_rows(cells, by),
        sizes.groupBy(by).agg(sorted_classes.alias("header")),
        by,
    )
    matrix_rows = matrix_rows.withColumn(
        "label", F.expr("int(array_position(header, cuisine)) - 1")
    )
    counts = F.expr("transform(header, name -> coalesce(row[name], 0))")
    with_counts = matrix_rows.withColumn("counts", counts)
    n_other = F.expr("n_true - aggregate(counts, 0L, (total, n) -> total + n)")
    return with_counts.select(
        by, "label", "cuisine", "counts", n_other.alias("n_other")
    )
