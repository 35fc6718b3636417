"""Queries that evaluate external classifiers from their prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.tokens import join_tokens
from larder.operators import metrics
from larder.plans.matrices import store_square_matrices
from larder.queries import sql
from larder.runtime.scratch import scratch_path
from larder.sources.tables import read_table

_PAIRS = """
SELECT model, cuisine, guess FROM guess_log WHERE cuisine IS NOT NULL AND guess IS NOT NULL"""
_MEASURES = sql.measures("log", _PAIRS)
_CELLS = f"cells AS (SELECT *, count(*) AS n FROM ({_PAIRS}) GROUP BY ALL)"


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guess_log").withColumnRenamed(
        "guess", "predicted"
    )


def _load_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_confusion_cells(_read_predictions(spark, data_dir), "model")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy as a percentage."""
    return metrics.accuracy(_read_predictions(spark, data_dir), "model")


MODEL_ACCURACY_SQL = """
SELECT model, count(cuisine = guess) AS n_pairs, count(*) - n_pairs AS n_skipped,
    count(*) FILTER (cuisine = guess) AS n_right,
    100 * n_right / nullif(n_pairs, 0) AS accuracy_percent
FROM guess_log GROUP BY model"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and false positive rate per classifier and true cuisine."""
    return metrics.compute_class_metrics(
        _load_confusion_cells(spark, data_dir), "model"
    )


PER_CLASS_METRICS_SQL = sql.build_statement(
    _MEASURES, "SELECT * RENAME (trial AS model) FROM log_classes"
)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall, F1 and false positive rate per classifier."""
    return metrics.summarize_metrics(
        _load_confusion_cells(spark, data_dir), "model"
    ).select(
        "model",
        "n_pairs",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "weighted_fpr",
    )


WEIGHTED_METRICS_SQL = sql.build_statement(
    _MEASURES,
    """SELECT trial AS model, n_pairs,
        weighted_precision, weighted_recall, weighted_f1, weighted_fpr
    FROM log_measures""",
)


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's macro F1, which weights all cuisines equally."""
    metrics_df = metrics.summarize_metrics(
        _load_confusion_cells(spark, data_dir), "model"
    )
    return metrics_df.select("model", "n_classes", "macro_f1")


MACRO_F1_SQL = sql.build_statement(
    _MEASURES, "SELECT trial AS model, n_classes, macro_f1 FROM log_measures"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion matrix in long format, including zero-count cells."""
    matrix_df = metrics.build_dense_confusion_matrix(
        _load_confusion_cells(spark, data_dir), "model"
    )
    return matrix_df.withColumnRenamed("predicted", "guess")


CONFUSION_MATRIX_SQL = sql.build_statement(
    _CELLS,
    """SELECT model, cuisine, guess, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT model, cuisine FROM cells)
    JOIN (SELECT model, guess FROM cells UNION SELECT model, cuisine FROM cells) USING (model)
    LEFT JOIN cells USING (model, cuisine, guess)""",
)


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each classifier's square confusion matrix, pivoted by cuisine, and return its rows."""
    matrix_df = store_square_matrices(
        _load_confusion_cells(spark, data_dir), scratch_path(spark, "matrices")
    )
    return matrix_df.withColumn(
        "counts", join_tokens(F.col("counts").cast("array<string>"), ",")
    )


CONFUSION_MATRIX_WIDE_SQL = sql.build_statement(
    _CELLS,
    """truths AS (
        SELECT model, cuisine, sum(n) AS size,
            (row_number() OVER (PARTITION BY model ORDER BY size DESC, cuisine) - 1)::INT AS label
        FROM cells GROUP BY model, cuisine)""",
    """SELECT model, label, cuisine, string_agg(coalesce(n, 0), ',' ORDER BY position) AS counts,
        (size - sum(coalesce(n, 0)))::BIGINT AS n_other
    FROM truths JOIN (SELECT model, cuisine AS guess, label AS position FROM truths) USING (model)
    LEFT JOIN cells USING (model, cuisine, guess) GROUP BY model, label, cuisine, size""",
)


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's 20 most frequent misclassifications."""
    return metrics.top_misclassifications(
        _load_confusion_cells(spark, data_dir), "model"
    ).select(
        "model",
        "place",
        "cuisine",
        F.col("predicted").alias("guess"),
        "n",
        "percent_of_cuisine",
    )


TOP_CONFUSIONS_SQL = sql.build_statement(
    _CELLS,
    """SELECT model,
        row_number() OVER (PARTITION BY model ORDER BY n DESC, cuisine, guess)::INT AS place,
        cuisine, guess, n, 100 * n / size AS percent_of_cuisine
    FROM (SELECT *, sum(n) OVER (PARTITION BY model, cuisine) AS size FROM cells)
    WHERE cuisine != guess QUALIFY place <= 20""",
)
