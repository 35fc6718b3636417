"""Read and write confusion matrices in a readable wide format: one numbered column per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.values import array_to_columns
from larder.operators.metrics import build_square_confusion_matrix
from larder.runtime.scratch import materialize
from larder.sources.versioned import VersionedFolder


def store_square_matrices(cells: DataFrame, folder: str) -> DataFrame:
    """Write each ``model``'s matrix and return the output of ``build_square_confusion_matrix``.

    A matrix with K classes has count columns ``_1`` to ``_K`` and is written to the partition
    ``classes=K``. All models with the same number of classes share a single write.
    """
    matrix_rows = materialize(build_square_confusion_matrix(cells, "model"))
    matrix_sizes = matrix_rows.select(F.size("counts")).distinct().collect()
    with VersionedFolder(cells.sparkSession, folder).publish() as path:
        for (n_classes,) in matrix_sizes:
            matrices = matrix_rows.filter(F.size("counts") == n_classes).select(
                "model",
                "label",
                "cuisine",
                "n_other",
                *array_to_columns("counts", n_classes),
            )
            matrices.write.parquet(f"{path}/classes={n_classes}")
    return matrix_rows


def read_square_matrix(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Read one model's confusion matrix, ordered by label."""
    path = VersionedFolder(spark, folder).latest()
    model_filter = F.col("model") == model
    n_classes = (
        spark.read.schema("model string").parquet(path).filter(model_filter).count()
    )
    if n_classes == 0:
        raise KeyError(f"{folder} holds no matrix of {model!r}")
    return (
        spark.read.parquet(f"{path}/classes={n_classes}")
        .filter(model_filter)
        .orderBy("label")
    )
