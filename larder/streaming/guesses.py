"""Daily classifier metrics computed from a stream of labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.values import utc_date
from larder.operators import metrics
from larder.streaming.job import StreamJob
from larder.streaming.sinks import UpsertTable

_DAILY_KEY_COLUMNS = ["model", "scored_on"]


class DailyModelMetrics(StreamJob):
    """Maintains accuracy and F1 for each model and UTC date.

    The state holds the daily confusion matrix counts. Each batch recomputes metrics only for the
    dates it affects, no matter how late the data arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = UpsertTable(
            spark,
            f"{folder}/cells",
            "model string, scored_on date, cuisine string, predicted string, n bigint",
            [*_DAILY_KEY_COLUMNS, "cuisine", "predicted"],
            partition_by=["scored_on"],
        )
        self.measures = UpsertTable(
            spark,
            f"{folder}/measures",
            "model string, scored_on date, n_pairs bigint, accuracy double, weighted_f1 double,"
            " macro_f1 double",
            _DAILY_KEY_COLUMNS,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        predictions_df = stream_df.withColumnRenamed("guess", "predicted")
        dated_df = predictions_df.withColumn("scored_on", utc_date("scored_at"))
        return metrics.count_confusion_cells(dated_df, *_DAILY_KEY_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_keys_df = (
            self.cells.upsert(batch_df, batch_id).select(*_DAILY_KEY_COLUMNS).distinct()
        )
        dates = [
            date for (date,) in updated_keys_df.select("scored_on").distinct().collect()
        ]
        confusion_df = self.cells.read(F.col("scored_on").isin(dates))
        metrics_df = metrics.summarize_metrics(
            confusion_df.join(updated_keys_df, _DAILY_KEY_COLUMNS, "left_semi"),
            *_DAILY_KEY_COLUMNS,
        )
        self.measures.upsert(
            metrics_df.select(*_DAILY_KEY_COLUMNS, "n_pairs", *metrics.PRIMARY_METRICS),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.measures.read()
