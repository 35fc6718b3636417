"""Streaming jobs that consume the recipe feed.

The feed has at-least-once delivery and no ordering guarantee. Every job counts each message exactly
once, regardless of redelivery or late arrival, and treats an edit as a separate message.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.tokens import list_key
from larder.functions.values import percent, utc_date
from larder.models import naive_bayes
from larder.models.naive_bayes import NaiveBayesModel
from larder.models.term_counts import count_terms
from larder.operators.features import ALL_RECIPES_BUCKET, hash_tokens
from larder.operators.labels import ClassIndex, filter_labelled
from larder.operators.profile import count_tokens
from larder.operators.ranking import with_percent_of_total
from larder.operators.tokenize import sort_tokens, tokenize
from larder.plans.scoring import predict_messages
from larder.runtime.execution import cached
from larder.sources.versioned import VersionedFolder
from larder.streaming.job import StreamJob
from larder.streaming.sinks import AppendTable, UpsertTable

# A stream's vocabulary is not known in advance, so its model has a fixed number of hash buckets.
STREAM_NUM_FEATURES = 3000


def deduplicate_messages(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate messages by ``message_id``. The state store holds only the ids seen so far.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a frequently
    redelivered message would cause skew. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["message_id"], return_index=True)[1])

    messages_df = feed_df.select("message_id", *columns)
    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates(["message_id"])


class FeedPredictions(StreamJob):
    """Scores each message with a fixed model and stores the predictions."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, model: NaiveBayesModel):
        super().__init__(spark, folder)
        self.model = model
        self.predictions = AppendTable(
            spark,
            f"{folder}/predictions",
            "message_id bigint, recipe_id bigint, predicted string, score double",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(stream_df, "recipe_id", "ingredients")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State commits only if the batch is fully consumed, which an empty model would skip.
            batch_df.count()
            self.predictions.append(predict_messages(self.model, batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read()


class IngredientCounts(StreamJob):
    """Maintains token counts. Percentages are computed on read, as any message changes them all."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark, f"{folder}/counts", "token string, n bigint", ["token"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return count_tokens(tokenize(deduplicate_messages(stream_df, "ingredients")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return with_percent_of_total(self.counts.read())


class DailyCuisineCounts(StreamJob):
    """Counts messages by cuisine and UTC date of ``sent_at``, falling back to ``arrived_at``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark,
            f"{folder}/counts",
            "sent_on date, cuisine string, n bigint",
            ["sent_on", "cuisine"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        sent_on = utc_date(F.coalesce("sent_at", "arrived_at"))
        dated_df = filter_labelled(stream_df).withColumn("sent_on", sent_on)
        messages_df = deduplicate_messages(dated_df, "sent_on", "cuisine")
        return messages_df.groupBy("sent_on", "cuisine").agg(F.count("*").alias("n"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        daily_total = F.sum("n").over(Window.partitionBy("sent_on"))
        return self.counts.read().withColumn("percent_count", percent("n", daily_total))


class CleanTrainingSet(StreamJob):
    """Deduplicates labelled messages by ingredient list, excluding lists with label conflicts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lists = UpsertTable(
            spark,
            f"{folder}/lists",
            "list_key binary, message_id bigint, cuisine string, tokens array<string>,"
            " n_copies bigint, withdrawn boolean",
            ["list_key"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        messages_df = deduplicate_messages(
            filter_labelled(stream_df), "cuisine", "ingredients"
        )
        grouped_by_tokens = sort_tokens(tokenize(messages_df)).groupBy("tokens")
        return grouped_by_tokens.agg(
            F.min("message_id").alias("message_id"),
            F.min("cuisine").alias("cuisine"),
            F.count("*").alias("n_copies"),
            (F.min("cuisine") != F.max("cuisine")).alias("withdrawn"),
        ).select("*", list_key())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lists.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.lists.read().filter("NOT withdrawn").drop("list_key", "withdrawn")


class CurrentModel(StreamJob):
    """Saves a Naive Bayes model after each batch, trained on all labelled messages so far.

    The state holds raw term counts, which are independent of IDF. The model is therefore identical
    to a single batch fit, and the state size is bounded by cuisines times hash buckets.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_features: int = STREAM_NUM_FEATURES,
        smoothing: float = naive_bayes.SMOOTHING,
    ):
        super().__init__(spark, folder)
        self.num_features = num_features
        self.smoothing = smoothing
        self.model_folder = f"{folder}/model"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_resuming = VersionedFolder(self.spark, self.model_folder).exists()
        if is_resuming and self.model().num_features != self.num_features:
            raise ValueError(
                "A stream's counts cannot be continued with another feature count"
            )
        messages_df = deduplicate_messages(
            filter_labelled(stream_df), "cuisine", "ingredients"
        )
        return count_terms(
            hash_tokens(tokenize(messages_df), self.num_features), "cuisine"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as counts_df:
            class_counts_df = counts_df.filter(F.col("bucket") == ALL_RECIPES_BUCKET)
            class_index = ClassIndex.from_counts(
                class_counts_df.withColumnRenamed("doc_freq", "n")
            )
            indexed_df = class_index.with_label(counts_df, row_key="bucket")
            model = NaiveBayesModel.from_counts(
                indexed_df, class_index, self.num_features, self.smoothing
            )
        model.save(self.model_folder, batch_id)

    def model(self) -> NaiveBayesModel:
        """Load the latest saved model for inference."""
        return NaiveBayesModel.load(self.spark, self.model_folder)

    def read(self) -> DataFrame:
        n_messages = F.col("n_recipes").alias("n_messages")
        parameters_df = self.model().parameters()
        return parameters_df.select(
            "cuisine", "bucket", n_messages, "log_prior", "log_likelihood"
        )
