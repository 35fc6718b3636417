"""Term counts, the sufficient statistics for Naive Bayes.

Multinomial Naive Bayes on TF-IDF features depends on the training data only through counts per
cuisine and bucket. These counts are additive, so one pass over the recipes covers every fold,
smoothing value and class weighting, and a streaming job can update them incrementally.

Multiple *variants*, such as the training sets in cross-validation, are stored together and
identified by a zero-based ``variant`` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models.kernels import arrays
from larder.models.kernels import bayes as kernel
from larder.models.training_set import TrainingSet
from larder.operators.features import (
    ALL_RECIPES_BUCKET,
    hash_tokens_at_sizes,
    inverse_document_frequency,
    plan_shared_hash_sizes,
    explode_vectors,
)
from larder.operators.joins import shuffle_lookup_join, union_all
from larder.operators.labels import ClassIndex
from larder.runtime.limits import MODEL_CELLS
from larder.runtime.scratch import materialize

# Values collected to the driver per cell: the key, the label and two counts.
_VALUES_PER_CELL = 4

# Target size of each batch of vectors that a task aggregates.
_COUNT_BATCH_BYTES = 24 * 1024 * 1024

# Sentinel for a null fold during term counting.
_MISSING_FOLD = -(2**31)


def count_terms(
    vectors: DataFrame, *group_cols: str, copies: Column | int = 1
) -> DataFrame:
    """Compute ``doc_freq`` (recipe count) and ``tf_sum`` per group and ``bucket``.

    ``ALL_RECIPES_BUCKET`` holds the group size. Each row is weighted by ``copies``.
    """
    weighted = vectors.withColumn("_copies", F.lit(copies).cast("bigint"))
    entries = explode_vectors(weighted, *group_cols, "_copies", every_recipe=True)
    return entries.groupBy(*group_cols, "bucket").agg(
        F.sum("_copies").alias("doc_freq"), F.expr("sum(tf * _copies)").alias("tf_sum")
    )


def count_terms_at_sizes(recipes: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Hash the recipes' tokens and count terms by ``size_index``, ``fold`` and ``label``."""
    return count_shared_vectors(hash_tokens_at_sizes(recipes, sizes), sizes)


def materialize_term_counts(
    training: TrainingSet, feature_counts: Iterable[int]
) -> TrainingSet:
    """Return the training set with its vectors and term counts materialized for reuse."""
    training = training.hashed_for(feature_counts)
    stored = training.stored
    if stored.counts is not None:
        return training
    counts = count_shared_vectors(
        stored.vectors.fillna({"fold": _MISSING_FOLD}), stored.sizes
    )
    counts = counts.withColumn("fold", F.nullif("fold", F.lit(_MISSING_FOLD)))
    return replace(training, stored=stored._replace(counts=materialize(counts)))


def count_training_terms(training: TrainingSet) -> DataFrame:
    """Count a training set's terms by ``label``, summing materialized fold counts if available."""
    if training.num_features not in training.stored_sizes:
        return count_terms(training.vectors(), "label")
    stored = materialize_term_counts(training, training.stored_sizes).stored
    by_fold = stored.counts.filter(
        F.col("size_index") == stored.sizes.index(training.num_features)
    )
    return by_fold.groupBy("label", "bucket").agg(
        F.sum("doc_freq").alias("doc_freq"), F.sum("tf_sum").alias("tf_sum")
    )


def count_shared_vectors(vectors: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count terms in the output of ``hash_tokens_at_sizes`` for each of ``sizes``.

    Tasks pre-aggregate whole batches, which avoids producing a row per token per size.
    """

    def compute_partial_counts(group: dict[int, int]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.coalesce_batches(batches, _COUNT_BATCH_BYTES):
                yield from kernel.count_at_sizes(batch, group, ALL_RECIPES_BUCKET)

        group_df = vectors.filter(F.col("size_index") == min(group)).dropna(
            subset="fold"
        )
        inputs = group_df.selectExpr(
            "int(fold) AS fold", "int(label) AS label", "buckets", "tf"
        )
        return inputs.mapInArrow(count_partition, kernel.TERM_COUNTS)

    counts = union_all(
        compute_partial_counts(group) for _, group in plan_shared_hash_sizes(sizes)
    )
    return counts.groupBy("size_index", "fold", "label", "bucket").agg(
        F.sum("doc_freq").alias("doc_freq"), F.sum("tf_sum").alias("tf_sum")
    )


def _variant_bucket_key() -> Column:
    return F.expr(f"variant * {kernel.VARIANT_STRIDE} + bucket AS key")


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts, with one *cell* per observed (``variant``, ``bucket``, ``label``).

    Cells are split into two parts. The *head* covers the most frequent buckets, up to the model
    size limit, and is broadcast to the executors. The *tail* holds any remaining cells and stays
    a DataFrame, which is joined to the few vector entries that need it.
    """

    spark: SparkSession
    classes: ClassIndex
    num_features: tuple[int, ...]
    head: pa.Table
    tail: DataFrame | None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, classes: ClassIndex, num_features: Sequence[int]
    ) -> TermCounts:
        """Sum ``count_terms`` by ``variant`` and ``label``, given one feature count per variant."""
        cells = counts.groupBy("variant", "bucket", "label").agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("tf_sum").alias("tf_sum")
        )
        return cls.from_cells(cells, classes, num_features)

    @classmethod
    def from_cells(
        cls, cells: DataFrame, classes: ClassIndex, num_features: Sequence[int]
    ) -> TermCounts:
        """Build from rows with the ``cells()`` schema, splitting them into head and tail."""
        spark = cells.sparkSession
        cells = cells.select(
            "variant", "bucket", "label", "doc_freq", "tf_sum", _variant_bucket_key()
        )
        max_cells = MODEL_CELLS.get(spark) // _VALUES_PER_CELL
        tail = None
        if sum(num_features) * len(classes) > max_cells:
            cells = materialize(cells)
            if cells.count() > max_cells:
                cells, tail = _split_head_tail(cells, max_cells)
        return cls(spark, classes, tuple(num_features), cells.toArrow(), tail)

    def cells(self) -> DataFrame:
        """Return all head and tail cells. ``ALL_RECIPES_BUCKET`` cells hold the class sizes."""
        head = self.spark.createDataFrame(self.head)
        return (head if self.tail is None else head.unionByName(self.tail)).drop("key")

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of training recipes, by variant and label."""
        sizes = np.zeros((len(self.num_features), len(self.classes)), dtype=np.int64)
        rows = self.head.filter(pc.field("bucket") == ALL_RECIPES_BUCKET)
        sizes[rows["variant"].to_numpy(), rows["label"].to_numpy()] = rows[
            "doc_freq"
        ].to_numpy()
        return sizes

    @cached_property
    def totals(self) -> np.ndarray:
        """The sum of all TF-IDF features, by variant and label."""
        totals = np.zeros(self.sizes.shape)
        head = self._head_rows
        variants = (head.keys // kernel.VARIANT_STRIDE).repeat(head.lengths)
        idf = kernel.compute_idf(head.keys, head.doc_freq, self.sizes).repeat(
            head.lengths
        )
        np.add.at(totals, (variants, head.labels), head.counts * idf)
        if self.tail is not None:
            n_recipes = F.get(F.lit(self.sizes.sum(axis=1).tolist()), "variant")
            total = F.sum(F.col("tf_sum") * inverse_document_frequency(n_recipes))
            cells = self.tail.drop("doc_freq").join(
                _aggregate_bucket_usage(self.tail), "key"
            )
            for variant, label, value in (
                cells.groupBy("variant", "label").agg(total).collect()
            ):
                totals[variant, label] += value
        return totals

    @cached_property
    def shared_head(self) -> Broadcast:
        """A broadcast of the head's ``BucketRows`` fields, downcast to save worker memory."""
        keys, *counts = self._head_rows
        downcast = (
            array.astype(np.min_scalar_type(array.max(initial=0))) for array in counts
        )
        return self.spark.sparkContext.broadcast((keys, *downcast))

    @cached_property
    def _head_rows(self) -> kernel.BucketRows:
        return kernel.build_bucket_rows(
            self.head.filter(pc.field("bucket") != ALL_RECIPES_BUCKET)
        )

    def with_kernel_input(self, vectors: DataFrame) -> DataFrame:
        """Add ``_input``, the scoring inputs other than the head, per ``id`` and ``variant``.

        Without a tail this is only a projection, so scoring requires no shuffle.
        """
        fields = ["variant", "buckets", "tf"]
        if self.tail is None:
            return vectors.withColumn("_input", F.struct(*fields))
        tail_entries = materialize(self._rare_entries(vectors))
        cell_cols = ["key", "label", "doc_freq", "tf_sum"]
        tail_cells = (
            shuffle_lookup_join(
                tail_entries, self.tail.select(*cell_cols), ["key"], "inner"
            )
            .groupBy("id", "variant")
            .agg(F.collect_list(F.struct(*cell_cols)).alias("tail"))
        )
        joined = vectors.join(tail_cells.hint("merge"), ["id", "variant"], "left")
        return joined.select(
            *vectors.columns, F.struct(*fields, "tail").alias("_input")
        )

    def _rare_entries(self, vectors: DataFrame) -> DataFrame:
        """Return ``id``, ``variant`` and ``key`` for each entry whose bucket is not in the head.

        The head is already broadcast, so filtering on it avoids exploding and joining most entries.
        """
        head = self.shared_head

        def filter_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buckets = kernel.BucketRows(*head.value)
            for batch in batches:
                rows, keys = kernel.find_tail_entries(batch, buckets)
                yield batch.drop_columns("buckets").take(rows).append_column(
                    "key", pa.array(keys)
                )

        inputs = vectors.select("id", "variant", "buckets")
        return inputs.mapInArrow(
            filter_partition, f"{inputs.drop('buckets').schema.toDDL()}, key bigint"
        )


def _aggregate_bucket_usage(cells: DataFrame) -> DataFrame:
    return cells.groupBy("key").agg(
        F.sum("doc_freq").alias("doc_freq"), F.count("*").alias("n")
    )


def _split_head_tail(cells: DataFrame, max_cells: int) -> tuple[DataFrame, DataFrame]:
    """Split into head (class sizes plus up to ``max_cells`` cells of the top buckets) and tail."""
    usage = materialize(
        _aggregate_bucket_usage(cells.filter(F.col("bucket") != ALL_RECIPES_BUCKET))
    )
    # Bin document frequency on a log scale, a few percent per bin, to keep the histogram small.
    freq_bin = F.floor(F.log2("doc_freq") * 16)
    cutoff = -1
    for bin_index, n_cells in sorted(
        usage.groupBy(freq_bin).sum("n").collect(), reverse=True
    ):
        max_cells -= n_cells
        if max_cells < 0:
            cutoff = bin_index
            break
    tail_keys = usage.filter(freq_bin <= cutoff).select("key")
    return cells.join(tail_keys, "key", "left_anti"), materialize(
        cells.join(tail_keys, "key", "left_semi")
    )
