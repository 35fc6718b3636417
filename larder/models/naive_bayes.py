"""Multinomial Naive Bayes on hashed TF-IDF features.

Results match an MLlib pipeline of ``HashingTF``, ``IDF`` and ``NaiveBayes``. Unlike MLlib, fitting
takes a single pass, changing the smoothing or class weights needs no refit, labels may be
non-contiguous, and a model may exceed the memory of a single process.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.models import storage
from larder.models.kernels import arrays
from larder.models.kernels import bayes as kernel
from larder.models.term_counts import TermCounts, count_training_terms
from larder.models.training_set import TrainingSet
from larder.operators.features import (
    ALL_RECIPES_BUCKET,
    fill_missing_buckets,
    hash_tokens,
    inverse_document_frequency,
    with_bucket,
)
from larder.operators.labels import ClassIndex
from larder.operators.profile import TOP_K
from larder.operators.ranking import get_top_k_per_group
from larder.operators.tokenize import explode_tokens
from larder.runtime.execution import prevent_udf_reevaluation
from larder.runtime.scratch import materialize

NAIVE_BAYES = "naive_bayes"

SMOOTHING = 2
SMOOTHING_GRID = (1, 2, 3, 4, 5, 6, 7)

# Target evaluation batch size, large enough to hold many vectors per variant.
_EVAL_BATCH_BYTES = 16 * 1024 * 1024


def _check_smoothing(*values: float) -> None:
    if not values or min(values) <= 0:
        raise ValueError("Smoothing must be positive")


def _build_class_stats(
    counts: TermCounts, weights: Sequence[float] | None = None
) -> kernel.ClassStats:
    class_weights = (
        np.ones(len(counts.classes)) if weights is None else np.array(weights)
    )
    return kernel.ClassStats(
        np.array(counts.num_features), counts.sizes, counts.totals, class_weights
    )


def evaluate_variants(
    counts: TermCounts,
    vectors: DataFrame,
    smoothings: Sequence[float],
    variant_map: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Compute confusion matrix counts per ``variant`` and ``smoothing`` in a single pass.

    Each vector has a true ``label`` and is classified by the models of its ``variant``. Tasks
    return counts rather than predictions. Untrained variants produce no rows. If the counts have
    a tail, only vectors with a bucket outside the head are deferred and joined to it.

    ``variant_map`` maps a source variant to all target variants evaluated on its vectors. Those
    vectors must be hashed with a multiple of every target's feature count.
    """
    _check_smoothing(*smoothings)
    head = counts.shared_head
    stats = _build_class_stats(counts)

    def evaluate_with_tail(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = kernel.BucketRows(*head.value)
        for batch in arrays.coalesce_batches(batches, _EVAL_BATCH_BYTES):
            inputs, labels = batch.columns
            yield from kernel.count_outcomes(inputs, labels, buckets, stats, smoothings)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.coalesce_batches(batches, _EVAL_BATCH_BYTES):
            yield from kernel.expand_to_variants(
                batch, variant_map or {}, stats.num_features
            )

    def evaluate_head_only(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = kernel.BucketRows(*head.value)
        for batch in expand_batches(batches):
            rows = batch.to_struct_array()
            yield from kernel.count_outcomes(
                rows, batch["label"], buckets, stats, smoothings
            )

    def evaluate_or_defer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = kernel.BucketRows(*head.value)
        for batch in expand_batches(batches):
            rows = batch.to_struct_array()
            is_covered = kernel.is_covered_by_head(batch, buckets)
            covered = rows.filter(is_covered)
            deferred = rows.filter(~is_covered)
            labels = covered.field("label")
            outcome_batches = kernel.count_outcomes(
                covered, labels, buckets, stats, smoothings
            )
            done = pa.concat_arrays(
                [chunk.to_struct_array() for chunk in outcome_batches]
            )
            yield pa.record_batch(
                {"done": done, "aside": pa.nulls(len(done), deferred.type)}
            )
            yield pa.record_batch(
                {"done": pa.nulls(len(deferred), done.type), "aside": deferred}
            )

    vectors = _filter_trained_variants(counts, vectors)
    if counts.tail is None:
        vectors = vectors.select("label", "variant", "buckets", "tf")
        outcomes = vectors.mapInArrow(evaluate_head_only, kernel.OUTCOMES)
    else:
        vectors = vectors.select("id", "label", "variant", "buckets", "tf")
        schema = (
            f"done struct<{kernel.OUTCOMES}>, aside {vectors.schema.simpleString()}"
        )
        staged = materialize(vectors.mapInArrow(evaluate_or_defer, schema))
        done, deferred = (
            staged.filter(F.isnotnull(c)).select(f"{c}.*") for c in staged.columns
        )
        inputs = counts.with_kernel_input(deferred).select("_input", "label")
        outcomes = done.union(inputs.mapInArrow(evaluate_with_tail, kernel.OUTCOMES))
    cells = outcomes.groupBy("variant", "trial", "label", "predicted").agg(
        F.sum("n").alias("n")
    )
    return cells.select(
        F.col("variant").cast("int"),
        F.get(F.lit(list(smoothings)), "trial").alias("smoothing"),
        counts.classes.name_of("label").alias("cuisine"),
        counts.classes.name_of("predicted").alias("predicted"),
        "n",
    )


def _filter_trained_variants(counts: TermCounts, vectors: DataFrame) -> DataFrame:
    trained_variants = np.flatnonzero(counts.sizes.sum(axis=1)).tolist()
    return vectors.filter(F.col("variant").isin(trained_variants))


@dataclass(frozen=True)
class NaiveBayesModel:
    """A classifier defined by single-variant term counts, smoothing and optional class weights."""

    counts: TermCounts
    smoothing: float = SMOOTHING
    class_weights: tuple[float, ...] | None = None

    def __post_init__(self) -> None:
        _check_smoothing(self.smoothing)

    @classmethod
    def fit(
        cls, training: TrainingSet, smoothing: float = SMOOTHING
    ) -> NaiveBayesModel:
        """Fit the inverse document frequencies and the classifier in a single pass."""
        counts = count_training_terms(training)
        return cls.from_counts(
            counts, training.classes, training.num_features, smoothing
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        classes: ClassIndex,
        num_features: int,
        smoothing: float = SMOOTHING,
    ) -> NaiveBayesModel:
        """Build a model from the output of ``count_terms`` grouped by ``label``."""
        single_variant = counts.withColumn("variant", F.lit(0))
        return cls(
            TermCounts.from_cells(single_variant, classes, [num_features]), smoothing
        )

    def weighted(self, class_weights: Sequence[float]) -> NaiveBayesModel:
        """Return a copy that weights each training recipe by its class. IDF is unchanged."""
        if len(class_weights) != len(self.counts.classes):
            raise ValueError("There must be one weight for each class")
        return replace(self, class_weights=tuple(class_weights))

    @property
    def num_features(self) -> int:
        return self.counts.num_features[0]

    @property
    def n_train(self) -> int:
        return int(self.counts.sizes.sum())

    def predict(self, recipes: DataFrame, **other_models: NaiveBayesModel) -> DataFrame:
        """Add the ``predicted`` cuisine and its ``score``. Return no rows if a model is untrained.

        Each of ``other_models`` adds a prediction column named after its keyword, in the same
        pass. Models that share the same counts also reuse the feature vectors.
        """
        return self._winners(recipes, other_models, normalized=False)

    def predict_with_probability(self, recipes: DataFrame) -> DataFrame:
        """Add the ``predicted`` cuisine and its ``probability``."""
        predictions = self._winners(recipes, {}, normalized=True)
        return predictions.withColumn("probability", F.exp("score")).drop("score")

    def probabilities(self, recipes: DataFrame) -> DataFrame:
        """Return a row per recipe and trained ``candidate``, with ``score`` and ``probability``."""
        head = self.counts.shared_head
        stats = self._sums()
        alpha = self.smoothing

        @F.arrow_udf("array<struct<score: double, probability: double>>")
        def score_classes(batch: pa.Array) -> pa.Array:
            return kernel.predict_class_scores(
                batch, kernel.BucketRows(*head.value), stats, alpha
            )

        scored = self._scorable(recipes).select(
            *recipes.columns,
            F.posexplode_outer(score_classes("_input")).alias("_label", "_odds"),
        )
        trained_labels = np.flatnonzero(stats.sizes[0]).tolist()
        return scored.filter(F.col("_label").isin(trained_labels)).select(
            *recipes.columns,
            self.counts.classes.name_of("_label").alias("candidate"),
            "_odds.*",
        )

    def parameters(self) -> DataFrame:
        """Return one row per trained ``cuisine`` and ``bucket``, including unused buckets.

        Each row also has ``label``, ``n_recipes``, ``idf``, ``log_prior`` and ``log_likelihood``.
        """
        doc_freqs = (
            self.counts.cells()
            .groupBy("bucket")
            .agg(F.sum("doc_freq").alias("doc_freq"))
        )
        bucket_class_grid = fill_missing_buckets(doc_freqs, self.num_features).select(
            "bucket",
            inverse_document_frequency(self.n_train).alias("idf"),
            self._each_class(),
        )
        cells = bucket_class_grid.join(self.counts.cells(), ["bucket", "label"], "left")
        feature_sum = F.expr("coalesce(tf_sum, 0) * idf * class_weight")
        log_likelihood = F.log(feature_sum + self.smoothing) - F.col("log_normalizer")
        return cells.withColumn("log_likelihood", log_likelihood).select(
            "cuisine",
            "bucket",
            "label",
            "n_recipes",
            "idf",
            "log_prior",
            "log_likelihood",
        )

    def class_summary(self) -> DataFrame:
        """Return the size, prior and feature space coverage of each trained cuisine.

        ``unused_share`` is the probability mass that smoothing assigns to the cuisine's unused
        buckets. A large value means the cuisine has too few recipes for the feature count.
        """
        n_buckets = F.count_if(F.col("bucket") != ALL_RECIPES_BUCKET).alias("n_buckets")
        classes = (
            self.counts.spark.range(1)
            .select(self._each_class())
            .join(self.counts.cells().groupBy("label").agg(n_buckets), "label")
            .select(
                "cuisine",
                "label",
                "n_recipes",
                "log_prior",
                "log_normalizer",
                "n_buckets",
            )
        )
        unused_mass = (self.num_features - F.col("n_buckets")) * self.smoothing
        unused_share = unused_mass / F.exp("log_normalizer")
        return classes.withColumn("unused_share", unused_share).drop("log_normalizer")

    def telling_tokens(self, train_df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return the ``k`` most discriminative tokens found in each cuisine's recipes.

        ``strength`` is the log likelihood of the token's bucket minus its mean across cuisines.
        Ranking rounds it to six decimals so that floating-point noise does not affect the order.
        """
        mean = F.avg("log_likelihood").over(Window.partitionBy("bucket"))
        strengths = self.parameters().withColumn(
            "strength", F.col("log_likelihood") - mean
        )
        tokens = (
            explode_tokens(train_df, "cuisine").select("cuisine", "token").distinct()
        )
        # Force a sort-merge join: Spark underestimates generator output and would broadcast it.
        scored = with_bucket(tokens, self.num_features).join(
            strengths.hint("merge"), ["cuisine", "bucket"]
        )
        top = get_top_k_per_group(
            scored, ["cuisine"], [F.round("strength", 6).desc(), "token"], k
        )
        return top.select("cuisine", "place", "token", "bucket", "strength")

    def save(self, folder: str, version: int | None = None) -> None:
        """Save the model as a new version in ``folder``: ``model.json`` and a bucket table."""
        metadata = {
            "kind": NAIVE_BAYES,
            "num_features": self.num_features,
            "smoothing": self.smoothing,
            "cuisines": self.counts.classes.names,
            "cuisine_sizes": self.counts.classes.sizes,
            "class_weights": self.class_weights,
        }
        cells = self.counts.cells()
        doc_freqs = cells.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))
        idf = doc_freqs.select(
            "bucket", inverse_document_frequency(self.n_train).alias("idf")
        )
        storage.save(folder, metadata, cells.join(idf, "bucket"), version)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NaiveBayesModel:
        """Load the latest model version from ``folder``. No training data is required."""
        meta, cells = storage.load(spark, folder, NAIVE_BAYES)
        classes = ClassIndex(tuple(meta["cuisines"]), tuple(meta["cuisine_sizes"]))
        counts = TermCounts.from_cells(cells, classes, [meta["num_features"]])
        model = cls(counts, meta["smoothing"])
        return (
            model
            if meta["class_weights"] is None
            else model.weighted(meta["class_weights"])
        )

    def _winners(
        self,
        recipes: DataFrame,
        other_models: Mapping[str, NaiveBayesModel],
        normalized: bool,
    ) -> DataFrame:
        df = recipes
        input_cols = {}
        predictions = {}
        cuisines = []
        for i, (name, model) in enumerate([("predicted", self), *other_models.items()]):
            input_col = input_cols.setdefault(id(model.counts), f"_input_{i}")
            if input_col not in df.columns:
                df = model._scorable(df).select(
                    *df.columns, F.col("_input").alias(input_col)
                )
            predictions[f"_winner_{i}"] = model._winner(input_col, normalized)
            cuisines.append(
                model.counts.classes.name_of(f"_winner_{i}.label").alias(name)
            )
        return df.withColumns(predictions).select(
            *recipes.columns, *cuisines, "_winner_0.score"
        )

    def _winner(self, input_col: str, normalized: bool) -> Column:
        head = self.counts.shared_head
        stats = self._sums()
        alpha = self.smoothing

        @F.arrow_udf("struct<label: int, score: double>")
        def classify(batch: pa.Array) -> pa.Array:
            buckets = kernel.BucketRows(*head.value)
            return kernel.classify(batch, buckets, stats, alpha, normalized)

        return prevent_udf_reevaluation(classify)(input_col)

    def _scorable(self, recipes: DataFrame) -> DataFrame:
        vectors = hash_tokens(recipes, self.num_features).withColumn(
            "variant", F.lit(0)
        )
        return self.counts.with_kernel_input(
            _filter_trained_variants(self.counts, vectors)
        )

    def _each_class(self) -> Column:
        """Return a generator column with one row of class-level parameters per trained class."""
        stats = self._sums()
        priors = stats.log_priors(self.smoothing)
        normalizers = stats.log_normalizers(self.smoothing)
        classes = [
            {
                "cuisine": self.counts.classes.names[label],
                "label": label,
                "n_recipes": int(stats.sizes[0, label]),
                "class_weight": float(stats.weights[label]),
                "log_prior": priors[0, label],
                "log_normalizer": normalizers[0, label],
            }
            for label in np.flatnonzero(stats.sizes[0]).tolist()
        ]
        fields = (
            "cuisine: string, label: int, n_recipes: bigint, class_weight: double,"
            " log_prior: double, log_normalizer: double"
        )
        return F.inline(constant_array(classes, f"struct<{fields}>"))

    def _sums(self) -> kernel.ClassStats:
        return _build_class_stats(self.counts, self.class_weights)
