"""Hashed term counts and TF-IDF weights.

A *vector* is a pair of parallel array columns: ``buckets``, in ascending order, and ``tf``, the term
frequency of each bucket. Buckets match those of MLlib's ``HashingTF``. Bucket statistics stay in
DataFrames, so the number of features is not limited by the memory of a single process.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join, union_all, union_tagged
from larder.operators.profile import get_vocabulary
from larder.operators.tokenize import explode_tokens
from larder.runtime.scratch import materialize

# Sentinel bucket added once per recipe. It yields the recipe count, including recipes without
# tokens, in the same pass as the real buckets.
ALL_RECIPES_BUCKET = -1

# The largest feature count that ``HashingTF`` accepts.
_MAX_FEATURES = 2**31 - 1


def default_num_features(recipes: DataFrame) -> int:
    """Return the vocabulary size, with a minimum of 1."""
    return max(1, get_vocabulary(recipes).count())


def hash_tokens(recipes: DataFrame, num_features: int) -> DataFrame:
    """Hash each recipe's tokens into the ``buckets`` and ``tf`` vector columns."""
    hasher = HashingTF(inputCol="tokens", outputCol="_vector", numFeatures=num_features)
    vector = F.unwrap_udt("_vector")
    vector_cols = {"buckets": vector["indices"], "tf": vector["values"]}
    return hasher.transform(recipes).withColumns(vector_cols).drop("_vector")


def plan_shared_hash_sizes(sizes: Sequence[int]) -> list[tuple[int, dict[int, int]]]:
    """Group ``sizes`` that can share a hashing pass into ``(hash size, {index: size})`` pairs.

    A token's bucket at size n equals its bucket at any multiple of n, modulo n.
    """
    if min(sizes) < 1:
        raise ValueError("Feature counts must be at least 1")
    groups: list[dict[int, int]] = []
    for index, size in enumerate(sizes):
        if not groups or math.lcm(size, *groups[-1].values()) > _MAX_FEATURES:
            groups.append({})
        groups[-1][index] = size
    return [(math.lcm(*group.values()), group) for group in groups]


def hash_tokens_at_sizes(recipes: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Hash each recipe once per group of sizes, tagged with the group's first ``size_index``."""
    return union_all(
        hash_tokens(recipes, hash_size).withColumn("size_index", F.lit(min(group)))
        for hash_size, group in plan_shared_hash_sizes(sizes)
    )


def with_bucket(tokens: DataFrame, num_features: int) -> DataFrame:
    """Add the hash ``bucket`` of each row's ``token``."""
    hashed = hash_tokens(tokens.withColumn("tokens", F.array("token")), num_features)
    return hashed.select(*tokens.columns, F.explode_outer("buckets").alias("bucket"))


def explode_vectors(
    vectors: DataFrame, *keep_cols: str, every_recipe: bool = False
) -> DataFrame:
    """Explode to one row per recipe and non-zero bucket: ``keep_cols``, ``bucket`` and ``tf``."""
    entries = F.arrays_zip("buckets", "tf")
    if every_recipe:
        entries = F.arrays_zip(
            F.array_append("buckets", ALL_RECIPES_BUCKET), F.array_append("tf", 1.0)
        )
    exploded = vectors.select(*keep_cols, F.inline(entries).alias("bucket", "tf"))
    return exploded.withColumn("tf", F.col("tf").cast("int"))


def inverse_document_frequency(n_recipes: Column | int) -> Column:
    """Compute ``ln((N + 1) / (doc_freq + 1))``. A null ``doc_freq`` (unused bucket) counts as 0."""
    return F.log(F.lit(n_recipes + 1) / F.expr("coalesce(doc_freq, 0) + 1"))


def fill_missing_buckets(stats: DataFrame, num_features: int) -> DataFrame:
    """Add a row of nulls for each bucket missing from ``stats``."""
    buckets = stats.sparkSession.range(num_features).select(
        F.col("id").cast("int").alias("bucket")
    )
    return buckets.join(stats, "bucket", "left")


def compute_bucket_moments(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``doc_freq``, ``tf_sum`` and ``tf_squares`` per bucket, including the sentinel."""
    entries = explode_vectors(vectors, *group_cols, every_recipe=True)
    return entries.groupBy(*group_cols, "bucket").agg(
        F.count("*").alias("doc_freq"),
        F.sum("tf").alias("tf_sum"),
        F.expr("sum(tf::bigint * tf)").alias("tf_squares"),
    )


def tf_stddev(n_recipes: Column | int) -> Column:
    """Compute the sample standard deviation of ``tf`` from its moments; absent entries are 0."""
    n = F.lit(n_recipes)
    # Exact integer arithmetic makes this exactly 0 for a constant count, at any data size.
    numerator = F.expr("tf_squares::decimal(19)") * n - F.expr(
        "tf_sum::decimal(19) * tf_sum"
    )
    return F.sqrt(F.try_divide(numerator.cast("double"), n.cast("double") * (n - 1)))


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF weights fitted on a set of recipes."""

    num_features: int
    n_recipes: int
    moments: DataFrame

    @classmethod
    def fit(cls, vectors: DataFrame, num_features: int) -> TfIdf:
        """Compute per-bucket statistics from the vectors in a single pass."""
        moments = materialize(compute_bucket_moments(vectors))
        totals = moments.filter(F.col("bucket") == ALL_RECIPES_BUCKET).collect()
        n_recipes = totals[0].doc_freq if totals else 0
        return cls(
            num_features,
            n_recipes,
            moments.filter(F.col("bucket") != ALL_RECIPES_BUCKET),
        )

    def weights(self) -> DataFrame:
        """Return ``doc_freq``, ``idf`` and the TF-IDF standard ``deviation`` of every ``bucket``."""
        return fill_missing_buckets(self.moments, self.num_features).select(
            "bucket",
            F.coalesce("doc_freq", F.lit(0)).alias("doc_freq"),
            inverse_document_frequency(self.n_recipes).alias("idf"),
            self._deviation().alias("deviation"),
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return ``tfidf`` and its unit-variance ``scaled`` value per ``id`` and used ``bucket``.

        Features are not mean-centred, which preserves sparsity. A constant feature is scaled to 0.
        """
        entries = explode_vectors(vectors, "id")
        stats = self.moments.select(
            "bucket", "doc_freq", self._deviation().alias("deviation")
        )
        tfidf = F.col("tf") * inverse_document_frequency(self.n_recipes)
        scaled = F.coalesce(F.try_divide(tfidf, "deviation"), F.lit(0.0))
        return lookup_join(entries, stats, ["bucket"]).select(
            "id", "bucket", tfidf.alias("tfidf"), scaled.alias("scaled")
        )

    def _deviation(self) -> Column:
        return F.zeroifnull(
            tf_stddev(self.n_recipes) * inverse_document_frequency(self.n_recipes)
        )


def build_collision_report(recipes: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Report hash collisions among distinct tokens at each size and at the vocabulary size."""
    tokens = materialize(get_vocabulary(recipes))

    def count_collisions(size: int) -> DataFrame:
        bucket_counts = (
            with_bucket(tokens, size).groupBy("bucket").agg(F.count("*").alias("n"))
        )
        return bucket_counts.selectExpr(
            "count(*) AS n_used",
            f"{size} - count(*) AS n_empty",
            "coalesce(sum(n) FILTER (WHERE n > 1), 0) AS n_colliding_tokens",
            "coalesce(max(n), 0) AS max_tokens",
        )

    all_sizes = sorted({*sizes, max(1, tokens.count())})
    return union_tagged(
        "num_features", {size: count_collisions(size) for size in all_sizes}
    )


def find_unseen_tokens(
    train: DataFrame, test: DataFrame, num_features: int
) -> DataFrame:
    """Return out-of-vocabulary tokens, which occur ``n`` times in ``test`` but never in ``train``.

    ``bucket_trained`` indicates whether the token hashes to the same bucket as a training token.
    """
    combined = union_tagged(
        "in_train", {True: train.select("tokens"), False: test.select("tokens")}
    )
    tokens = (
        explode_tokens(combined, "in_train")
        .groupBy("token")
        .agg(F.bool_or("in_train").alias("in_train"), F.count("*").alias("n"))
    )
    bucket_trained = F.bool_or("in_train").over(Window.partitionBy("bucket"))
    flagged = with_bucket(tokens, num_features).withColumn(
        "bucket_trained", bucket_trained
    )
    return flagged.filter("NOT in_train").select(
        "token", "n", "bucket", "bucket_trained"
    )
