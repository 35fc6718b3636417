"""Train/test splits, cross-validation folds, and data leakage checks."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.draws import seeded_hash_int, seeded_hash_uniform
from larder.functions.tokens import list_key
from larder.functions.values import percent
from larder.operators.joins import lookup_join, union_tagged
from larder.operators.labels import filter_labelled
from larder.operators.ranking import grand_total
from larder.runtime.scratch import materialize

TRAIN = "train"
TEST = "test"

SEED = 42
TRAIN_FRACTION = 0.8
FOLDS = 5


class LeakageError(ValueError):
    """Raised when a recipe appears in both the training and test sets."""


class SplitSizes(NamedTuple):
    """Recipe counts for the training and test sets."""

    n_train: int
    n_test: int


def is_in_split(split_name: str) -> Column:
    """Return a predicate matching rows whose ``side`` column equals ``split_name``."""
    return F.col("side") == split_name


def training_fraction(
    default: float = TRAIN_FRACTION, fractions: Mapping[str, float] | None = None
) -> Column:
    """Return each row's probability of being sampled for training, based on its ``cuisine``."""
    fractions = fractions or {}
    if not all(0 <= fraction <= 1 for fraction in (default, *fractions.values())):
        raise ValueError("Training fractions must lie between 0 and 1")
    probability = F.lit(float(default))
    for cuisine, fraction in fractions.items():
        probability = F.when(F.col("cuisine") == cuisine, float(fraction)).otherwise(
            probability
        )
    return probability


def _split_from_draw(
    random_value: Column, train_fraction: float, fractions: Mapping[str, float] | None
) -> Column:
    return F.when(
        random_value < training_fraction(train_fraction, fractions), TRAIN
    ).otherwise(TEST)


def assign_split(
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    fractions: Mapping[str, float] | None = None,
) -> Column:
    """Assign a split from a seeded hash of ``id``, with per-cuisine overrides in ``fractions``."""
    return _split_from_draw(
        seeded_hash_uniform("id", "split", seed), train_fraction, fractions
    )


def stratified_split(
    recipes: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return labelled recipes with a ``side`` column, using each cuisine's training fraction."""
    return filter_labelled(recipes).withColumn(
        "side", assign_split(train_fraction, seed, fractions)
    )


def random_split(
    recipes: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column to all recipes, labelled or not, without stratifying by cuisine."""
    return recipes.withColumn("side", assign_split(train_fraction, seed))


def sampled_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add a ``side`` column to rows without an id, selecting the same training rows as ``sampleBy``.

    Sampling depends on row order, so the result is materialized to keep the split stable.
    """
    return materialize(
        df.withColumn("side", _split_from_draw(F.rand(seed), train_fraction, fractions))
    )


def with_fold(recipes: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold`` column, assigned independently of the train/test split."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return recipes.withColumn(
        "fold", (seeded_hash_int("id", "fold", seed) % folds).cast("int")
    )


def count_by_split(sides: DataFrame, key: Column | str) -> DataFrame:
    """Return the recipe counts ``n_train`` and ``n_test``, grouped by ``key``."""
    return sides.groupBy(key).agg(
        F.count_if(is_in_split(TRAIN)).alias("n_train"),
        F.count_if(is_in_split(TEST)).alias("n_test"),
    )


def compute_split_balance(sides: DataFrame) -> DataFrame:
    """Return each cuisine's training and test counts and its percentage of each split."""
    counts = materialize(count_by_split(sides, "cuisine"))
    return counts.withColumns(
        {
            "train_fraction": F.expr("n_train / (n_train + n_test)"),
            "percent_of_train": percent("n_train", grand_total(counts, "n_train")),
            "percent_of_test": percent("n_test", grand_total(counts, "n_test")),
        }
    )


def _count_picks(train_samples: DataFrame) -> DataFrame:
    ids = train_samples.select(F.col("recipe_id").alias("id")).filter(F.isnotnull("id"))
    return ids.groupBy("id").agg(F.count("*").alias("n_picks"))


def get_split_membership(recipes: DataFrame, train_samples: DataFrame) -> DataFrame:
    """Return the split for every id in either table.

    Ids missing from ``recipes`` are ``unknown``. The rest are ``train`` if they appear in
    ``train_samples`` and ``test`` otherwise.
    """
    known_recipes = recipes.select("id", "cuisine", F.lit(True).alias("is_recipe"))
    split_col = (
        F.when(F.isnull("is_recipe"), "unknown")
        .when(F.isnull("n_picks"), TEST)
        .otherwise(TRAIN)
    )
    return known_recipes.join(_count_picks(train_samples), "id", "full_outer").select(
        "id",
        split_col.alias("side"),
        F.coalesce("n_picks", F.lit(0)).alias("n_picks"),
        "cuisine",
    )


def exclude_training_picks(recipes: DataFrame, train_samples: DataFrame) -> DataFrame:
    """Return the recipes that were not sampled for training."""
    return recipes.join(_count_picks(train_samples), "id", "left_anti")


def compute_split_overlap(sides: DataFrame, key: Column | str) -> DataFrame:
    """Return one row counting the ``key`` values in both splits, their recipes and train/test pairs.

    The pair count is computed from per-key counts without generating the pairs. ``n_pairs`` is
    null on bigint overflow, which requires billions of duplicates in both splits.
    """
    overlap_counts = count_by_split(sides, key).filter("n_train > 0 AND n_test > 0")
    return overlap_counts.selectExpr(
        "count(*) AS n_shared",
        "coalesce(sum(n_train), 0) AS n_train",
        "coalesce(sum(n_test), 0) AS n_test",
        "try_cast(coalesce(sum(n_train::decimal(19) * n_test), 0) AS bigint) AS n_pairs",
    )


def build_leakage_report(sides: DataFrame) -> DataFrame:
    """Report train/test overlap by id, row index and ingredient list."""
    keys = {"id": "id", "row_index": "row_index", "list": list_key()}
    return union_tagged(
        "compared_on",
        {name: compute_split_overlap(sides, key) for name, key in keys.items()},
    )


def check_disjoint(sides: DataFrame) -> SplitSizes:
    """Return the split sizes, raising ``LeakageError`` if any id appears in both splits."""
    totals = count_by_split(sides, "id").selectExpr(
        "count_if(n_train > 0 AND n_test > 0)", "sum(n_train)", "sum(n_test)"
    )
    n_shared, n_train, n_test = totals.first()
    if n_shared:
        raise LeakageError(f"{n_shared} recipe ids are on both sides of the split")
    return SplitSizes(n_train or 0, n_test or 0)


def leaked_test_recipes(sides: DataFrame) -> DataFrame:
    """Return test recipes whose ingredient list is also in the training set, with match counts."""
    keyed_recipes = sides.select("id", "cuisine", "side", list_key())
    cuisine_counts = keyed_recipes.groupBy("list_key", "cuisine").agg(
        F.count_if(is_in_split(TEST)).alias("n"),
        F.count_if(is_in_split(TRAIN)).alias("n_same_cuisine"),
        F.min(F.when(is_in_split(TRAIN), F.col("id"))).alias("first_train_id"),
    )
    # After aggregation, each window partition has one row per cuisine regardless of duplicates.
    list_window = Window.partitionBy("list_key")
    totals = cuisine_counts.withColumns(
        {
            "n_train": F.sum("n_same_cuisine").over(list_window),
            "first_train_id": F.min("first_train_id").over(list_window),
        }
    )
    # Also keep ingredient lists duplicated only in the test set, as they may be hot keys.
    test_key_counts = materialize(totals.filter("n > 1 OR (n > 0 AND n_train > 0)"))
    leaked_recipes = lookup_join(
        keyed_recipes.filter(is_in_split(TEST)),
        test_key_counts.filter("n_train > 0"),
        ["list_key", "cuisine"],
        "inner",
        key_counts=test_key_counts,
    )
    return leaked_recipes.select(
        "id", "cuisine", "n_train", "n_same_cuisine", "first_train_id"
    )
