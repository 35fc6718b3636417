from __future__ import annotations

import math
from collections import Counter

import pytest

from larder.operators import splits
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.frames import make_df


@pytest.fixture
def recipes(spark):
    cuisine_expr = "array('a', 'b', 'c', NULL)[pmod(id, 4)] AS cuisine"
    return spark.range(-1000, 3000).selectExpr("id", cuisine_expr)


def test_split_assignment_depends_only_on_id(recipes):
    shuffled_df = recipes.filter("id % 3 = 0").repartition(5)
    assignments = collect_sorted_rows(
        splits.stratified_split(shuffled_df), "id", "side"
    )
    labelled_ids = [key for key in range(-999, 3000, 3) if key % 4 != 3]
    assert assignments == [(key, brute_force.assign_split(key)) for key in labelled_ids]


def test_stratified_split_supports_per_cuisine_fractions(recipes):
    split_df = splits.stratified_split(recipes, fractions={"a": 0.0, "b": 0.3})
    fractions = dict(
        collect_sorted_rows(
            splits.compute_split_balance(split_df), "cuisine", "train_fraction"
        )
    )
    assert fractions == pytest.approx({"a": 0.0, "b": 0.3, "c": 0.8}, abs=0.05)


def test_random_split_keeps_unlabelled_recipes_and_matches_train_fraction_per_group(
    recipes,
):
    sizes = Counter(
        collect_sorted_rows(splits.random_split(recipes), "cuisine", "side")
    )
    for cuisine in ("a", "b", "c", None):
        assert sizes[cuisine, "train"] + sizes[cuisine, "test"] == 1000
        assert abs(sizes[cuisine, "train"] - 800) <= 2 * math.sqrt(1000)


def test_different_seed_produces_different_split(recipes):
    assert collect_sorted_rows(
        splits.random_split(recipes, seed=1)
    ) != collect_sorted_rows(splits.random_split(recipes))


def test_sampled_split_without_id_matches_spark_sample_by(recipes):
    df = recipes.withColumnRenamed("id", "serial")
    fractions = {"a": 0.8, "b": 0.8, "c": 0.1}
    split_df = splits.sampled_split(df, 0.0, fractions=fractions)
    assert split_df.count() == 4000
    train_df = split_df.filter("side = 'train'").drop("side")
    assert collect_sorted_rows(train_df) == collect_sorted_rows(
        df.sampleBy("cuisine", fractions, 42)
    )


def test_training_split_is_evenly_distributed_across_folds(recipes):
    folds_df = splits.with_fold(splits.random_split(recipes).filter("side = 'train'"))
    fold_sizes = dict(collect_sorted_rows(folds_df.groupBy("fold").count()))
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 640), rel=0.12)


def test_rejects_invalid_fraction_and_fold_count(recipes):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.stratified_split(recipes, 80)
    with pytest.raises(ValueError, match="two folds"):
        splits.with_fold(recipes, 1)


def test_id_in_both_splits_raises_leakage_error(spark):
    rows = [(1, "train"), (1, "test"), (2, "test"), (2, "test")]
    split_df = make_df(spark, rows, "id int, side string")
    with pytest.raises(splits.LeakageError, match="^1 recipe ids"):
        splits.check_disjoint(split_df)
    assert splits.check_disjoint(split_df.filter("id = 2")) == (0, 2)


def test_split_overlap_counts_pairs_without_materializing_them(spark):
    split_df = spark.range(400_000).selectExpr(
        "1 AS key", "IF(id % 4 = 0, 'test', 'train') AS side"
    )
    assert collect_sorted_rows(splits.compute_split_overlap(split_df, "key")) == [
        (1, 300_000, 100_000, 30_000_000_000)
    ]
