"""Test that jobs handle the high cuisine cardinality that label typos can cause."""

from __future__ import annotations

import numpy as np
import pytest
from larder.queries import bayes, features, splitting, streams
from tests import brute_force
from tests.awkward_data import START, write_table
from tests.compare import collect_sorted_rows

N_SINGLETON_CLASSES = 2000

# Synthetic data: 300 recipes across three cuisines, plus one recipe per singleton class.
RECIPES = [
    (
        recipe_id,
        f"real {recipe_id % 3}" if recipe_id < 300 else f"stray {recipe_id}",
        [
            f"a{recipe_id % 3}",
            f"b{recipe_id % 29}",
            f"c{recipe_id % 31}",
            *([f"d{recipe_id}"] if recipe_id % 100 == 0 else []),
        ],
    )
    for recipe_id in range(300 + N_SINGLETON_CLASSES)
]
DISPOSITIONS = brute_force.assign_dispositions(RECIPES)
TRAIN, TEST = (
    [row for row in RECIPES if DISPOSITIONS[row[0]] == split]
    for split in ("train", "test")
)
NUM_FEATURES = len({token for row in RECIPES for token in row[2]})
REFERENCE_MODEL = brute_force.NaiveBayes(
    TRAIN, brute_force.get_label_order(RECIPES), NUM_FEATURES
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("strays")
    write_table(
        data_dir,
        "recipes",
        [
            (recipe_id, recipe_id, cuisine, repr(tokens))
            for recipe_id, cuisine, tokens in RECIPES
        ],
    )
    feed_rows = [
        (recipe_id, recipe_id, START, START, cuisine, repr(tokens))
        for recipe_id, cuisine, tokens in RECIPES
    ]
    write_table(data_dir, "recipe_feed", feed_rows)
    return str(data_dir)


def test_fold_assignment(spark, folder):
    expected = [
        (recipe_id, cuisine, brute_force.seeded_hash("fold", recipe_id) % 5)
        for recipe_id, cuisine, _ in TRAIN
    ]
    assert collect_sorted_rows(splitting.fold_assignment(spark, folder)) == expected


def test_holdout_features(spark, folder):
    expected = [
        (recipe_id, bucket, pytest.approx(tf * REFERENCE_MODEL.idf(bucket)))
        for recipe_id, _, tokens in TEST
        for bucket, tf in sorted(
            brute_force.vectorize_tokens(tokens, NUM_FEATURES).items()
        )
    ]
    assert (
        collect_sorted_rows(
            features.holdout_features(spark, folder), "id", "bucket", "tfidf"
        )
        == expected
    )


def test_unseen_tokens(spark, folder):
    unseen_tokens = {token for row in TEST for token in row[2]} - {
        t for row in TRAIN for t in row[2]
    }
    assert unseen_tokens
    actual = collect_sorted_rows(
        features.unseen_test_ingredients(spark, folder), "token"
    )
    assert actual == [(token,) for token in sorted(unseen_tokens)]


def test_naive_bayes_predictions(spark, folder):
    predictions = (REFERENCE_MODEL.predict(tokens) for _, _, tokens in TEST)
    expected = [
        (*row[:2], cuisine, pytest.approx(score))
        for row, (cuisine, score) in zip(TEST, predictions)
    ]
    assert collect_sorted_rows(bayes.naive_bayes_predictions(spark, folder)) == expected


def test_streaming_naive_bayes_update(spark, folder, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2)
    reference_model = brute_force.NaiveBayes(
        RECIPES, brute_force.get_label_order(RECIPES), 3000
    )
    bucket = brute_force.hash_to_bucket("b7", 3000)
    actual_df = streams.stream_naive_bayes_update(spark, folder).filter(
        f"bucket = {bucket}"
    )
    assert collect_sorted_rows(actual_df, "cuisine", "log_prior", "log_likelihood") == [
        (
            cuisine,
            *map(
                pytest.approx,
                (
                    reference_model.log_prior(cuisine),
                    reference_model.log_likelihood(cuisine, bucket),
                ),
            ),
        )
        for cuisine in sorted(reference_model.trained)
    ]
