from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StandardScaler

from larder.operators import features
from larder.operators.features import TfIdf
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.frames import make_df


def test_hash_buckets_for_tokens_of_varying_byte_length(spark):
    expected = {"a": 467, "of": 495, "the": 17, "gear": 895, "plate": 925}
    expected |= {"red bolt": 678, "größe": 209}
    tokens_df = make_df(spark, [(token,) for token in expected], "token string")
    assert dict(collect_sorted_rows(features.with_bucket(tokens_df, 1000))) == expected
    assert {
        token: brute_force.hash_to_bucket(token, 1000) for token in expected
    } == expected


def test_tfidf_and_scaling_match_mllib(spark, awkward_recipes):
    recipes_df = make_df(spark, awkward_recipes)
    stages = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=64),
        IDF(inputCol="counts", outputCol="tfidf"),
        StandardScaler(inputCol="tfidf", outputCol="scaled"),
    ]
    mllib_df = Pipeline(stages=stages).fit(recipes_df).transform(recipes_df)
    expected_by_id = {row.id: row for row in mllib_df.collect()}
    hashed_df = features.hash_tokens(recipes_df, 64)
    entries = TfIdf.fit(hashed_df, 64).transform(hashed_df).collect()
    assert len(entries) == sum(
        len(row.counts.indices) for row in expected_by_id.values()
    )
    for recipe_id, bucket, tfidf, scaled in entries:
        assert tfidf == pytest.approx(expected_by_id[recipe_id].tfidf[bucket])
        assert scaled == pytest.approx(expected_by_id[recipe_id].scaled[bucket])


@pytest.mark.parametrize("size", [1, 3])
def test_constant_feature_scales_to_zero_without_dropping_rows(spark, size):
    hashed_df = features.hash_tokens(
        make_df(spark, [(recipe_id, "a", ["the"]) for recipe_id in range(size)]), 1000
    )
    features_df = TfIdf.fit(hashed_df, 1000).transform(hashed_df)
    assert collect_sorted_rows(features_df) == [
        (recipe_id, 17, 0.0, 0.0) for recipe_id in range(size)
    ]
