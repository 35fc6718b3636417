"""Queries for label encoding, class weights, feature vectors and hash collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import features, labels
from larder.operators.features import TfIdf
from larder.plans.study import StudySettings
from larder.queries import sql
from larder.queries.inputs import create_recipe_study, read_tokenized_recipes
from larder.runtime.scratch import materialize
from larder.sources.tables import read_table

_N_RECIPES = "(SELECT count(*) FROM recipes)"


def _vectorize_all_recipes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return hashed vectors for all recipes and the feature count, set to the vocabulary size."""
    recipes_df = read_tokenized_recipes(spark, data_dir)
    num_features = features.default_num_features(recipes_df)
    return (
        features.hash_tokens(recipes_df, num_features).select("id", "buckets", "tf"),
        num_features,
    )


def _compute_tfidf_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors_df, num_features = _vectorize_all_recipes(spark, data_dir)
    # Rereading materialized vectors is cheaper than parsing and hashing again.
    materialized_df = materialize(vectors_df)
    return TfIdf.fit(materialized_df, num_features).transform(materialized_df)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each recipe's cuisine as a label index, assigned by descending frequency."""
    recipes_df = read_table(spark, data_dir, "recipes").select("id", "cuisine")
    return labels.with_label(recipes_df, labels.build_label_table(recipes_df))


LABEL_INDEX_SQL = sql.build_statement(
    sql.PARSED,
    sql.CLASSES,
    "SELECT id, cuisine, label FROM recipes LEFT JOIN classes USING (cuisine)",
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled recipe's class size and inverse-frequency class weight."""
    return labels.with_class_weight(
        read_table(spark, data_dir, "recipes").select("id", "cuisine")
    )


CLASS_WEIGHTS_SQL = """
SELECT id, cuisine, count(*) OVER (PARTITION BY cuisine) AS cuisine_count,
    count(*) OVER () AS n_labelled, n_labelled / (10 * cuisine_count) AS weight
FROM recipes WHERE cuisine IS NOT NULL"""


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's hashed term counts, using the vocabulary size as the bucket count."""
    vectors_df, _ = _vectorize_all_recipes(spark, data_dir)
    return features.explode_vectors(vectors_df, "id")


HASHED_TERM_COUNTS_SQL = sql.build_statement(
    sql.PARSED, sql.TERM_COUNTS, "FROM term_counts"
)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each bucket."""
    return (
        TfIdf.fit(*_vectorize_all_recipes(spark, data_dir)).weights().drop("deviation")
    )


IDF_WEIGHTS_SQL = sql.build_statement(
    sql.PARSED,
    sql.TERM_COUNTS,
    f"""SELECT bucket, count(id) AS doc_freq, ln(({_N_RECIPES} + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT unnest(range({sql.VOCABULARY_SIZE}))::INT AS bucket)
    LEFT JOIN term_counts USING (bucket) GROUP BY bucket""",
)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for all recipes."""
    return _compute_tfidf_entries(spark, data_dir).select("id", "bucket", "tfidf")


TFIDF_FEATURES_SQL = sql.build_statement(
    sql.PARSED,
    sql.TERM_COUNTS,
    f"""SELECT id, bucket,
        tf * ln(({_N_RECIPES} + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS tfidf
    FROM term_counts""",
)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each TF-IDF feature to unit variance, preserving sparsity."""
    return _compute_tfidf_entries(spark, data_dir).select("id", "bucket", "scaled")


SCALED_FEATURES_SQL = sql.build_statement(
    f"""centred AS (
        SELECT *, {_N_RECIPES} AS n, sum(tfidf) OVER (PARTITION BY bucket) / {_N_RECIPES} AS mean
        FROM ({TFIDF_FEATURES_SQL}))""",
    """SELECT id, bucket, coalesce(tfidf / nullif(sqrt(
        (sum((tfidf - mean) ^ 2) OVER feature + (n - count(*) OVER feature) * mean ^ 2)
        / nullif(n - 1, 0)), 0), 0) AS scaled
    FROM centred WINDOW feature AS (PARTITION BY bucket)""",
)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF vectors for the test set, fitting IDF on the cleaned training set only."""
    study = create_recipe_study(spark, data_dir)
    tfidf_model = TfIdf.fit(
        features.hash_tokens(study.train, study.num_features), study.num_features
    )
    test_vectors_df = features.hash_tokens(study.test, study.num_features)
    return tfidf_model.transform(test_vectors_df).select("id", "bucket", "tfidf")


HOLDOUT_FEATURES_SQL = sql.build_statement(
    sql.STUDY,
    """usage AS (
        SELECT bucket, count(*) AS doc_freq
        FROM term_counts SEMI JOIN train USING (id) GROUP BY bucket)""",
    """SELECT id, bucket,
        tf * ln(((SELECT count(*) FROM train) + 1) / (coalesce(doc_freq, 0) + 1)) AS tfidf
    FROM term_counts SEMI JOIN test USING (id) LEFT JOIN usage USING (bucket)""",
)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingredient hash collisions for each feature count in the tuning grid."""
    return features.build_collision_report(
        read_tokenized_recipes(spark, data_dir), StudySettings.feature_grid
    )


HASH_COLLISION_REPORT_SQL = sql.build_statement(
    sql.PARSED,
    sql.TERM_COUNTS,
    f"sizes AS (SELECT list_distinct([100, 500, 1000, 3000, {sql.VOCABULARY_SIZE}]))",
    f"""loads AS (
        SELECT num_features, {sql.bucket("num_features")} AS bucket, count(*) AS n
        FROM (SELECT hash, unnest((FROM sizes)) AS num_features FROM hashes) GROUP BY ALL)""",
    """SELECT num_features, count(bucket) AS n_used, num_features - n_used AS n_empty,
        sum(IF(n > 1, n, 0))::BIGINT AS n_colliding_tokens, coalesce(max(n), 0) AS max_tokens
    FROM (SELECT unnest((FROM sizes)) AS num_features) LEFT JOIN loads USING (num_features)
    GROUP BY num_features""",
)


def unseen_test_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary test ingredients and flag hash collisions with training tokens."""
    study = create_recipe_study(spark, data_dir)
    return features.find_unseen_tokens(study.train, study.test, study.num_features)


UNSEEN_TEST_INGREDIENTS_SQL = sql.build_statement(
    sql.STUDY,
    "known AS (FROM occurrences SEMI JOIN train USING (id) JOIN token_buckets USING (token))",
    """SELECT token, count(*) AS n, bucket, bucket IN (SELECT bucket FROM known) AS bucket_trained
    FROM occurrences SEMI JOIN test USING (id) JOIN token_buckets USING (token)
    WHERE token NOT IN (SELECT token FROM known) GROUP BY token, bucket""",
)
