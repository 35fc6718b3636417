"""Queries for train/test splits, cross-validation folds and leakage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import splits
from larder.operators.cleaning import clean_training_set
from larder.queries import sql
from larder.queries.inputs import read_tokenized_recipes
from larder.sources.tables import read_table

# Training fractions that downsample common cuisines and keep all rows of rare ones.
UNEVEN_FRACTIONS = {
    "velmaran": 0.5,
    "ostrevic": 0.6,
    "évronais": 0.9,
    "wexolan": 1.0,
    "jorvuni": 1.0,
    "unsorted": 0.0,
}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled recipes to a deterministic 80/20 train/test split, stratified by cuisine."""
    split_recipes = splits.stratified_split(read_table(spark, data_dir, "recipes"))
    return split_recipes.select("id", "cuisine", "side")


STRATIFIED_SPLIT_SQL = f"SELECT id, cuisine, {sql.SPLIT_EXPR} AS side FROM recipes WHERE cuisine IS NOT NULL"


def stratified_split_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled recipes to train or test, with per-cuisine training fraction overrides."""
    recipes = read_table(spark, data_dir, "recipes")
    split_recipes = splits.stratified_split(recipes, fractions=UNEVEN_FRACTIONS)
    fraction = splits.training_fraction(fractions=UNEVEN_FRACTIONS).alias("fraction")
    return split_recipes.select("id", "cuisine", fraction, "side")


STRATIFIED_SPLIT_BY_FRACTION_SQL = f"""
SELECT id, cuisine, coalesce(own, 0.8)::DOUBLE AS fraction,
    IF({sql.seeded_hash("split")} / 4294967296 < fraction, 'train', 'test') AS side
FROM recipes
LEFT JOIN (VALUES {", ".join(map(repr, UNEVEN_FRACTIONS.items()))}) chosen(cuisine, own)
    USING (cuisine)
WHERE cuisine IS NOT NULL"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all recipes to an unstratified 80/20 train/test split."""
    split_recipes = splits.random_split(read_table(spark, data_dir, "recipes"))
    return split_recipes.select("id", "cuisine", "side")


RANDOM_SPLIT_SQL = f"SELECT id, cuisine, {sql.SPLIT_EXPR} AS side FROM recipes"


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each split, to detect cuisines missing from either."""
    return splits.compute_split_balance(
        splits.stratified_split(read_table(spark, data_dir, "recipes"))
    )


SPLIT_BALANCE_SQL = f"""
SELECT cuisine,
    count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
    n_train / count(*) AS train_fraction,
    100 * n_train / nullif(sum(n_train) OVER (), 0) AS percent_of_train,
    100 * n_test / nullif(sum(n_test) OVER (), 0) AS percent_of_test
FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY cuisine"""


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all recipes to the manually selected training set, including its unmatched ids."""
    return splits.get_split_membership(
        read_table(spark, data_dir, "recipes"),
        read_table(spark, data_dir, "training_picks"),
    )


SPLIT_MEMBERSHIP_SQL = """
SELECT coalesce(id, recipe_id) AS id,
    CASE WHEN recipes.id IS NULL THEN 'unknown' WHEN recipe_id IS NULL THEN 'test' ELSE 'train' END
        AS side,
    count(recipe_id) AS n_picks, cuisine
FROM recipes FULL JOIN (FROM training_picks WHERE recipe_id IS NOT NULL) ON id = recipe_id
GROUP BY recipes.id, recipe_id, cuisine"""


def split_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set: all recipes not in the manually selected training set."""
    return splits.exclude_training_picks(
        read_table(spark, data_dir, "recipes"),
        read_table(spark, data_dir, "training_picks"),
    )


SPLIT_COMPLEMENT_SQL = """
SELECT id, row_index, cuisine, ingredients
FROM recipes ANTI JOIN training_picks ON id = recipe_id"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train/test overlap by id, row index and ingredient list."""
    return splits.build_leakage_report(
        splits.stratified_split(read_tokenized_recipes(spark, data_dir))
    )


SPLIT_LEAKAGE_SQL = sql.build_statement(
    sql.PARSED,
    sql.SPLITS,
    " UNION ALL ".join(f"""SELECT '{key}' AS compared_on, count(*) AS n_shared,
            coalesce(sum(a.n), 0)::BIGINT AS n_train, coalesce(sum(b.n), 0)::BIGINT AS n_test,
            coalesce(sum(a.n * b.n), 0)::BIGINT AS n_pairs
        FROM (SELECT {key}, count(*) AS n FROM sides WHERE side = 'train' GROUP BY {key}) a
        JOIN (SELECT {key}, count(*) AS n FROM sides WHERE side = 'test' GROUP BY {key}) b
            USING ({key})""" for key in ("id", "row_index", "list")),
)


def leaked_test_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test recipes whose ingredient list also appears in the training set."""
    return splits.leaked_test_recipes(
        splits.stratified_split(read_tokenized_recipes(spark, data_dir))
    )


LEAKED_TEST_RECIPES_SQL = sql.build_statement(
    sql.PARSED,
    sql.SPLITS,
    """copies AS (
        SELECT list, cuisine, count(*) AS n, min(id) AS first_id
        FROM sides WHERE side = 'train' GROUP BY list, cuisine)""",
    """SELECT id, sides.cuisine, sum(n)::BIGINT AS n_train,
        sum(IF(sides.cuisine = copies.cuisine, n, 0))::BIGINT AS n_same_cuisine,
        min(first_id) AS first_train_id
    FROM sides JOIN copies USING (list) WHERE side = 'test' GROUP BY id, sides.cuisine""",
)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned training recipe to a deterministic cross-validation fold."""
    split_recipes = splits.stratified_split(read_tokenized_recipes(spark, data_dir))
    training_set = clean_training_set(
        split_recipes.filter(splits.is_in_split(splits.TRAIN))
    )
    return splits.with_fold(training_set).select("id", "cuisine", "fold")


FOLD_ASSIGNMENT_SQL = sql.build_statement(
    sql.PARSED, sql.DISPOSITIONS, "SELECT id, cuisine, fold FROM train"
)
