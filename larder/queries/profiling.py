"""Exact and approximate profiling queries for ingredients, cuisines and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import profile, sketches
from larder.operators.joins import union_tagged
from larder.operators.ranking import with_row_number
from larder.queries import sql
from larder.queries.inputs import create_named_table_study, read_tokenized_recipes
from larder.runtime.execution import repartition_small_input
from larder.sources.tables import read_table

_TOKEN_COUNTS = f"""{sql.PARSED}, {sql.OCCURRENCES},
token_counts AS (
    SELECT token, count(*) AS n, count(DISTINCT id) AS n_recipes,
        100 * n / sum(n) OVER () AS percent_count,
        row_number() OVER (ORDER BY n DESC, token)::INT AS place
    FROM occurrences GROUP BY token)"""


def ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingredient's occurrence count, recipe count and percentage of all occurrences."""
    return profile.compute_token_stats(read_tokenized_recipes(spark, data_dir))


INGREDIENT_COUNTS_SQL = sql.build_statement(
    _TOKEN_COUNTS, "SELECT token, n, n_recipes, percent_count FROM token_counts"
)


def cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's recipe count and percentage, ranked by count and by name."""
    distribution = profile.compute_class_distribution(
        read_table(spark, data_dir, "recipes")
    )
    ranked = with_row_number(distribution, [F.asc_nulls_last("cuisine")], "name_place")
    return ranked.select(
        "place", "cuisine", "n", "percent_count", "name_place"
    ).orderBy("place")


CUISINE_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, cuisine NULLS LAST)::INT AS place, cuisine,
    count(*) AS n, 100 * n / sum(n) OVER () AS percent_count,
    row_number() OVER (ORDER BY cuisine NULLS LAST)::INT AS name_place
FROM recipes GROUP BY cuisine"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct ingredient count, which sets the default number of features."""
    return profile.summarize_vocabulary(read_tokenized_recipes(spark, data_dir))


VOCABULARY_SIZE_SQL = sql.build_statement(
    sql.PARSED,
    sql.OCCURRENCES,
    """SELECT (SELECT count(*) FROM recipes) AS n_recipes, count(*) AS n_occurrences,
        count(DISTINCT token) AS n_distinct
    FROM occurrences""",
)


def recipe_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ingredients, cuisine distribution and vocabulary size."""
    return profile.build_profile_report(
        create_named_table_study(spark, data_dir).recipes
    )


RECIPE_PROFILE_REPORT_SQL = sql.build_statement(
    _TOKEN_COUNTS,
    f"""SELECT 'ingredient' AS section, place, token AS name, n, percent_count
    FROM token_counts WHERE place <= 20
    UNION ALL SELECT 'cuisine', place, cuisine, n, percent_count FROM ({CUISINE_COUNTS_SQL})
    UNION ALL SELECT 'vocabulary', 1, NULL, count(*), NULL FROM token_counts""",
)


def top_ingredients_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent ingredients per cuisine."""
    return profile.get_top_tokens_by_class(read_tokenized_recipes(spark, data_dir))


TOP_INGREDIENTS_BY_CUISINE_SQL = sql.build_statement(
    sql.PARSED,
    sql.OCCURRENCES,
    """SELECT cuisine,
        row_number() OVER (PARTITION BY cuisine ORDER BY count(*) DESC, token)::INT AS place,
        token, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY cuisine) AS percent_count
    FROM occurrences WHERE cuisine IS NOT NULL GROUP BY cuisine, token QUALIFY place <= 20""",
)


def top_ingredient_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cuisine recipe counts and percentages for the 20 most frequent ingredients."""
    return profile.compute_top_token_distribution(
        read_tokenized_recipes(spark, data_dir)
    )


TOP_INGREDIENT_SPREAD_SQL = sql.build_statement(
    _TOKEN_COUNTS,
    "top AS (SELECT list(token ORDER BY place) AS tokens FROM token_counts WHERE place <= 20)",
    """SELECT token, cuisine, list_position((FROM top), token) AS place,
        count(*) FILTER (list_contains(tokens, token)) AS n_recipes,
        100 * n_recipes / count(*) AS percent_recipes
    FROM (SELECT cuisine, tokens, unnest((FROM top)) AS token FROM parsed WHERE cuisine IS NOT NULL)
    GROUP BY token, cuisine""",
)


def distinct_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows in the recipe and feed tables to measure exact duplicates."""
    summaries = {
        table_name: profile.summarize_duplicates(
            repartition_small_input(read_table(spark, data_dir, table_name)),
            ["cuisine", "ingredients"],
        )
        for table_name in ("recipes", "recipe_feed")
    }
    return union_tagged("table_name", summaries)


DISTINCT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table_name})) AS n_distinct_rows,
        count(DISTINCT (cuisine, ingredients)) AS n_distinct_contents
    FROM {table_name}""" for table_name in ("recipes", "recipe_feed")
)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ingredient count per cuisine and overall."""
    return sketches.estimate_vocabulary(read_tokenized_recipes(spark, data_dir))


def approx_frequent_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients with at least 0.5% of all occurrences, without counting the rare ones."""
    return sketches.estimate_frequent_tokens(read_tokenized_recipes(spark, data_dir))


def approx_distinct_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much deduplication would shrink the dataset."""
    return sketches.estimate_distinct_lists(read_tokenized_recipes(spark, data_dir))
