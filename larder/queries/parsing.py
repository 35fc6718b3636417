"""Queries that parse and tokenize raw recipe text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.tokens import join_tokens, extract_regex_matches
from larder.operators import profile
from larder.operators.tokenize import explode_tokens, sort_tokens, tokenize
from larder.queries import sql
from larder.queries.inputs import read_tokenized_recipes
from larder.sources.tables import read_table


def ingredient_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's lowercased ingredient tokens in their original order."""
    return read_tokenized_recipes(spark, data_dir).select(
        "id", F.size("tokens").alias("n_tokens"), join_tokens("tokens").alias("tokens")
    )


INGREDIENT_TOKENS_SQL = sql.build_statement(
    sql.PARSED,
    f"SELECT id, len(tokens)::INT AS n_tokens, {sql.joined('tokens')} AS tokens FROM parsed",
)


def ingredient_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode recipes into one row per ingredient occurrence."""
    occurrences = explode_tokens(
        read_tokenized_recipes(spark, data_dir), "id", "cuisine"
    )
    return occurrences.select("id", "place", "cuisine", "token")


INGREDIENT_OCCURRENCES_SQL = sql.build_statement(
    sql.PARSED,
    """SELECT id, generate_subscripts(tokens, 1)::INT AS place, cuisine, unnest(tokens) AS token
    FROM parsed""",
)


def sorted_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's ingredients in ascending order, which is the deduplication key."""
    return sort_tokens(read_tokenized_recipes(spark, data_dir)).select(
        "id",
        F.size("tokens").alias("n_tokens"),
        join_tokens("tokens").alias("sorted_list"),
    )


SORTED_INGREDIENT_LISTS_SQL = sql.build_statement(
    sql.PARSED,
    f"SELECT id, len(list)::INT AS n_tokens, {sql.joined('list')} AS sorted_list FROM parsed",
)


def text_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each free-text document into words."""
    documents = tokenize(
        read_table(spark, data_dir, "documents"), extract_regex_matches("text")
    )
    return documents.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        join_tokens("tokens", " ").alias("tokens"),
    )


TEXT_WORD_TOKENS_SQL = f"""
SELECT doc_id, len(words)::INT AS n_tokens, {sql.joined("words", " ")} AS tokens
FROM (SELECT doc_id, {sql.WORDS} AS words FROM documents)"""


def preview_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 recipes with their parsed ingredients, for spot-checking a load."""
    return profile.preview_parsed_recipes(read_table(spark, data_dir, "recipes"))


PREVIEW_RECIPES_SQL = sql.build_statement(
    sql.PARSED,
    f"""SELECT row_number() OVER (ORDER BY row_index, id)::INT AS place, id, cuisine, ingredients,
        {sql.joined("tokens")} AS tokens
    FROM parsed QUALIFY place <= 20""",
)


def unusable_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes with a null label or a null, empty or truncated ingredient list."""
    return profile.find_invalid_recipes(read_tokenized_recipes(spark, data_dir))


UNUSABLE_RECIPES_SQL = sql.build_statement(
    sql.PARSED,
    r"""SELECT id, cuisine IS NULL AS null_cuisine, ingredients IS NULL AS null_ingredients,
        len(tokens) = 0 AS no_tokens,
        NOT regexp_full_match(
            coalesce(ingredients, ''), $$(?s)(?:[^'"]|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")*$$
        ) AS unclosed_item
    FROM parsed WHERE null_cuisine OR null_ingredients OR no_tokens OR unclosed_item""",
)
