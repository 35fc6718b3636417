"""Exact counts for profiling a dataset before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import (
    digest,
    has_unclosed_item,
    join_tokens,
    extract_quoted_items,
)
from larder.functions.values import percent
from larder.operators.joins import union_tagged
from larder.operators.ranking import (
    get_top_k,
    get_top_k_per_group,
    with_row_number,
    with_percent_of_total,
)
from larder.operators.tokenize import explode_tokens, sort_tokens
from larder.runtime.execution import run_concurrently
from larder.runtime.scratch import materialize

TOP_K = 20


def frequency_sort_keys(tiebreak_col: str) -> list[Column]:
    """Return sort keys: ``n`` descending, then ``tiebreak_col`` in code point order, nulls last."""
    return [F.desc("n"), F.asc_nulls_last(tiebreak_col)]


def preview_parsed_recipes(recipes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the first ``k`` raw recipes in file order with their tokens, parsing only those."""
    preview = get_top_k(recipes, ["row_index", "id"], k)
    tokens = join_tokens(extract_quoted_items("ingredients")).alias("tokens")
    return preview.select("place", "id", "cuisine", "ingredients", tokens)


def find_invalid_recipes(recipes: DataFrame) -> DataFrame:
    """Return ids and flags of recipes with a null label or null, empty or truncated ingredients."""
    flags = F.struct(
        F.isnull("cuisine").alias("null_cuisine"),
        F.isnull("ingredients").alias("null_ingredients"),
        (F.size("tokens") == 0).alias("no_tokens"),
        has_unclosed_item("ingredients").alias("unclosed_item"),
    )
    flagged = recipes.select("id", flags.alias("flags")).select("id", "flags.*")
    return flagged.filter("null_cuisine OR no_tokens OR unclosed_item")


def count_by_class(recipes: DataFrame) -> DataFrame:
    """Count recipes per ``cuisine`` as ``n``, treating null as its own group."""
    return recipes.groupBy("cuisine").agg(F.count("*").alias("n"))


def compute_class_distribution(recipes: DataFrame) -> DataFrame:
    """Return each class's count, ``percent_count`` and frequency rank ``place``."""
    return with_row_number(
        with_percent_of_total(materialize(count_by_class(recipes))),
        frequency_sort_keys("cuisine"),
    )


def count_tokens(recipes: DataFrame, *by: str) -> DataFrame:
    """Count occurrences of each ``token`` as ``n``, within each ``by`` group."""
    return (
        explode_tokens(recipes, *by).groupBy(*by, "token").agg(F.count("*").alias("n"))
    )


def compute_token_stats(recipes: DataFrame) -> DataFrame:
    """Compute each token's count ``n``, document frequency ``n_recipes`` and ``percent_count``.

    Sorting makes duplicate tokens adjacent, so recipes can be counted by comparing each token with
    the previous one. This avoids shuffling recipe ids.
    """
    with_previous = sort_tokens(recipes).withColumn(
        "previous", F.array_insert("tokens", 1, F.lit(None))
    )
    token_pairs = with_previous.select(
        F.inline_outer(F.arrays_zip("tokens", "previous")).alias("token", "previous")
    )
    counts = (
        token_pairs.filter(F.isnotnull("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.count_if(~F.equal_null("token", "previous")).alias("n_recipes"),
        )
    )
    return with_percent_of_total(materialize(counts))


def get_vocabulary(recipes: DataFrame) -> DataFrame:
    """Return one row per distinct ``token``."""
    return explode_tokens(recipes).select("token").distinct()


def summarize_vocabulary(recipes: DataFrame) -> DataFrame:
    """Return one row with ``n_recipes`` and token counts ``n_occurrences`` and ``n_distinct``."""
    occurrences = recipes.select(F.posexplode_outer("tokens").alias("index", "token"))
    return occurrences.agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_recipes"),
        F.count("index").alias("n_occurrences"),
        F.count_distinct("token").alias("n_distinct"),
    )


def get_top_tokens_by_class(recipes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each cuisine's ``k`` most frequent tokens, with their share of its token count."""
    counts = count_tokens(recipes.filter(F.isnotnull("cuisine")), "cuisine")
    totals = counts.groupBy("cuisine").agg(F.sum("n").alias("total"))
    top_tokens = get_top_k_per_group(
        counts, ["cuisine"], frequency_sort_keys("token"), k
    )
    return top_tokens.join(totals, "cuisine").select(
        "cuisine", "place", "token", "n", percent("n", "total").alias("percent_count")
    )


def compute_top_token_distribution(recipes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Count recipes per cuisine containing each overall top-``k`` token, including zero counts."""
    top_tokens = count_tokens(recipes).orderBy(*frequency_sort_keys("token")).limit(k)
    tokens = [row.token for row in top_tokens.collect()]
    recipe_counts = F.array(
        *[F.count_if(F.array_contains("tokens", token)) for token in tokens]
    )
    per_cuisine = (
        recipes.filter(F.isnotnull("cuisine"))
        .groupBy("cuisine")
        .agg(
            F.count("*").alias("total"),
            recipe_counts.cast("array<bigint>").alias("holders"),
        )
    )
    exploded = per_cuisine.select(
        "*", F.posexplode("holders").alias("index", "n_recipes")
    )
    return exploded.select(
        F.get(F.lit(tokens).cast("array<string>"), "index").alias("token"),
        "cuisine",
        (F.col("index") + 1).alias("place"),
        "n_recipes",
        percent("n_recipes", "total").alias("percent_recipes"),
    )


def summarize_duplicates(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Summarize any table in one row: ``n_rows``, ``n_distinct_rows`` and ``n_distinct_contents``.

    The ``content_cols`` hold large values, so they are hashed into one digest before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in content_cols]
    hashed = df.select(digest(F.struct(*content_cols)).alias("_content"), *other_cols)
    distinct_rows = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("_copies"))
    return distinct_rows.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct("_content").alias("n_distinct_contents"),
    )


def build_profile_report(recipes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top tokens, class distribution and vocabulary size as sections of one table."""
    token_counts, class_distribution = run_concurrently(
        recipes.sparkSession,
        lambda: materialize(count_tokens(recipes)),
        lambda: compute_class_distribution(recipes),
    )
    top_tokens = get_top_k(
        with_percent_of_total(token_counts), frequency_sort_keys("token"), k
    )
    vocabulary_size = token_counts.agg(
        F.lit(1).alias("place"),
        F.lit(None).cast("string").alias("name"),
        F.count("*").alias("n"),
        F.lit(None).cast("double").alias("percent_count"),
    )
    sections = {
        "ingredient": top_tokens.withColumnRenamed("token", "name"),
        "cuisine": class_distribution.withColumnRenamed("cuisine", "name"),
        "vocabulary": vocabulary_size,
    }
    return union_tagged("section", sections).select("section", *vocabulary_size.columns)
