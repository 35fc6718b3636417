"""Queries for deduplication, label conflicts, blocklist filtering and cleaned training sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from larder.functions.tokens import join_tokens, list_key
from larder.operators import blocklist, duplicates
from larder.operators.cleaning import count_by_stage
from larder.operators.splits import assign_split
from larder.operators.tokenize import sort_tokens
from larder.plans import training_data
from larder.queries import sql
from larder.queries.inputs import create_recipe_study, read_tokenized_recipes
from larder.runtime.scratch import scratch_path
from larder.sources.tables import read_table

_SORTED_LIST = f"{sql.joined('list')} AS sorted_list"
_NOT_BLOCKED = "NOT EXISTS (FROM blocked_lists WHERE entries = list)"


def _sorted_list() -> Column:
    return join_tokens("tokens").alias("sorted_list")


def duplicates_within_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ingredient lists within each cuisine."""
    duplicates_df = duplicates.find_duplicate_lists(
        read_tokenized_recipes(spark, data_dir).filter("cuisine IS NOT NULL"), "cuisine"
    )
    return duplicates_df.select("first_id", "cuisine", _sorted_list(), "n")


DUPLICATES_WITHIN_CUISINE_SQL = sql.build_statement(
    sql.PARSED,
    f"""SELECT min(id) AS first_id, cuisine, {_SORTED_LIST}, count(*) AS n
    FROM parsed WHERE cuisine IS NOT NULL GROUP BY list, cuisine HAVING n > 1""",
)


def duplicates_any_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ingredient lists regardless of cuisine."""
    duplicates_df = duplicates.find_duplicate_lists(
        read_tokenized_recipes(spark, data_dir)
    )
    return duplicates_df.select("first_id", _sorted_list(), "n")


DUPLICATES_ANY_CUISINE_SQL = sql.build_statement(
    sql.PARSED,
    f"""SELECT min(id) AS first_id, {_SORTED_LIST}, count(*) AS n
    FROM parsed GROUP BY list HAVING n > 1""",
)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredient lists labelled with more than one cuisine."""
    conflicts_df = duplicates.label_conflicts(read_tokenized_recipes(spark, data_dir))
    return conflicts_df.select("first_id", _sorted_list(), "n_recipes", "n_cuisines")


LABEL_CONFLICTS_SQL = sql.build_statement(
    sql.PARSED,
    f"""SELECT min(id) AS first_id, {_SORTED_LIST}, count(*) AS n_recipes,
        count(DISTINCT cuisine) AS n_cuisines
    FROM parsed WHERE cuisine IS NOT NULL GROUP BY list HAVING n_cuisines > 1""",
)


def conflicting_cuisine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingredient lists shared by each pair of conflicting cuisines."""
    return duplicates.count_conflicting_class_pairs(
        read_tokenized_recipes(spark, data_dir)
    )


CONFLICTING_CUISINE_PAIRS_SQL = sql.build_statement(
    sql.PARSED,
    "claims AS (SELECT DISTINCT list, cuisine FROM parsed)",
    """SELECT a.cuisine AS cuisine_a, b.cuisine AS cuisine_b, count(*) AS n_lists
    FROM claims a JOIN claims b ON a.list = b.list AND a.cuisine < b.cuisine GROUP BY ALL""",
)


def drop_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled recipes whose ingredient list maps to exactly one cuisine."""
    conflict_free_df = duplicates.drop_label_conflicts(
        read_tokenized_recipes(spark, data_dir)
    )
    return sort_tokens(conflict_free_df).select("id", "cuisine", _sorted_list())


DROP_LABEL_CONFLICTS_SQL = sql.build_statement(
    sql.PARSED,
    f"""SELECT id, cuisine, {_SORTED_LIST} FROM parsed WHERE cuisine IS NOT NULL
    QUALIFY count(DISTINCT cuisine) OVER (PARTITION BY list) = 1""",
)


def dedup_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recipes by ingredient list, keeping the lowest id."""
    keyed_df = read_tokenized_recipes(spark, data_dir).select(
        "id", "cuisine", "ingredients", list_key()
    )
    return duplicates.deduplicate_by_list(keyed_df)


DEDUP_INGREDIENT_LISTS_SQL = sql.build_statement(
    sql.PARSED,
    """SELECT id, cuisine, ingredients, count(*) OVER (PARTITION BY list) AS n_copies
    FROM parsed QUALIFY id = min(id) OVER (PARTITION BY list)""",
)


def exclude_blocked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out recipes whose ingredient list is on the manually maintained blocklist."""
    allowed_df = blocklist.exclude_blocked(
        read_tokenized_recipes(spark, data_dir),
        read_table(spark, data_dir, "blocked_lists"),
    )
    return sort_tokens(allowed_df).select("id", "cuisine", _sorted_list())


EXCLUDE_BLOCKED_LISTS_SQL = sql.build_statement(
    sql.PARSED, f"SELECT id, cuisine, {_SORTED_LIST} FROM parsed WHERE {_NOT_BLOCKED}"
)


def blocklist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each blocklist entry matches a conflict, conflict-free recipes or nothing."""
    return blocklist.audit_blocklist(
        read_tokenized_recipes(spark, data_dir),
        read_table(spark, data_dir, "blocked_lists"),
    )


BLOCKLIST_AUDIT_SQL = sql.build_statement(
    sql.PARSED,
    """SELECT list_id, count(id) AS n_recipes, count(DISTINCT cuisine) AS n_cuisines,
        CASE WHEN n_recipes = 0 THEN 'unmatched' WHEN n_cuisines > 1 THEN 'conflict'
            ELSE 'harmless' END AS verdict
    FROM blocked_lists LEFT JOIN parsed ON entries = list GROUP BY list_id""",
)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes and duplicate groups remaining after each splitting and cleaning stage."""
    return count_by_stage(read_tokenized_recipes(spark, data_dir), assign_split())


CLEANING_STAGE_COUNTS_SQL = sql.build_statement(
    sql.PARSED,
    sql.DISPOSITIONS,
    " UNION ALL ".join(
        f"""SELECT {step} AS step, '{stage}' AS stage, count(*) AS n_recipes,
            (SELECT count(*) FROM (SELECT 1 FROM {source} GROUP BY list HAVING count(*) > 1))
                AS n_duplicate_lists,
            (SELECT count(*) FROM (
                SELECT 1 FROM {source} GROUP BY list, cuisine HAVING count(cuisine) > 1))
                AS n_same_cuisine_groups
        FROM {source}"""
        for step, stage, source in [
            (1, "all", "parsed"),
            (2, "labelled", "fates"),
            (3, "training", "fates WHERE side = 'train'"),
            (4, "no_conflicts", "fates WHERE fate IN ('train', 'duplicate')"),
            (5, "no_duplicates", "train"),
        ]
    ),
)


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned training set and unmodified test set, and return each recipe's status."""
    saved_df = training_data.prepare_training_data(
        create_recipe_study(spark, data_dir), scratch_path(spark, "training-data")
    )
    return saved_df.select("id", "cuisine", "label", "fate")


PREPARE_TRAINING_DATA_SQL = sql.build_statement(
    sql.PARSED,
    sql.DISPOSITIONS,
    """SELECT id, cuisine, label, coalesce(fate, 'unlabelled') AS fate
    FROM recipes LEFT JOIN classes USING (cuisine)
    LEFT JOIN (SELECT id, fate FROM fates) USING (id)""",
)


def blocklist_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set using the blocklist instead of label conflict detection."""
    result = training_data.blocklist_training_set(
        create_recipe_study(spark, data_dir),
        read_table(spark, data_dir, "blocked_lists"),
    )
    return result.recipes.select("id", "cuisine", "label", _sorted_list())


BLOCKLIST_TRAINING_SET_SQL = sql.build_statement(
    sql.PARSED,
    sql.SPLITS,
    sql.CLASSES,
    f"""SELECT id, cuisine, label, {_SORTED_LIST}
    FROM sides JOIN classes USING (cuisine) WHERE side = 'train' AND {_NOT_BLOCKED}
    QUALIFY id = min(id) OVER (PARTITION BY list)""",
)
