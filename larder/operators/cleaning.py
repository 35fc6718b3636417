"""Clean the training split: drop ingredient lists with conflicting labels and deduplicate the rest.

Test recipes are never cleaned and never cause other rows to be removed, so they remain
representative of the data a model sees in production.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import list_key
from larder.operators.duplicates import with_duplicate_flags
from larder.operators.splits import TEST, TRAIN
from larder.operators.tokenize import sort_tokens

UNLABELLED = "unlabelled"
CONFLICT = "conflict"
DUPLICATE = "duplicate"

# Counts per ingredient list at each stage: remaining recipes, and cuisines with multiple recipes.
# The expressions aggregate the list's (cuisine, n_all, n_train) rows.
_ONE_TRAINING_CUISINE = "count_if(n_train > 0) = 1"
_STAGES = {
    "all": ("sum(n_all)", "count_if(cuisine IS NOT NULL AND n_all > 1)"),
    "labelled": (
        "sum(IF(cuisine IS NULL, 0, n_all))",
        "count_if(cuisine IS NOT NULL AND n_all > 1)",
    ),
    "training": ("sum(n_train)", "count_if(n_train > 1)"),
    "no_conflicts": (
        f"IF({_ONE_TRAINING_CUISINE}, sum(n_train), 0)",
        f"IF({_ONE_TRAINING_CUISINE}, count_if(n_train > 1), 0)",
    ),
    "no_duplicates": (f"IF({_ONE_TRAINING_CUISINE}, 1, 0)", "0"),
}


def clean_training_set(train: DataFrame, class_column: str = "cuisine") -> DataFrame:
    """Return the lowest ``id``, ``tokens`` and ``n_copies`` of each list with one ``cuisine``.

    One aggregation handles both conflicts and duplicates, so rows are combined map-side before the
    only shuffle and no join is needed. Spark uses a sort aggregate, which the leading hash key
    speeds up. A numeric ``class_column`` in place of the cuisine avoids that sort entirely.
    """
    by_list = sort_tokens(train).groupBy(F.xxhash64("tokens").alias("_hash"), "tokens")
    deduplicated = by_list.agg(
        F.min("id").alias("id"),
        F.min(class_column).alias(class_column),
        F.max(class_column).alias("_last_class"),
        F.count("*").alias("n_copies"),
    )
    conflict_free = deduplicated.filter(F.col(class_column) == F.col("_last_class"))
    return conflict_free.select("id", class_column, "tokens", "n_copies")


def _is_training_row(split: Column) -> Column:
    return F.isnotnull("cuisine") & (split == TRAIN)


def with_cleaning_status(recipes: DataFrame, split: Column) -> DataFrame:
    """Add each recipe's cleaning status, given the expression that assigns its train/test split.

    ``fate`` is the first matching status of: unlabelled, test, conflict, duplicate, train.
    """
    flagged = with_duplicate_flags(
        recipes.withColumn("_training", _is_training_row(split)), "_training"
    )
    status = (
        F.when(F.isnull("cuisine"), UNLABELLED)
        .when(~F.col("_training"), TEST)
        .when(F.col("is_conflict"), CONFLICT)
        .when(F.col("is_duplicate"), DUPLICATE)
        .otherwise(TRAIN)
    )
    return flagged.select(*recipes.columns, status.alias("fate"))


def count_by_stage(recipes: DataFrame, split: Column) -> DataFrame:
    """Count the recipes and duplicate groups remaining after each cleaning stage, in one scan."""
    group_counts = recipes.groupBy(list_key(), "cuisine").agg(
        F.count("*").alias("n_all"),
        F.count_if(_is_training_row(split)).alias("n_train"),
    )
    list_counts = group_counts.groupBy("list_key").agg(
        *[
            F.expr(
                f"struct({recipes_sql} AS recipes, {groups_sql} AS groups) AS `{stage}`"
            )
            for stage, (recipes_sql, groups_sql) in _STAGES.items()
        ]
    )
    stage_structs = [F.expr(f"""struct(
                {step} AS step,
                '{stage}' AS stage,
                coalesce(sum(`{stage}`.recipes), 0) AS n_recipes,
                count_if(`{stage}`.recipes > 1) AS n_duplicate_lists,
                coalesce(sum(`{stage}`.groups), 0) AS n_same_cuisine_groups
            )""") for step, stage in enumerate(_STAGES, start=1)]
    return list_counts.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )
