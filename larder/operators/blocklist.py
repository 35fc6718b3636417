"""Apply and audit a manually maintained blocklist of ingredient lists excluded from training.

A blocklist row has a ``list_id`` and ``entries``. Entries are compared with each recipe's sorted
tokens without normalization, so they never match if unsorted, capitalised, null or containing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import digest, list_key
from larder.operators.joins import lookup_join


def _join_blocklist(recipes: DataFrame, blocklist: DataFrame, how: str) -> DataFrame:
    blocked_keys = blocklist.select(digest("entries").alias("list_key"))
    return lookup_join(recipes.select("*", list_key()), blocked_keys, ["list_key"], how)


def exclude_blocked(recipes: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the recipes whose ingredient list is not blocklisted, with ``list_key`` added."""
    return _join_blocklist(recipes, blocklist, "left_anti")


def audit_blocklist(recipes: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count matches per blocklist row and assign a ``verdict``: conflict, harmless or unmatched."""
    match_counts = (
        _join_blocklist(recipes, blocklist, "left_semi")
        .groupBy("list_key")
        .agg(
            F.count("*").alias("n_recipes"),
            F.count_distinct("cuisine").alias("n_cuisines"),
        )
    )
    blocked_keys = blocklist.select("list_id", digest("entries").alias("list_key"))
    audit = blocked_keys.join(match_counts, "list_key", "left").fillna(
        0, ["n_recipes", "n_cuisines"]
    )
    verdict = (
        F.when(F.col("n_recipes") == 0, "unmatched")
        .when(F.col("n_cuisines") > 1, "conflict")
        .otherwise("harmless")
    )
    return audit.select("list_id", "n_recipes", "n_cuisines", verdict.alias("verdict"))
