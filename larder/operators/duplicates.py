"""Find and remove recipes with duplicate ingredient lists.

A recipe's *list* is its sorted tokens, including repeats. A list has a label *conflict* if it occurs
under more than one cuisine. Data can be heavily skewed towards one list, so duplicates are always
combined map-side before a shuffle, and per-list results are joined back with ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import list_key
from larder.operators.joins import lookup_join
from larder.operators.labels import filter_labelled
from larder.operators.tokenize import sort_tokens
from larder.runtime.scratch import materialize


def find_duplicate_lists(recipes: DataFrame, *group_cols: str) -> DataFrame:
    """Return lists (``tokens``) that occur ``n`` > 1 times within a group, with ``first_id``."""
    groups = sort_tokens(recipes).groupBy("tokens", *group_cols)
    return groups.agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter(
        "n > 1"
    )


def label_conflicts(recipes: DataFrame) -> DataFrame:
    """Return conflicting lists (``tokens``) with ``first_id``, ``n_recipes`` and ``n_cuisines``."""
    # collect_set needs one shuffle, whereas a distinct count needs two. It makes Spark sort by the
    # grouping key, which the leading hash speeds up.
    by_list = sort_tokens(filter_labelled(recipes)).groupBy(
        F.xxhash64("tokens").alias("_hash"), "tokens"
    )
    list_stats = by_list.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("n_recipes"),
        F.size(F.collect_set("cuisine")).cast("bigint").alias("n_cuisines"),
    )
    return list_stats.filter("n_cuisines > 1").drop("_hash")


def count_conflicting_class_pairs(recipes: DataFrame) -> DataFrame:
    """Count the shared ingredient lists (``n_lists``) for each pair of conflicting cuisines.

    Each list is first reduced to its set of cuisines, and identical sets are aggregated. Only
    these few sets are exploded into pairs, which avoids a self-join on recipes.
    """
    cuisine_sets = (
        filter_labelled(recipes)
        .groupBy(list_key())
        .agg(F.collect_set("cuisine").alias("cuisines"))
    )
    conflicts = (
        cuisine_sets.filter(F.size("cuisines") > 1)
        .groupBy(F.sort_array("cuisines").alias("cuisines"))
        .agg(F.count("*").alias("n_lists"))
    )
    exploded = conflicts.select(
        "*", F.posexplode("cuisines").alias("index", "cuisine_a")
    )
    remaining = F.slice("cuisines", F.col("index") + 2, F.size("cuisines"))
    pairs = exploded.select(
        "cuisine_a", F.explode(remaining).alias("cuisine_b"), "n_lists"
    )
    return pairs.groupBy("cuisine_a", "cuisine_b").agg(
        F.sum("n_lists").alias("n_lists")
    )


def with_duplicate_flags(recipes: DataFrame, eligible_col: str) -> DataFrame:
    """Flag each recipe based on the rows that share its list and have ``eligible_col`` set to true.

    ``is_conflict`` means those rows have multiple cuisines; ``is_duplicate`` means one has a lower
    id. Rows are grouped by list digest, and only duplicated lists are joined back.
    """
    keyed = materialize(recipes.select("*", list_key()))
    # Comparing hashes of the names keeps the aggregation buffer fixed-width, which avoids a sort.
    cuisine_hash = F.when(F.col(eligible_col), F.xxhash64("cuisine"))
    list_stats = keyed.groupBy("list_key").agg(
        F.count("*").alias("n"),
        F.min(F.when(F.col(eligible_col), F.col("id"))).alias("_first_id"),
        (F.min(cuisine_hash) != F.max(cuisine_hash)).alias("_disputed"),
    )
    duplicates = materialize(list_stats.filter("n > 1"))
    return lookup_join(
        keyed, duplicates.drop("n"), ["list_key"], key_counts=duplicates
    ).select(
        *recipes.columns,
        F.expr("coalesce(_disputed, false)").alias("is_conflict"),
        F.expr("coalesce(id > _first_id, false)").alias("is_duplicate"),
    )


def drop_label_conflicts(recipes: DataFrame) -> DataFrame:
    """Keep labelled recipes whose list has exactly one cuisine. No majority vote is applied."""
    flagged = with_duplicate_flags(
        filter_labelled(recipes).withColumn("_counted", F.lit(True)), "_counted"
    )
    return flagged.filter("NOT is_conflict").select(*recipes.columns)


def deduplicate_by_list(recipes: DataFrame) -> DataFrame:
    """Keep the recipe with the lowest id per list, regardless of cuisine, and add ``n_copies``.

    ``recipes`` must have a ``list_key``; all other columns are carried through the shuffle.
    """
    value_cols = [column for column in recipes.columns if column != "list_key"]
    deduplicated = recipes.groupBy("list_key").agg(
        F.min_by(F.struct(*value_cols), "id").alias("first"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select("first.*", "n_copies")
