from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators.joins import fits_broadcast, lookup_join
from larder.operators.ranking import get_latest_per_key, with_row_number
from larder.runtime.limits import BROADCAST_BYTES
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_physical_plan

N_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (keys 0, 1 and null are 25% each) and a lookup missing key 1."""
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(N_ROWS).selectExpr("id", key_expr)
    return df, spark.range(0, N_ROWS, 3).selectExpr("id AS key", "-id AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(skewed, tiny_limits, how):
    df, lookup_df = skewed
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_hot_keys_are_spread_across_partitions_even_if_null_or_unmatched(
    skewed, tiny_limits
):
    joined = (
        lookup_join(*skewed, ["key"])
        .select("*", F.spark_partition_id().alias("task"))
        .toArrow()
    )
    partition_sizes = (
        joined.group_by("task").aggregate([("id", "count")])["id_count"].to_pylist()
    )
    assert max(partition_sizes) < 1.5 * N_ROWS / 8


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = get_physical_plan(lookup_join(*skewed, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "fact",
    [
        "sequence(id, id + 200)",
        "repeat('x', 2000 + id)",
        "map(id, array(repeat('x', 2000)))",
    ],
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, set_conf, fact):
    set_conf(BROADCAST_BYTES.key, 10_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(10).selectExpr("id", f"{fact} AS fact")
    assert fits_broadcast(lookup_df.select("id"))
    assert not fits_broadcast(lookup_df)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(spark.range(100), lookup_df, ["id"])
    )


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(*skewed, ["key"], "full")


def test_row_numbers_are_global_across_range_partitions(spark, tiny_limits):
    df = spark.range(500).selectExpr("id", "id % 7 AS n")
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    ranked_df = with_row_number(df, [F.desc("n"), "id"])
    assert collect_sorted_rows(ranked_df, "place", "id") == list(
        enumerate(expected, start=1)
    )


def test_latest_per_key_treats_null_as_earliest(spark):
    rows = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)]
    rows += [(2, None, 1, "c"), (2, None, 3, "d")]
    versions_df = make_df(spark, rows, "key int, time int, serial int, value string")
    latest_df = get_latest_per_key(versions_df, ["key"], ["time", "serial"])
    assert collect_sorted_rows(latest_df) == [(1, 5, 2, None), (2, None, 3, "d")]
