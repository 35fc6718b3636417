"""Exhaustive candidate search within hash buckets of any size, with bounded work per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime.limits import Limit
from larder.runtime.scratch import materialize

# Buckets with more members than this are split into slices of roughly this size.
SLICE_ROWS = Limit("spark.larder.bucketSliceRows", 512)


def build_comparison_groups(entries: DataFrame) -> DataFrame:
    """Build groups that pair each probe (``seekers``) with all ``members`` of its bucket.

    ``entries`` has a ``bucket``, a ``member`` of any type, and a ``seeks`` flag that marks the
    member as a probe. It is scanned twice. Buckets with no probes or a single member are dropped.

    Skewed buckets are not truncated. Their probes and members are split into slices, and each pair
    of probe and member slices forms one group, identified by ``meeting``. The caller compares
    within each group, so non-matching pairs are never materialized as rows.
    """
    slice_rows = SLICE_ROWS.get(entries.sparkSession)
    sizes = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count_if("seeks").alias("n_seekers"))
        .filter("n > 1 AND n_seekers > 0")
    )
    candidates = materialize(
        lookup_join(
            entries, sizes, ["bucket"], "inner", key_counts=sizes, row_key="member"
        ).select(
            *entries.columns,
            F.ceil(F.col("n_seekers") / slice_rows).alias("seeker_slices"),
            F.ceil(F.col("n") / slice_rows).alias("member_slices"),
        )
    )

    def slice_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        slice_id = F.pmod(F.xxhash64("member"), f"{side}_slices").alias(f"{side}_slice")
        other_slice_ids = F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        grouped = df.groupBy("bucket", slice_id, f"{other_side}_slices").agg(
            F.collect_list("member").alias(f"{side}s")
        )
        return grouped.withColumn(f"{other_side}_slice", F.explode(other_slice_ids))

    probes = slice_and_replicate(candidates.filter("seeks"), "seeker", "member")
    members = slice_and_replicate(candidates, "member", "seeker")
    join_keys = ["bucket", "seeker_slice", "member_slice"]
    joined = probes.join(members, join_keys)
    return joined.select(F.xxhash64(*join_keys).alias("meeting"), "seekers", "members")
