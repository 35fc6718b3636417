"""Ranking, percent-of-total and latest-per-key operators that bound the data handled per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import constant_array, percent
from larder.runtime.limits import SMALL_TABLE_ROWS
from larder.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def get_top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered from 1. Each task emits at most ``k``."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    # With a single partition, the generated ids are consecutive from 0.
    return top_rows.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, to a materialized DataFrame.

    Small inputs are numbered in a single task. Large inputs are range-partitioned and sorted, and
    each partition is offset by the row count of the preceding partitions.
    """
    row_count = df.count()
    if row_count <= SMALL_TABLE_ROWS.get(df.sparkSession):
        return get_top_k(df, order_by, row_count, output_col)

    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += n_rows
    offset = F.get(
        constant_array(map(offsets.get, range(max(offsets) + 1)), "bigint"), "_range"
    )
    return sorted_df.select(
        *df.columns, (F.col("_serial") + offset).cast("int").alias(output_col)
    )


def grand_total(counts: DataFrame, column: str = "n") -> Column:
    """Return the sum of ``column`` as a scalar subquery."""
    return counts.agg(F.sum(column)).scalar()


def with_percent_of_total(counts: DataFrame) -> DataFrame:
    """Add ``percent_count``: each row's ``n`` as a percentage of the total."""
    return counts.withColumn("percent_count", percent("n", grand_total(counts)))


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``recency_cols`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so rows are partially deduplicated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*recency_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )
