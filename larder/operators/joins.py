"""Skew-aware joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from larder.runtime.limits import BROADCAST_BYTES, HOT_KEY_ROWS, SMALL_TABLE_ROWS
from larder.runtime.scratch import materialize

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

# Bytes that Spark's row format reserves per field or element, excluding variable-length data.
_SLOT_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    key_counts: DataFrame | None = None,
    row_key: str = "id",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to the lookup table ``lookup_df``.

    The lookup table is measured first, so it should be materialized or cheap to compute. It is
    broadcast if within the row and byte limits. Otherwise both sides are shuffled: hot keys are
    salted by ``row_key``, and their lookup rows are replicated for each salt value.

    Detecting hot keys takes a pass over ``df``, unless ``key_counts`` supplies the row count,
    ``n``, of every repeated key.
    """
    _check_join_type(how)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return shuffle_lookup_join(
        df, lookup_df, on, how, key_counts=key_counts, row_key=row_key
    )


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    key_counts: DataFrame | None = None,
    row_key: str = "id",
) -> DataFrame:
    """Run a salted sort-merge join against a lookup table known to be too large to broadcast."""
    _check_join_type(how)
    join_keys = list(on)
    if key_counts is None:
        key_counts = df.select(*join_keys, F.lit(1).alias("n"))
    hot_keys = F.broadcast(_find_hot_keys(key_counts, join_keys))

    def with_salt_count(side: DataFrame) -> DataFrame:
        annotated = side.join(
            hot_keys, F.xxhash64(*join_keys) == F.col("_key_hash"), "left"
        )
        return annotated.fillna({"_slices": 1}).drop("_key_hash")

    salted_df = with_salt_count(df).withColumn(
        "_slice", F.pmod(F.xxhash64(row_key), "_slices")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    salted_lookup = (
        with_salt_count(lookup_df).withColumn("_slice", all_salts).drop("_slices")
    )
    joined = salted_df.join(salted_lookup.hint("merge"), [*join_keys, "_slice"], how)
    return joined.drop("_slice", "_slices")


def _check_join_type(how: str) -> None:
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")


def fits_broadcast(df: DataFrame) -> bool:
    """Eagerly measure ``df`` and return whether it is within the broadcast row and byte limits."""
    spark = df.sparkSession
    row_bytes = _estimate_bytes(F.struct("*"), df.schema)
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= SMALL_TABLE_ROWS.get(spark) and (
        n_bytes or 0
    ) <= BROADCAST_BYTES.get(spark)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    zero = F.lit(0).cast("bigint")
    if isinstance(dtype, UserDefinedType):
        return _estimate_bytes(F.unwrap_udt(value), dtype.sqlType())
    if isinstance(dtype, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(dtype.valueType)
        )
    if isinstance(dtype, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            zero,
        )
    elif isinstance(dtype, ArrayType):
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    else:
        data_bytes = zero
    return F.coalesce(data_bytes, zero) + _SLOT_BYTES


def _find_hot_keys(key_counts: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hash and salt count of the most frequent keys, capped to fit in a broadcast.

    Other keys are joined unsalted. Hashing allows null keys to be salted like any other key.
    """
    spark = key_counts.sparkSession
    n_salts = F.ceil(F.sum("n") / HOT_KEY_ROWS.get(spark)).alias("_slices")
    salt_counts = key_counts.groupBy(F.xxhash64(*join_keys).alias("_key_hash")).agg(
        n_salts
    )
    hot_keys = salt_counts.filter("_slices > 1").orderBy(F.desc("_slices"), "_key_hash")
    return materialize(hot_keys.limit(SMALL_TABLE_ROWS.get(spark)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs.items()
    )
