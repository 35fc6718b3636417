"""Corpus table schemas and the conventions shared by all document operators.

- Null text is treated as an empty string.
- Operators select only the columns they need, so extra columns cannot collide with internal ones.
- A *version* is the composite key of ``doc_id`` and text hash. Results are joined back on it,
  which distinguishes rows with null or duplicate ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime.execution import releasing_shuffles, repartition_small_input
from larder.runtime.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A block is a group of documents that one task holds in memory at once. A fixed per-row overhead
# also bounds the number of rows in a block of very short texts.
BLOCK_BYTES = 4 * 1024 * 1024
ROW_OVERHEAD_BYTES = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``.

    Small inputs are repartitioned to use all cores.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return repartition_small_input(
        docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)
    )


def version() -> Column:
    """Build a row's version key. Using a struct makes joins on it null-safe when the id is null."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "version"
    )


def exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti join ``docs`` to the materialized ``rejected`` on ``version``, keeping all columns."""
    keyed = docs.select(F.struct("*").alias("row"), version())
    accepted = lookup_join(
        keyed, rejected.select("version"), ["version"], "left_anti", row_key="version"
    )
    return accepted.select("row.*")


def estimate_block_count(n_bytes: int, n_rows: int) -> int:
    """Estimate the number of blocks needed for the given text size and row count."""
    return max(1, math.ceil((n_bytes + n_rows * ROW_OVERHEAD_BYTES) / BLOCK_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is configured for its data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and release its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
