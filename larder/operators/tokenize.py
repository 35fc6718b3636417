"""Tokenization of labelled text for downstream operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.tokens import extract_quoted_items
from larder.runtime.execution import repartition_small_input


def tokenize(df: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Add ``tokens`` from the given expression, or by default by parsing ``ingredients``."""
    if tokens is None:
        tokens = extract_quoted_items("ingredients")
    return repartition_small_input(df).withColumn("tokens", tokens)


def sort_tokens(recipes: DataFrame) -> DataFrame:
    """Sort ``tokens`` by code point, keeping duplicates, to get the canonical ingredient list."""
    return recipes.withColumn("tokens", F.sort_array("tokens"))


def explode_tokens(recipes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``token`` occurrence with ``keep_cols`` and 1-based position ``place``."""
    # A plain explode makes Spark filter out empty arrays first, which parses every text twice.
    exploded = recipes.select(
        *keep_cols, F.posexplode_outer("tokens").alias("place", "token")
    )
    return exploded.filter(F.isnotnull("token")).withColumn("place", F.col("place") + 1)
