"""Single-scan estimates from fixed-size sketches. Shuffle size does not grow with vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import percent
from larder.operators.tokenize import explode_tokens
from larder.runtime.scratch import materialize

# A HyperLogLog sketch of 2^15 registers has a relative standard error of about 0.6%.
_REGISTER_BITS = 15

# The error of a frequent-items sketch with m counters is at most this factor * (total items / m).
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def estimate_vocabulary(recipes: DataFrame) -> DataFrame:
    """Return ``n_recipes`` and the estimated vocabulary size ``approx_distinct`` for each cuisine.

    The overall estimate, ``approx_distinct_all``, merges the per-cuisine sketches with the sketch
    of the unlabelled recipes.
    """
    occurrences = recipes.select(
        "cuisine", F.posexplode_outer("tokens").alias("index", "token")
    )
    sketches = materialize(
        occurrences.groupBy("cuisine").agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_recipes"),
            F.hll_sketch_agg("token", _REGISTER_BITS).alias("sketch"),
        )
    )
    overall_estimate = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    return sketches.filter(F.isnotnull("cuisine")).select(
        "cuisine",
        "n_recipes",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        overall_estimate.alias("approx_distinct_all"),
    )


def estimate_frequent_tokens(
    recipes: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return frequent tokens with estimated counts ``approx_n`` and the exact total ``n_total``.

    Regardless of row order, the count error is at most ``max_error * n_total``. Every token whose
    relative frequency is at least ``min_share`` is returned, and none whose relative frequency is
    below ``min_share - 2 * max_error``.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    max_candidates = math.ceil(1 / (min_share - 2 * max_error))
    n_counters = max(
        max_candidates, math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    )
    summary = explode_tokens(recipes).agg(
        F.expr(f"approx_top_k(token, {max_candidates}, {n_counters})").alias("top"),
        F.count("*").alias("n_total"),
    )
    candidates = summary.select(F.inline("top").alias("token", "approx_n"), "n_total")
    return candidates.filter(
        F.col("approx_n") >= F.col("n_total") * (min_share - max_error)
    )


def estimate_distinct_lists(recipes: DataFrame) -> DataFrame:
    """Estimate the number of distinct ingredient lists and the resulting duplicate rate.

    Returns one row with ``n_recipes``, ``approx_lists`` and ``approx_duplicate_percent``.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(F.sort_array("tokens")), _REGISTER_BITS)
    summary = recipes.agg(
        F.count("*").alias("n_recipes"),
        F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("approx_lists"),
    )
    n_duplicates = F.col("n_recipes") - F.col("approx_lists")
    return summary.withColumn(
        "approx_duplicate_percent", percent(n_duplicates, "n_recipes")
    )
