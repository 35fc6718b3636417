"""Shared text classifier utilities: bounded stratified sampling and distributed training."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.ranking import get_top_k_per_group
from larder.runtime.execution import cached
from larder.runtime.scratch import materialize

# Approximate number of examples each task trains on between model synchronizations.
_EXAMPLES_PER_LEARNER = 2500

# The pre-filter oversamples by this factor so that random variation does not leave too few rows.
_OVERSAMPLING_FACTOR = 1.25
_HASH_RANGE = 2**40

# Takes the shared parameters, one learner's examples and the epoch; returns updated parameters.
Learner = Callable[[np.ndarray, pa.Table, int], np.ndarray]


def held_out(modulus: int, remainder: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % modulus`` equals ``remainder``; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % modulus).eqNullSafe(remainder)


def sample_by_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample and materialize up to ``rows_per_label`` rows per ``label``, by a hash of ``doc_id``.

    ``weight`` is the number of input rows each sampled row represents. Large classes are first
    downsampled map-side, so the ranking step handles few rows regardless of input size.
    """
    counts = materialize(df.groupBy("label").agg(F.count("*").alias("n")))
    sample_key = (
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    joined = lookup_join(
        df, counts, ["label"], "inner", key_counts=counts, row_key="doc_id"
    )
    candidates = joined.filter(
        sample_key * F.col("n") < rows_per_label * _OVERSAMPLING_FACTOR
    ).distinct()
    weight = F.greatest(F.col("n") / rows_per_label, F.lit(1.0)).alias("weight")
    sampled = get_top_k_per_group(
        candidates, ["label"], [sample_key, *df.columns], rows_per_label
    )
    return materialize(sampled.select(*df.columns, weight))


def get_sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each distinct ``text`` and ``label`` for the sampled ids, with ``weight`` and ``key``.

    Texts are deduplicated so that a heavily repeated one does not dominate training. The key is a
    hash of the text.
    """
    labelled = lookup_join(
        docs.select("doc_id", "text"), sample, ["doc_id"], "inner", row_key="text"
    )
    deduplicated = labelled.groupBy("text", "label").agg(
        F.max("weight").alias("weight")
    )
    return deduplicated.withColumn("key", F.xxhash64("text"))


def fit_by_parameter_mixing(
    examples: DataFrame, params: np.ndarray, train_fn: Learner, n_epochs: int
) -> np.ndarray:
    """Train on materialized ``examples`` by iterative parameter mixing (McDonald et al., 2010).

    Examples are hash-partitioned across learners by ``key``. In each epoch, every learner starts
    from the shared parameters and trains on its own examples, and the resulting deltas are
    averaged. The result does not depend on the input partitioning.
    """
    sc = examples.sparkSession.sparkContext
    n_learners = math.ceil(examples.count() / _EXAMPLES_PER_LEARNER)
    if n_learners == 0:
        return params
    assigned = examples.withColumn("learner", F.pmod(F.hash("key"), F.lit(n_learners)))
    with cached(assigned.repartitionById(n_learners, "learner")) as partitioned:
        for epoch in range(n_epochs):
            params_bc = sc.broadcast(params)
            deltas = partitioned.groupBy("learner").applyInArrow(
                _make_delta_fn(train_fn, params_bc, epoch),
                "place bigint, change double",
            )
            # Sum as decimals so that the result does not depend on summation order.
            total = (
                F.sum(F.col("change").cast("decimal(18,9)"))
                .cast("double")
                .alias("total")
            )
            summed = deltas.groupBy("place").agg(total).toArrow()
            params_bc.unpersist()
            params = params.copy()
            params.flat[summed["place"].to_numpy()] += (
                summed["total"].to_numpy() / n_learners
            )
    return params


def _make_delta_fn(
    train_fn: Learner, params_bc, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def compute_deltas(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("key", "ascending"), ("label", "ascending")]
        )
        delta = (
            train_fn(params_bc.value.copy(), sorted_examples, epoch) - params_bc.value
        ).ravel()
        indices = np.flatnonzero(delta)
        return pa.table({"place": indices, "change": delta[indices].astype(np.float64)})

    return compute_deltas
