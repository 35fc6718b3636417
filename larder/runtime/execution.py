"""Performance helpers for partitioning, caching and concurrency. None of them affects results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Compressed text of this size is enough parsing work for one task.
_MIN_TASK_BYTES = 256 * 1024

# Number of active contexts using each cached plan.
_cache_ref_counts: dict[int, int] = {}
_cache_lock = RLock()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the shuffle cleanup values saved on entry to each active context.
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = RLock()


def repartition_small_input(
    rows: DataFrame, partition_key: str | None = None
) -> DataFrame:
    """Repartition an input too small for one split per core, to parallelize expensive parsing.

    Rows are hash-partitioned by ``partition_key``, which defaults to the first column. Streaming
    DataFrames and inputs above a few megabytes per core are returned unchanged, without a shuffle.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions, partition_key or rows[0])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed.

    Concurrent contexts with the same plan share the cache until the last one exits.
    """
    plan_hash = rows.semanticHash()
    with _cache_lock:
        _cache_ref_counts[plan_hash] = _cache_ref_counts.get(plan_hash, 0) + 1
        if _cache_ref_counts[plan_hash] == 1:
            rows.persist()
    try:
        yield rows
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete each write's shuffle files as soon as it completes.

    Otherwise Spark keeps them until the next garbage collection, which matters for large shuffles.
    Written output has no lineage, so the files are never needed for recomputation. With concurrent
    contexts, the last to exit restores the session's original setting.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]


def prevent_udf_reevaluation(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a UDF as nondeterministic so that Spark does not inline it into downstream filters.

    Each inlined copy would repeat the work in a separate Python worker, reloading the model.
    """
    return udf.asNondeterministic()


class locked_cached_property(cached_property):
    """A thread-safe cached property: concurrent readers wait for a single computation."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
