"""Incremental Parquet sinks. Write cost scales with the micro-batch size, not the table size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import get_latest_per_key
from larder.sources import files
from larder.sources.versioned import VersionedFolder

BATCHES_PER_SNAPSHOT = 20


def _read_paths(spark: SparkSession, schema: str, paths: Iterable[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.batches = VersionedFolder(spark, folder)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.batches.write(df, batch_id)

    def read(self) -> DataFrame:
        return _read_paths(self.spark, self.schema, self.batches.versions().values())


class UpsertTable:
    """A merge-on-read table with the latest row per key, by ``recency`` columns and then batch id.

    Each batch writes only its changed rows. The table is periodically compacted into a snapshot so
    that readers have few batches to merge. Files this instance wrote before the previous snapshot
    are then deleted, which gives in-flight readers a full snapshot interval to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        recency: Sequence[str] = (),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = f"{schema}, batch_id bigint"
        self.key = key
        self.recency = [*recency, "batch_id"]
        self.batches_per_snapshot = batches_per_snapshot
        self.batches = VersionedFolder(spark, f"{folder}/batches")
        self.snapshots = VersionedFolder(spark, f"{folder}/snapshots")
        self.partition_by = partition_by
        self._written: list[str] = []
        self._superseded: list[str] = []

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch, which must have at most one row per key, and return the written rows."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        path = self.batches.write(batch_df, batch_id)
        self._written.append(path)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self._take_snapshot(batch_id)
        return _read_paths(self.spark, self.schema, [path]).drop("batch_id")

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered on key columns for partition pruning."""
        return self._current(key_filter).drop("batch_id")

    def _take_snapshot(self, batch_id: int) -> None:
        snapshot_path = self.snapshots.write(
            self._current(), batch_id, self.partition_by
        )
        for path in self._superseded:
            files.remove_folder(self.spark, path)
        self._superseded, self._written = self._written, [snapshot_path]

    def _current(self, key_filter: Column | None = None) -> DataFrame:
        snapshot_batch_id, snapshot_path = self.snapshots.newest() or (-1, None)
        batch_paths = self.batches.versions(after=snapshot_batch_id).values()
        df = _read_paths(self.spark, self.schema, batch_paths)
        if snapshot_path is not None:
            df = df.unionByName(_read_paths(self.spark, self.schema, [snapshot_path]))
        df = df if key_filter is None else df.filter(key_filter)
        n_sources = len(batch_paths) + (snapshot_path is not None)
        return df if n_sources < 2 else get_latest_per_key(df, self.key, self.recency)
