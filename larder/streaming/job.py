"""Base class for streaming jobs, handling the output directory, checkpointing and restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.runtime.scratch import scratch_scope
from larder.sources import files

# Late data is always accepted (no watermark), so state never expires. Use RocksDB with changelog
# checkpointing to keep it on disk instead of on the heap and to checkpoint it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates a result in ``folder`` as rows arrive.

    On restart, Spark replays the unfinished micro-batch with the same batch id and rows. Output is
    versioned by batch id, so writes are idempotent: a replay neither loses nor duplicates data.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "1 minute"), or ``availableNow``."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        has_data = files.glob_paths(self.spark, self.folder, "*/*")
        if has_data and not files.glob_paths(self.spark, checkpoint_dir, "*"):
            # Batch ids would restart from 0 and collide with the existing versions.
            raise ValueError(
                f"{self.folder} holds data but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(self._store_and_release)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _store_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
