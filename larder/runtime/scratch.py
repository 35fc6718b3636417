"""Intermediate tables persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each shared directory to this process's scratch subdirectory.
_run_folders: dict[str, str] = {}

# Paths of the tables materialized by this thread in its innermost ``scratch_scope``.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on process exit."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _run_folders:
        name = f"larder-{uuid.uuid4().hex}"
        _run_folders[shared_dir] = files.create_temporary_folder(
            spark, shared_dir, name
        )
    return f"{_run_folders[shared_dir]}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Parquet is used rather than a row checkpoint because later passes often need few columns.
    """
    path = scratch_path(df.sparkSession, "table")
    _scoped_tables.get([]).append(path)
    return _write_and_read(df, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Required for long-running jobs."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            files.remove_folder(spark, path)


@contextmanager
def scratch_table_name(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique name for a catalog table backed by temporary scratch files.

    The table is dropped from the catalog on exit. DataFrames already read from it remain valid.
    """
    name = f"larder_{purpose}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class RollingCheckpoint:
    """Checkpoints iteration state to a scratch table, retaining only the latest checkpoint.

    Set ``packed`` if the state is already packed into large binary values, to skip dictionary
    encoding and compression.
    """

    def __init__(self, packed: bool = False) -> None:
        self._packed = packed
        self._path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, which ``df`` may depend on."""
        previous_path, self._path = self._path, scratch_path(df.sparkSession, "state")
        checkpointed_df = _write_and_read(df, self._path, self._packed)
        if previous_path is not None:
            files.remove_folder(df.sparkSession, previous_path)
        return checkpointed_df


def _write_and_read(df: DataFrame, path: str, packed: bool = False) -> DataFrame:
    writer = df.write.option("parquet.enable.dictionary", False) if packed else df.write
    writer.parquet(path, compression="none" if packed else "zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
