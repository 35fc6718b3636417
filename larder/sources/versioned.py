"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists.
Nothing is overwritten, renamed or deleted, so a job can fail at any point, on any file system,
without corrupting committed data. Old versions are retained until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.sources import files

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"


class VersionedFolder:
    """A directory of numbered versions, each named ``v<number>-<attempt>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self, after: int = -1) -> dict[int, str]:
        """Map each version above ``after`` to the path of one committed attempt, oldest first."""
        attempts = (
            (version, path) for version, path in self._attempts() if version > after
        )
        return {version: path for version, path in attempts if self._is_complete(path)}

    def newest(self) -> tuple[int, str] | None:
        """Return the latest committed version and its path, if any, without checking older ones."""
        attempts = reversed(self._attempts())
        return next(
            (attempt for attempt in attempts if self._is_complete(attempt[1])), None
        )

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.newest() is not None

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        latest_commit = self.newest()
        if latest_commit is None:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return latest_commit[1]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield an output path and commit it if the context exits without an error."""
        if version is None:
            latest_commit = self.newest()
            version = 0 if latest_commit is None else latest_commit[0] + 1
        path = files.qualify_path(
            self.spark, f"{self.folder}/v{version:010d}-{uuid.uuid4().hex[:12]}"
        )
        yield path
        files.create_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write ``df`` as Parquet to ``version`` (default: the next one) and return its path."""
        with self.publish(version) as path:
            df.write.partitionBy(*partition_by).parquet(path)
            files.create_text(self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())
        return path

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        path = self.latest()
        schema = json.loads(files.read_text(self.spark, f"{path}/{_SCHEMA_FILE}"))
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(path)

    def _attempts(self) -> list[tuple[int, str]]:
        paths = files.glob_paths(self.spark, self.folder, f"v{'[0-9]' * 10}-*")
        return [
            (int(path.rpartition("/v")[2].partition("-")[0]), path) for path in paths
        ]

    def _is_complete(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/{_COMMIT_MARKER}")


def write_named_table(df: DataFrame, name: str, folder: str) -> None:
    """Write ``df`` as the next version in ``folder``, then point the catalog table at it.

    Readers see the previous version until the new one is committed, so ``df`` may be derived
    from the table itself.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        VersionedFolder(spark, folder).write(df)
        attach_named_table(spark, name, folder)
        return
    is_external = spark.catalog.getTable(name).tableType == "EXTERNAL"
    if not is_external or dict(spark.table(name).dtypes) != dict(df.dtypes):
        raise ValueError(
            f"{name} exists and is not an external table with columns {df.dtypes}"
        )
    path = VersionedFolder(spark, folder).write(df)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", args={"name": name}
    )
    spark.catalog.refreshTable(name)


def attach_named_table(spark: SparkSession, name: str, folder: str) -> bool:
    """Register the latest version in ``folder`` as a catalog table if the table does not exist.

    Without a metastore, catalog entries are lost when the session ends. Returns whether the table
    exists afterwards.
    """
    versioned_folder = VersionedFolder(spark, folder)
    if not spark.catalog.tableExists(name) and versioned_folder.exists():
        spark.catalog.createTable(
            name, versioned_folder.latest(), "parquet", versioned_folder.read().schema
        )
    return spark.catalog.tableExists(name)
