"""Shared model persistence format: JSON metadata and a Parquet table in a versioned folder."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files
from larder.sources.versioned import VersionedFolder


def save(
    folder: str, metadata: Mapping, buckets: DataFrame, version: int | None = None
) -> None:
    """Save a model as the given or next version. ``metadata`` must include its ``kind``."""
    spark = buckets.sparkSession
    with VersionedFolder(spark, folder).publish(version) as path:
        buckets.write.parquet(f"{path}/buckets")
        full_metadata = {**metadata, "columns": buckets.schema.toNullable().toDDL()}
        files.create_text(
            spark, f"{path}/model.json", json.dumps(full_metadata, indent=2)
        )


def load(spark: SparkSession, folder: str, *kinds: str) -> tuple[dict, DataFrame]:
    """Load the latest model's metadata and bucket table. Its kind must be one of ``kinds``."""
    path = VersionedFolder(spark, folder).latest()
    metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
    if metadata.get("kind") not in kinds:
        raise ValueError(f"{folder} holds no model of the kind {' or '.join(kinds)}")
    return metadata, spark.read.schema(metadata["columns"]).parquet(f"{path}/buckets")
