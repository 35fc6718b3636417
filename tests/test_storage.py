from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder.runtime import scratch
from larder.runtime.execution import cached
from larder.sources import files
from larder.sources.tables import SchemaError, read_named_table
from larder.sources.versioned import VersionedFolder, write_named_table
from larder.streaming.sinks import UpsertTable
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_physical_plan


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "it's a folder"))
    assert not folder.exists()
    folder.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        folder.write(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(folder.read()) == [(0,), (1,)]
    folder.write(spark.range(1))
    assert collect_sorted_rows(folder.read()) == [(0,)]
    assert list(folder.versions()) == [0, 1]


def test_empty_partitioned_version_preserves_schema(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(spark.range(0).selectExpr("id", "'a' AS part"), partition_by=["part"])
    assert folder.read().dtypes == [("id", "bigint"), ("part", "string")]


def test_named_table_allows_self_overwrite_but_rejects_schema_change(spark, tmp_path):
    folder = str(tmp_path / "it's 100% odd")
    write_named_table(spark.range(2), "default.rewritten", folder)
    shifted_df = spark.table("rewritten").selectExpr("id + 5 AS id")
    write_named_table(shifted_df, "default.rewritten", folder)
    with pytest.raises(ValueError, match="not an external table with columns"):
        write_named_table(spark.range(1).selectExpr("id AS other"), "rewritten", folder)
    assert collect_sorted_rows(spark.table("rewritten")) == [(5,), (6,)]


def test_schema_error_reports_all_mismatches(spark):
    invalid_df = make_df(spark, [], "id string, row_index bigint, cuisine string")
    invalid_df.createOrReplaceTempView("faulty")
    with pytest.raises(
        SchemaError, match="id is string, not bigint; .* ingredients is missing"
    ):
        read_named_table(spark, "faulty")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        raise KeyError
    assert not df.storageLevel.useMemory


def test_upserts_across_snapshots_and_replayed_batches(spark, tmp_path):
    schema = "key string, time int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["time"], batches_per_snapshot=2
    )
    assert table.read().isEmpty()
    batches = [[("a", 5), ("b", 1)], [("b", 2)], [("a", 4), ("c", 1)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(make_df(spark, batches[batch_id], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 2), ("c", 1)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_long_running_stream_reads_and_retains_bounded_number_of_files(spark, tmp_path):
    schema, key_columns = "n int, day int", ["day"]
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        key_columns,
        batches_per_snapshot=5,
        partition_by=key_columns,
    )
    batch_file_counts = []
    retained_version_counts = []
    for batch_id in range(50):
        table.upsert(make_df(spark, [(batch_id, batch_id // 2)], schema), batch_id)
        retained_version_counts.append(len(list(tmp_path.glob("*/v*"))))
        if batch_id % 10 == 8:
            day_df = table.read(F.col("day") == 1)
            assert collect_sorted_rows(day_df) == [(3, 1)]
            assert re.search(
                r"PartitionFilters: \[.*day#\d+ = 1", get_physical_plan(day_df)
            )
            batch_file_counts.append(
                sum("/batches/" in path for path in day_df.inputFiles())
            )
    assert batch_file_counts == [4] * 5
    assert max(retained_version_counts[25:]) == max(retained_version_counts[:25])
    assert collect_sorted_rows(table.read()) == [
        (2 * day + 1, day) for day in range(25)
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3
