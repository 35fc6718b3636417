"""I/O for uploaded CSV files, handled as raw lines so that they reach validation unmodified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.runtime.execution import run_concurrently
from larder.runtime.scratch import materialize

# Large uploads are split into partitions of this many lines, each written by a separate task.
_LINES_PER_PART = 25_000

# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def land_upload_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``file_name``, ``line_no`` and ``line`` to text files and read them back.

    File names are user-supplied, so each partition of an upload goes to a subdirectory named by a
    hash. A manifest restores file names and line numbers, and a missing partition or line raises
    an error. Lines with an embedded line feed bypass the files, as they would be split on read.
    """
    line = F.coalesce("line", F.lit(""))
    part_index = F.floor(F.col("line_no") / _LINES_PER_PART)
    # Two threads plan with this expression, so it must be stateless, which rules out ``to_json``.
    part_key = F.concat_ws(
        ":", F.coalesce(part_index.cast("string"), F.lit("")), "file_name"
    )
    part_name = F.concat(F.lit("h"), F.sha2(part_key, 256))
    single_line_df = lines_df.filter(~line.contains("\n")).select(
        part_name.alias("part"), "file_name", "line_no", line.alias("line")
    )
    sorted_df = single_line_df.repartition("part").sortWithinPartitions(
        "part", "line_no"
    )
    line_numbers = F.sort_array(F.collect_list(F.struct("line_no")))["line_no"].alias(
        "numbers"
    )
    writer = sorted_df.select("part", "line").write.partitionBy("part")
    _, manifest_df = run_concurrently(
        lines_df.sparkSession,
        lambda: writer.text(folder, lineSep="\n"),
        lambda: materialize(
            single_line_df.groupBy("part", "file_name").agg(line_numbers)
        ),
    )

    reader = lines_df.sparkSession.read.schema("content string, part string")
    landed_df = reader.text(folder, wholetext=True)
    if len(landed_df.inputFiles()) != manifest_df.count():
        raise OSError(f"{folder} does not list all the files that were written to it")
    texts = F.split(F.regexp_replace("content", r"\n\z", ""), "\n")
    zipped_lines = F.when(
        F.size("texts") == F.size("numbers"), F.arrays_zip("numbers", "texts")
    )
    count_error = F.raise_error(
        F.concat(F.lit("Lines were lost from the upload "), "file_name")
    )
    joined_df = lookup_join(
        landed_df.withColumn("texts", texts), manifest_df, ["part"], row_key="part"
    )
    exploded_lines = F.inline(zipped_lines.otherwise(count_error)).alias(
        "line_no", "line"
    )
    restored_df = joined_df.select("file_name", exploded_lines)
    return restored_df.union(
        lines_df.filter(line.contains("\n")).select(*restored_df.columns)
    )


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` under ``folder`` with its ``file_name``, ``uploaded_at`` and ``line_id``.

    ``uploaded_at`` is the file's modification time. ``line_id`` is a sort key that orders lines by
    file name and then by position in the file; it is not a line number.
    """
    raw_df = spark.read.schema("line string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    sort_key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("serial"),
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        sort_key.alias("line_id"),
        "line",
    )
