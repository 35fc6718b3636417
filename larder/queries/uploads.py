"""Queries that ingest CSV uploads into tables and train a classifier on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import uploads
from larder.plans import ingest
from larder.plans.scoring import train_from_uploads
from larder.queries import sql
from larder.runtime.scratch import scratch_path, scratch_table_name
from larder.sources.csv_files import land_upload_files
from larder.sources.tables import read_table
from larder.sources.versioned import write_named_table


def csv_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded file's lines by validation status."""
    lines = read_table(spark, data_dir, "upload_lines")
    return uploads.build_validation_report(uploads.parse_lines(lines))


CSV_UPLOAD_VALIDATION_SQL = sql.build_statement(
    sql.VALIDATED_LINES,
    """SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (status = 'skipped') AS n_skipped,
        count(*) FILTER (status = 'bad_quoting') AS n_bad_quoting,
        count(*) FILTER (status = 'bad_field_count') AS n_bad_field_count,
        count(*) FILTER (status = 'bad_number') AS n_bad_number,
        count(*) FILTER (status = 'good') AS n_good
    FROM checked_lines GROUP BY file_name""",
)


def csv_upload_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploads as CSV files, load them into a named table, and return the table."""
    scratch_dir = scratch_path(spark, "upload")
    lines = land_upload_files(
        read_table(spark, data_dir, "upload_lines"), f"{scratch_dir}/files"
    )
    with scratch_table_name(spark, "uploaded_lines") as table_name:
        ingest.load_lines(lines, table_name, scratch_dir)
        return spark.table(table_name)


CSV_UPLOAD_TO_TABLE_SQL = sql.build_statement(
    sql.VALIDATED_LINES,
    "SELECT row_index, id, cuisine, ingredients FROM checked_lines WHERE status = 'good'",
)


def merge_uploads_into_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into a copy of the recipe table and report each id's merge outcome."""
    scratch_dir = scratch_path(spark, "merge")
    with scratch_table_name(spark, "merged_recipes") as table_name:
        write_named_table(
            read_table(spark, data_dir, "recipes"), table_name, f"{scratch_dir}/table"
        )
        outcomes = ingest.merge_lines(
            read_table(spark, data_dir, "upload_lines"), table_name, scratch_dir
        )
        return (
            spark.table(table_name)
            .join(outcomes, "id", "left")
            .fillna({"outcome": "kept"})
        )


MERGE_UPLOADS_INTO_RECIPES_SQL = sql.build_statement(
    sql.VALIDATED_LINES,
    """SELECT id, row_index, cuisine, ingredients,
        IF(id IN (SELECT id FROM recipes), 'replaced', 'inserted') AS outcome
    FROM latest_lines
    UNION ALL
    SELECT id, row_index, cuisine, ingredients, 'kept'
    FROM recipes ANTI JOIN latest_lines USING (id)""",
)


def csv_to_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from raw uploads, save the model and predictions, and return per-class test metrics."""
    lines = read_table(spark, data_dir, "upload_lines")
    with scratch_table_name(spark, "uploaded_recipes") as table_name:
        return train_from_uploads(lines, scratch_path(spark, "training"), table_name)


CSV_TO_CLASS_REPORT_SQL = sql.build_class_report_sql(
    f"{sql.VALIDATED_LINES}, {sql.parsed('latest_lines')}"
)
