"""Parse and validate uploaded CSV lines independently, so a malformed line cannot affect others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.functions import csv_fields
from larder.operators.ranking import get_latest_per_key
from larder.runtime.execution import repartition_small_input
from larder.sources.tables import UPLOAD_FIELDS, UPLOAD_HEADER

SKIPPED = "skipped"
BAD_QUOTING = "bad_quoting"
BAD_FIELD_COUNT = "bad_field_count"
BAD_NUMBER = "bad_number"
GOOD = "good"
ERROR_STATUSES = (BAD_QUOTING, BAD_FIELD_COUNT, BAD_NUMBER)

# Deduplication keeps each recipe's line with the highest values in these columns.
RECENCY_COLUMNS = ("uploaded_at", "line_id")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each ``line``'s ``status`` and typed fields. Fields are only valid for ``GOOD`` lines."""
    with_raw_fields = (
        repartition_small_input(lines, "line")
        .withColumn("_text", csv_fields.strip_bom_and_cr(F.coalesce("line", F.lit(""))))
        .withColumn("_fields", csv_fields.extract_raw_fields(F.col("_text")))
    )
    string_cols = {
        name: csv_fields.unquote_field(F.get("_fields", index))
        for index, name in enumerate(UPLOAD_FIELDS.names)
    }
    numeric_cols = {
        field.name: csv_fields.parse_strict_bigint(F.col(field.name))
        for field in UPLOAD_FIELDS
        if field.dataType == LongType()
    }
    status = (
        F.when(F.col("_text").isin("", UPLOAD_HEADER), SKIPPED)
        .when(F.array_join("_fields", ",") != F.col("_text"), BAD_QUOTING)
        .when(F.size("_fields") != len(UPLOAD_FIELDS), BAD_FIELD_COUNT)
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in numeric_cols)), BAD_NUMBER
        )
        .otherwise(GOOD)
    )
    typed = with_raw_fields.withColumns(string_cols).withColumns(numeric_cols)
    # The generator blocks predicate pushdown, so filtering on status does not repeat the parsing.
    parsed_cols = F.inline(
        F.array(F.struct(status.alias("status"), *UPLOAD_FIELDS.names))
    )
    return typed.select(*lines.columns, parsed_cols)


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines, without their raw text or status."""
    return parsed.filter(F.col("status") == GOOD).drop("line", "status")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with the rejection reason in ``status``."""
    return parsed.filter(F.col("status").isin(*ERROR_STATUSES)).drop(
        *UPLOAD_FIELDS.names
    )


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the fields and ``RECENCY_COLUMNS`` of the latest valid line for each id."""
    versions = get_valid_lines(parsed).select(*UPLOAD_FIELDS.names, *RECENCY_COLUMNS)
    return get_latest_per_key(versions, ["id"], RECENCY_COLUMNS)


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return ``n_lines`` and the line count per status for each ``file_name``."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in (SKIPPED, *ERROR_STATUSES, GOOD)
    ]
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *status_counts
    )


def upsert(recipes: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert whole rows into ``recipes`` by id. ``changes`` must have at most one row per id."""
    unchanged = recipes.join(changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(changes.select(*recipes.columns)).select(
        *recipes.columns
    )


def get_upsert_outcomes(recipes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``replaced`` or ``inserted``, for each ``id`` in ``changes``."""
    existing = recipes.select("id", F.lit("replaced").alias("outcome"))
    return (
        changes.select("id")
        .join(existing, "id", "left")
        .fillna({"outcome": "inserted"})
    )
