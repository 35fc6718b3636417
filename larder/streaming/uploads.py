"""Streaming ingestion of uploaded CSV lines into a recipe table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import uploads
from larder.runtime.execution import cached
from larder.sources.tables import UPLOAD_FIELDS, UPLOAD_LINES
from larder.streaming.job import StreamJob
from larder.streaming.sinks import AppendTable, UpsertTable


class UploadedRecipes(StreamJob):
    """Upserts the most recently uploaded valid line for each id and quarantines invalid lines.

    Each line carries its own recency columns, so a late-arriving upload cannot overwrite a newer
    one, and the job needs no state besides its table.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.recipes = UpsertTable(
            spark,
            f"{folder}/recipes",
            f"{UPLOAD_FIELDS.toDDL()}, uploaded_at timestamp, line_id bigint",
            key=["id"],
            recency=uploads.RECENCY_COLUMNS,
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{UPLOAD_LINES.toDDL()}, status string"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(uploads.parse_lines(batch_df)) as parsed_df:
            self.quarantine.append(uploads.get_invalid_lines(parsed_df), batch_id)
            self.recipes.upsert(uploads.get_latest_versions(parsed_df), batch_id)

    def read(self) -> DataFrame:
        return self.recipes.read().select(
            "id", "line_id", "row_index", "cuisine", "ingredients"
        )
