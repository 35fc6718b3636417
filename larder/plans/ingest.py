"""Jobs that ingest uploaded CSV lines into a catalog table.

Each job takes an output folder with two subfolders: ``table`` for the table's versions, and
``quarantine`` for each run's invalid lines with their raw text and rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from larder.operators import uploads
from larder.runtime.execution import cached
from larder.runtime.scratch import materialize
from larder.sources.tables import RECIPES, UPLOAD_FIELDS, read_named_table
from larder.sources.versioned import VersionedFolder, write_named_table


@contextmanager
def _parse_and_quarantine(lines: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Parse and cache the lines, quarantining invalid ones before any valid line is used."""
    with cached(uploads.parse_lines(lines)) as parsed:
        VersionedFolder(lines.sparkSession, f"{folder}/quarantine").write(
            uploads.get_invalid_lines(parsed)
        )
        yield parsed


def load_lines(lines: DataFrame, table: str, folder: str) -> None:
    """Overwrite ``table`` with one row per valid line, keeping duplicate ids."""
    with _parse_and_quarantine(lines, folder) as parsed:
        recipes = uploads.get_valid_lines(parsed).select(*UPLOAD_FIELDS.names)
        write_named_table(recipes, table, f"{folder}/table")


def load_latest(lines: DataFrame, table: str, folder: str) -> None:
    """Overwrite ``table`` with the latest valid line for each id."""
    with _parse_and_quarantine(lines, folder) as parsed:
        recipes = uploads.get_latest_versions(parsed).select(*UPLOAD_FIELDS.names)
        write_named_table(recipes, table, f"{folder}/table")


def merge_lines(lines: DataFrame, table: str, folder: str) -> DataFrame:
    """Upsert the latest valid line for each id into ``table`` and return each id's ``outcome``.

    The new table version is committed atomically at the end, so an interrupted run loses no data.
    The merge is idempotent: reapplying the same lines leaves the recipes unchanged.
    """
    existing = read_named_table(lines.sparkSession, table)
    with _parse_and_quarantine(lines, folder) as parsed:
        changes = materialize(
            uploads.get_latest_versions(parsed).select(*RECIPES.names)
        )
    write_named_table(uploads.upsert(existing, changes), table, f"{folder}/table")
    return uploads.get_upsert_outcomes(existing, changes)
