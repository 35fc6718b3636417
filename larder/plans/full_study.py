"""A resumable job that runs the full study: profiling, tuning and evaluation."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models import tuning
from larder.operators import cleaning, profile, splits
from larder.operators.joins import union_tagged
from larder.plans import reports
from larder.plans.study import Study, StudySettings
from larder.runtime.execution import run_concurrently
from larder.sources import files
from larder.sources.tables import RECIPES
from larder.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


class StudyMismatchError(ValueError):
    """Raised when the output folder contains results for different recipes or settings."""


def run_full_study(
    spark: SparkSession,
    table: str,
    folder: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Write nine study results for the recipes in ``table`` and return ``n_rows`` per ``result``.

    Each result is written to a versioned folder of the same name. Completed results are read back
    instead of recomputed, including when downstream results depend on them.
    """
    study = Study.of_table(spark, table, settings)
    _ensure_study_manifest(study, folder)
    results: dict[str, DataFrame] = {}

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        output = VersionedFolder(spark, f"{folder}/{name}")
        if output.exists():
            log.info("%s is already complete", name)
        else:
            output.write(compute())
            log.info("%s is stored", name)
        results[name] = output.read()
        return results[name]

    def run_grid_search() -> DataFrame:
        # Use the materialized training set, since the smoothing curve reads it again.
        study.training = study.stored_training
        return tuning.build_grid_table(spark, study.grid, settings.metric)

    def train_and_evaluate() -> None:
        grid = load_or_compute("cross_validate_grid", run_grid_search)
        study.grid = [
            tuning.GridPoint(*point) for point in grid.drop("is_best").collect()
        ]
        study.tuned_predictions = load_or_compute(
            "tuned_predictions", lambda: study.tuned_predictions
        )
        load_or_compute("tuned_model_report", lambda: reports.tuned_report(study))
        load_or_compute("smoothing_curve", lambda: reports.smoothing_curve(study))
        load_or_compute(
            "untuned_model_report", lambda: reports.build_untuned_report(study)
        )
        load_or_compute(
            "holdout_confusion_matrices",
            lambda: reports.build_confusion_matrices(study),
        )

    def profile_dataset() -> None:
        load_or_compute(
            "recipe_profile_report", lambda: profile.build_profile_report(study.recipes)
        )
        load_or_compute(
            "split_leakage", lambda: splits.build_leakage_report(study.sides)
        )
        load_or_compute(
            "cleaning_stage_counts",
            lambda: cleaning.count_by_stage(study.recipes, study.side),
        )

    run_concurrently(spark, profile_dataset, train_and_evaluate)
    row_counts = {
        name: results[name].agg(F.count("*").alias("n_rows"))
        for name in sorted(results)
    }
    return union_tagged("result", row_counts)


def _ensure_study_manifest(study: Study, folder: str) -> None:
    """Write or verify the input checksum and settings, so a resumed run cannot mix two studies."""
    checksum_expr = F.sum(F.xxhash64(*RECIPES.names).cast("decimal(28)"))
    n_recipes, checksum = study.rows.agg(F.count("*"), checksum_expr).first()
    manifest = json.dumps(
        {
            "n_recipes": n_recipes,
            "checksum": str(checksum),
            "settings": asdict(study.settings),
        }
    )
    manifest_folder = VersionedFolder(study.spark, f"{folder}/_input")
    if not manifest_folder.exists():
        with manifest_folder.publish() as path:
            files.create_text(study.spark, f"{path}/input.json", manifest)
    elif (
        files.read_text(study.spark, f"{manifest_folder.latest()}/input.json")
        != manifest
    ):
        raise StudyMismatchError(
            f"{folder} holds a study of other recipes or settings; use a new one"
        )
