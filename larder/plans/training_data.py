"""Jobs that build a training set from raw recipes."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.blocklist import exclude_blocked
from larder.operators.cleaning import with_cleaning_status
from larder.operators.duplicates import deduplicate_by_list
from larder.operators.labels import build_label_table, with_label
from larder.operators.tokenize import sort_tokens
from larder.plans.study import Study
from larder.runtime.execution import run_concurrently
from larder.runtime.scratch import materialize
from larder.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


def prepare_training_data(study: Study, output_dir: str) -> DataFrame:
    """Write all recipes partitioned by cleaning status (``fate``) and return the saved output.

    Rows contain ``id``, ``cuisine``, ``label`` and sorted ``tokens``. A single write creates all
    partitions: ``fate=train`` is the cleaned training set, ``fate=test`` is the unmodified test
    set, and the rest hold excluded rows. Nothing is written if a recipe appears in both splits.
    """
    recipes_df = sort_tokens(study.parsed).select("id", "cuisine", "tokens")
    _, labels_df, status_df = run_concurrently(
        study.spark,
        lambda: study.side_sizes,
        lambda: build_label_table(study.rows),
        lambda: with_cleaning_status(recipes_df, study.side),
    )
    output = VersionedFolder(study.spark, output_dir)
    output_df = with_label(status_df, labels_df).select(
        "id", "cuisine", "label", "tokens", "fate"
    )
    output.write(output_df, partition_by=["fate"])
    return output.read()


class BlocklistResult(NamedTuple):
    """The training recipes and the row counts after blocklist filtering and deduplication."""

    recipes: DataFrame
    n_after_blocking: int
    n_after_deduplication: int


def blocklist_training_set(study: Study, blocklist_df: DataFrame) -> BlocklistResult:
    """Apply the blocklist to the training split and deduplicate by ingredient list.

    The recipe with the lowest id is kept for each list, even for label conflicts that the
    blocklist misses. Logs the row count after each step.
    """
    allowed_df = exclude_blocked(sort_tokens(study.uncleaned_train), blocklist_df)
    deduplicated_df, labels_df = run_concurrently(
        study.spark,
        lambda: materialize(deduplicate_by_list(allowed_df)),
        lambda: build_label_table(study.rows),
    )
    n_allowed, n_unique = deduplicated_df.agg(
        F.zeroifnull(F.sum("n_copies")), F.count("*")
    ).first()
    log.info(
        "%d recipes left after blocking, %d after removing duplicates",
        n_allowed,
        n_unique,
    )
    recipes_df = with_label(deduplicated_df, labels_df).select(
        "id", "cuisine", "label", "tokens"
    )
    return BlocklistResult(recipes_df, n_allowed, n_unique)
