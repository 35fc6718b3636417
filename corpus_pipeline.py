"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their
input columns. Null text is treated as empty, and stays null in retained rows. Empty input produces
empty output. See each stage's operator for how it handles duplicate rows and null ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, decontamination, minhash, secret_scan, toxicity
from larder.llm.corpus import materialize_and_release, read_table
from larder.runtime.scratch import scratch_path
from larder.runtime.session import build_session
from larder.sources.versioned import VersionedFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return toxicity.fit(*training_tables).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type name and recompute ``n_chars``. No rows are dropped."""
    redacted = secret_scan.BlobLedger(spark, scratch_path(spark, "ledger")).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` and digests of the ids and decoded bytes."""
    return bpe.encode_with_digests(docs, bpe.Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet on shared storage and read back by the next
    stage, so losing an executor never forces an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the input tables, each named <table>.parquet"
    )
    parser.add_argument(
        "output", help="folder that receives the token ids as its next version"
    )
    args = parser.parse_args()
    spark = build_session()
    print(VersionedFolder(spark, args.output).write(run(spark, args.data)))


if __name__ == "__main__":
    main()
