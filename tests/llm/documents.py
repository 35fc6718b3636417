"""Helpers for building small document DataFrames. All text here is synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """blob block bucket class_id codes fingerprint ids keep key kind label n node place root
    row score spans start text_hash tokens value version weight words""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta vo ri pe da gu sha"
) -> str:
    """Generate synthetic lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?!... ---"),
    (9005, "Ünïcödé İ ß é 漢字かな 🙂👩‍👩‍👧 it's  12,5\r\n\x00"),
    (9006, generate_text(9006, 40_000)),
    (9007, "z" * 60_000),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9008, 30)),
    (9009, generate_text(1, 9)),
    (9009, generate_text(2, 9)),
    (None, generate_text(9010, 20)),
    (None, None),
    (-(2**63), "lowest id"),
]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal ones."""
    return make_df(spark, rows, schema).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
