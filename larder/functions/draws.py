"""Deterministic pseudo-random numbers derived from a row's key.

Spark's seeded sampling depends on row order and file layout. Hashing the key gives the same value
across jobs, reruns and task retries, and finding the unsampled rows requires no anti join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash_int(key_col: str, salt: str, seed: int) -> Column:
    """Return the first 32 bits of ``MD5("<salt>:<seed>:<key>")``, independent across salts."""
    hashed = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key_col).cast("string")))
    return F.conv(F.substring(hashed, 1, 8), 16, 10).cast("bigint")


def seeded_hash_uniform(key_col: str, salt: str, seed: int) -> Column:
    """Scale ``seeded_hash_int`` to a uniform value in [0, 1)."""
    return seeded_hash_int(key_col, salt, seed) / float(2**32)
