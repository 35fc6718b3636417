"""Limits on how much data a single process or task holds.

Each limit is a Spark setting, so it can be tuned for the cluster with ``--conf``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum row count for broadcasting a narrow table or assigning its row numbers in a single task.
SMALL_TABLE_ROWS = Limit("spark.larder.smallTableRows", 500_000)

# Maximum size in bytes of a broadcast table, regardless of row count.
BROADCAST_BYTES = Limit("spark.larder.broadcastBytes", 32 * 1024 * 1024)

# Skew threshold for shuffle joins: a key with more rows is split into chunks of about this size.
HOT_KEY_ROWS = Limit("spark.larder.hotKeyRows", 100_000)

# Maximum number of model values (eight bytes each) to collect and broadcast to the executors.
# Values beyond this limit stay in a table.
MODEL_CELLS = Limit("spark.larder.modelCells", 8_000_000)

# Models share training passes as long as their weights, steps and gradients fit in this many bytes.
SHARED_FIT_BYTES = Limit("spark.larder.sharedFitBytes", 512 * 1024 * 1024)

# Maximum estimated bytes of real-valued gradients returned to the driver across the steps of a fit,
# or of all fits in a search. Above this limit, models use table-based training.
GRADIENT_BYTES = Limit("spark.larder.gradientBytes", 256 * 1024 * 1024)
