"""Small numeric, date and array expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal from Python values; dictionaries become structs.

    Spark constant-folds the single JSON literal. This is much faster to build than one literal
    per element, and preserves the element type for empty arrays.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_to_columns(array: Column | str, width: int) -> list[Column]:
    """Expand the first ``width`` elements into columns ``_1``, ``_2``..., padding with nulls."""
    return [F.get(array, index).alias(f"_{index + 1}") for index in range(width)]
