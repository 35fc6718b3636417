"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    bayes,
    cleaning,
    evaluation,
    features,
    linear,
    parsing,
    profiling,
    splitting,
    streams,
    tuning,
    uploads,
)

_QUERY_MODULES = (
    parsing,
    profiling,
    cleaning,
    splitting,
    features,
    bayes,
    tuning,
    linear,
    evaluation,
    uploads,
    streams,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference statement."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
