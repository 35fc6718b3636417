"""Helpers for arrays of (kind, start, end) text spans. Offsets are code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def coalesce_spans(spans: Column | str) -> Column:
    """Return the spans, replacing null with an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def collect_spans(*order_by: Column) -> Column:
    """Aggregate ``kind``, ``start`` and ``end`` rows into a span array sorted by ``order_by``."""
    sort_keys = (key.alias(f"key_{i}") for i, key in enumerate(order_by))
    keyed_span = F.struct(*sort_keys, F.struct("kind", "start", "end").alias("span"))
    return F.sort_array(F.collect_list(keyed_span))["span"]


def kind_sort_key(kinds: Sequence[str]) -> Column:
    """Return the position of a row's ``kind`` in ``kinds``, for use as a sort key."""
    return F.array_position(F.lit(list(kinds)), F.col("kind"))


def filter_by_kinds(spans: Column | str, *kinds: str) -> Column:
    """Keep only the spans of the given kinds, preserving span order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end``, or an empty string if there are none."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
