"""Redaction of the spans detected by secret or PII scans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``[KIND]``.

    Overlapping spans are merged and take the kind of the first span.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact_batch(text, spans)


def _redact_text(text: str | None, spans: Iterable[Mapping] | None) -> str | None:
    if text is None or not spans:
        return text
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
