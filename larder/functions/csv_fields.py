"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates stray and unclosed quotes, and would load a truncated line as a shorter
recipe. These expressions let a job detect malformed lines and report why they are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a quoted field (inner quotes doubled) or unquoted field (no commas or quotes) and a comma.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]+|"")*+"|[^,"]*),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte order mark and one trailing carriage return, if present."""
    bom_length = line.startswith(BYTE_ORDER_MARK).cast("int")
    cr_length = line.endswith("\r").cast("int")
    return line.substr(bom_length + 1, F.length(line) - bom_length - cr_length)


def extract_raw_fields(text: Column) -> Column:
    """Extract the raw fields, stopping before the first one with malformed quoting."""
    return F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones; return null if it is empty."""
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def parse_strict_bigint(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a bigint; return null otherwise."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
