"""Expressions for tokenizing text and deriving keys from token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# Matches text up to an opening quote (group 1), the item (group 2) and the closing quote. The
# possessive quantifier prevents regex recursion, so items can be of any length.
_CLOSED_ITEM_PATTERN = r"""[^'"]*(['"])((?:[^'"\\]+|\\.|(?!\1)['"])*+)\1"""

# \G anchors each match to the end of the previous one, so parsing stops at an unclosed item.
_NEXT_ITEM_PATTERN = rf"(?s)\G{_CLOSED_ITEM_PATTERN}"
_UNCLOSED_ITEM_PATTERN = rf"""(?s)\A(?:{_CLOSED_ITEM_PATTERN})*+[^'"]*['"]"""


def extract_quoted_items(literal: Column | str) -> Column:
    """The lower-cased items of a list literal such as ``['Salt', "baker's yeast"]``.

    Items stay as written, escapes included. Empty items give no token, and null gives none at all.
    """
    text = F.coalesce(literal, F.lit(""))
    # Lowercasing the whole string at once keeps this in codegen. Only capital sigma has a
    # context-dependent lowercase form, so pad items with spaces to limit that context to the item.
    padded = F.regexp_replace(text, _NEXT_ITEM_PATTERN, " $1$2$1 ")
    isolated = F.when(
        text.contains("\N{GREEK CAPITAL LETTER SIGMA}"), padded
    ).otherwise(text)
    return F.array_remove(
        F.regexp_extract_all(F.lower(isolated), F.lit(_NEXT_ITEM_PATTERN), 2), ""
    )


def has_unclosed_item(literal: Column | str) -> Column:
    """Check whether a list literal has an item with no closing quote, e.g. after truncation."""
    return F.rlike(F.coalesce(literal, F.lit("")), F.lit(_UNCLOSED_ITEM_PATTERN))


def extract_regex_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all non-empty matches of a Java regular expression from the lowercased text."""
    matches = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0
    )
    return F.array_remove(matches, "")


def digest(value: Column | str) -> Column:
    """Hash an array or struct to a 32-byte SHA-256 digest, for shuffles that only test equality.

    The result is non-nullable, so Spark does not infer a null filter that would evaluate it twice.
    """
    return F.coalesce(F.unhex(F.sha2(F.to_json(value), 256)), F.lit(b""))


def list_key(tokens: Column | str = "tokens") -> Column:
    """Return the digest of the sorted tokens, used as the deduplication key for recipes."""
    return digest(F.sort_array(tokens)).alias("list_key")


def join_tokens(tokens: Column | str, separator: str = "|") -> Column:
    """Join tokens into a single string for display."""
    return F.array_join(tokens, separator)
