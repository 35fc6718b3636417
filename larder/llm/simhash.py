"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Fingerprinting follows Charikar (2002), and the search follows Manku, Jain and Das Sarma (2007).
Both use only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.llm.buckets import build_comparison_groups
from larder.llm.corpus import text_or_empty
from larder.operators.joins import lookup_join
from larder.runtime.scratch import materialize

BITS = 64

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A term's weight is its frequency times its length, each capped at these limits. Length is a proxy
# for rarity, so a fingerprint does not depend on the rest of the corpus and can be reused.
FREQUENCY_LIMIT = 3
LENGTH_LIMIT = 10

# Each 64-bit sum packs two 32-bit counters, for hash bits i and i + 32, halving the aggregates.
_HALF_BITS = BITS // 2
_LANE_LSB_MASK = (1 << _HALF_BITS) | 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and the 64-bit ``fingerprint`` of each full text.

    Terms are the lowercased words. A fingerprint bit is set if the terms whose hash has that bit
    set carry more than half of the total weight; a tie leaves it clear. A null or empty text, or
    one without words, therefore has fingerprint 0.

    Rows with the same keys and text are deduplicated. Keys may be null. Empty input returns no
    rows. Weights are aggregated map-side, so only the partial sums are shuffled.
    """
    key_aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    group_cols = [*key_aliases, "text_hash"]
    words = F.sort_array(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    )
    tokenized = docs.select(
        *(F.col(key).alias(alias) for alias, key in key_aliases.items()),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        words.alias("words"),
    )
    # In a sorted array, a word exceeds the cap if it also occurs FREQUENCY_LIMIT positions earlier.
    capped_terms = F.filter(
        "words", lambda word, i: ~word.eqNullSafe(F.get("words", i - FREQUENCY_LIMIT))
    )
    weighted = tokenized.select(
        *group_cols, F.explode_outer(capped_terms).alias("term")
    ).select(
        *group_cols,
        F.xxhash64("term").alias("hash"),
        F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(LENGTH_LIMIT)).alias(
            "weight"
        ),
    )
    bit_sums = [
        F.sum(
            F.shiftrightunsigned("hash", bit).bitwiseAND(_LANE_LSB_MASK)
            * F.col("weight")
        )
        for bit in range(_HALF_BITS)
    ]
    aggregated = weighted.groupBy(*group_cols).agg(
        F.array(*bit_sums).alias("tallies"), F.sum("weight").alias("total")
    )
    return aggregated.select(
        *(F.col(alias).alias(key) for alias, key in key_aliases.items()),
        _majority_bits(F.col("tallies"), F.col("total")).alias("fingerprint"),
    )


def _majority_bits(bit_sums: Column, total_weight: Column) -> Column:
    def append_bits(acc: Column, packed_sum: Column) -> Column:
        low = (packed_sum.bitwiseAND((1 << _HALF_BITS) - 1) * 2 > total_weight).cast(
            "bigint"
        )
        high = (F.shiftrightunsigned(packed_sum, _HALF_BITS) * 2 > total_weight).cast(
            "bigint"
        )
        return (
            F.shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(F.shiftleft(high, _HALF_BITS))
        )

    return F.aggregate(F.reverse(bit_sums), F.lit(0).cast("bigint"), append_bits)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask per table that selects the leading bits of its permutation.

    Fingerprints that differ in at most ``radius`` bits match in at least ``n_blocks - radius``
    blocks. Every combination of that many blocks has a table, so they share at least one bucket.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"Expected 0 <= radius < blocks <= {BITS}, not {radius} and {n_blocks}"
        )
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def link_fingerprint_clusters(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``class_id`` and ``links`` to nearby clusters.

    Documents with equal fingerprints form a cluster, identified by its lowest ``doc_id``. ``links``
    lists every other cluster within ``radius`` bits in ascending order. Raising ``n_blocks`` gives
    more tables with smaller buckets; the default gives 20 tables with about 2^32 buckets each.
    """
    clusters = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    )
    masks = constant_array(build_table_masks(radius, n_blocks), "bigint")
    bucket_entries = clusters.withColumn("mask", F.explode(masks)).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        F.struct("fingerprint", "class_id").alias("member"),
        F.lit(True).alias("seeks"),
    )

    def with_neighbours(query: Column) -> Column:
        def is_within_radius(member: Column) -> Column:
            return hamming_distance(
                query["fingerprint"], member["fingerprint"]
            ).between(1, radius)

        return F.struct(
            query.alias("member"),
            F.filter("members", is_within_radius).alias("partners"),
        )

    query_results = F.transform("seekers", with_neighbours)
    non_empty_results = F.filter(query_results, lambda row: F.size(row["partners"]) > 0)
    matches = build_comparison_groups(bucket_entries).select(
        F.inline(non_empty_results)
    )
    # The number of fingerprints within the radius is bounded regardless of corpus size.
    neighbour_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("partners.class_id")))
    )
    links = matches.groupBy("member.fingerprint").agg(neighbour_ids.alias("links"))
    no_links = F.array().cast("array<bigint>")
    return clusters.join(links, "fingerprint", "left").withColumn(
        "links", F.nvl("links", no_links)
    )


def find_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``links`` to materialized ``(doc_id, fingerprint)`` rows.

    ``n_links`` counts the other clusters within the radius. ``links`` is populated only where
    ``doc_id`` equals ``class_id``, so that duplicates do not inflate the output.
    """
    clusters = materialize(link_fingerprint_clusters(fingerprints, radius, n_blocks))
    rows = fingerprints.drop("class_id", "n_links", "links")
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return lookup_join(rows, clusters, ["fingerprint"], row_key="doc_id").select(
        *rows.columns,
        "class_id",
        F.size("links").cast("bigint").alias("n_links"),
        F.when(is_representative, F.col("links")).otherwise(F.array()).alias("links"),
    )
