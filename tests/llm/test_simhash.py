from __future__ import annotations

import random
from collections import Counter

import pytest
import regex
import xxhash

from larder.llm import buckets, simhash
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, n in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        weight = min(n, simhash.FREQUENCY_LIMIT) * min(len(term), simhash.LENGTH_LIMIT)
        for bit in range(64):
            bit_weights[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "tied vote"),
        (2, "Again again AGAIN again again once"),
    ]
    fingerprints_df = simhash.compute_fingerprints(make_documents_df(spark, rows))
    assert Counter(collect_sorted_rows(fingerprints_df)) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in set(rows)
    )
    assert not regex.search("Python|Arrow", get_physical_plan(fingerprints_df))


def test_small_edit_yields_small_hamming_distance():
    text = generate_text(1, 600)
    assert (
        reference_hamming_distance(
            reference_fingerprint(text),
            reference_fingerprint(replace_words(text, 5, 300)),
        )
        <= 3
    )
    assert (
        reference_hamming_distance(
            reference_fingerprint(text), reference_fingerprint(generate_text(2, 600))
        )
        > 12
    )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7)])
def test_find_near_duplicates_matches_brute_force(spark, set_conf, radius, blocks):
    set_conf(buckets.SLICE_ROWS.key, 7)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), doc_id % 6))
        for doc_id in range(240)
    ]
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    canonical_ids = {fingerprint: doc_id for doc_id, fingerprint in reversed(rows)}

    expected = []
    for doc_id, fingerprint in rows:
        neighbour_ids = sorted(
            canonical_ids[other]
            for other in canonical_ids
            if 0 < reference_hamming_distance(fingerprint, other) <= radius
        )
        expected.append(
            (
                doc_id,
                fingerprint,
                canonical_ids[fingerprint],
                len(neighbour_ids),
                neighbour_ids if doc_id == canonical_ids[fingerprint] else [],
            )
        )
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicates(
                make_df(spark, rows, FINGERPRINT_SCHEMA), radius, blocks
            )
        )
        == expected
    )


def test_find_near_duplicates_preserves_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df(
        spark, [(1, 0), (1, 0), (None, 0), (2, 1)], "doc_id bigint, bits bigint"
    )
    result_df = simhash.find_near_duplicates(
        docs_df.withColumn("fingerprint", docs_df["bits"])
    )
    assert collect_sorted_rows(result_df, "doc_id", "class_id", "n_links") == [
        (None, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_simhash_handles_empty_input(spark):
    assert (
        simhash.find_near_duplicates(
            simhash.compute_fingerprints(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_build_table_masks_rejects_too_few_blocks():
    with pytest.raises(ValueError, match="radius < blocks"):
        simhash.build_table_masks(3, 3)
