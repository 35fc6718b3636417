from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm import buckets, minhash, queries
from larder.llm.components import connected_components
from larder.llm.kernels.sampling import compute_weighted_minhash
from larder.llm.kernels.terms import splitmix64
from tests.compare import collect_sorted_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
    read_stored_rows,
)


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_clusters(rows) -> dict[int, int]:
    """Cluster documents by all-pairs weighted Jaccard similarity of their TF-IDF shingles."""

    def count_shingles(text: str) -> Counter:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    text_by_id = {doc_id: text or "" for doc_id, text in rows}
    counts = {text: count_shingles(text) for text in set(text_by_id.values())}
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    idf = {
        shingle: 2 - math.log(1 + n, 1 + len(counts)) for shingle, n in doc_freq.items()
    }
    total_weight = {
        text: sum(n * idf[s] for s, n in term_freq.items())
        for text, term_freq in counts.items()
    }

    def is_near_duplicate(a: str, b: str) -> bool:
        shared_shingles = counts[a].keys() & counts[b].keys()
        overlap = sum(min(counts[a][s], counts[b][s]) * idf[s] for s in shared_shingles)
        return (
            a == b
            or overlap > 0
            and overlap / (total_weight[a] + total_weight[b] - overlap) >= 0.8
        )

    edges = [
        (a, b)
        for a, b in combinations(text_by_id, 2)
        if is_near_duplicate(text_by_id[a], text_by_id[b])
    ]
    return reference_connected_components(text_by_id, edges)


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate duplicates, near-threshold variants, a transitive chain and texts sharing a passage."""
    rng = random.Random(7)
    base_text = generate_text(1, 400)
    chain_words = generate_text(2, 900).split()
    passage = generate_text(3, 60)
    texts = [base_text] * 40 + [
        base_text.upper(),
        "two words",
        "Two, words!",
        "words two",
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(0, 400, 25), n % 9))
        for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 400]) for start in range(0, 500, 25)]
    texts += [f"{passage} {generate_text(100 + n, 40)}" for n in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, set_conf):
    set_conf(buckets.SLICE_ROWS.key, 5)
    rows = generate_near_duplicates()
    expected = reference_duplicate_clusters(rows)
    assert 22 < len(set(expected.values())) < 80
    clusters_df = minhash.find_duplicate_clusters(make_documents_df(spark, rows))
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_document_dissimilar_to_pivot_links_to_similar_bucket_member(spark, set_conf):
    set_conf(buckets.SLICE_ROWS.key, 2)

    def make_profile(doc_id: int, start: int) -> tuple:
        shingles = np.arange(start, start + 100, dtype=np.uint64)
        return (
            doc_id,
            100.0,
            100.0,
            shingles.tobytes(),
            np.ones(100, np.float32).tobytes(),
            [1],
        )

    # Adjacent profiles in the chain share 90 of 110 shingles. The last two only match each other.
    rows = [
        make_profile(doc_id, start)
        for doc_id, start in enumerate([0, 10, 20, 30, 40, 70, 80])
    ]
    roots_df = minhash._cluster_profiles(
        make_df(spark, rows, from_arrow_schema(minhash._PROFILE_SCHEMA)), 0.8
    )
    assert collect_sorted_rows(roots_df) == [(1, 0), (2, 0), (3, 0), (4, 0), (6, 5)]


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_duplicate_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    clusters_df = queries.near_duplicate_classes(spark, sample_dir)
    assert dict(collect_sorted_rows(clusters_df, "doc_id", "class_id")) == expected


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases_and_large_cluster(
    spark,
):
    long_doc_variant = (9020, replace_words(dict(EDGE_CASE_ROWS)[9006], 10, 39_990))
    near_duplicates = [
        (10_000 + n, replace_words(generate_text(4, 200), n, word=f"own{n}"))
        for n in range(200)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            long_doc_variant,
            *near_duplicates,
            (10_200, generate_text(4, 200)),
        ],
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [None, None, -(2**63), 9001, *range(9003, 9010), 10_000]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ] == expected


def test_find_duplicate_clusters_handles_empty_input(spark):
    assert minhash.find_duplicate_clusters(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = splitmix64(np.arange(size, dtype=np.uint64))
    left = rng.uniform(0.1, 20, size)
    right = left * rng.uniform(0.4, 1.8, size)
    collisions = compute_weighted_minhash(
        elements, left, 4000
    ) == compute_weighted_minhash(elements, right, 4000)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 200), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60)),
        (300, 300),
        (99, 3),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
