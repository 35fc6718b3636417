"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

1. Each group of exact duplicates is reduced to one *canonical* document.
2. Each shingle of a canonical document is weighted by term frequency times inverse document
   frequency, ``1 + ln((1 + N) / (1 + df)) / ln(1 + N)``, where ``df`` of the ``N`` canonical
   documents contain it. This down-weights boilerplate, but never below half. Without that floor, a
   very large cluster of near-duplicates would drive the weight of its shared text to zero and split.
3. The consistent weighted samples of each text are hashed into LSH bands. Texts that share a band
   are candidates, and get an edge if their exact weighted Jaccard similarity meets the threshold.
4. A cluster is a connected component of these edges, plus all exact duplicates of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm import corpus
from larder.llm.buckets import build_comparison_groups
from larder.llm.components import connected_components
from larder.llm.kernels.sampling import (
    WeightedSetIndex,
    WeightedSet,
    hash_bands,
    compute_weighted_minhash,
)
from larder.llm.shingles import (
    ShingleFrequencies,
    count_repeated_shingles,
    iter_doc_shingles,
)
from larder.operators.joins import lookup_join, shuffle_lookup_join
from larder.runtime.scratch import materialize

# Weight sums have rounding error, so a similarity may fall short of the threshold by this much.
_ROUNDING_TOLERANCE = 1e-6

# Per-document profile: total weight, the weight of shingles shared with other documents,
# those shared shingles with their weights, and the LSH band hashes.
_PROFILE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("total", pa.float64()),
        ("shared", pa.float64()),
        ("shingles", pa.binary()),
        ("weights", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    Texts with similarity ``s`` share a band with probability ``1 - (1 - s^band_size)^bands``. With
    the defaults that is 0.9996 at the threshold and 0.99999998 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_size: int = 5


def find_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each ``doc_id`` with the lowest id in its cluster (``class_id``) and a ``keep`` flag.

    Null text is treated as empty. A text shorter than the shingle size forms a single shingle; a
    text with no words only matches exact duplicates. Rows sharing a ``doc_id`` count as one
    document, using the text with the lowest hash. Rows with a null id are dropped, and empty input
    returns no rows.
    """
    return _assign_clusters(docs, settings).select("doc_id", "class_id", "keep")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one unmodified row per cluster. All rows with a null id are kept."""
    clustered = _assign_clusters(docs, settings)
    duplicates = materialize(clustered.where("NOT keep OR n_rows > 1"))
    rows = docs.select(F.struct("*").alias("row"), corpus.version()).select(
        "row", "version.*"
    )
    deduped = lookup_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti", row_key="text_hash"
    )
    repeated_keys = duplicates.where("keep").select("doc_id", "text_hash")
    if not repeated_keys.isEmpty():
        repeated_rows = lookup_join(
            rows,
            repeated_keys,
            ["doc_id", "text_hash"],
            "left_semi",
            row_key="text_hash",
        )
        deduped = deduped.unionByName(repeated_rows.dropDuplicates(["doc_id"]))
    return deduped.select("row.*")


def _assign_clusters(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    rows = docs.select(corpus.version(), corpus.text_or_empty().alias("text"))
    rows = rows.select("version.*", "text").where("doc_id IS NOT NULL")
    fingerprint = F.struct(
        "text_hash",
        F.unhex(F.md5("text")).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
    )
    documents = materialize(
        rows.select("doc_id", fingerprint.alias("identity"))
        .groupBy("doc_id")
        .agg(F.min("identity").alias("identity"), F.count("*").alias("n_rows"))
        .select("doc_id", "identity.*", "n_rows")
    )
    canonical_docs = materialize(
        documents.groupBy("text_hash", "digest", "n_bytes").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n")
        )
    )
    roots = _cluster_profiles(
        _build_profiles(rows, canonical_docs, settings),
        settings.threshold - _ROUNDING_TOLERANCE,
    )

    duplicate_groups = canonical_docs.where("n > 1")
    join_keys = ["text_hash", "digest", "n_bytes"]
    doc_nodes = lookup_join(
        documents,
        duplicate_groups,
        join_keys,
        key_counts=duplicate_groups,
        row_key="doc_id",
    )
    doc_nodes = doc_nodes.withColumn("node", F.coalesce("node", "doc_id"))
    class_id = F.coalesce("root", "node")
    return lookup_join(
        doc_nodes, roots, ["node"], key_counts=duplicate_groups, row_key="doc_id"
    ).select(
        "doc_id",
        "text_hash",
        "n_rows",
        class_id.alias("class_id"),
        (class_id == F.col("doc_id")).alias("keep"),
    )


def _build_profiles(
    rows: DataFrame, canonical_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Materialize profiles for the canonical documents that could have a near-duplicate.

    The texts are shuffled once, into blocks by id, and both passes over them reuse that shuffle.
    """
    totals = [F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n_bytes"))]
    n_canonical, n_rows, n_bytes = canonical_docs.agg(*totals).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        corpus.estimate_block_count(n_bytes or 0, n_rows or 0), 2 * parallelism
    )

    def assign_blocks(df: DataFrame, id_col: str) -> DataFrame:
        block = F.pmod(F.xxhash64(id_col), F.lit(n_blocks))
        return df.withColumns(
            {"block": block, "row_hash": F.xxhash64(id_col, "text_hash")}
        )

    # Using the block as the only join key keeps the partitioning that the next steps need.
    canonical_hashes = assign_blocks(canonical_docs, "node").groupBy(
        F.col("block").alias("wanted_block")
    )
    canonical_hashes = canonical_hashes.agg(
        F.collect_list("row_hash").alias("wanted")
    ).hint("merge")
    is_canonical = F.expr("block = wanted_block AND array_contains(wanted, row_hash)")
    blocks = assign_blocks(rows, "doc_id").join(
        canonical_hashes, is_canonical, "left_semi"
    )

    def profile_block(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        records = _build_block_profiles(
            block, ShingleFrequencies(shingle_counts), n_canonical, settings
        )
        return pa.Table.from_pylist(list(records), _PROFILE_SCHEMA)

    shingle_counts = count_repeated_shingles(blocks, settings.shingle_words, n_blocks)
    cogrouped = blocks.groupBy("block").cogroup(shingle_counts.groupBy("block"))
    profiles = cogrouped.applyInArrow(profile_block, from_arrow_schema(_PROFILE_SCHEMA))
    return corpus.materialize_and_release(profiles)


def _build_block_profiles(
    block: pa.Table,
    frequencies: ShingleFrequencies,
    n_texts: int,
    settings: MinHashSettings,
) -> Iterator[dict]:
    """Yield a profile for each document in the block that could meet the threshold.

    The shared fraction of a text's weight bounds its similarity, so the rest need no signature.
    """
    for doc_id, shingles, counts in iter_doc_shingles(block, settings.shingle_words):
        doc_freqs = frequencies.of(shingles)
        idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs)) / np.log(1 + n_texts)
        weights = (counts * idf).astype(np.float32)
        is_shared = doc_freqs > 1
        total_weight = weights.sum(dtype=np.float64)
        shared_weight = weights[is_shared].sum(dtype=np.float64)
        if (
            shared_weight > 0
            and shared_weight
            >= (settings.threshold - _ROUNDING_TOLERANCE) * total_weight
        ):
            signature = compute_weighted_minhash(
                shingles, weights, settings.bands * settings.band_size
            )
            yield {
                "doc_id": doc_id,
                "total": total_weight,
                "shared": shared_weight,
                "shingles": shingles[is_shared].tobytes(),
                "weights": weights[is_shared].tobytes(),
                "buckets": hash_bands(signature, settings.bands),
            }


def _cluster_profiles(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return connected components of verified pairs within LSH buckets, as ``node`` and ``root``.

    Each bucket member is first compared with a *pivot*, the text with the highest fraction of shared
    weight. This resolves a group of duplicates in a linear number of comparisons. Only *unmatched*
    members, those left outside their pivot's cluster, are then compared with its other members. The
    result keeps every connection that an all-pairs comparison within a bucket would find.
    """
    entries = profiles.select(
        "doc_id", "total", "shared", F.explode("buckets").alias("bucket")
    )
    pivot_id = F.min_by("doc_id", F.struct(-F.col("shared") / F.col("total"), "doc_id"))
    pivots = materialize(
        entries.groupBy("bucket")
        .agg(pivot_id.alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = lookup_join(
        entries, pivots, ["bucket"], "inner", key_counts=pivots, row_key="doc_id"
    )
    scored_pairs = _compare_with_pivots(members.where("doc_id != pivot"), profiles)
    matched_pairs = scored_pairs.where(F.col("similarity") >= threshold)
    roots = connected_components(matched_pairs.select("doc_id", "pivot"))
    extra_edges = _link_unmatched_members(scored_pairs, roots, profiles, threshold)
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _compare_with_pivots(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Materialize the exact ``similarity`` of each distinct ``(doc_id, pivot)`` pair."""
    pairs = materialize(members.select("doc_id", "pivot").distinct())
    # Only the pivot key can be skewed: a text has at most one pivot per band.
    pairs_with_sets = pairs.join(
        _select_weighted_sets(profiles, "doc_id", "own").hint("merge"), "doc_id"
    )
    pairs_with_sets = shuffle_lookup_join(
        pairs_with_sets,
        _select_weighted_sets(profiles, "pivot", "other"),
        ["pivot"],
        key_counts=pairs.withColumn("n", F.lit(1)),
        row_key="doc_id",
    )

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                map(_unpack_weighted_set, batch["own"]),
                map(_unpack_weighted_set, batch["other"]),
            )
            similarities = pa.array(
                [left.similarity(right) for left, right in set_pairs], pa.float64()
            )
            yield batch.select(["doc_id", "pivot"]).append_column(
                "similarity", similarities
            )

    scored_pairs = pairs_with_sets.mapInArrow(
        score_pairs, "doc_id bigint, pivot bigint, similarity double"
    )
    return corpus.materialize_and_release(scored_pairs)


def _link_unmatched_members(
    scored_pairs: DataFrame, roots: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Materialize enough edges to merge all clusters connected through an unmatched member."""
    pairs_with_roots = scored_pairs.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    pairs_with_roots = lookup_join(
        pairs_with_roots, roots.toDF("pivot", "pivot_root"), ["pivot"], row_key="doc_id"
    )
    root = F.coalesce("root", "doc_id")
    entries = pairs_with_roots.select(
        F.col("pivot").alias("bucket"),
        F.struct("doc_id", root.alias("root"), "similarity").alias("member"),
        (root != F.coalesce("pivot_root", "pivot")).alias("seeks"),
    )

    # Prune by the triangle inequality: Jaccard distance is a metric, so the distance between two
    # texts is at least the difference between their distances to the pivot.
    def is_candidate_pair(a: Column, b: Column) -> Column:
        within_bound = F.abs(a["similarity"] - b["similarity"]) <= 1 - threshold
        return within_bound & (a["root"] != b["root"])

    def filter_candidates(side: str, other_side: str) -> Column:
        filtered = F.filter(
            side, lambda a: F.exists(other_side, lambda b: is_candidate_pair(a, b))
        )
        return F.transform(
            filtered, lambda a: a.withField("seeks", F.lit(side == "seekers"))
        )

    both_sides = F.concat(
        filter_candidates("seekers", "members"), filter_candidates("members", "seekers")
    )
    candidates = materialize(
        build_comparison_groups(materialize(entries)).select(
            "meeting", F.inline(both_sides)
        )
    )
    weighted_sets = _select_weighted_sets(profiles, "doc_id", "own")
    candidates_with_sets = shuffle_lookup_join(
        candidates, weighted_sets, ["doc_id"], row_key="meeting"
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_links(group, threshold)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    edges = candidates_with_sets.groupBy("meeting").applyInArrow(
        find_group_edges, "node bigint, root bigint"
    )
    return corpus.materialize_and_release(edges)


def _find_spanning_links(
    group: pa.Table, threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare each unmatched member with all group members, yielding one edge per cluster merge."""
    unmatched, members = (
        group.filter(pc.field("seeks") == is_unmatched)
        for is_unmatched in (True, False)
    )
    index = WeightedSetIndex([_unpack_weighted_set(cell) for cell in members["own"]])
    cluster_ids = np.concatenate([members["root"], unmatched["root"]])
    for i, cell in enumerate(unmatched["own"], start=members.num_rows):
        match_indices = np.flatnonzero(
            index.similarities(_unpack_weighted_set(cell)) >= threshold
        )
        for other_id in np.setdiff1d(cluster_ids[match_indices], cluster_ids[i]):
            yield cluster_ids[i], other_id
            cluster_ids[cluster_ids == other_id] = cluster_ids[i]


def _select_weighted_sets(profiles: DataFrame, key_col: str, set_col: str) -> DataFrame:
    return profiles.select("doc_id", F.struct("shingles", "weights", "total")).toDF(
        key_col, set_col
    )


def _unpack_weighted_set(cell: pa.StructScalar) -> WeightedSet:
    shingles, weights, total_weight = cell.as_py().values()
    return WeightedSet(
        np.frombuffer(shingles, "<u8"), np.frombuffer(weights, "<f4"), total_weight
    )
