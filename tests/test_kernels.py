from __future__ import annotations

import subprocess
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.models.kernels import arrays, bayes

WIDTH = 6

vectors = st.lists(
    st.dictionaries(st.integers(0, WIDTH - 1), st.integers(1, 9)), min_size=1
)


@settings(deadline=None, derandomize=True, database=None)
@given(vectors)
def test_sparse_arithmetic_matches_dense_on_sliced_batch(rows):
    buckets = pa.array([list(row) for row in rows], pa.list_(pa.int32()))
    tf = pa.array([list(row.values()) for row in rows], pa.list_(pa.float64()))
    sparse = arrays.to_sparse_matrix(buckets[1:], tf[1:])
    dense = np.array([[row.get(column, 0) for column in range(WIDTH)] for row in rows])[
        1:
    ]

    weights = np.arange(WIDTH * 3.0).reshape(WIDTH, 3)
    np.testing.assert_array_equal(sparse.times(weights), dense @ weights)

    row_weights = np.arange(len(dense)) % 3 - 1
    total = np.ones(WIDTH)
    sparse.add_rows_to(total, row_weights)
    np.testing.assert_array_equal(total, 1 + row_weights @ dense)


def test_identical_rows_give_identical_products_regardless_of_position():
    rng, n_rows = np.random.default_rng(1), 2001
    columns = rng.integers(0, 50, 11)
    values = rng.random(11)
    matrix = arrays.SparseMatrix(
        np.full(n_rows, 11), np.tile(columns, n_rows), np.tile(values, n_rows)
    )
    for n_classes in (1, 25):
        assert len(np.unique(matrix.times(rng.random((50, n_classes))), axis=0)) == 1


@settings(deadline=None, derandomize=True, database=None)
@given(vectors)
def test_batched_smoothing_values_match_individual_runs(rows):
    keys, labels = np.divmod(np.arange(1, 3 * (WIDTH - 1)), 3)
    counts = 1 + (keys * 7 + labels * 5) % 11
    term_counts = pa.table(
        {"key": keys, "label": labels, "doc_freq": counts, "tf_sum": counts}
    )
    head = bayes.build_bucket_rows(term_counts)
    class_sizes = np.array([[30, 40, 50]])
    class_stats = bayes.ClassStats(
        np.array([WIDTH]), class_sizes, np.full((1, 3), 60.0), np.ones(3)
    )
    buckets = pa.array([list(row) for row in rows], pa.list_(pa.int32()))
    tf = pa.array([list(row.values()) for row in rows], pa.list_(pa.float64()))
    batch = pa.record_batch({"variant": [0] * len(rows), "buckets": buckets, "tf": tf})[
        1:
    ]
    assert bayes.is_covered_by_head(batch, head).tolist() == [
        WIDTH - 1 not in row for row in rows[1:]
    ]

    def compute_outcomes(*smoothing_values):
        true_labels = pa.array(np.arange(len(batch)) % 3)
        outcome_counts = bayes.count_outcomes(
            batch.to_struct_array(), true_labels, head, class_stats, smoothing_values
        )
        return [trial_counts.drop_columns("trial") for trial_counts in outcome_counts]

    assert compute_outcomes(0.5, 7) == compute_outcomes(0.5) + compute_outcomes(7)


def test_only_low_margin_rows_are_scored_at_every_smoothing_value(monkeypatch):
    rng = np.random.default_rng(2)
    n_rows = 2000
    scored_row_counts = []
    keys, labels = np.divmod(np.arange(120), 3)
    counts = rng.integers(1, 8, len(keys)) ** 3
    term_counts = pa.table(
        {"key": keys, "label": labels, "doc_freq": counts, "tf_sum": counts}
    )
    class_stats = bayes.ClassStats(
        np.array([50]), np.full((1, 3), 900), np.full((1, 3), 9e3), np.ones(3)
    )
    rows = [rng.integers(0, 50, i % 6) for i in range(n_rows)]
    columns = {
        "variant": [0] * n_rows,
        "buckets": rows,
        "tf": [1.0 + row % 2 for row in rows],
    }
    batch = pa.record_batch(columns).to_struct_array()
    true_labels = pa.array(np.arange(n_rows) % 3)

    def compute_outcomes():
        return list(
            bayes.count_outcomes(
                batch,
                true_labels,
                bayes.build_bucket_rows(term_counts),
                class_stats,
                [1, 7],
            )
        )

    def spy_first_best(scores, original=bayes._first_best):
        scored_row_counts.append(len(scores))
        return original(scores)

    monkeypatch.setattr(bayes, "_first_best", spy_first_best)
    actual = compute_outcomes()
    assert n_rows // 6 < sum(scored_row_counts) < n_rows // 2
    monkeypatch.setattr(bayes, "_TABLE_CELLS", 0)
    assert actual == compute_outcomes()


def test_term_counts_are_exact_with_bounded_peak_memory():
    rows = np.random.default_rng(3).integers(0, 700, (5000, 10))
    folds = np.arange(len(rows)) % 2
    labels = np.arange(len(rows)) % 3
    tf = 1 + (rows == 5)
    columns = {
        "fold": folds,
        "label": labels,
        "buckets": list(rows),
        "tf": list(tf * 1.0),
    }
    batch = pa.record_batch(columns)
    doc_freq = Counter()
    tf_sum = Counter()
    for fold, label, buckets, row_tf in zip(folds, labels, rows, tf):
        keys = [
            (4, fold, label, bucket) for bucket in (-1, *(buckets % 7).repeat(row_tf))
        ]
        doc_freq.update(set(keys))
        tf_sum.update(keys)
    _, term_counts = bayes.count_at_sizes(batch, {0: 100, 4: 7}, -1)
    actual = sorted(tuple(row.values()) for row in term_counts.to_pylist())
    assert actual == sorted((*key, doc_freq[key], tf_sum[key]) for key in tf_sum)

    tracemalloc.start()
    list(bayes.count_at_sizes(batch, {0: 100, 1: 140}, -1))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 70 * rows.size
