"""Vectorized kernels that compute Naive Bayes scores from training counts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.models.kernels import arrays

# Scores within this tolerance of the maximum are tied. Ties resolve to the lowest label.
TIE_TOLERANCE = 1e-9

# Probabilities below this threshold are reported as 0.
SMALLEST_PROBABILITY = 1e-12

# A (variant, bucket) pair is encoded as the key ``variant * VARIANT_STRIDE + bucket``.
VARIANT_STRIDE = 2**32

# Schema of the confusion matrix counts per variant. ``trial`` is the smoothing value's index.
OUTCOMES = "trial bigint, variant bigint, label bigint, predicted bigint, n bigint"

TERM_COUNTS = (
    "size_index int, fold int, label int, bucket int, doc_freq bigint, tf_sum bigint"
)

# Approximate cost of one indexed cell lookup, relative to one multiply in contiguous memory.
_CELL_VISIT_COST = 4

# Maximum size of the dense table of score contributions by bucket, smoothing value and class.
_TABLE_CELLS = 4_000_000

# Relative score margin that safely exceeds both rounding error and the tie tolerance.
_CLEAR_LEAD = 1e-6


class BucketRows(NamedTuple):
    """Training counts for a set of buckets, in key order.

    Each bucket has ``lengths`` cells at offset ``starts``. A cell is a label and its term count.
    """

    keys: np.ndarray
    doc_freq: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


def build_bucket_rows(cells: pa.Table | pa.RecordBatch) -> BucketRows:
    """Sort and deduplicate ``(key, label, doc_freq, tf_sum)`` cells, then group them by key."""
    keys, labels, doc_freq, counts = (
        cells[name].to_numpy() for name in ("key", "label", "doc_freq", "tf_sum")
    )
    order = np.lexsort((labels, keys))
    is_new = (np.diff(keys[order], prepend=-1) != 0) | (
        np.diff(labels[order], prepend=-1) != 0
    )
    order = order[is_new]
    unique_keys, starts, lengths = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    bucket_doc_freq = np.add.reduceat(doc_freq[order], starts)
    return BucketRows(
        unique_keys, bucket_doc_freq, starts, lengths, labels[order], counts[order]
    )


def count_at_sizes(
    vectors: pa.RecordBatch, feature_sizes: Mapping[int, int], sentinel_bucket: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``TERM_COUNTS`` for each feature size, which must divide the vectors' feature count.

    Every recipe is also counted once in ``sentinel_bucket``.
    """
    folds = vectors["fold"].to_numpy()
    labels = vectors["label"].to_numpy()
    tf = arrays.to_sparse_matrix(vectors["buckets"], vectors["tf"])
    order = np.lexsort((labels, folds))
    folds = folds[order]
    labels = labels[order]
    repeats = tf.values.astype(np.int64)
    is_new_group = np.append(
        False, (folds[1:] != folds[:-1]) | (labels[1:] != labels[:-1])
    )
    group_ids = is_new_group.cumsum(dtype=np.min_scalar_type(is_new_group.sum()))
    ranks = np.argsort(order).repeat(tf.lengths).repeat(repeats)
    hashes = tf.columns.repeat(repeats)
    # Pack each token into an int64: bucket in the high bits, recipe rank by (fold, label) below.
    tokens = np.empty(len(vectors) + len(hashes), np.int64)
    (sentinels, terms), (recipes, buckets) = np.split(
        tokens, [len(vectors)]
    ), _split_32bit_halves(tokens)
    for size_index, size in feature_sizes.items():
        sentinels[:] = (sentinel_bucket << 32) + np.arange(len(vectors))
        np.remainder(hashes, size, out=terms)
        terms <<= 32
        terms += ranks
        tokens.sort()
        token_groups = group_ids[recipes]
        is_new_cell = np.ones(len(tokens), bool)
        is_new_cell[1:] = (buckets[1:] != buckets[:-1]) | (
            token_groups[1:] != token_groups[:-1]
        )
        starts = np.flatnonzero(is_new_cell)
        repeated = np.flatnonzero(tokens[1:] == tokens[:-1])
        tf_sum = np.diff(starts, append=len(tokens))
        first = recipes[starts]
        n_repeated = np.bincount(
            starts.searchsorted(repeated, "right") - 1, minlength=len(starts)
        )
        cell_keys = (
            np.full(len(starts), size_index),
            folds[first],
            labels[first],
            buckets[starts],
        )
        columns = [*np.stack(cell_keys, dtype=np.int32), tf_sum - n_repeated, tf_sum]
        yield pa.record_batch(
            columns, [field.split()[0] for field in TERM_COUNTS.split(",")]
        )


def _split_32bit_halves(packed: np.ndarray) -> np.ndarray:
    """Return views of the low and high 32 bits of each value."""
    halves = packed.view(np.int32).reshape(-1, 2).T
    return halves if np.little_endian else halves[::-1]


class ClassStats(NamedTuple):
    """Class-level statistics. ``sizes`` and ``totals`` have shape (variant, class)."""

    num_features: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray
    weights: np.ndarray

    def log_priors(self, smoothing: float) -> np.ndarray:
        """Return each class's smoothed log prior, or ``-inf`` if it has no training recipes."""
        mass = np.where(self.sizes > 0, self.sizes * self.weights + smoothing, 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.log(mass / mass.sum(axis=1, keepdims=True))

    def log_normalizers(self, smoothing: float) -> np.ndarray:
        """Return the log normalizing constant of each class's likelihoods."""
        return np.log(
            self.totals * self.weights + self.num_features[:, None] * smoothing
        )


def compute_idf(
    keys: np.ndarray, doc_freq: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Compute each key's inverse document frequency, given the class sizes of all variants."""
    return np.log(
        (class_sizes.sum(axis=1)[keys // VARIANT_STRIDE] + 1) / (doc_freq + 1)
    )


def _scores(
    batch: pa.StructArray,
    head: BucketRows,
    stats: ClassStats,
    smoothings: Sequence[float],
) -> np.ndarray:
    """Score a batch, returning an array of shape (smoothing value, recipe, class).

    Bucket counts come from ``head`` or from the recipes' ``tail`` field. A bucket missing from
    both was unseen in training. Each score is a zero-count baseline plus the gains from observed
    cells, so only those cells need to be read.
    """
    num_classes = len(stats.weights)
    variants = batch.field("variant").to_numpy().astype(np.int64)
    tf = arrays.to_sparse_matrix(batch.field("buckets"), batch.field("tf"))
    row_ids = np.arange(len(batch)).repeat(tf.lengths)
    encoded = pc.dictionary_encode(variants[row_ids] * VARIANT_STRIDE + tf.columns)
    keys = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()

    buckets = _gather_bucket_rows(keys, _get_count_sources(batch, head))
    idf = compute_idf(keys, buckets.doc_freq, stats.sizes)
    features = tf.values * idf[columns]
    feature_totals = np.bincount(row_ids, features, len(batch))[:, None]
    bucket_sums = (
        buckets.counts * stats.weights[buckets.labels] * idf.repeat(buckets.lengths)
    )

    gains = np.log1p(bucket_sums / np.array(smoothings)[:, None])
    matrix = arrays.SparseMatrix(tf.lengths, columns, features)
    scores = _sum_gains(matrix, buckets, gains, num_classes)
    for trial_scores, alpha in zip(scores, smoothings):
        trial_scores += (np.log(alpha) - stats.log_normalizers(alpha))[
            variants
        ] * feature_totals
        trial_scores += stats.log_priors(alpha)[variants]
    return scores


def _get_count_sources(batch: pa.StructArray, head: BucketRows) -> list[BucketRows]:
    if "tail" not in batch.type.names:
        return [head]
    return [
        head,
        build_bucket_rows(
            pa.RecordBatch.from_struct_array(batch.field("tail").flatten())
        ),
    ]


def _sum_gains(
    features: arrays.SparseMatrix,
    buckets: BucketRows,
    gains: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Sum feature-weighted gains into an array of shape (smoothing value, recipe, class).

    With multiple smoothing values and dense enough counts, a single dense table product is used.
    """
    n_trials = len(gains)
    n_rows = len(features.lengths)
    n_cells = buckets.lengths[features.columns]
    if n_trials > 1 and _CELL_VISIT_COST * n_cells.sum() > len(n_cells) * num_classes:
        table = np.zeros((len(buckets.keys), num_classes, n_trials))
        table[np.arange(len(table)).repeat(buckets.lengths), buckets.labels] = gains.T
        product = features.times(table.reshape(len(table), -1))
        return product.reshape(n_rows, num_classes, n_trials).transpose(2, 0, 1).copy()
    cells = arrays.concat_ranges(buckets.starts[features.columns], n_cells)
    row_ids = np.arange(n_rows).repeat(features.lengths)
    flat_indices = (row_ids * num_classes).repeat(n_cells) + buckets.labels[cells]
    cell_features = features.values.repeat(n_cells)
    sums = np.empty((n_trials, n_rows, num_classes))
    for trial_sums, trial_gains in zip(sums, gains):
        terms = trial_gains.take(cells) * cell_features
        trial_sums[:] = np.bincount(flat_indices, terms, trial_sums.size).reshape(
            trial_sums.shape
        )
    return sums


def is_covered_by_head(vectors: pa.RecordBatch, head: BucketRows) -> np.ndarray:
    """Return a mask of the rows whose ``buckets`` are all in ``head`` for their ``variant``."""
    rows, _ = find_tail_entries(vectors, head)
    return np.bincount(rows, minlength=len(vectors)) == 0


def find_tail_entries(
    vectors: pa.RecordBatch, head: BucketRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of each entry whose bucket is not in ``head``."""
    rows = pc.list_parent_indices(vectors["buckets"]).to_numpy()
    variants = vectors["variant"].to_numpy().astype(np.int64)
    keys = variants[rows] * VARIANT_STRIDE + vectors["buckets"].flatten().to_numpy()
    encoded = pc.dictionary_encode(keys)
    _, in_head = arrays.locate(encoded.dictionary.to_numpy(), head.keys)
    is_tail = ~in_head[encoded.indices.to_numpy()]
    return rows[is_tail], keys[is_tail]


def expand_to_variants(
    vectors: pa.RecordBatch,
    variant_map: Mapping[int, Sequence[int]],
    num_features: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Replicate each ``variant``'s rows per target variant, remapping to the target's buckets."""
    variants = vectors["variant"].to_numpy()
    for variant in np.unique(variants).tolist():
        rows = vectors.filter(variants == variant)
        columns = dict(zip(rows.schema.names, rows.columns))
        lists = rows["buckets"]
        for target in variant_map.get(variant, [variant]):
            buckets = lists.values.to_numpy() % int(num_features[target])
            columns["buckets"] = pa.ListArray.from_arrays(
                lists.offsets, buckets, lists.type
            )
            columns["variant"] = np.full(len(rows), target, variants.dtype)
            yield pa.record_batch(columns)


def _gather_bucket_rows(keys: np.ndarray, sources: Sequence[BucketRows]) -> BucketRows:
    """Look up the counts for each key in whichever source contains it."""
    doc_freq, lengths = np.zeros((2, len(keys)), np.int64)
    lookups = [(source, *arrays.locate(keys, source.keys)) for source in sources]
    for source, positions, found in lookups:
        doc_freq[found] = source.doc_freq[positions[found]]
        lengths[found] = source.lengths[positions[found]]
    starts = np.cumsum(lengths) - lengths
    labels, counts = np.zeros((2, lengths.sum()), np.int64)
    for source, positions, found in lookups:
        dst_idx = arrays.concat_ranges(starts[found], lengths[found])
        src_idx = arrays.concat_ranges(source.starts[positions[found]], lengths[found])
        labels[dst_idx], counts[dst_idx] = (
            source.labels[src_idx],
            source.counts[src_idx],
        )
    return BucketRows(keys, doc_freq, starts, lengths, labels, counts)


def _slices(batch: pa.StructArray, stats: ClassStats) -> Iterator[pa.StructArray]:
    n_buckets = batch.field("buckets").value_lengths().to_numpy().astype(np.int64)
    return arrays.slice_batch(batch, (n_buckets + 1) * len(stats.weights))


def classify(
    batch: pa.StructArray,
    head: BucketRows,
    stats: ClassStats,
    smoothing: float,
    normalized: bool,
) -> pa.StructArray:
    """Predict each recipe's ``label`` and ``score`` (a log probability if ``normalized``)."""
    scores = (
        _scores(chunk, head, stats, [smoothing])[0] for chunk in _slices(batch, stats)
    )
    scores = map(arrays.log_softmax, scores) if normalized else scores
    return pa.concat_arrays(
        [arrays.select_best_labels(chunk, TIE_TOLERANCE) for chunk in scores]
    )


def count_outcomes(
    batch: pa.StructArray,
    labels: pa.Array,
    head: BucketRows,
    stats: ClassStats,
    smoothings: Sequence[float],
) -> Iterator[pa.RecordBatch]:
    """Yield confusion counts (``OUTCOMES``) against the true ``labels`` per smoothing value."""
    variants = batch.field("variant").to_numpy()
    shape = (*stats.sizes.shape, len(stats.weights))
    predicted = np.empty((len(batch), len(smoothings)), np.int64)
    for variant in np.unique(variants).tolist():
        mask = variants == variant
        rows = batch if mask.all() else batch.filter(mask)
        predicted[mask] = _predictions(rows, variant, head, stats, smoothings)
    offsets = np.ravel_multi_index((variants, labels, 0), shape)
    for trial, trial_predictions in enumerate(predicted.T):
        cells, counts = np.unique(offsets + trial_predictions, return_counts=True)
        columns = [np.full(len(cells), trial), *np.unravel_index(cells, shape), counts]
        yield pa.record_batch(
            columns, names=["trial", "variant", "label", "predicted", "n"]
        )


def _predictions(
    batch: pa.StructArray,
    variant: int,
    head: BucketRows,
    stats: ClassStats,
    smoothings: Sequence[float],
) -> np.ndarray:
    """Predict labels for one variant, returning an array of shape (recipe, smoothing value).

    Per-bucket score contributions are precomputed once per batch, and only ambiguous recipes are
    scored at every smoothing value. Falls back to scoring in slices if that table is too large.
    """
    tf = arrays.to_sparse_matrix(batch.field("buckets"), batch.field("tf"))
    encoded = pc.dictionary_encode(variant * VARIANT_STRIDE + tf.columns)
    keys = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    priors = np.array([stats.log_priors(alpha)[variant] for alpha in smoothings])
    if len(keys) * priors.size > _TABLE_CELLS:
        chunk_scores = (
            _scores(chunk, head, stats, smoothings) for chunk in _slices(batch, stats)
        )
        return np.vstack([_first_best(scores).T for scores in chunk_scores])

    buckets = _gather_bucket_rows(keys, _get_count_sources(batch, head))
    idf = compute_idf(keys, buckets.doc_freq, stats.sizes)
    bucket_sums = (
        buckets.counts * stats.weights[buckets.labels] * idf.repeat(buckets.lengths)
    )
    table = np.zeros((len(keys), *priors.shape))
    gains = np.log1p(bucket_sums[:, None] / np.array(smoothings))
    table[np.arange(len(keys)).repeat(buckets.lengths), :, buckets.labels] = gains
    table += [
        np.log(alpha) - stats.log_normalizers(alpha)[variant] for alpha in smoothings
    ]
    # Remove the offset shared by all classes: it cannot change the argmax and loosens the bounds.
    table -= table.max(axis=2, keepdims=True)
    table *= idf[:, None, None]

    matrix = arrays.SparseMatrix(tf.lengths, columns, tf.values)
    labels, dominant = _find_dominant_labels(matrix, table, priors)
    predicted = labels[:, None].repeat(len(smoothings), axis=1)
    ambiguous = np.flatnonzero(~dominant)
    for rows, scores in matrix.only(ambiguous).product_blocks(
        table.reshape(len(keys), priors.size)
    ):
        predicted[ambiguous[rows]] = _first_best(
            scores.reshape(-1, *priors.shape) + priors
        )
    return predicted


def _find_dominant_labels(
    tf: arrays.SparseMatrix, table: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each recipe's top candidate label and whether it dominates at every smoothing value.

    A label dominates if its score's lower bound exceeds the upper bound of every other label.
    """
    n_rows = len(tf.lengths)
    max_priors = priors.max(axis=0)
    labels = np.empty(n_rows, np.int64)
    runner_up_bounds = np.empty(n_rows)
    for rows, upper_bounds in tf.product_blocks(table.max(axis=1)):
        upper_bounds += max_priors
        idx = np.arange(len(rows))
        best = upper_bounds.argmax(axis=1)
        upper_bounds[idx, best] = -np.inf
        labels[rows], runner_up_bounds[rows] = (
            best,
            upper_bounds[idx, upper_bounds.argmax(axis=1)],
        )
    cells = tf.columns * priors.shape[1] + labels.repeat(tf.lengths)
    terms = table.min(axis=1).take(cells) * tf.values
    lower_bounds = np.bincount(np.arange(n_rows).repeat(tf.lengths), terms, n_rows)
    lower_bounds = lower_bounds + priors.min(axis=0)[labels]
    return labels, lower_bounds - runner_up_bounds > _CLEAR_LEAD * (
        1 + np.abs(lower_bounds)
    )


def _first_best(scores: np.ndarray) -> np.ndarray:
    """Return the argmax along the last axis, resolving near-ties to the lowest label."""
    flat = scores.reshape(-1, scores.shape[-1])
    tie_threshold = flat[np.arange(len(flat)), flat.argmax(axis=1)] - TIE_TOLERANCE
    return (flat >= tie_threshold[:, None]).argmax(axis=1).reshape(scores.shape[:-1])


def predict_class_scores(
    batch: pa.StructArray, head: BucketRows, stats: ClassStats, smoothing: float
) -> pa.ListArray:
    """Return the ``score`` and ``probability`` of every class for each recipe."""
    scores = np.vstack(
        [_scores(chunk, head, stats, [smoothing])[0] for chunk in _slices(batch, stats)]
    )
    probabilities = np.exp(arrays.log_softmax(scores))
    probabilities[probabilities < SMALLEST_PROBABILITY] = 0.0
    return arrays.to_score_lists(scores, probabilities)
