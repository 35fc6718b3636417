"""Sparse matrix operations, Arrow batch utilities and conversion of scores to Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of weights gathered per block, sized to fit in the CPU cache.
_BLOCK_CELLS = 100_000

# Approximate number of values per batch slice. Bounds memory use regardless of the class count.
_SLICE_CELLS = 1_000_000


class SparseMatrix(NamedTuple):
    """A CSR-like matrix: row lengths, plus column indices and values in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the dense matrix ``weights``."""
        product = np.zeros((len(self.lengths), weights.shape[1]))
        for rows, block in self.product_blocks(weights):
            product[rows] = block
        return product

    def product_blocks(
        self, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the product with ``weights`` as (row indices, block), grouped by row length."""
        starts = np.cumsum(self.lengths) - self.lengths
        for length in np.unique(self.lengths).tolist():
            group = np.flatnonzero(self.lengths == length)
            block_size = max(
                1, _BLOCK_CELLS // max(1, max(1, length) * weights.shape[1])
            )
            for rows in (
                group[i : i + block_size] for i in range(0, len(group), block_size)
            ):
                entries = starts[rows, None] + np.arange(length)
                block = weights.take(self.columns[entries], axis=0)
                yield rows, np.einsum("re,rek->rk", self.values[entries], block)

    def only(self, rows: np.ndarray) -> SparseMatrix:
        """Return the submatrix with the given row indices."""
        lengths = self.lengths[rows]
        entries = concat_ranges(np.cumsum(self.lengths)[rows] - lengths, lengths)
        return SparseMatrix(lengths, self.columns[entries], self.values[entries])

    def add_rows_to(self, total: np.ndarray, row_weights: np.ndarray) -> None:
        """Add weighted rows to ``total`` in place, skipping zero-weight rows if they dominate."""
        rows = np.flatnonzero(row_weights)
        entries = slice(None)
        lengths = self.lengths
        if 2 * len(rows) > len(lengths):
            rows = slice(None)
        else:
            lengths = lengths[rows]
            entries = concat_ranges(np.cumsum(self.lengths)[rows] - lengths, lengths)
        weighted = self.values[entries] * row_weights[rows].repeat(lengths)
        np.add.at(total, self.columns[entries], weighted)


def to_sparse_matrix(buckets: pa.ListArray, tf: pa.ListArray) -> SparseMatrix:
    """Build a sparse matrix with one row per term frequency vector."""
    columns = buckets.flatten().to_numpy().astype(np.int64)
    return SparseMatrix(
        buckets.value_lengths().to_numpy(), columns, tf.flatten().to_numpy()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + (starts - np.cumsum(lengths) + lengths).repeat(
        lengths
    )


def slice_batch(
    batch: pa.RecordBatch | pa.Array, cells_per_row: np.ndarray | int
) -> Iterator:
    """Split a batch into one or more consecutive slices of about ``_SLICE_CELLS`` values."""
    slice_ids = np.cumsum(np.broadcast_to(cells_per_row, len(batch))) // _SLICE_CELLS
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``n_bytes``. The last one may be smaller."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            combined = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            size = 0
            yield from combined.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def locate(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in ``sorted_keys`` and a mask of the keys found."""
    positions = np.searchsorted(sorted_keys, keys)
    found = positions < len(sorted_keys)
    found[found] = sorted_keys[positions[found]] == keys[found]
    return positions, found


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert recipe-by-class scores to log probabilities in a numerically stable way."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def select_best_labels(scores: np.ndarray, tolerance: float = 0.0) -> pa.StructArray:
    """Return each row's lowest ``label`` within ``tolerance`` of the maximum, and its ``score``."""
    labels = (scores >= scores.max(axis=1, keepdims=True) - tolerance).argmax(axis=1)
    best_scores = scores[np.arange(len(labels)), labels]
    return pa.StructArray.from_arrays(
        [labels.astype(np.int32), best_scores], ["label", "score"]
    )


def to_score_lists(scores: np.ndarray, probabilities: np.ndarray) -> pa.ListArray:
    """Build one list per recipe with the ``score`` and ``probability`` of every class."""
    pairs = pa.StructArray.from_arrays(
        [scores.ravel(), probabilities.ravel()], ["score", "probability"]
    )
    offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
    return pa.ListArray.from_arrays(offsets, pairs)
