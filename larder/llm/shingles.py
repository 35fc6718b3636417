"""Compute the document frequency of each word shingle in a corpus.

A corpus has about as many distinct shingles as words, so both one row per shingle and a broadcast
table are too expensive. Instead, each block of texts pre-aggregates its shingle counts and shuffles
them as packed requests, partitioned by hash range. Each range sums its counts and responds to each
block with the totals for that block's shingles, omitting the many that occur only once. A shingle
that appears in every text costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.kernels.batches import (
    sizes_to_offsets,
    run_length_encode,
    iter_text_chunks,
)
from larder.llm.kernels.terms import count_shingles

# The range covers the high bits of a hash, so packed keys store only the low bytes. 48 bits are
# enough to avoid collisions among the few hundred thousand shingles in one range or block.
_KEY_BYTES = 6
_KEY_MASK = np.uint64((1 << 8 * _KEY_BYTES) - 1)

_RESPONSE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("range", pa.int64()))
_RESPONSE_DDL = "block bigint, keys binary, counts binary"


def count_repeated_shingles(blocks: DataFrame, width: int, n_ranges: int) -> DataFrame:
    """Return packed document frequencies of the repeated shingles in ``text``, per ``block``.

    Read the result with ``ShingleFrequencies``. When ``n_ranges`` equals the number of blocks, a
    range holds about as many shingles as a block.
    """

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, width, n_ranges)

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, f"{_RESPONSE_DDL}, range bigint"
    )
    return requests.groupBy("range").applyInArrow(_build_count_responses, _RESPONSE_DDL)


class ShingleFrequencies:
    """Corpus-wide document frequencies of one block's shingles, built from its count responses."""

    def __init__(self, responses: pa.Table):
        keys, counts = _unpack_counts(responses)
        order = np.argsort(keys)
        # Append a sentinel larger than any real key so that every search stays in bounds.
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._counts = np.append(counts[order], 1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the document frequency of each shingle."""
        keys = shingles & _KEY_MASK
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)


def iter_doc_shingles(
    block: pa.Table, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct ``doc_id`` in a block with its distinct shingles and their counts."""
    seen = set()
    for chunk in iter_text_chunks(block.to_batches()):
        shingle_counts = count_shingles(chunk["text"], width)
        for doc_id, (shingles, counts) in zip(
            chunk["doc_id"].to_pylist(), shingle_counts
        ):
            if doc_id not in seen:
                seen.add(doc_id)
                yield doc_id, shingles, counts


def _build_count_requests(block: pa.Table, width: int, n_ranges: int) -> pa.Table:
    all_shingles = np.concatenate(
        [shingles for _, shingles, _ in iter_doc_shingles(block, width)]
    )
    shingles, counts = run_length_encode(np.sort(all_shingles))
    ranges, sizes = run_length_encode(
        ((shingles >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    )
    block_ids = np.full(len(ranges), block["block"][0].as_py())
    columns = [
        block_ids,
        *_pack_counts(shingles, counts, sizes),
        ranges.astype(np.int64),
    ]
    return pa.table(columns, schema=_REQUEST_SCHEMA)


def _build_count_responses(parcels: pa.Table) -> pa.Table:
    keys, counts = _unpack_counts(parcels)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    sizes = [len(packed) // _KEY_BYTES for packed in parcels["keys"].to_pylist()]
    repeated = totals > 1
    block_ids, sizes = run_length_encode(
        np.repeat(parcels["block"].to_numpy(), sizes)[repeated]
    )
    return pa.table(
        [block_ids, *_pack_counts(keys[repeated], totals[repeated], sizes)],
        schema=_RESPONSE_SCHEMA,
    )


def _pack_counts(
    hashes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> list[list[bytes]]:
    """Serialize keys and counts as two binary columns, split into chunks of the given sizes."""
    keys = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    offsets = sizes_to_offsets(sizes)
    return [
        [column[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
        for column in (keys, counts.astype("<i8"))
    ]


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(b"".join(packed["counts"].to_pylist()), "<i8")
    keys = np.zeros((len(counts), 8), np.uint8)
    low_bytes = np.frombuffer(b"".join(packed["keys"].to_pylist()), np.uint8)
    keys[:, :_KEY_BYTES] = low_bytes.reshape(-1, _KEY_BYTES)
    return keys.view("<u8").ravel(), counts
