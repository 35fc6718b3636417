"""Tokenize batches of texts by encoding only their distinct pieces, which are far fewer than words."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from larder.llm.kernels.batches import from_list_array, sizes_to_offsets, to_list_array

# Texts are split at spaces that follow non-whitespace, so this never occurs inside a piece.
PIECE_SEPARATOR = "< >"

_SPACE = ord(" ")

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# The cache size limit per encoder, and Python's memory overhead per cache entry.
_MAX_CACHE_BYTES = 128 * 1024 * 1024
_CACHE_ENTRY_BYTES = 140


class PieceEncoder:
    """Encodes batches of texts, caching each piece's token ids until the cache is full.

    Results match direct tokenization if the split pattern has no lookbehind and its matches always
    end before a space that follows a non-whitespace character.
    """

    def __init__(self, max_cache_bytes: int = _MAX_CACHE_BYTES):
        self._known: dict[str, bytes] = {}
        self._room = max_cache_bytes

    def encode(self, texts: pa.Array, tokenizer: tiktoken.Encoding) -> list[np.ndarray]:
        """Return the token ids of each text.

        Every call must use the same tokenizer, whose special token must be ``PIECE_SEPARATOR``.
        """
        pieces, text_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids_by_piece = self._ids_of(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False), tokenizer
        )
        ids, piece_offsets = from_list_array(ids_by_piece.take(dict_encoded.indices))
        return np.split(ids, piece_offsets[text_offsets])[1:-1]

    def _ids_of(self, pieces: np.ndarray, tokenizer: tiktoken.Encoding) -> pa.ListArray:
        packed_ids = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        is_cache_miss = ~packed_ids.astype(bool)
        uncached_text = PIECE_SEPARATOR.join([*pieces[is_cache_miss], ""])
        new_ids = _encode_to_packed_ids(uncached_text, tokenizer)
        packed_ids[is_cache_miss] = new_ids.to_numpy(zero_copy_only=False)
        if self._room > 0:
            self._known.update(zip(pieces[is_cache_miss], packed_ids[is_cache_miss]))
            self._room -= (
                sys.getsizeof(uncached_text)
                + new_ids.nbytes
                + _CACHE_ENTRY_BYTES * len(new_ids)
            )
        ids = np.frombuffer(b"".join(packed_ids), np.uint32)
        sizes = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
        )
        return to_list_array(ids, sizes_to_offsets(sizes))


def _encode_to_packed_ids(text: str, tokenizer: tiktoken.Encoding) -> pa.Array:
    """Return the token ids of each separator-terminated piece, packed as 32-bit integers."""
    ids = tokenizer.encode_to_numpy(text, allowed_special="all")
    is_separator = ids == tokenizer.encode_single_token(PIECE_SEPARATOR)
    sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    buffers = (
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * ids.itemsize),
        pa.py_buffer(ids[~is_separator]),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space known to follow non-whitespace; return pieces and per-text offsets."""
    joined = b"".join(texts.cast(pa.large_binary()).to_pylist())
    utf8_bytes = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero((utf8_bytes[1:] == _SPACE) & (utf8_bytes[:-1] > _SPACE)) + 1
    is_ambiguous = (utf8_bytes[spaces - 1] >= 0x80) & np.isin(
        utf8_bytes[spaces - 2], _WIDE_SPACE_BYTES
    )
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())

    is_start = np.zeros(len(joined) + 1, bool)
    is_start[spaces[~is_ambiguous]] = is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    buffers = pa.py_buffer(starts), pa.py_buffer(joined)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
    return pieces, np.searchsorted(starts, text_starts)
