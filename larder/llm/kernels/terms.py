"""Hash the words, stems, word shingles and character n-grams of a chunk of texts.

A word is a lowercased run of letters, marks and digits. Results for all texts are returned in
one flat array, along with the start offset of each text.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from larder.llm.kernels.batches import (
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    run_length_encode,
)

_SPACE = ord(" ")

# Odd multipliers near 2^64 and 2^32 divided by the golden ratio.
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_32 = np.uint32(0x9E3779B1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 output function."""
    mixed = values + _GOLDEN_64
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order."""
    weighted_chars, lengths, offsets = _weight_letters_by_position(texts)
    return splitmix64(segment_sums(weighted_chars, sizes_to_offsets(lengths))), offsets


def hash_words_and_stems(
    texts: pa.Array, stem_lengths: range
) -> tuple[np.ndarray, np.ndarray]:
    """For each word in order, hash its prefixes of the given lengths and then the whole word.

    A stem hashes differently from a whole word with the same letters.
    """
    weighted_chars, lengths, offsets = _weight_letters_by_position(texts)
    n_terms = np.searchsorted(stem_lengths, lengths, "right") + 1
    term_offsets = sizes_to_offsets(n_terms)
    whole_word_idx = term_offsets[1:] - 1
    sizes = stem_lengths.start + stem_lengths.step * concat_ranges(
        np.zeros_like(n_terms), n_terms
    )
    sizes[whole_word_idx] = lengths

    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted_chars)])
    starts = np.repeat(sizes_to_offsets(lengths)[:-1], n_terms)
    sums = ~(prefix_sums[starts + sizes] - prefix_sums[starts])
    sums[whole_word_idx] = ~sums[whole_word_idx]
    return splitmix64(sums), term_offsets[offsets]


def count_shingles(texts: pa.Array, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted hashes and counts of each text's distinct shingles of ``width`` words.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text to complete short shingles and keep shingles from spanning texts.
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for pos in range(width):
        shingles = shingles * _GOLDEN_64 + padded[pos : pos + len(shingles)]
    shingles = splitmix64(shingles)
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    return [
        run_length_encode(np.sort(shingles[start : start + size]))
        for start, size in zip(starts, sizes)
    ]


def count_char_ngrams(
    texts: pa.Array, longest: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's n-grams of up to ``longest`` characters by hash bucket.

    Characters other than letters and marks become spaces, and consecutive spaces are collapsed.
    """
    code_points, text_offsets = _to_code_points(texts)
    is_letter = _in_categories(code_points, "LM")
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[text_offsets[:-1]] = True
    chars = np.where(is_letter, code_points, np.uint32(_SPACE))[keep_mask]
    sizes = np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64)

    # Pack the text index above the bucket bits, so a single sort gives the counts for all texts.
    key_type = np.uint32 if (len(texts) + 1) << bits < 2**32 else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << key_type(bits)
    text_keys = np.repeat(base_keys[:-1], sizes)
    hashes, keys = np.zeros_like(chars), []
    for pos in range(min(longest, len(chars))):
        size = len(chars) - pos
        hashes = (
            hashes[:size] ^ (hashes[:size] >> np.uint32(15)) ^ chars[pos:]
        ) * _GOLDEN_32
        within_text = text_keys[:size] == text_keys[pos:]
        keys.append((text_keys[:size] | (hashes >> np.uint32(32 - bits)))[within_text])
    distinct_keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    buckets = (distinct_keys & key_type((1 << bits) - 1)).astype(np.int32)
    return buckets, counts, np.searchsorted(distinct_keys, base_keys)


def _weight_letters_by_position(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return code points weighted by position in their word, word lengths, and per-text offsets."""
    code_points, text_offsets = _to_code_points(texts)
    in_word = _in_categories(code_points, "LMN")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    multipliers = splitmix64(np.arange(lengths.max(initial=0), dtype=np.uint64))
    weighted_chars = (
        multipliers[concat_ranges(np.zeros_like(starts), lengths)]
        * code_points[in_word]
    )
    return weighted_chars, lengths, np.searchsorted(starts, text_offsets)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, and return the flat code points and per-text offsets."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(np.fromiter(map(len, padded), np.int64))


def _in_categories(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points that are in one of the given major Unicode categories."""
    indices = code_points.astype(np.intp)
    lookup = np.zeros(indices.max(initial=0) + 1, bool)
    lookup[indices] = True
    present = np.flatnonzero(lookup).tolist()
    lookup[present] = [
        unicodedata.category(chr(code))[0] in categories for code in present
    ]
    return lookup[indices]
