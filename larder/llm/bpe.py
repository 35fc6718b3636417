"""Distributed byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are split into pre-tokens, here called words. Each block of texts is dictionary-encoded
   into its distinct words and a *layout*: the dictionary index of the word at each text position.
2. The words are hash-partitioned, so all requests for a word reach the same task, which encodes it
   once. A block requests each word only once, regardless of its frequency.
3. The token ids are joined back to the layouts and reassembled in document order.

One row per position would make the shuffles several times larger than the corpus, so words, ids
and layouts are shuffled as compressed payloads. Decoding looks up ids in the token bytes table.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import zlib
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.corpus import BLOCK_BYTES, get_shuffle_partitions, select_texts
from larder.llm.kernels.batches import (
    from_list_array,
    sizes_to_offsets,
    run_length_encode,
    iter_text_chunks,
    to_list_array,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Matches English contractions; letters, digits or symbols after an optional space; or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Payload delimiters: an invalid UTF-8 byte separates words, and a sentinel id ends each word's ids.
_WORD_SEPARATOR = b"\xff"
_END_OF_WORD = -1

# ``route`` is the shuffle key: a non-negative hash bucket for word rows, or the negative block id
# for layout rows. Both row types share one table so that the texts are split only once.
_REQUEST_SCHEMA = pa.schema(
    [
        ("route", pa.int64()),
        ("block", pa.int64()),
        ("words", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_words", pa.list_(pa.int64())),
        ("word_routes", pa.binary()),
        ("layout", pa.binary()),
    ]
)
_RESPONSE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int64()), ("ids", pa.binary())]
)
_ENCODED_SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks``, also used as ids, and the pre-tokenization ``pattern``."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by id, with null for unused ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_id.get, range(self.size)), pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each row, without special tokens.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are encoded normally,
    and empty input produces empty output.
    """
    return _cogroup_layouts_with_ids(docs, vocabulary).applyInArrow(
        _assemble_token_ids, from_arrow_schema(_ENCODED_SCHEMA)
    )


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the output of ``encode`` plus ``n_tokens`` and digests for downstream verification.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes the
    decoded bytes, which each task computes while the ids are still in memory.
    """
    token_table = docs.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def assemble_with_digests(parcels: pa.Table, answers: pa.Table) -> pa.Table:
        encoded = _assemble_token_ids(parcels, answers)
        id_lists = encoded["ids"].combine_chunks()
        digest_inputs = {
            "ids_sha256": (ids.values.to_numpy().astype("<u4") for ids in id_lists),
            "decoded_sha256": (
                raw.as_py() for raw in _join_token_bytes(id_lists, token_table.value)
            ),
        }
        for name, contents in digest_inputs.items():
            digests = (hashlib.sha256(content).hexdigest() for content in contents)
            encoded = encoded.append_column(name, pa.array(digests, pa.string()))
        return encoded

    schema = (
        from_arrow_schema(_ENCODED_SCHEMA)
        .add("ids_sha256", "string")
        .add("decoded_sha256", "string")
    )
    encoded_docs = _cogroup_layouts_with_ids(docs, vocabulary).applyInArrow(
        assemble_with_digests, schema
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_docs.select(
        "doc_id", n_tokens, "ids", "ids_sha256", "decoded_sha256"
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode a column of token ids to bytes; return null for a null array or an unknown id.

    The token table is no larger than the vocabulary. It is broadcast and looked up within each
    task, which preserves the order of the ids and avoids a shuffle.
    """
    token_table = spark.sparkContext.broadcast(vocabulary.token_bytes())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, token_table.value)

    return decode(ids)


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging its lowest-ranked adjacent pair, leftmost first on ties.

    A heap of candidate merges keeps the running time near linear for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Segments are indexed by start offset. An end of 0 marks a segment merged into its neighbour.
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    merges = [merge for merge in pairs if merge[0] is not None]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if middle == 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        for left, right in ((previous[start], end), (start, ends[end])):
            if 0 <= left < right and (rank := ranks.get(word[left:right])) is not None:
                heapq.heappush(merges, (rank, left, right))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _cogroup_layouts_with_ids(
    docs: DataFrame, vocabulary: Vocabulary
) -> PandasCogroupedOps:
    """Cogroup each block's layout with the token ids of its words."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern
    n_buckets = 4 * get_shuffle_partitions(spark)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_chunks(batches, BLOCK_BYTES):
            yield _split_block(block, regex.compile(pattern), n_buckets)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_requests(batches, ranks.value)

    # Sort so that a task retried after executor loss produces the same blocks.
    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    requests = sorted_docs.mapInArrow(
        build_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    responses = requests.groupBy("route").applyInArrow(
        encode_bucket, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return requests.groupBy("route").cogroup(responses.groupBy("block"))


def _join_token_bytes(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    """Look up each id in the token table and concatenate the bytes for each list."""
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_table)))
    offsets = pa.array(
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    tokens = token_table.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _split_block(
    block: pa.RecordBatch, pattern: regex.Pattern, n_buckets: int
) -> pa.RecordBatch:
    """Pre-tokenize a block into one layout row and one request row of distinct words per bucket."""
    doc_words = [
        pa.array(pattern.findall(text), pa.string())
        for text in block["text"].to_pylist()
    ]
    dict_encoded = pa.concat_arrays(doc_words).dictionary_encode()
    words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_buckets
    layout_row = {
        "doc_ids": block["doc_id"].to_pylist(),
        "n_words": [len(pre_tokens) for pre_tokens in doc_words],
        "word_routes": _compress_uint32(word_buckets),
        "layout": _compress_uint32(dict_encoded.indices.to_numpy()),
    }
    content_hash = hashlib.blake2b(
        repr(layout_row).encode() + _WORD_SEPARATOR.join(words), digest_size=8
    )
    block_id = ~(int.from_bytes(content_hash.digest(), "big") >> 1)

    order = np.argsort(word_buckets, kind="stable")
    buckets, sizes = run_length_encode(word_buckets[order])
    requests = [
        {
            "route": bucket,
            "block": block_id,
            "words": zstandard.compress(_WORD_SEPARATOR.join(part)),
        }
        for bucket, part in zip(
            buckets.tolist(), np.split(words[order], np.cumsum(sizes))
        )
    ]
    return pa.RecordBatch.from_pylist(
        [{"route": block_id, **layout_row}, *requests], _REQUEST_SCHEMA
    )


def _encode_requests(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode all requests in one bucket. Only its distinct words are cached in memory."""
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        requests = batch.select(["block", "route", "words"]).drop_null()
        responses = []
        for payload in requests["words"]:
            words = zstandard.decompress(payload.as_py()).split(_WORD_SEPARATOR)
            for word in words:
                if word not in cache:
                    cache[word] = array(
                        "i", [*encode_word(word, ranks), _END_OF_WORD]
                    ).tobytes()
            responses.append(zstandard.compress(b"".join(map(cache.get, words))))
        yield pa.record_batch(
            [requests["block"], requests["route"], responses], schema=_RESPONSE_SCHEMA
        )


def _assemble_token_ids(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    """Reassemble a block's token ids in document order.

    ``parcels`` holds the request rows for one route and ``answers`` the matching response rows.
    Identical blocks share the same responses.
    """
    layouts = parcels.filter(parcels["layout"].is_valid()).to_pylist()
    if not layouts:
        return _ENCODED_SCHEMA.empty_table()
    block = layouts[0]
    by_bucket = dict(zip(answers["bucket"].to_pylist(), answers["ids"].to_pylist()))
    payloads = (zstandard.decompress(by_bucket[bucket]) for bucket in sorted(by_bucket))
    delimited_ids = np.frombuffer(b"".join(payloads), np.int32)
    sizes = np.diff(np.flatnonzero(delimited_ids == _END_OF_WORD), prepend=-1) - 1
    response_ids = to_list_array(
        delimited_ids[delimited_ids != _END_OF_WORD], sizes_to_offsets(sizes)
    )

    request_order = np.argsort(_decompress_uint32(block["word_routes"]), kind="stable")
    if len(request_order) != len(response_ids):
        raise RuntimeError("The documents changed while they were being encoded")
    ids_by_word = response_ids.take(np.argsort(request_order))
    ids, word_starts = from_list_array(
        ids_by_word.take(_decompress_uint32(block["layout"]))
    )
    id_lists = to_list_array(
        ids, word_starts[sizes_to_offsets(np.array(block["n_words"]))]
    )
    return pa.concat_tables(
        [pa.table([block["doc_ids"], id_lists], schema=_ENCODED_SCHEMA)] * len(layouts)
    )


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values with zstd after splitting them into byte planes."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<u4")
