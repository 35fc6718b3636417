"""Write token ids to pre-shuffled binary training shards.

Documents are tokenized, terminated with a separator and packed into fixed-length sequences. A keyed
permutation assigns every sequence a global *slot*, and each range of slots is written as one shard
of little-endian integers. All sequences have the same byte size, so a trainer reads the shards
sequentially and can resume at any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm import corpus
from larder.llm.bpe import SPLIT_PATTERN, Vocabulary
from larder.llm.kernels.batches import sizes_to_offsets
from larder.llm.kernels.feistel import FeistelPermutation
from larder.llm.kernels.pieces import PIECE_SEPARATOR, PieceEncoder
from larder.sources import files
from larder.sources.versioned import VersionedFolder

_MANIFEST_FILE = "manifest.json"
_INDEX_DIR = "index"

# Shards are written in multiple passes so that only one pass's shuffle data is on disk at a time.
_NUM_WRITE_PASSES = 3

_SEQUENCE_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("serial", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("tokens", pa.binary()),
    ]
)
_SLOTTED_SCHEMA = (
    "slot bigint, sequence bigint, n_tokens bigint, doc_ids array<bigint>, shard int"
)
_INDEX_SCHEMA = f"{_SLOTTED_SCHEMA}, byte_offset bigint, sha256 string"


@dataclass(frozen=True)
class ShardSettings:
    """Output layout settings. Change ``key`` for a different shuffle order, e.g. per epoch."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-0"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read a set of shards. ``separator`` is also the padding token."""

    sequence_length: int
    sequences_per_shard: int
    key: str
    n_sequences: int
    dtype: str
    separator: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence id to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


@dataclass(frozen=True)
class TrainingShards:
    """A complete set of shards at ``path``."""

    path: str
    manifest: Manifest

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index: one row per ``slot`` with its location, checksum and document ids.

        ``sequence`` is the id before shuffling, and ``n_tokens`` is the length without padding.
        """
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/{_INDEX_DIR}")

    def sequences(self, start_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield the token ids of each sequence in slot order, starting at ``start_slot``."""
        if start_slot < 0:
            raise ValueError(f"There is no slot {start_slot}")
        start_shard, slot_offset = divmod(start_slot, self.manifest.sequences_per_shard)
        for shard_id in range(start_shard, self.manifest.n_shards):
            file_system, shard_path = self.locate(shard_id)
            with file_system.open_input_file(shard_path) as shard_file:
                shard_file.seek(
                    min(slot_offset * self.manifest.stride, shard_file.size())
                )
                while record := shard_file.read(self.manifest.stride):
                    yield np.frombuffer(record, self.manifest.dtype)
            slot_offset = 0

    def locate(self, shard_id: int) -> tuple[FileSystem, str]:
        """Return the file system and path of a shard."""
        uri = quote(self.path.replace("s3a://", "s3://", 1), safe=":/@")
        return FileSystem.from_uri(f"{uri}/shard-{shard_id:08d}.bin")


def load_latest_shards(spark: SparkSession, folder: str) -> TrainingShards:
    """Load the latest complete set of shards that ``write_shards`` wrote to ``folder``."""
    path = VersionedFolder(spark, folder).latest()
    manifest = json.loads(files.read_text(spark, f"{path}/{_MANIFEST_FILE}"))
    return TrainingShards(path, Manifest(**manifest))


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    settings: ShardSettings = ShardSettings(),
) -> TrainingShards:
    """Write all texts as a new shard version in ``folder``, which must be accessible to executors.

    The output depends only on the rows and the settings, not on row order or partitioning. A null
    or empty text adds only a separator, duplicate rows are kept, and ids may be null. Empty input
    produces a manifest and no shards.
    """
    spark = docs.sparkSession
    separator = vocabulary.size
    dtype = "<u2" if separator < 2**16 else "<u4"
    sequences, n_blocks = _packed(docs, vocabulary, dtype, settings.sequence_length)

    # The driver collects only one count per block of several megabytes.
    block_counts = sequences.groupBy("block").count().toArrow()
    block_sizes = np.zeros(n_blocks, np.int64)
    block_sizes[block_counts["block"].to_numpy()] = block_counts["count"].to_numpy()
    block_offsets = spark.sparkContext.broadcast(sizes_to_offsets(block_sizes))
    manifest = Manifest(
        **asdict(settings),
        n_sequences=int(block_sizes.sum()),
        dtype=dtype,
        separator=separator,
    )

    # Run at least one pass so that an empty index is written when there are no sequences.
    shard_ids = range(max(1, manifest.n_shards))
    pass_size = math.ceil(len(shard_ids) / _NUM_WRITE_PASSES)
    with VersionedFolder(spark, folder).publish() as path, corpus.releasing_shuffles(
        spark
    ):
        shards = TrainingShards(path, manifest)
        files.create_text(
            spark, f"{path}/{_MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        for start in shard_ids[::pass_size]:
            _write_shard_range(
                sequences, block_offsets, shards, shard_ids[start : start + pass_size]
            )
    return shards


def _write_shard_range(
    sequences: DataFrame,
    block_offsets: Broadcast,
    shards: TrainingShards,
    shard_range: range,
) -> None:
    """Write the shards in ``shard_range`` and append their slots to the index."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _assign_slots(
                batch, block_offsets.value, shards.manifest, shard_range
            )

    def write(rows: pa.Table) -> pa.Table:
        return _write_shard(rows, shards)

    with_slots = sequences.mapInArrow(assign_slots, f"{_SLOTTED_SCHEMA}, tokens binary")
    # Slots are contiguous, so the range partition bounds are known without sampling.
    with_partition_id = with_slots.withColumn(
        "range", F.col("shard") - shard_range.start
    )
    grouped = with_partition_id.repartitionById(len(shard_range), "range").groupBy(
        "range"
    )
    grouped.applyInArrow(write, _INDEX_SCHEMA).write.parquet(
        f"{shards.path}/{_INDEX_DIR}", mode="append"
    )


def _packed(
    docs: DataFrame, vocabulary: Vocabulary, dtype: str, seq_len: int
) -> tuple[DataFrame, int]:
    """Tokenize and pack documents, returning the materialized sequences and the block count.

    Only the last sequence of each block is padded.
    """
    rows = docs.select(corpus.version(), corpus.text_or_empty().alias("text"))
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = corpus.estimate_block_count(n_bytes or 0, n_rows)
    separator = vocabulary.size
    pattern = vocabulary.pattern
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        tiktoken.Encoding(
            "shards",
            pat_str=pattern,
            mergeable_ranks=dict(vocabulary.ranks),
            special_tokens={PIECE_SEPARATOR: separator},
        )
    )
    piece_encoder = PieceEncoder()

    def encode(texts: pa.Array) -> list[np.ndarray]:
        # Splitting a text at spaces is only known to be safe with the standard pattern.
        if pattern == SPLIT_PATTERN:
            return piece_encoder.encode(texts, tokenizer.value)
        encode_text = tokenizer.value.encode_to_numpy
        return [encode_text(text, disallowed_special=()) for text in texts.to_pylist()]

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        encoded = encode(block["text"].combine_chunks())
        doc_tokens = [np.append(ids, separator).astype(dtype) for ids in encoded]
        return _split_into_sequences(block, doc_tokens, seq_len)

    block_id = F.pmod(F.xxhash64("version"), F.lit(n_blocks)).alias("block")
    blocks = rows.select(block_id, "version.*", "text").groupBy("block")
    sequences = blocks.applyInArrow(pack_block, from_arrow_schema(_SEQUENCE_SCHEMA))
    return corpus.materialize_and_release(sequences), n_blocks


def _split_into_sequences(
    block: pa.Table, doc_tokens: list[np.ndarray], seq_len: int
) -> pa.Table:
    tokens = np.concatenate(doc_tokens)
    starts = np.arange(0, len(tokens), seq_len)
    ends = np.minimum(starts + seq_len, len(tokens))
    padded = np.pad(tokens, (0, -len(tokens) % seq_len), "edge").reshape(-1, seq_len)

    doc_ids = block["doc_id"].to_pylist()
    offsets = sizes_to_offsets(np.fromiter(map(len, doc_tokens), np.int64))
    doc_ranges = zip(
        np.searchsorted(offsets, starts, "right") - 1, np.searchsorted(offsets, ends)
    )
    columns = {
        "block": np.full(len(starts), block["block"][0].as_py()),
        "serial": np.arange(len(starts)),
        "n_tokens": ends - starts,
        "doc_ids": [doc_ids[start:end] for start, end in doc_ranges],
        "tokens": [sequence.tobytes() for sequence in padded],
    }
    return pa.table(columns, schema=_SEQUENCE_SCHEMA)


def _assign_slots(
    batch: pa.RecordBatch,
    block_offsets: np.ndarray,
    manifest: Manifest,
    shard_range: range,
) -> pa.RecordBatch:
    """Assign slots and return the sequences that fall in ``shard_range``.

    Tokens are compressed with zstd for a better ratio than shuffle compression gives.
    """
    sequence_ids = block_offsets[batch["block"].to_numpy()] + batch["serial"].to_numpy()
    slots = manifest.order.forward(sequence_ids)
    shard_ids = (slots // manifest.sequences_per_shard).astype(np.int32)
    in_range = (shard_range.start <= shard_ids) & (shard_ids < shard_range.stop)
    selected = batch.filter(in_range)
    compress = zstandard.ZstdCompressor().compress
    return pa.record_batch(
        {
            "slot": slots[in_range],
            "sequence": sequence_ids[in_range],
            "n_tokens": selected["n_tokens"],
            "doc_ids": selected["doc_ids"],
            "shard": shard_ids[in_range],
            "tokens": pa.array(
                (compress(ids.as_py()) for ids in selected["tokens"]), pa.binary()
            ),
        }
    )


def _write_shard(rows: pa.Table, shards: TrainingShards) -> pa.Table:
    """Write one shard and return its index rows.

    The file is written to a temporary path and renamed when complete. Task retries are idempotent.
    """
    rows = rows.sort_by("slot")
    file_system, shard_path = shards.locate(rows["shard"][0].as_py())
    temp_path = f"{shard_path}.{uuid.uuid4().hex}.partial"
    decompress = zstandard.ZstdDecompressor().decompress
    digests = []
    with file_system.open_output_stream(temp_path, buffer_size=2**20) as out:
        for compressed in rows["tokens"]:
            record = decompress(compressed.as_py())
            out.write(record)
            digests.append(hashlib.sha256(record).hexdigest())
    file_system.move(temp_path, shard_path)
    offsets = pa.array(np.arange(rows.num_rows) * shards.manifest.stride)
    index = rows.drop_columns(["tokens", "range"]).append_column("byte_offset", offsets)
    return index.append_column("sha256", pa.array(digests))
