from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries, shards
from larder.llm.kernels.feistel import FeistelPermutation
from larder.llm.kernels.pieces import PIECE_SEPARATOR, PieceEncoder
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, read_stored_rows

SETTINGS = shards.ShardSettings(sequence_length=128, sequences_per_shard=300)

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    " ",
    "  ",
    "<",
    ">",
    PIECE_SEPARATOR,
    "'s",
    "'",
    "word",
    "é",
    "«",
    "…",
    "語",
    "7",
    "\0",
]
FRAGMENT = (
    st.sampled_from(FRAGMENTS) | st.sampled_from(WHITE_SPACE) | st.just(" ") | st.text()
)


@pytest.fixture(scope="module")
def piece_tokenizer(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces",
        pat_str=vocabulary.pattern,
        mergeable_ranks=dict(vocabulary.ranks),
        special_tokens={PIECE_SEPARATOR: vocabulary.size},
    )


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory) -> shards.TrainingShards:
    output_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    shards.write_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), vocabulary, output_dir, SETTINGS
    )
    return shards.load_latest_shards(spark, output_dir)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_decorrelates_indices_and_depends_on_key():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key).forward(indices)
        for key in ("one", "other")
    )
    correlations = np.corrcoef(
        [indices, permuted_a, permuted_b, np.roll(permuted_a, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    with pytest.raises(ValueError, match="are permuted"):
        FeistelPermutation(5, "key").forward(np.array([5]))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(FRAGMENT, max_size=30).map("".join), max_size=5),
    st.integers(0, 5000),
)
def test_piece_encoder_matches_full_text_encoding(
    piece_tokenizer, tokenizer, texts, cache_bytes
):
    encoder = PieceEncoder(cache_bytes)
    for batch in (texts[:2], texts, texts[::-1]):
        actual = encoder.encode(pa.array(batch, pa.string()), piece_tokenizer)
        assert [ids.tolist() for ids in actual] == list(
            map(tokenizer.encode_ordinary, batch)
        )


def test_custom_split_pattern_can_span_spaces(spark, vocabulary, tmp_path):
    ranks = {**vocabulary.ranks, b"as one < >": vocabulary.size}
    line_vocabulary = replace(vocabulary, ranks=ranks, pattern=r"[^\n]+|\n")
    training_shards = shards.write_shards(
        make_documents_df(spark, [(1, "as one < >")]), line_vocabulary, str(tmp_path)
    )
    assert next(training_shards.sequences())[:2].tolist() == [
        vocabulary.size,
        line_vocabulary.size,
    ]


def test_shards_contain_each_edge_case_row_exactly_once(written, tokenizer):
    manifest = written.manifest
    sequences_by_slot = np.array(list(written.sequences()))
    token_stream = sequences_by_slot[
        manifest.order.forward(np.arange(manifest.n_sequences))
    ].ravel()
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == manifest.separator) + 1
    )
    texts = [tokenizer.decode(ids[:-1].tolist()) for ids in encoded_docs]
    assert Counter(texts[: len(EDGE_CASE_ROWS)]) == Counter(
        text or "" for _, text in EDGE_CASE_ROWS
    )
    assert not any(texts[len(EDGE_CASE_ROWS) :])


def test_index_maps_each_slot_to_shard_and_byte_offset(spark, written):
    shard_contents = [
        Path(written.locate(n)[1]).read_bytes()
        for n in range(written.manifest.n_shards)
    ]
    assert {len(content) for content in shard_contents[:-1]} == {300 * 128 * 2}
    index = written.index(spark).orderBy("slot").collect()
    assert [row.slot for row in index] == list(range(written.manifest.n_sequences))
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    }
    for row in index:
        record = shard_contents[row.shard][row.byte_offset :][: written.manifest.stride]
        assert hashlib.sha256(record).hexdigest() == row.sha256


@pytest.mark.parametrize("slot", [1, 299, 300, 601, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    assert np.array_equal(
        list(written.sequences(slot)), list(written.sequences())[slot:]
    )


def test_different_key_reorders_same_sequences_regardless_of_partitioning(
    spark, vocabulary, written, tmp_path
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[::-1]).repartition(3)
    reshuffled = shards.write_shards(
        docs_df, vocabulary, str(tmp_path), replace(SETTINGS, key="epoch-1")
    )
    first, second = (
        [ids.tobytes() for ids in dataset.sequences()]
        for dataset in (written, reshuffled)
    )
    assert first != second
    assert sorted(first) == sorted(second)


def test_write_shards_handles_empty_input(spark, vocabulary, tmp_path):
    empty_shards = shards.write_shards(
        make_documents_df(spark, []), vocabulary, str(tmp_path)
    )
    assert list(empty_shards.sequences()) == empty_shards.index(spark).collect() == []


def test_training_order_covers_all_tokens_in_sample_data(spark, sample_dir, tokenizer):
    texts = read_stored_rows(sample_dir, "documents", "text")
    expected = sum(len(tokenizer.encode_ordinary(text or "")) + 1 for (text,) in texts)
    assert (
        sum(row.n_tokens for row in queries.training_order(spark, sample_dir).collect())
        == expected
    )
