from __future__ import annotations

import hashlib
import struct
from collections import Counter

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import bpe, queries
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

EDGE_CASE_TEXTS = [
    "I'll say it's THEY'RE   three spaces\n\n\nand a tail  ",
    "<|endoftext|> is plain text here",
    "a\x1cb\x85c\xa0d e​f \x1f ",
    "aaaaaaa abababab 1234567890 ½ ٣",
]


def test_encode_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, vocabulary, tokenizer
):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    decoded_df = encoded_df.withColumn(
        "bytes", bpe.decode_token_ids(spark, "ids", vocabulary)
    )
    actual = Counter(
        (doc_id, tuple(ids), bytes(raw)) for doc_id, ids, raw in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(tokenizer.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert "ReusedExchange" in get_physical_plan(decoded_df)


def test_blocks_are_deterministic_when_recomputed_on_reordered_rows(
    spark, vocabulary, tokenizer, set_conf
):
    set_conf("spark.sql.exchange.reuse", False)
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(50)]
    random_sort_key = F.expr("reflect('java.lang.Math', 'random')")
    encoded_df = bpe.encode(
        make_documents_df(spark, rows).sortWithinPartitions(random_sort_key), vocabulary
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, tokenizer.encode_ordinary(text)) for doc_id, text in rows
    ]


def test_encode_preserves_identical_partitions(spark, vocabulary, tokenizer):
    docs_df = spark.range(0, 4, 1, 4).selectExpr(
        "7L AS doc_id", "'the same row' AS text"
    )
    expected = (7, tokenizer.encode_ordinary("the same row"))
    assert collect_sorted_rows(bpe.encode(docs_df, vocabulary)) == [expected] * 4


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [(doc_id, *compute_digests(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected


@settings(max_examples=300, deadline=None)
@given(text=st.text("ab et'sé漢🙂1\n-") | st.text(st.characters(max_codepoint=0x500)))
def test_encode_word_matches_tiktoken(text, vocabulary, tokenizer):
    words = regex.findall(vocabulary.pattern, text)
    ids = [
        token
        for word in words
        for token in bpe.encode_word(word.encode(), vocabulary.ranks)
    ]
    assert ids == tokenizer.encode_ordinary(text)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    rows = [
        (1, [valid_id]),
        (2, [valid_id, 10**6]),
        (3, [-1]),
        (4, None),
        (5, []),
        (6, [None]),
    ]
    ids_df = make_df(spark, rows, "key int, ids array<int>")
    decoded_df = ids_df.select("key", bpe.decode_token_ids(spark, "ids", vocabulary))
    assert [raw for _, raw in collect_sorted_rows(decoded_df)] == [
        b"a",
        None,
        None,
        None,
        b"",
        None,
    ]


def test_encode_handles_empty_input(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).count() == 0


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
