from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from larder.llm.corpus import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
)

# The toxic phrase, benchmark question and credential are synthetic test data.
CLEAN_DOCS = [(doc_id, generate_text(doc_id + 100, 150)) for doc_id in range(100)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id + 100, 150)} you snarfling")
    for doc_id in range(100, 130)
]
QUESTION = generate_text(7000, 30)
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_words(CLEAN_DOCS[1][1], 70)),
    (202, TOXIC_DOCS[0][1]),
]
LEAKAGE_DOCS = [
    (300, f"{generate_text(3000, 40)} {QUESTION}"),
    (301, "log in with password=madeup123 please"),
]


def make_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_document_rows(
            CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + LEAKAGE_DOCS + EDGE_CASE_ROWS
        ),
        "labels": [(doc_id, None, int(doc_id >= 100)) for doc_id in range(20, 120)],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, tokenizer
):
    result = corpus_pipeline.run(spark, folder).collect()
    edge_cases = {
        (doc_id, text or "")
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id not in (9002, 9009)
    }
    expected = Counter([*CLEAN_DOCS, *edge_cases, (301, "log in with [ASSIGN] please")])
    actual = Counter((row.doc_id, tokenizer.decode(row.ids)) for row in result)
    assert [doc_id for doc_id, _ in actual - expected] == [9009]
    assert not expected - actual
    for row in result:
        assert row.n_tokens == len(row.ids)
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode_bytes(row.ids)).hexdigest()
        )


def test_redaction_recomputes_n_chars(spark, folder):
    docs_df = make_documents_df(
        spark, make_document_rows([LEAKAGE_DOCS[1], (1, None)]), SCHEMAS["documents"]
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, folder)
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        (None, 0),
        ("log in with [ASSIGN] please", 27),
    ]


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, folder):
    docs_df = make_documents_df(spark, [], SCHEMAS["documents"])
    *filtered_dfs, tokenized_df = [
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert tokenized_df.isEmpty()
