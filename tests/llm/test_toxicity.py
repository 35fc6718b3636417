from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries, toxicity
from larder.llm.kernels import factorization
from larder.llm.kernels.terms import hash_words_and_stems
from tests.compare import collect_sorted_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic XOR data: each insult is toxic only when paired with one of the two groups. Every word
# is equally common in toxic and non-toxic texts, so the classes are not linearly separable.
TOXIC_PAIRS = {("slimy", "elves"), ("dim", "gnomes")}


def make_labelled_comment(doc_id: int) -> tuple[str, int]:
    rng = random.Random(doc_id)
    pair = rng.choice(["slimy", "dim"]), rng.choice(["elves", "gnomes"])
    return (
        f"{generate_text(doc_id, 6)} {pair[0]} {generate_text(-doc_id, 3)} {pair[1]}",
        int(pair in TOXIC_PAIRS),
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (doc_id, make_labelled_comment(doc_id)[0]) for doc_id in range(600)
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, make_labelled_comment(doc_id)[1]) for doc_id in range(600)]
    labels += [
        (9001, 0),
        (9008, 0),
        (9008, 0),
        (9009, 1),
        (9009, 0),
        (None, 1),
        (9002, None),
    ]
    return toxicity.fit(
        make_documents_df(spark, rows),
        make_df(spark, [*labels, (77777, 1)], LABEL_SCHEMA),
    )


def test_learns_pairwise_word_interactions(spark, model):
    holdout_ids = range(1000, 1100)
    scores_df = model.scores(
        make_documents_df(
            spark,
            [(doc_id, make_labelled_comment(doc_id)[0]) for doc_id in holdout_ids],
        )
    )
    predictions = [
        int(score >= toxicity.THRESHOLD)
        for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ]
    assert predictions == [make_labelled_comment(doc_id)[1] for doc_id in holdout_ids]


def test_scores_edge_cases_and_drops_only_toxic_versions(spark, model):
    long_toxic_row = (9009, f"{generate_text(5, 30_000, 'zu xo')} Slimy ELVES")
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, long_toxic_row, (None, "dim gnomes")]
    )
    scores = collect_sorted_rows(model.scores(docs_df), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 2
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]

    filtered_df = model.drop_toxic(docs_df, threshold=0.75)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(filtered_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )


def test_detects_unseen_inflections_by_stem(spark):
    # Synthetic data: inflections of an invented insult, each occurring only once.
    def make_text(doc_id: int) -> str:
        return generate_text(doc_id, 8) + (
            f" grumbl{doc_id}" if doc_id % 4 == 0 else ""
        )

    train_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(240)]
    )
    filtered_df = toxicity.fit(
        docs_df, make_df(spark, train_labels, LABEL_SCHEMA)
    ).drop_toxic(docs_df.filter("doc_id >= 200"))
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(200, 240) if doc_id % 4
    ]


def test_hashes_match_only_for_equal_words_or_stems():
    texts = ["", "Rude rudest RUDE rud", "!", "été étés étésianwinds x"]
    hashes, offsets = hash_words_and_stems(pa.array(texts), range(4, 7))
    expected = [
        [
            term
            for word in text.lower().replace("!", "").split()
            for term in [
                *(f"{word[:size]}-" for size in range(4, 7) if size <= len(word)),
                word,
            ]
        ]
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    terms = sum(expected, [])
    assert len(set(zip(terms, hashes))) == len(set(terms)) == len(set(hashes))


def test_model_fit_without_labels_drops_no_rows(spark):
    empty_model = toxicity.fit(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert empty_model.drop_toxic(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)
    assert empty_model.scores(make_documents_df(spark, [])).count() == 0


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.8
    assert confusion[0, 1] / (confusion[0, 1] + confusion[0, 0]) < 0.02


def test_logit_sums_bias_linear_and_pairwise_terms():
    parameters = np.random.default_rng(1).normal(size=(7, 4))
    terms = [0, 2, 3, 5]
    interaction_sum = sum(
        parameters[a, 1:] @ parameters[b, 1:] for a, b in combinations(terms, 2)
    )
    expected = [
        parameters[-1, 0],
        parameters[-1, 0] + parameters[terms, 0].sum() + interaction_sum,
    ]
    actual = factorization.compute_logits(
        parameters, np.array(terms), np.array([0, 0, 4])
    )
    assert actual == pytest.approx(expected)
