from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import language, queries, training
from larder.llm.kernels.ftrl import softmax
from larder.llm.kernels.terms import count_char_ngrams
from tests.compare import collect_sorted_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "ther ing oux eau ch",
    "cc": "жи ло ну ва ск",
}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    langs = list(SYLLABLES) * 40
    rows = [
        (doc_id, generate_text(doc_id, 25, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [(doc_id, text, "aa") for doc_id, text in EDGE_CASE_ROWS] + [
        (500, "no label", None)
    ]
    return language.fit(make_documents_df(spark, rows, LABELLED_SCHEMA))


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    lang_by_id = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    held_out_rows = [row for row in predictions if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == lang_by_id[row.doc_id] for row in held_out_rows]
    )
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_predict_scores_edge_cases_and_marks_text_without_letters_undetermined(
    spark, model
):
    mixed_text = f"{generate_text(1, 50, SYLLABLES['aa'])} {generate_text(2, 5000, SYLLABLES['cc'])}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 345"),
        (2, generate_text(999, 3, SYLLABLES["bb"])),
        (3, mixed_text),
    ]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    prediction_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert {prediction_by_id[doc_id] for doc_id in (9001, 9002, 9003, 9004, 1)} == {
        ("und", 0.0)
    }
    assert [prediction_by_id[doc_id][0] for doc_id in (9006, 2, 3)] == [
        "aa",
        "bb",
        "cc",
    ]


def test_l1_regularization_produces_sparse_weights(model):
    seen_mask = model.idf < model.idf.max()
    assert 0 < np.count_nonzero(model.weights) < 0.8 * model.weights[seen_mask].size


def test_model_fit_without_labels_predicts_undetermined(spark):
    empty_model = language.fit(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        empty_model.predict(make_documents_df(spark, [(1, "words")]))
    ) == [(1, "und", 0.0)]
    assert empty_model.predict(make_documents_df(spark, [])).count() == 0


def test_fit_temperature_recovers_logit_scale(spark):
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(3000, 3))
    labels = [int(rng.choice(3, p=row)) for row in softmax(logits)]
    rows = [(label, [0, 1, 2], row.tolist()) for label, row in zip(labels, logits)]
    examples_df = make_df(
        spark, rows, "label int, features array<int>, values array<float>"
    )
    assert language.fit_temperature(examples_df, 4 * np.eye(3)) == pytest.approx(
        4, rel=0.15
    )


def test_char_ngrams_are_counted_per_text():
    texts = ["Abab, ab!", "", "ba 12 é"]
    _, counts, offsets = count_char_ngrams(pa.array(texts), longest=3, bits=24)
    for text, actual in zip(
        [" abab ab ", " ", " ba é "], np.split(counts, offsets[1:-1])
    ):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(actual) == sorted(expected.values())


def test_sample_by_label_caps_each_label_and_keeps_all_rare_rows(spark):
    labels_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 4, 'rare', 'common') AS label"
    )
    sample_df = training.sample_by_label(labels_df, 200)
    assert Counter(collect_sorted_rows(sample_df, "label", "weight")) == {
        ("rare", 1.0): 4,
        ("common", 14.98): 200,
    }
