"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are then fitted with FTRL on
a bounded sample, part of which is held out to calibrate the model's confidence by temperature
scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus, training
from larder.llm.kernels.batches import (
    from_list_array,
    segment_sums,
    iter_text_chunks,
    to_list_array,
)
from larder.llm.kernels.ftrl import Ftrl, softmax
from larder.llm.kernels.terms import count_char_ngrams
from larder.runtime.scratch import materialize

UNDETERMINED = "und"

# One in this many sampled texts is held out for calibration.
_CALIBRATION_SHARE = 6
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)

_EXAMPLE_SCHEMA = "key bigint, label int, features array<int>, values array<float>"


@dataclass(frozen=True)
class LanguageSettings:
    """Feature and training settings. The model has ``2^hash_bits`` weights per language.

    ``rows_per_language`` caps the size of the training sample.
    """

    longest_ngram: int = 3
    hash_bits: int = 17
    rows_per_language: int = 3000
    passes: int = 3
    optimizer: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier, with a column of ``weights`` for each of its ``languages``."""

    settings: LanguageSettings
    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        training set was empty. Ties are broken alphabetically. Duplicate rows and null ids are
        scored like any others, and empty input returns no rows.
        """
        broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights)
        )
        settings = self.settings
        temperature = self.temperature
        labels = pa.array([*self.languages, UNDETERMINED])

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            idf, weights = broadcast_arrays.value
            for chunk in iter_text_chunks(batches):
                preds = np.full(chunk.num_rows, len(labels) - 1)
                scores = np.zeros(chunk.num_rows)
                if len(labels) > 1:
                    logits = _compute_logits(
                        weights, *_compute_tfidf_vectors(chunk["text"], idf, settings)
                    )
                    probs = softmax(logits / temperature)
                    has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
                    preds[has_letter], scores[has_letter] = (
                        probs.argmax(1)[has_letter],
                        probs.max(1)[has_letter],
                    )
                columns = [chunk["doc_id"], labels.take(preds), pa.array(scores)]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

        texts = corpus.select_texts(docs).withColumn(
            "has_letter", F.col("text").rlike(r"\p{L}")
        )
        return texts.mapInArrow(
            classify, "doc_id bigint, lang_pred string, score double"
        )


def fit(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier on the rows with non-null ``text`` and ``lang``."""
    valid_docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    # Sample by version so that null or duplicate ids are handled safely.
    labelled = valid_docs.select(
        F.xxhash64(corpus.version()).alias("doc_id"),
        "text",
        F.col("lang").alias("label"),
    )
    idf = _compute_idf(corpus.select_texts(valid_docs), settings)
    sample = training.sample_by_label(
        materialize(labelled.drop("text")), settings.rows_per_language
    )
    languages = sorted(
        label for (label,) in sample.select("label").distinct().collect()
    )
    examples = materialize(
        _build_examples(
            training.get_sampled_texts(labelled, sample), languages, idf, settings
        )
    )

    def update_state(state: np.ndarray, rows: pa.Table, _: int) -> np.ndarray:
        return settings.optimizer.learn(
            state, *_unpack_examples(rows), rows["label"].to_numpy()
        )

    # Skip calibration on small samples: training needs every row, and the estimate would be noise.
    can_calibrate = examples.count() >= 10 * _CALIBRATION_SHARE
    is_holdout = F.lit(can_calibrate) & (F.pmod("key", F.lit(_CALIBRATION_SHARE)) == 0)
    state = np.zeros((2, len(idf), len(languages)), np.float32)
    state = training.fit_by_parameter_mixing(
        examples.filter(~is_holdout), state, update_state, settings.passes
    )
    model = LanguageModel(settings, languages, idf, settings.optimizer.weights(*state))
    if not can_calibrate:
        return model
    return replace(
        model, temperature=fit_temperature(examples.filter(is_holdout), model.weights)
    )


def fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples.

    Labels are smoothed by one pseudo-count, as in Platt scaling. Otherwise a sample with no
    misclassifications would drive the temperature toward zero.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    smoothing = 1 / (examples.count() + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _compute_logits(broadcast_weights.value, *_unpack_examples(batch))
            logits -= logits.max(axis=1, keepdims=True)
            label_logits = logits[np.arange(len(logits)), batch["label"].to_numpy()]
            target = (1 - smoothing) * label_logits + smoothing * logits.mean(axis=1)
            loss = [
                (np.log(np.exp(logits / t).sum(1)) - target / t).sum()
                for t in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    grouped = examples.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    total_losses = grouped.agg(F.round(F.sum("loss"), 9).alias("loss"))
    best = total_losses.orderBy("loss", F.abs(F.log("temperature"))).first()
    return best.temperature if best else 1.0


def _compute_idf(texts: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute ``1 + ln((1 + N) / (1 + df))`` per bucket, pre-aggregating counts in each partition."""
    n_buckets = 1 << settings.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last bucket holds the document count.
        doc_freqs = np.zeros(n_buckets + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            buckets, _, _ = count_char_ngrams(
                chunk["text"], settings.longest_ngram, settings.hash_bits
            )
            doc_freqs[:-1] += np.bincount(buckets, minlength=n_buckets)
            doc_freqs[-1] += chunk.num_rows
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"bucket": nonzero, "n": doc_freqs[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(n_buckets + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _build_examples(
    sample: DataFrame,
    languages: Sequence[str],
    idf: np.ndarray,
    settings: LanguageSettings,
) -> DataFrame:
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features, values, offsets = _compute_tfidf_vectors(
                chunk["text"], broadcast_idf.value, settings
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "label": pc.index_in(
                        chunk["label"], pa.array(languages, pa.string())
                    ),
                    "features": to_list_array(features, offsets),
                    "values": to_list_array(values, offsets),
                }
            )

    return sample.mapInArrow(vectorize, _EXAMPLE_SCHEMA)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalized TF-IDF vectors with sublinear term frequency."""
    features, counts, offsets = count_char_ngrams(
        texts, settings.longest_ngram, settings.hash_bits
    )
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(segment_sums(values * values, offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _unpack_examples(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, offsets = from_list_array(examples["features"])
    return features, from_list_array(examples["values"])[0], offsets


def _compute_logits(
    weights: np.ndarray, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    row_slices = map(slice, offsets, offsets[1:])
    return np.array(
        [values[row] @ weights.take(features[row], 0) for row in row_slices], np.float64
    )
