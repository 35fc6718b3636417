"""Toxicity scoring with a factorization machine over hashed words and their stems.

In addition to a weight per term, the model has latent factors that capture pairwise interactions.
It can therefore learn that an insult combined with the mention of a group is toxic, even if each is
harmless alone. A text is represented as a set of terms, so its length does not dilute toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import corpus, training
from larder.llm.kernels.batches import (
    from_list_array,
    run_length_encode,
    iter_text_chunks,
    to_list_array,
)
from larder.llm.kernels.factorization import Trainer, compute_logits, sigmoid
from larder.llm.kernels.terms import hash_words_and_stems
from larder.runtime.execution import repartition_small_input
from larder.runtime.scratch import materialize

THRESHOLD = 0.3

# Word prefixes of these lengths are also terms, so that inflected forms share features.
_STEM_LENGTHS = range(4, 9)

# Term counts are pre-aggregated over chunks of this size before being returned to Spark.
_COUNT_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for sampling, feature selection and training.

    ``rows_per_label`` caps the sample size of each class. The features are the ``telling_terms``
    hashes most associated with the label, provided their likelihood-ratio statistic reaches
    ``min_evidence``, plus the ``common_terms`` most frequent, which may matter only in pairs.
    """

    rows_per_label: int = 12_000
    telling_terms: int = 20_000
    min_evidence: float = 12.0
    common_terms: int = 128
    passes: int = 3
    trainer: Trainer = Trainer()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes in ``terms`` and their rows in ``parameters``."""

    terms: np.ndarray
    parameters: np.ndarray

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``version`` and toxicity probability ``score``.

        The score depends only on the text. A null or empty text scores like one with no known
        words. Duplicate rows and null ids are scored normally, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.terms, self.parameters)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, parameters = broadcast_model.value
            for chunk in iter_text_chunks(batches):
                probs = sigmoid(
                    compute_logits(
                        parameters, *_lookup_term_indices(chunk["text"], terms)
                    )
                )
                yield chunk.drop_columns("text").append_column("score", pa.array(probs))

        texts = corpus.select_texts(docs, corpus.version())
        return texts.mapInArrow(
            score_batches, texts.drop("text").schema.add("score", "double")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        toxic = self.scores(docs).filter(F.col("score") >= threshold)
        return corpus.exclude_rejected(docs, materialize(toxic))


def fit(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, including null, are ignored. A text with both labels counts once for each.
    With no toxic examples every text scores near 0, so nothing is rejected without evidence.
    """
    valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
    valid_labels = valid_labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    matched = valid_labels.distinct().join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ids = training.sample_by_label(materialize(matched), settings.rows_per_label)
    sample = repartition_small_input(
        materialize(training.get_sampled_texts(texts, ids)), "key"
    )

    agg_exprs = [
        F.count("*"),
        F.sum("label"),
        F.expr("sum(weight * label) / sum(weight)"),
    ]
    n_texts, n_toxic, toxic_rate = sample.agg(*agg_exprs).first()
    terms = _select_terms(sample, n_toxic or 0, n_texts - (n_toxic or 0), settings)
    trainer = settings.trainer

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            term_sets = to_list_array(*_lookup_term_indices(chunk["text"], terms))
            yield chunk.drop_columns("text").append_column("terms", term_sets)

    def train_epoch(parameters: np.ndarray, rows: pa.Table, epoch: int) -> np.ndarray:
        targets = rows["label"].to_numpy(), rows["weight"].to_numpy()
        fraction = rows.num_rows / n_texts
        return trainer.learn(
            parameters, *from_list_array(rows["terms"]), *targets, fraction, epoch
        )

    examples = sample.mapInArrow(
        featurize, "label int, weight double, key bigint, terms array<long>"
    )
    initial_params = trainer.start(len(terms), min(max(toxic_rate or 0, 0.001), 0.999))
    fitted = training.fit_by_parameter_mixing(
        materialize(examples), initial_params, train_epoch, settings.passes
    )
    return ToxicityModel(terms, fitted)


def _select_terms(
    sample: DataFrame, n_toxic: int, n_harmless: int, settings: ToxicitySettings
) -> np.ndarray:
    doc_freqs = materialize(
        sample.mapInArrow(
            _count_doc_frequencies, "term bigint, toxic bigint, harmless bigint"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .filter("toxic + harmless > 1")
    )
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    ll_present = _log_likelihood(toxic, harmless)
    ll_absent = _log_likelihood(n_toxic - toxic, n_harmless - harmless)
    g_stat = 2 * (
        ll_present + ll_absent - _log_likelihood(F.lit(n_toxic), F.lit(n_harmless))
    )
    predictive = doc_freqs.filter(g_stat >= settings.min_evidence).orderBy(
        F.desc(g_stat), "term"
    )
    frequent = doc_freqs.orderBy(F.desc(toxic + harmless), "term")
    selected = predictive.limit(settings.telling_terms).union(
        frequent.limit(settings.common_terms)
    )
    return np.unique(selected.toArrow()["term"].to_numpy().view(np.uint64))


def _log_likelihood(n_positive: Column, n_negative: Column) -> Column:
    """Return the Bernoulli log likelihood of the counts under their empirical frequencies."""

    def x_log_x(count: Column) -> Column:
        return count * F.coalesce(F.log(count), F.lit(0.0))

    return x_log_x(n_positive) + x_log_x(n_negative) - x_log_x(n_positive + n_negative)


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the toxic and harmless texts that contain each term."""
    for chunk in iter_text_chunks(batches, _COUNT_CHUNK_BYTES):
        hashes, offsets = hash_words_and_stems(chunk["text"], _STEM_LENGTHS)
        term_sets = [
            run_length_encode(np.sort(doc))[0]
            for doc in np.split(hashes, offsets[1:-1])
        ]
        labels = chunk["label"].to_pylist()
        for label in set(labels):
            label_terms = np.concatenate(
                [terms for terms, y in zip(term_sets, labels) if y == label]
            )
            terms, counts = run_length_encode(np.sort(label_terms).view(np.int64))
            columns = {
                "term": terms,
                "toxic": counts * label,
                "harmless": counts * (1 - label),
            }
            yield pa.record_batch(columns)


def _lookup_term_indices(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct indices into ``terms`` as a flat array, plus per-text offsets."""
    hashes, offsets = hash_words_and_stems(texts, _STEM_LENGTHS)
    indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    base_keys = np.arange(len(texts) + 1) * (len(terms) + 1)
    keys = (np.repeat(base_keys[:-1], np.diff(offsets)) + indices)[indices >= 0]
    distinct_keys, _ = run_length_encode(np.sort(keys))
    return distinct_keys % (len(terms) + 1), np.searchsorted(distinct_keys, base_keys)
