"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    bpe,
    decontamination,
    language,
    minhash,
    pii,
    secret_scan,
    shards,
    spans,
    toxicity,
    urls,
)
from larder.llm.corpus import read_table
from larder.llm.training import held_out
from larder.operators.joins import lookup_join
from larder.runtime.scratch import materialize, scratch_path

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return minhash.find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return the token count and a digest of each form."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode_with_digests(documents, bpe.Vocabulary.load()).drop("ids")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shared scratch storage as shuffled token shards; return the index."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "shards")
    return shards.write_shards(documents, bpe.Vocabulary.load(), output_dir).index(
        spark
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    predictions = language.fit(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a quarter of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = toxicity.fit(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return model.scores(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    A number at the end of the URL path is the page's document id. The page is marked bad if that
    document is labelled toxic or low quality.
    """
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = F.regexp_extract(
        urls.extract_path("url"), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("bigint")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labelled_pages = lookup_join(
        pages, materialize(labels), ["doc_id"], row_key="page_id"
    )
    return urls.classify_pages(labelled_pages, URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, starting from an empty ledger."""
    ledger = secret_scan.BlobLedger(spark, scratch_path(spark, "ledger"))
    findings = ledger.scan(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for PII."""
    findings = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, pii.SEED_KINDS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each row's span count per base kind, a digest of those spans, and all spans as text."""
    counts = [
        F.size(spans.filter_by_kinds("spans", kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(
        spans.format_spans(spans.filter_by_kinds("spans", *base_kinds)), 256
    )
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    )
