"""Incremental secret scanning, using a ledger so that no rule scans the same content twice.

A *blob* is a text addressed by its SHA-256 digest, regardless of its paths or versions. The ledger
records the rule versions applied to each blob and their findings. Each run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path.
The ledger records offsets and kinds, never the secret values.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.llm import spans
from larder.llm.corpus import text_or_empty
from larder.llm.redaction import redact
from larder.operators.joins import lookup_join
from larder.runtime.execution import repartition_small_input
from larder.runtime.scratch import materialize
from larder.sources.versioned import VersionedFolder


class SecretRule(NamedTuple):
    """A secret detection rule. Its spans are the leftmost non-overlapping matches of ``pattern``.

    A match is dropped if its ``group`` is shorter than ``min_length``. The pattern must be valid in
    both Python and RE2, and its character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any edit forces a rescan."""
        digest = hashlib.sha256(repr(tuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"\b(?:gh[opsur]_|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"
    ),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[\w.%+-]{1,64}:[\w.%+!$*~=-]{3,128}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_FINDING_TYPE = pa.struct(
    [("rule", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
)
_LEDGER_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule:bigint,start:int,end:int>>"


class BlobLedger:
    """Scan history stored in a directory. Each run appends its results atomically.

    Input DataFrames need a ``text`` column and the ``path_cols`` that identify its location, such as
    a file name and a commit. Null text is treated as the empty blob. Paths may be null or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_dir: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.parts = VersionedFolder(spark, ledger_dir)
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the versions of its ``rules`` and their ``findings``."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            *self.parts.versions().values()
        )

    def update(self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule) pairs missing from the ledger and return how many were scanned.

        Missing pairs are identified from digests alone. Each blob is read from a single path, so
        duplicates are neither shuffled together nor scanned.
        """
        blobs = repartition_small_input(
            docs.select(
                F.xxhash64(*path_cols).alias("place"), text_or_empty().alias("text")
            )
        )
        blobs = blobs.withColumn("blob", _blob_id())
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        rule_versions = self._versions()
        pending = materialize(
            blobs.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned, "blob", "left")
            .select(
                "blob",
                "place",
                F.nvl(F.array_except(rule_versions, "seen"), rule_versions).alias(
                    "rules"
                ),
            )
            .filter(F.size("rules") > 0)
        )
        (n_pairs,) = pending.agg(F.sum(F.size("rules"))).first()
        if not n_pairs:
            return 0

        rules = self.rules

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_scan_batch(batch, rules) for batch in batches)

        blobs_to_scan = lookup_join(
            blobs, pending, ["blob", "place"], "inner", row_key="place"
        )
        self.parts.write(
            blobs_to_scan.mapInArrow(scan_partition, _LEDGER_SCHEMA).distinct()
        )
        return n_pairs

    def findings(self) -> DataFrame:
        """Return each ``blob`` matched by the current rules, with ``spans`` sorted by start, then rule."""
        matches = self.entries().select("blob", F.inline("findings")).distinct()
        ranked = matches.withColumn(
            "rank", F.array_position(self._versions(), F.col("rule"))
        )
        kinds = constant_array((rule.kind for rule in self.rules), "string")
        return (
            ranked.filter("rank > 0")
            .withColumn("kind", F.get(kinds, (F.col("rank") - 1).cast("int")))
            .groupBy("blob")
            .agg(spans.collect_spans(F.col("start"), F.col("rank")).alias("spans"))
        )

    def scan(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the path columns and ``spans`` of each row.

        Null or empty text has no spans. Duplicate rows are preserved, each with its spans. Empty
        input returns no rows and leaves the ledger unchanged.
        """
        self.update(docs, path_cols)
        rows = docs.select(F.struct(*path_cols).alias("path"), _blob_id().alias("blob"))
        rows_with_spans = lookup_join(
            rows, materialize(self.findings()), ["blob"], row_key="path"
        )
        return rows_with_spans.select(
            "path.*", spans.coalesce_spans("spans").alias("spans")
        )

    def redact(
        self, docs: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return ``docs`` with each secret in ``text`` replaced by its kind.

        Texts without secrets, including nulls, are left unchanged and are not sent to the Python UDF.
        """
        self.update(docs, path_cols)
        rows = docs.select(
            F.struct("*").alias("row"),
            F.xxhash64(*path_cols).alias("place"),
            _blob_id().alias("blob"),
        )
        rows_with_spans = lookup_join(
            rows, materialize(self.findings()), ["blob"], row_key="place"
        )
        text_to_redact = F.when(F.col("spans").isNotNull(), F.col("row.text"))
        text = F.coalesce(redact(text_to_redact, "spans"), "row.text")
        return rows_with_spans.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _versions(self) -> Column:
        return constant_array((rule.version for rule in self.rules), "bigint")


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[SecretRule]) -> pa.RecordBatch:
    """Apply each text's pending rules, prefiltering with RE2 because most texts have no match."""
    findings = [[] for _ in range(batch.num_rows)]
    parent_indices = pc.list_parent_indices(batch["rules"])
    versions = batch["rules"].flatten()
    for rule in rules:
        row_indices = parent_indices.filter(pc.equal(versions, rule.version))
        texts = (
            batch["text"]
            if len(row_indices) == batch.num_rows
            else batch["text"].take(row_indices)
        )
        pattern = re.compile(rule.pattern, re.ASCII)
        version = rule.version
        for row_index in row_indices.filter(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            findings[row_index] += [
                (version, *match.span())
                for match in pattern.finditer(batch["text"][row_index].as_py())
                if len(match[rule.group] or "") >= rule.min_length
            ]
    findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
    return pa.record_batch(
        {"blob": batch["blob"], "rules": batch["rules"], "findings": findings_array}
    )
