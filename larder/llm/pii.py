"""PII detection using regular expressions and bootstrapped context patterns.

Strict regexes with validity checks find *seeds*. The words around the seeds become context
patterns, such as ``call me _``. A pattern is trusted if most identifiers it matches are known to be
of one kind, and its other matches are then labelled with that kind. These in turn provide evidence
for more patterns (Agichtein and Gravano, 2000). Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm import spans
from larder.llm.corpus import select_texts, version
from larder.operators.joins import lookup_join
from larder.runtime.scratch import materialize

# Seed regexes by kind. Lookbehinds and possessive quantifiers do not change the matches; they keep
# matching time linear and avoid stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_REGEXES)
KINDS = (*SEED_KINDS, *(f"{kind}_like" for kind in SEED_KINDS))

# A candidate identifier is a run of these characters containing an indicator character not found in
# ordinary words, plus any trailing digit groups. Every seed also contains an indicator character.
_CANDIDATE_CHAR_CLASS = r"[\p{L}\p{N}._%+@()\[\]/-]"
_INDICATOR_CHAR_CLASS = r"[0-9@_\[]"
_CANDIDATE_KIND = "candidate"
_CANDIDATE_REGEX = rf"(?<!{_CANDIDATE_CHAR_CLASS})(?={_CANDIDATE_CHAR_CLASS}*?{_INDICATOR_CHAR_CLASS}){_CANDIDATE_CHAR_CLASS}++(?:(?<=[0-9)]) [0-9(]{_CANDIDATE_CHAR_CLASS}*+)*+"
_MIN_CANDIDATE_LENGTH = 6

# Context window for pattern words, in characters on each side of a mention.
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a pattern and limits on confidence propagation.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided
    by its total instance count plus one. An instance gets ``decay`` times the confidence of its best
    pattern, which limits semantic drift.
    """

    iterations: int = 3
    min_instances: int = 4
    min_confidence: float = 0.7
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``KINDS`` order, then by start.

    Seeds are the leftmost non-overlapping matches of each regex that pass validation. Spans found by
    context patterns have a kind such as ``phone_like`` and never overlap a seed.

    Null or empty text has no spans. Ids may be null or duplicated, and duplicate rows get identical
    spans. Patterns count distinct instances, so duplicate documents add no evidence. Empty input
    returns no rows.
    """
    mentions = materialize(find_mentions(docs))
    is_candidate = F.col("kind") == _CANDIDATE_KIND
    pii_values = bootstrap_pii_values(mentions, settings).select(
        "value", F.concat("kind", F.lit("_like")).alias("kind")
    )
    candidates = mentions.filter(is_candidate).drop("kind")
    inferred_mentions = lookup_join(
        candidates, pii_values, ["value"], "inner", row_key="version"
    )
    spans_by_version = materialize(
        mentions.filter(~is_candidate)
        .unionByName(inferred_mentions)
        .groupBy("version")
        .agg(
            spans.collect_spans(spans.kind_sort_key(KINDS), F.col("start")).alias(
                "spans"
            )
        )
    )
    rows = lookup_join(
        docs.select(version()), spans_by_version, ["version"], row_key="version"
    )
    return rows.select("version.doc_id", spans.coalesce_spans("spans").alias("spans"))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract seed and candidate mentions with their offsets, ``value`` and context ``patterns``."""
    regexes = {**SEED_REGEXES, _CANDIDATE_KIND: _CANDIDATE_REGEX}
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("match"),
            F.split("text", regex).alias("gaps"),
        )
        for kind, regex in regexes.items()
    ]
    matches_with_context = F.arrays_zip(
        F.slice("gaps", 1, F.size("match")).alias("before"),
        "match",
        F.slice("gaps", 2, F.size("match")).alias("after"),
    )
    matches = (
        select_texts(docs)
        .filter(F.col("text").rlike(_INDICATOR_CHAR_CLASS))
        .select(version(), "text")
        .select("version", F.inline(F.array(*match_structs)))
        .select(
            "version", "kind", F.posexplode(matches_with_context).alias("serial", "cut")
        )
        .select(
            "version",
            "kind",
            "serial",
            "cut.match",
            (F.length("cut.before") + F.length("cut.match")).alias("step"),
            _extract_context_patterns(F.col("cut.before"), F.col("cut.after")).alias(
                "patterns"
            ),
        )
        .distinct()
    )

    # Spark has no function for all match offsets, so use a running sum of gap and match lengths.
    doc_window = Window.partitionBy("version")
    match_end = F.sum("step").over(
        Window.partitionBy("version", "kind").orderBy("serial")
    )
    is_seed = F.col("kind") != _CANDIDATE_KIND
    valid_mentions = (
        matches.repartition("version")
        .withColumn("start", (match_end - F.length("match")).cast("int"))
        .withColumn("value", F.rtrim("match", F.lit(".")))
        .withColumn("end", F.col("start") + F.length("value"))
        .filter(_is_valid(F.col("kind"), F.col("value")))
    )
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid_mentions.withColumn(
            "overlaps_seed", F.coalesce(overlaps_seed, F.lit(False))
        )
        .filter(is_seed | ~F.col("overlaps_seed"))
        .select("version", "kind", "start", "end", "value", "patterns")
    )


def bootstrap_pii_values(
    mentions: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each PII ``value`` in the materialized mentions, with its ``kind`` and ``confidence``.

    Confidence propagates over the bipartite pattern-instance graph until the iteration limit is
    reached or no new values are found. Ties go to the alphabetically last kind.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    pattern_counts = materialize(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= settings.min_instances)
    )
    seeds = mentions.filter(F.col("kind") != _CANDIDATE_KIND).withColumn(
        "confidence", F.lit(1.0)
    )
    known_values = materialize(_select_best_kind(seeds))
    for _ in range(settings.iterations):
        trusted_patterns = materialize(
            _find_trusted_patterns(edges, pattern_counts, known_values, settings)
        )
        if trusted_patterns.isEmpty():
            break
        inferred = lookup_join(
            edges,
            trusted_patterns,
            ["pattern"],
            "inner",
            key_counts=pattern_counts,
            row_key="value",
        )
        inferred = inferred.withColumn(
            "confidence", F.col("confidence") * settings.decay
        )
        n_before = known_values.count()
        known_values = materialize(
            _select_best_kind(
                known_values.union(inferred.select(*known_values.columns))
            )
        )
        if known_values.count() == n_before:
            break
    return known_values


def _find_trusted_patterns(
    edges: DataFrame,
    pattern_counts: DataFrame,
    known_values: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    support = (
        lookup_join(edges, known_values, ["value"], "inner", row_key="pattern")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("n_known"), F.sum("confidence").alias("evidence"))
        .filter(F.col("n_known") >= settings.min_instances)
    )
    confidence = (F.col("evidence") / (F.col("n") + 1)).alias("confidence")
    scored = support.join(pattern_counts, "pattern").select(
        "pattern", "kind", confidence
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)


def _select_best_kind(instances: DataFrame) -> DataFrame:
    best = instances.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's patterns: the previous word, the previous two, and one on each side."""
    left = F.lower(F.right(before, F.lit(_CONTEXT_CHARS)))
    right = F.lower(F.left(after, F.lit(_CONTEXT_CHARS)))

    def extract_word(context: Column, position: int) -> Column:
        return F.try_element_at(
            F.regexp_extract_all(context, F.lit(r"\p{L}+"), 0), F.lit(position)
        )

    left_unigram = F.concat(extract_word(left, -1), F.lit(" _"))
    left_bigram = F.concat(extract_word(left, -2), F.lit(" "), left_unigram)
    both_sides = F.concat(left_unigram, F.lit(" "), extract_word(right, 1))
    return F.array_compact(F.array(left_unigram, left_bigram, both_sides))


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == _CANDIDATE_KIND, F.length(value) >= _MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
