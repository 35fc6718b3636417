"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Texts are normalized to templates in which those three token types are typed placeholders (slots).
Sliding windows over the templates are hashed and joined. Windows that match at the same offset form
an alignment, which counts only if its slots were substituted consistently: if the question mentions
Tom twice, the document must not have Ann and then Bob. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import select_texts, version, text_or_empty, exclude_rejected
from larder.operators.joins import lookup_join, union_all
from larder.runtime.scratch import materialize

# English words that are treated as number slots.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, temperature, data and money.
UNITS = (
    """mm cm km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit kelvin kb mb gb tb byte bytes
    % percent $ € £ ¥ cent cents dollar dollars euro euros yen""".split()
)

# Common English sentence openers, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can did do does each
    every find for from given he her his how i if in is it its of on she so suppose that the their
    then there these they this to was we what when where which while who why with you""".split()

# Matches a word, a number, or a single-character word, as in Chinese and Japanese.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\x{3040}-\x{9fff}]]++"
    r"|\p{N}++(?:[.,]\p{N}++)*+"
    r"|[\p{Sc}%°\x{3040}-\x{9fff}]"
)

# A token is encoded as an integer: the hash of its lowercased text, with its type in the low bits.
_WORD, _NAME, _NUMBER, _UNIT = range(4)
_TYPE_BITS = 2

# A window with fewer plain words than this is too generic as a template and must match exactly.
_MIN_PLAIN_WORDS = 3

# The size of the Bloom filter of benchmark windows, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class MatchSettings:
    """Coverage and consistency thresholds for matching a benchmark item to a document.

    Matched windows must cover ``min_share`` of the item's tokens, and at least ``min_tokens`` (or
    the whole item); ``enough_tokens`` is sufficient regardless of item length. Items shorter than a
    window must match in full, and items with fewer than ``shortest_item`` tokens are ignored.
    """

    window: int = 8
    min_share: float = 0.5
    min_tokens: int = 13
    enough_tokens: int = 25
    shortest_item: int = 4
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document ``version`` and benchmark ``item_id`` that leaked into it.

    ``coverage`` is the fraction of the item's tokens that matched, and ``reparameterised`` is true
    if any slot value differs. Case, punctuation and whitespace are ignored. Null and empty texts
    never match, on either side. Duplicate rows count once, and ids may be null.
    """
    items = materialize(
        _encode_tokens(benchmark.withColumn("doc_id", F.col("item_id")))
        .distinct()
        .withColumn("n_tokens", F.size("codes"))
    ).filter(F.col("n_tokens") >= settings.shortest_item)
    item_width = F.least("n_tokens", F.lit(settings.window))
    widths = [width for (width,) in items.select(item_width).distinct().collect()]
    widths = widths or [settings.window]

    index = union_all(
        _explode_windows(items.filter(item_width == width), width) for width in widths
    )
    index = materialize(
        index.toDF("item", "n_tokens", "item_start", "item_window", "key")
    )
    encoded_docs = _encode_tokens(select_texts(docs))
    windows = union_all(_explode_windows(encoded_docs, width) for width in widths)
    candidates = materialize(_apply_bloom_filter(windows, index))
    matches = lookup_join(candidates, index, ["key"], "inner", row_key="version")

    alignments = _aggregate_alignments(matches).filter(
        F.col("consistency") >= settings.min_consistency
    )
    coverage = (
        alignments.withColumn("place", F.explode("places"))
        .groupBy("version", "item", "n_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("n"),
            F.max("changed").alias("reparameterised"),
        )
    )
    share_threshold = F.greatest(
        F.col("n_tokens") * settings.min_share, F.lit(settings.min_tokens)
    )
    required_tokens = F.least(
        share_threshold, "n_tokens", F.lit(settings.enough_tokens)
    )
    return coverage.filter(F.col("n") >= required_tokens).select(
        "version",
        F.col("item.doc_id").alias("item_id"),
        (F.col("n") / F.col("n_tokens")).alias("coverage"),
        "reparameterised",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the ``contaminated`` flag, leaked item count and worst leak for each row of ``docs``.

    The worst leak is the item with the highest coverage, with ties broken by lowest ``item_id``.
    Its columns are null for a clean document. With an empty benchmark, every document is clean.
    """
    leak = F.struct("item_id", "coverage", "reparameterised")
    worst_leak = F.min_by(leak, F.struct(-F.col("coverage"), "item_id")).alias("worst")
    leaks = find_leaks(docs, benchmark, settings)
    summary = materialize(
        leaks.groupBy("version").agg(F.count("*").alias("n_items"), worst_leak)
    )
    return lookup_join(
        docs.select(version()), summary, ["version"], row_key="version"
    ).select(
        "version.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "worst.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark item, unchanged."""
    return exclude_rejected(docs, materialize(find_leaks(docs, benchmark, settings)))


def _token_type(code: Column) -> Column:
    return code.bitwiseAND((1 << _TYPE_BITS) - 1)


def _token_value(code: Column) -> Column:
    return F.shiftright(code, _TYPE_BITS)


def _encode_tokens(df: DataFrame) -> DataFrame:
    """Tokenize each row's text and return its ``version`` and token ``codes``."""

    def encode_token(token: Column, lowercased: Column) -> Column:
        is_capitalized = (token != lowercased) & token.rlike(r"^\p{Lu}\p{M}*+\p{Ll}")
        token_type = (
            F.when((token >= "0") & (token < ":"), _NUMBER)
            .when(lowercased.isin(NUMBER_WORDS), _NUMBER)
            .when(lowercased.isin(UNITS), _UNIT)
            .when(is_capitalized & ~lowercased.isin(SENTENCE_OPENERS), _NAME)
            .otherwise(_WORD)
        )
        return F.shiftleft(F.xxhash64(lowercased), _TYPE_BITS).bitwiseOR(token_type)

    tokens = F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    codes = F.zip_with("tokens", F.transform("tokens", F.lower), encode_token).alias(
        "codes"
    )
    return df.select(version(), tokens).select("version", codes)


def _explode_windows(encoded: DataFrame, width: int) -> DataFrame:
    """Explode ``codes`` into one row per sliding ``window`` and join ``key``, with its ``start``.

    A window containing names has two keys: one treats names as slots, the other as plain words. The
    second matches copies with altered case, where names are indistinguishable from other words.
    """
    other_cols = [column for column in encoded.columns if column != "codes"]
    n_windows = F.greatest(F.size("codes") - width + 1, F.lit(0))
    shifted = (F.slice("codes", pos + 1, n_windows) for pos in range(width))
    zipped = encoded.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("start", "zipped")
    )
    codes = [F.col("zipped")[str(pos)] for pos in range(width)]
    keyed = zipped.select(
        "*",
        _template_key(codes, first_slot_type=_NAME).alias("with_names"),
        _template_key(codes, first_slot_type=_NUMBER).alias("without_names"),
    )
    second_key = F.nullif("without_names", "with_names")
    stacked = keyed.select(
        "*", F.stack(F.lit(2), "with_names", second_key).alias("key")
    )
    return stacked.filter("key IS NOT NULL").select(
        *other_cols, "start", F.array(*codes).alias("window"), "key"
    )


def _template_key(codes: list[Column], first_slot_type: int) -> Column:
    """Hash a window, replacing tokens of type ``first_slot_type`` or higher with their type."""
    plain_flags = [_token_type(code) < first_slot_type for code in codes]
    template = [
        F.when(is_plain, _token_value(code)).otherwise(_token_type(code))
        for code, is_plain in zip(codes, plain_flags)
    ]
    use_template = (
        sum(is_plain.cast("int") for is_plain in plain_flags) >= _MIN_PLAIN_WORDS
    )
    return F.when(use_template, F.xxhash64(*template)).otherwise(
        F.xxhash64(*map(_token_value, codes))
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the windows whose key is in ``index``, plus some false positives, without shuffling them.

    The index may be too large to broadcast, but its Bloom filter has a fixed size. Each key
    sets three bits in one word of the filter.
    """
    word = F.pmod("key", F.lit(_BLOOM_FILTER_WORDS)).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = index.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    probed = windows.select("*", word).join(F.broadcast(bloom_filter), "word")
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask).select(
        *windows.columns
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Group matches by offset, computing the covered item positions (``places``) and slot consistency.

    ``consistency`` is 1 if item and document slot values map one-to-one, and decreases with each
    value that maps to more than one. Every collected set is bounded by the item's length.
    """
    tokens = matches.select(
        "*", F.posexplode(F.arrays_zip("item_window", "window")).alias("offset", "pair")
    )
    item_value = _token_value(F.col("pair.item_window"))
    doc_value = _token_value(F.col("pair.window"))

    def count_distinct_in_slots(value: Column) -> Column:
        return F.size(
            F.collect_set(
                F.when(_token_type(F.col("pair.item_window")) != _WORD, value)
            )
        )

    n_values = F.least(
        count_distinct_in_slots(item_value), count_distinct_in_slots(doc_value)
    )
    n_bindings = count_distinct_in_slots(F.xxhash64(item_value, doc_value))
    alignment_offset = F.col("start") - F.col("item_start")
    return tokens.groupBy("version", "item", "n_tokens", alignment_offset).agg(
        F.collect_set(F.col("item_start") + F.col("offset")).alias("places"),
        F.coalesce(F.try_divide(n_values, n_bindings), F.lit(1.0)).alias("consistency"),
        F.max(item_value != doc_value).alias("changed"),
    )
