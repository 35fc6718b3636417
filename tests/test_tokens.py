from __future__ import annotations

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.functions.tokens import (
    has_unclosed_item,
    list_key,
    extract_regex_matches,
    extract_quoted_items,
)
from tests import brute_force
from tests.awkward_data import EDGE_CASE_LITERALS
from tests.frames import make_df


def evaluate_expressions(spark, texts, *expressions):
    rows = (
        make_df(spark, [(text,) for text in texts], "text string")
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def assert_parses_like_brute_force(spark, literals):
    actual = evaluate_expressions(
        spark, literals, extract_quoted_items("text"), has_unclosed_item("text")
    )
    assert actual == [brute_force.parse_literal(literal) for literal in literals]


def test_items_are_lowercased_but_otherwise_unchanged(spark):
    examples = {
        "['Red Lentils', \"baker's yeast\"]": ["red lentils", "baker's yeast"],
        "['figs, dried', '', ' (8 oz.) tofu']": ["figs, dried", " (8 oz.) tofu"],
        r"['it\'s hot', 'a\xae']": [r"it\'s hot", r"a\xae"],
        "['egg', 'egg', \"cut 'off'": ["egg", "egg"],
        None: [],
    }
    assert evaluate_expressions(spark, examples, extract_quoted_items("text")) == list(
        examples.values()
    )


def test_parses_edge_case_literals(spark):
    assert_parses_like_brute_force(spark, EDGE_CASE_LITERALS)


def test_parses_all_short_combinations_of_quotes_and_escapes(spark):
    assert_parses_like_brute_force(
        spark, ["".join(chars) for chars in product("'\"\\AΣ", repeat=6)]
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("'\"\\, [aZ\n\r\0\N{HOT PEPPER}", max_size=40), min_size=20))
def test_parses_arbitrary_text(spark, literals):
    assert_parses_like_brute_force(spark, literals)


def test_items_are_lowercased_independently_with_full_unicode_case_mapping(spark):
    assert_parses_like_brute_force(spark, ["['İ', 'ΟΔΟΣ', 'STRAẞE']", "'ΑΣ'b", "a'Σ'"])


def test_parses_very_long_items_and_lists_without_truncation(spark):
    long_item = "'" + "a\\'\"" * 100_000
    assert_parses_like_brute_force(
        spark, [long_item + "'", long_item, "'a', " * 100_000]
    )


def test_extracts_regex_matches(spark):
    texts = ["Größe, x2y it's", "", None]
    assert evaluate_expressions(spark, texts, extract_regex_matches("text")) == [
        ["größe", "x", "y", "it", "s"],
        [],
        [],
    ]
    assert evaluate_expressions(
        spark, ["A1 b22"], extract_regex_matches("text", r"\d*")
    ) == [["1", "22"]]


def test_list_key_ignores_only_token_order(spark):
    token_lists = [
        ["a", "b"],
        ["b", "a"],
        ["a", "a", "b"],
        ["ab"],
        ["a|b"],
        ['a","b'],
        [],
    ]
    keys_df = make_df(
        spark, [(tokens,) for tokens in token_lists], "tokens array<string>"
    ).select(list_key())
    first_key, reordered_key, *other_keys = [
        bytes(row.list_key) for row in keys_df.collect()
    ]
    assert first_key == reordered_key
    assert len({first_key, *other_keys}) == len(token_lists) - 1
