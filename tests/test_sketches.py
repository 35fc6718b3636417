from __future__ import annotations

from collections import Counter

import pytest

from larder.operators import sketches
from larder.queries import profiling
from tests.compare import collect_sorted_rows


def assert_within_bounds(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    estimates_by_token = {row.token: row for row in estimates_df.collect()}
    assert {token for token, n in exact_counts.items() if n >= 0.005 * total} <= set(
        estimates_by_token
    )
    for token, row in estimates_by_token.items():
        assert exact_counts[token] >= 0.003 * total
        assert abs(row.approx_n - exact_counts[token]) <= 0.001 * total
        assert row.n_total == total


def test_estimates_are_within_error_bounds_on_edge_cases(
    spark, awkward_dir, awkward_recipes
):
    exact_counts = Counter(
        token for _, _, tokens in awkward_recipes for token in tokens
    )
    assert_within_bounds(
        profiling.approx_frequent_ingredients(spark, awkward_dir), exact_counts
    )

    rows = profiling.approx_vocabulary_size(spark, awkward_dir).collect()
    assert {row.cuisine for row in rows} == {
        cuisine for _, cuisine, _ in awkward_recipes
    } - {None}
    for row in rows:
        token_lists = [
            tokens for _, cuisine, tokens in awkward_recipes if cuisine == row.cuisine
        ]
        assert row.n_recipes == len(token_lists)
        assert row.approx_distinct == pytest.approx(
            len(set().union(*token_lists)), abs=2
        )
        assert row.approx_distinct_all == pytest.approx(len(exact_counts), abs=2)

    n_recipes = len(awkward_recipes)
    n_distinct_lists = len({tuple(sorted(row[2])) for row in awkward_recipes})
    (estimate,) = collect_sorted_rows(
        profiling.approx_distinct_lists(spark, awkward_dir)
    )
    assert estimate == pytest.approx(
        (n_recipes, n_distinct_lists, 100 * (n_recipes - n_distinct_lists) / n_recipes),
        rel=0.03,
    )


@pytest.fixture
def long_tail(spark):
    """Return tokens whose cardinality far exceeds sketch capacity, with frequent ones in consecutive rows."""
    repeated_token_expr = (
        "IF(id < 1010, 'first', IF(id >= 98990, 'last', string(id DIV 590)))"
    )
    tokens_expr = f"array(concat('rare ', id), {repeated_token_expr}) AS tokens"
    return spark.range(0, 100_000, numPartitions=3).selectExpr(
        "'a' AS cuisine", tokens_expr
    )


def test_frequent_tokens_are_detected_in_long_tail_data_regardless_of_position(
    long_tail,
):
    exact_counts = Counter(
        long_tail.toArrow()["tokens"].combine_chunks().flatten().to_pylist()
    )
    assert_within_bounds(sketches.estimate_frequent_tokens(long_tail), exact_counts)


def test_distinct_count_estimates_at_high_cardinality(long_tail):
    (vocabulary,) = sketches.estimate_vocabulary(long_tail).collect()
    assert vocabulary.approx_distinct == pytest.approx(100_169, rel=0.03)
    assert (
        97_000
        <= sketches.estimate_distinct_lists(long_tail).first().approx_lists
        <= 100_000
    )


def test_estimates_handle_empty_token_arrays_and_empty_input(long_tail):
    empty_tokens_df = long_tail.selectExpr("cuisine", "slice(tokens, 1, 0) AS tokens")
    assert collect_sorted_rows(sketches.estimate_vocabulary(empty_tokens_df)) == [
        ("a", 100_000, 0, 0)
    ]
    assert collect_sorted_rows(
        sketches.estimate_distinct_lists(empty_tokens_df.limit(0))
    ) == [(0, 0, None)]
