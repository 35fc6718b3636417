"""Compare query results with pure-Python reference implementations on edge-case data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import mean

import pytest

from tests import brute_force
from tests.awkward_data import build_edge_case_tables

TABLES = build_edge_case_tables()
RECIPES = [
    (key, cuisine, brute_force.parse_tokens(text))
    for key, _, cuisine, text in TABLES["recipes"]
]
LABELLED = [row for row in RECIPES if row[1] is not None]
DISPOSITIONS = brute_force.assign_dispositions(RECIPES)
TOKEN_COUNTS = Counter(token for _, _, tokens in RECIPES for token in tokens)
CLASS_SIZES = Counter(cuisine for _, cuisine, _ in RECIPES)

ANSWERS = {}


def answer(function):
    """Register a function that computes the expected rows for the query of the same name."""
    ANSWERS[function.__name__] = function
    return function


def filter_by_disposition(*dispositions):
    return [row for row in RECIPES if DISPOSITIONS[row[0]] in dispositions]


def group_by_ingredient_list(rows):
    groups = defaultdict(list)
    for key, cuisine, tokens in rows:
        groups[tuple(sorted(tokens))].append((key, cuisine))
    return groups


def rank_by_frequency(counts):
    """Return (rank, key, count, percent) tuples in descending order of frequency."""
    sorted_keys = sorted(counts, key=lambda key: (-counts[key], key is None, key))
    return [
        (rank, key, counts[key], 100 * counts[key] / counts.total())
        for rank, key in enumerate(sorted_keys, 1)
    ]


def fit_reference_model(train=None, **options):
    label_order = brute_force.get_label_order(RECIPES)
    return brute_force.NaiveBayes(
        train or filter_by_disposition("train"),
        label_order,
        len(TOKEN_COUNTS),
        **options,
    )


def count_outcomes_by_class(model, rows):
    """Return (support, predicted count, true positives) for each true label."""
    pairs = [(label, model.predict(tokens)[0]) for _, label, tokens in rows]
    predicted_counts = Counter(predicted for _, predicted in pairs)
    true_counts = Counter(label for label, _ in pairs)
    return {
        label: (n, predicted_counts[label], pairs.count((label, label)))
        for label, n in true_counts.items()
    }


def f1(n_true, n_predicted, n_correct):
    return 2 * n_correct / (n_true + n_predicted)


def macro_f1(counts):
    return mean(f1(*class_counts) for class_counts in counts.values())


@answer
def preview_recipes():
    preview_rows = sorted(TABLES["recipes"], key=lambda row: (row[1], row[0]))[:20]
    for position, (key, _, cuisine, text) in enumerate(preview_rows, 1):
        yield position, key, cuisine, text, "|".join(brute_force.parse_tokens(text))


@answer
def unusable_recipes():
    for key, _, cuisine, text in TABLES["recipes"]:
        tokens, unclosed = brute_force.parse_literal(text)
        if any(flags := (cuisine is None, text is None, not tokens, unclosed)):
            yield key, *flags


@answer
def ingredient_counts():
    for _, token, n, percent in rank_by_frequency(TOKEN_COUNTS):
        yield token, n, sum(token in row[2] for row in RECIPES), percent


@answer
def cuisine_counts():
    sorted_cuisines = sorted(
        CLASS_SIZES, key=lambda cuisine: (cuisine is None, cuisine)
    )
    return [
        (*row, sorted_cuisines.index(row[1]) + 1)
        for row in rank_by_frequency(CLASS_SIZES)
    ]


@answer
def vocabulary_size():
    return [(len(RECIPES), TOKEN_COUNTS.total(), len(TOKEN_COUNTS))]


@answer
def recipe_profile_report():
    yield from (("ingredient", *row) for row in rank_by_frequency(TOKEN_COUNTS)[:20])
    yield from (("cuisine", *row) for row in rank_by_frequency(CLASS_SIZES))
    yield "vocabulary", 1, None, len(TOKEN_COUNTS), None


@answer
def top_ingredients_by_cuisine():
    for cuisine in CLASS_SIZES.keys() - {None}:
        token_counts = Counter(
            token for row in RECIPES if row[1] == cuisine for token in row[2]
        )
        yield from ((cuisine, *row) for row in rank_by_frequency(token_counts)[:20])


@answer
def top_ingredient_spread():
    for rank, token, _, _ in rank_by_frequency(TOKEN_COUNTS)[:20]:
        for cuisine in CLASS_SIZES.keys() - {None}:
            n = sum(row[1] == cuisine and token in row[2] for row in RECIPES)
            yield token, cuisine, rank, n, 100 * n / CLASS_SIZES[cuisine]


@answer
def distinct_row_counts():
    for table_name in ("recipes", "recipe_feed"):
        rows = TABLES[table_name]
        yield table_name, len(rows), len(set(rows)), len({row[-2:] for row in rows})


@answer
def split_membership():
    pick_counts = Counter(key for key, _ in TABLES["training_picks"] if key is not None)
    for key, cuisine, _ in RECIPES:
        yield key, "train" if key in pick_counts else "test", pick_counts.pop(
            key, 0
        ), cuisine
    yield from ((key, "unknown", n, None) for key, n in pick_counts.items())


@answer
def split_complement():
    return [
        row for row in TABLES["recipes"] if row[0] not in dict(TABLES["training_picks"])
    ]


@answer
def leaked_test_recipes():
    train_groups = group_by_ingredient_list(
        filter_by_disposition("train", "duplicate", "conflict")
    )
    for key, cuisine, tokens in filter_by_disposition("test"):
        if matches := train_groups.get(tuple(sorted(tokens))):
            yield key, cuisine, len(matches), sum(
                cuisine == train_cuisine for _, train_cuisine in matches
            ), min(matches)[0]


@answer
def cleaning_stage_counts():
    stages = {
        "all": RECIPES,
        "labelled": LABELLED,
        "training": filter_by_disposition("train", "duplicate", "conflict"),
        "no_conflicts": filter_by_disposition("train", "duplicate"),
        "no_duplicates": filter_by_disposition("train"),
    }
    for step, (stage, rows) in enumerate(stages.items(), 1):
        group_sizes = Counter(
            (cuisine, *sorted(tokens))
            for _, cuisine, tokens in rows
            if cuisine is not None
        )
        n_duplicated_lists = sum(
            len(group) > 1 for group in group_by_ingredient_list(rows).values()
        )
        yield step, stage, len(rows), n_duplicated_lists, sum(
            n > 1 for n in group_sizes.values()
        )


@answer
def blocklist_audit():
    for list_id, blocked_tokens in TABLES["blocked_lists"]:
        cuisines = [
            cuisine
            for _, cuisine, tokens in RECIPES
            if sorted(tokens) == blocked_tokens
        ]
        n_cuisines = len(set(cuisines) - {None})
        verdict = (
            "conflict" if n_cuisines > 1 else "harmless" if cuisines else "unmatched"
        )
        yield list_id, len(cuisines), n_cuisines, verdict


@answer
def conflicting_cuisine_pairs():
    cuisines_per_list = (
        sorted({cuisine for _, cuisine in group})
        for group in group_by_ingredient_list(LABELLED).values()
    )
    pair_counts = Counter(
        pair for cuisines in cuisines_per_list for pair in combinations(cuisines, 2)
    )
    return [(*pair, n) for pair, n in pair_counts.items()]


@answer
def hash_collision_report():
    for num_features in {100, 500, 1000, 3000, len(TOKEN_COUNTS)}:
        bucket_sizes = Counter(
            brute_force.hash_to_bucket(token, num_features) for token in TOKEN_COUNTS
        ).values()
        yield num_features, len(bucket_sizes), num_features - len(bucket_sizes), sum(
            n for n in bucket_sizes if n > 1
        ), max(bucket_sizes)


@answer
def unseen_test_ingredients():
    train_tokens = {token for row in filter_by_disposition("train") for token in row[2]}
    train_buckets = {
        brute_force.hash_to_bucket(token, len(TOKEN_COUNTS)) for token in train_tokens
    }
    for token, n in Counter(
        token for row in filter_by_disposition("test") for token in row[2]
    ).items():
        if token not in train_tokens:
            bucket = brute_force.hash_to_bucket(token, len(TOKEN_COUNTS))
            yield token, n, bucket, bucket in train_buckets


@answer
def telling_ingredients():
    model = fit_reference_model()
    for cuisine in model.trained:
        rows = []
        for token in {
            token
            for row in filter_by_disposition("train")
            if row[1] == cuisine
            for token in row[2]
        }:
            bucket = brute_force.hash_to_bucket(token, len(TOKEN_COUNTS))
            mean_log_likelihood = mean(
                model.log_likelihood(label, bucket) for label in model.trained
            )
            rows.append(
                (
                    token,
                    bucket,
                    model.log_likelihood(cuisine, bucket) - mean_log_likelihood,
                )
            )
        rows.sort(key=lambda row: (-round(row[2], 6), row[0]))
        yield from ((cuisine, rank, *row) for rank, row in enumerate(rows[:20], 1))


@answer
def naive_bayes_class_summary():
    model = fit_reference_model()
    label_order = brute_force.get_label_order(RECIPES)
    for cuisine in model.trained:
        unused_buckets = set(range(len(TOKEN_COUNTS))) - {
            bucket for label, bucket in model.sums if label == cuisine
        }
        unused_probability = sum(
            math.exp(model.log_likelihood(cuisine, bucket)) for bucket in unused_buckets
        )
        log_prior = model.log_prior(cuisine)
        n_used = len(TOKEN_COUNTS) - len(unused_buckets)
        yield cuisine, label_order.index(cuisine), model.mass[
            cuisine
        ], log_prior, n_used, unused_probability


@answer
def smoothing_curve():
    for smoothing in range(1, 8):
        model = fit_reference_model(smoothing=smoothing)
        split_outcomes = (
            count_outcomes_by_class(model, filter_by_disposition(split))
            for split in ("train", "test")
        )
        yield smoothing, *map(macro_f1, split_outcomes)


@answer
def cleaning_effect():
    for n_dispositions, stage in enumerate(["cleaned", "no_conflicts", "uncleaned"], 1):
        train = filter_by_disposition(
            *["train", "duplicate", "conflict"][:n_dispositions]
        )
        test = filter_by_disposition("test")
        counts = count_outcomes_by_class(fit_reference_model(train), test)
        accuracy = sum(class_counts[2] for class_counts in counts.values()) / len(test)
        weighted_f1 = sum(
            class_counts[0] * f1(*class_counts) for class_counts in counts.values()
        ) / len(test)
        yield stage, len(train), accuracy, weighted_f1, macro_f1(counts)


@answer
def class_weighting_effect():
    weights = {cuisine: len(LABELLED) / (10 * n) for cuisine, n in CLASS_SIZES.items()}
    unweighted, weighted = (
        count_outcomes_by_class(
            fit_reference_model(weights=w), filter_by_disposition("test")
        )
        for w in (None, weights)
    )
    for cuisine, (n_true, _, _) in unweighted.items():
        outcomes = unweighted[cuisine], weighted[cuisine]
        yield cuisine, n_true, *(counts[2] / n_true for counts in outcomes), *(
            f1(*counts) for counts in outcomes
        )


@answer
def document_language_report():
    def tokenize(text):
        return [
            "".join(chars)
            for is_alpha, chars in groupby(text.lower(), str.isalpha)
            if is_alpha
        ]

    rows = [
        (key, language, tokenize(text or ""))
        for key, text, language in TABLES["documents"]
    ]
    dispositions = brute_force.assign_dispositions(rows)
    train, test = (
        [row for row in rows if dispositions[row[0]] == split]
        for split in ("train", "test")
    )
    num_features = len({word for row in rows for word in row[2]})
    model = brute_force.NaiveBayes(
        train, brute_force.get_label_order(rows), num_features
    )
    for language, (n_true, n_predicted, n_correct) in count_outcomes_by_class(
        model, test
    ).items():
        counts = n_true, n_predicted, n_correct
        precision = n_correct / (n_predicted or 1)
        yield language, model.mass[
            language
        ], *counts, precision, n_correct / n_true, f1(*counts)


def confusion_cells_by_model():
    cells = defaultdict(Counter)
    for _, model, _, actual, predicted in TABLES["guess_log"]:
        if None not in (actual, predicted):
            cells[model][actual, predicted] += 1
    return cells.items()


@answer
def confusion_matrix():
    for model, cells in confusion_cells_by_model():
        for actual in {actual for actual, _ in cells}:
            for predicted in {label for pair in cells for label in pair}:
                yield model, actual, predicted, cells[actual, predicted]


@answer
def top_confusions():
    for model, cells in confusion_cells_by_model():
        class_sizes = Counter(actual for actual, _ in cells.elements())
        misclassifications = Counter(
            {pair: n for pair, n in cells.items() if pair[0] != pair[1]}
        )
        for rank, pair, n, _ in rank_by_frequency(misclassifications)[:20]:
            yield model, rank, *pair, n, 100 * n / class_sizes[pair[0]]


@pytest.mark.parametrize("name", ANSWERS)
def test_query_matches_python_reference_on_edge_cases(awkward_result, name):
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    table, _ = awkward_result(name)
    actual = sorted(zip(*table.to_pydict().values()), key=non_float_sort_key)
    assert actual == [
        pytest.approx(row) for row in sorted(ANSWERS[name](), key=non_float_sort_key)
    ]
