from __future__ import annotations

import logging

import pytest

from larder.operators import duplicates
from larder.operators.blocklist import exclude_blocked
from larder.operators.cleaning import clean_training_set
from larder.operators.labels import ClassIndex, with_class_weight
from larder.plans import training_data
from larder.queries.inputs import create_recipe_study
from larder.sources.versioned import VersionedFolder
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_physical_plan

BLOCKLIST_SCHEMA = "list_id bigint, entries array<string>"


@pytest.fixture
def recipes(spark):
    rows = [
        (1, "A", ["rice", "egg"]),
        (2, "A", ["egg", "rice"]),
        (3, "A", ["oil"]),
        (4, "B", ["oil"]),
        (5, "A", ["corn", "lime"]),
        (6, "A", ["lime", "corn"]),
        (7, "B", ["corn", "lime"]),
        (8, "B", ["egg", "egg", "rice"]),
        (9, "C", ["kale"]),
        (10, "C", []),
        (11, None, ["kale"]),
    ]
    return make_df(spark, rows)


def test_finds_label_conflicts_despite_duplicates_within_a_cuisine(recipes):
    conflicts = collect_sorted_rows(
        duplicates.label_conflicts(recipes), "tokens", "n_recipes", "n_cuisines"
    )
    assert conflicts == [(["corn", "lime"], 3, 2), (["oil"], 2, 2)]


def test_drop_label_conflicts_keeps_duplicates_and_is_idempotent(recipes):
    filtered_df = duplicates.drop_label_conflicts(recipes)
    assert collect_sorted_rows(filtered_df, "id") == [(1,), (2,), (8,), (9,), (10,)]
    assert collect_sorted_rows(
        duplicates.drop_label_conflicts(filtered_df)
    ) == collect_sorted_rows(filtered_df)


def test_clean_training_set(recipes):
    clean_df = clean_training_set(recipes.filter("cuisine IS NOT NULL"))
    assert collect_sorted_rows(ClassIndex.of(recipes).with_label(clean_df)) == [
        (1, "A", ["egg", "rice"], 2, 0),
        (8, "B", ["egg", "egg", "rice"], 1, 1),
        (9, "C", ["kale"], 1, 2),
        (10, "C", [], 1, 2),
    ]


def test_cleaning_by_label_returns_same_rows_without_sort_aggregate(recipes):
    labelled_df = recipes.filter("cuisine IS NOT NULL")
    class_index = ClassIndex.of(recipes)
    clean_df = clean_training_set(class_index.with_label(labelled_df), "label")
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        class_index.with_label(clean_training_set(labelled_df)), *clean_df.columns
    )
    assert "SortAggregate" not in get_physical_plan(clean_df)


def test_blocklist_entries_are_matched_without_normalization(spark, recipes):
    entries = [["egg", "rice"]] * 2 + [
        ["lime", "corn"],
        ["Oil"],
        ["kale", None],
        [],
        None,
    ]
    allowed_df = exclude_blocked(
        recipes, make_df(spark, enumerate(entries), BLOCKLIST_SCHEMA)
    )
    assert [recipe_id for (recipe_id,) in collect_sorted_rows(allowed_df, "id")] == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        11,
    ]


def test_class_weights_balance_classes(recipes):
    weighted_df = with_class_weight(recipes, divisor=3)
    assert dict(
        collect_sorted_rows(weighted_df.groupBy("cuisine").sum("weight"))
    ) == pytest.approx(dict.fromkeys("ABC", 10 / 3))
    assert ClassIndex.of(recipes).weights(3) == pytest.approx([2 / 3, 10 / 9, 5 / 3])


def test_writes_train_and_test_splits_with_labels_and_tokens(
    spark, awkward_dir, awkward_recipes, tmp_path
):
    training_data.prepare_training_data(
        create_recipe_study(spark, awkward_dir), str(tmp_path)
    )
    dispositions = brute_force.assign_dispositions(awkward_recipes)
    label_order = brute_force.get_label_order(awkward_recipes)
    for split in ("train", "test"):
        split_df = spark.read.parquet(
            f"{VersionedFolder(spark, str(tmp_path)).latest()}/fate={split}"
        )
        assert collect_sorted_rows(split_df) == sorted(
            (recipe_id, cuisine, label_order.index(cuisine), sorted(tokens))
            for recipe_id, cuisine, tokens in awkward_recipes
            if dispositions[recipe_id] == split
        )


def test_blocklist_job_logs_row_count_after_each_step(
    spark, awkward_dir, awkward_recipes, caplog
):
    allowed_recipes = [
        tuple(sorted(tokens))
        for recipe_id, cuisine, tokens in awkward_recipes
        if cuisine is not None
        and brute_force.assign_split(recipe_id) == "train"
        and tokens
    ]
    with caplog.at_level(logging.INFO, "larder"):
        training_data.blocklist_training_set(
            create_recipe_study(spark, awkward_dir),
            make_df(spark, [(1, [])], BLOCKLIST_SCHEMA),
        )
    assert (
        f"{len(allowed_recipes)} recipes left after blocking, {len(set(allowed_recipes))} after"
        in caplog.text
    )
