"""Check that final streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from larder.queries import streams
from larder.queries.catalog import QUERIES
from larder.sources.tables import stream_table
from larder.streaming import feed
from larder.streaming.guesses import DailyModelMetrics
from larder.streaming.uploads import UploadedRecipes
from tests.awkward_data import START, build_edge_case_tables, write_table
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.frames import make_df


@pytest.fixture(autouse=True)
def few_state_stores(set_conf):
    set_conf("spark.sql.shuffle.partitions", 2)


@pytest.mark.parametrize(
    ("name", "job_class", "table"),
    [
        ("stream_csv_uploads", UploadedRecipes, "upload_lines"),
        ("stream_score_recipes", feed.FeedPredictions, "recipe_feed"),
        ("stream_ingredient_counts", feed.IngredientCounts, "recipe_feed"),
        ("stream_daily_cuisine_counts", feed.DailyCuisineCounts, "recipe_feed"),
        ("stream_clean_training_set", feed.CleanTrainingSet, "recipe_feed"),
        ("stream_naive_bayes_update", feed.CurrentModel, "recipe_feed"),
        ("stream_daily_model_metrics", DailyModelMetrics, "guess_log"),
    ],
)
def test_recovers_from_failure_between_write_and_checkpoint(
    spark, tmp_path, monkeypatch, name, job_class, table
):
    tables = build_edge_case_tables()
    query = QUERIES[name]
    rows = tables[table]
    midpoint = len(tables[table]) // 2
    write_table(tmp_path, "recipes", tables["recipes"])
    monkeypatch.setattr(streams, "scratch_path", lambda *_: str(tmp_path / "job"))

    def store_then_fail(job, batch, batch_id, original_store=job_class.store):
        original_store(job, batch, batch_id)
        raise InterruptedError("stopped")

    write_table(tmp_path, table, rows[midpoint:], "later-rows.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job_class, "store", store_then_fail)
        query.run(spark, str(tmp_path))

    write_table(tmp_path, table, rows[:midpoint], "earlier-rows.parquet")
    assert_same_rows(query.run(spark, str(tmp_path)), run_sql(query.sql, tmp_path))
    assert (tmp_path / "job/checkpoint/commits/1").exists()


def deliver_messages(spark, data_dir, job, *messages):
    rows = [
        (key, key, START, START, cuisine, literal) for key, cuisine, literal in messages
    ]
    write_table(data_dir, "recipe_feed", rows, f"from-{messages[0][0]}.parquet")
    return job.catch_up(stream_table(spark, str(data_dir), "recipe_feed"))


def test_label_conflict_permanently_removes_stored_recipe(spark, tmp_path):
    job = feed.CleanTrainingSet(spark, str(tmp_path / "job"))

    def deliver_and_collect(*messages):
        return collect_sorted_rows(
            deliver_messages(spark, tmp_path, job, *messages), "message_id", "n_copies"
        )

    assert deliver_and_collect((5, "a", "['x', 'y']"), (6, "a", "['z']")) == [
        (5, 1),
        (6, 1),
    ]
    assert deliver_and_collect((7, "b", "['Y', 'x']"), (1, "a", "['z']")) == [(1, 2)]
    assert deliver_and_collect((8, "a", "['x', 'y']"), (6, "a", "['z']")) == [(1, 2)]


def test_current_model_is_usable_after_every_batch(spark, tmp_path):
    job = feed.CurrentModel(spark, str(tmp_path / "job"), num_features=50)
    unlabelled_df = make_df(spark, [(1, None, ["plum"])])
    assert deliver_messages(spark, tmp_path, job, (1, None, "['plum']")).isEmpty()
    deliver_messages(spark, tmp_path, job, (2, "a", "['leek']"), (3, "b", "['plum']"))
    assert collect_sorted_rows(job.model().predict(unlabelled_df), "predicted") == [
        ("b",)
    ]
    with pytest.raises(ValueError, match="another feature count"):
        deliver_messages(
            spark, tmp_path, feed.CurrentModel(spark, job.folder), (4, "a", "['leek']")
        )


def test_repeated_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    write_table(tmp_path, "recipe_feed", [(1, 1, START, START, "a", "['salt']")] * 5000)
    job = feed.IngredientCounts(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, str(tmp_path), "recipe_feed"))
    query.awaitTermination()
    assert collect_sorted_rows(job.read()) == [("salt", 1, 100.0)]
    (dedupe_operator,) = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert dedupe_operator.customMetrics["rocksdbPutCount"] == 1


def test_malformed_lines_are_quarantined_once_and_session_conf_is_unchanged(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    write_table(tmp_path, "upload_lines", [(1, "a.csv", START, 1, '1,2,"cut off')])
    job = UploadedRecipes(spark, str(tmp_path / "job"))
    for _ in range(2):
        assert job.catch_up(
            stream_table(spark, str(tmp_path), "upload_lines")
        ).isEmpty()
    assert collect_sorted_rows(job.quarantine.read(), "line", "status") == [
        ('1,2,"cut off', "bad_quoting")
    ]
    assert spark.conf.getAll == original_conf


def test_start_rejects_existing_output_without_checkpoint(spark, awkward_dir, tmp_path):
    job = feed.IngredientCounts(spark, str(tmp_path))
    job.store(make_df(spark, [("salt", 1)], "token string, n bigint"), 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        job.start(stream_table(spark, awkward_dir, "recipe_feed"))
