from __future__ import annotations

import pytest

from larder import cli
from larder.models.naive_bayes import NaiveBayesModel
from larder.queries.catalog import QUERIES
from larder.sources.versioned import VersionedFolder
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_prints_every_query_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_and_writes_result(spark, run, awkward_dir, tmp_path):
    stdout = run(
        "query", "vocabulary_size", "--data", awkward_dir, "--output", tmp_path
    )
    assert "n_distinct" in stdout
    assert VersionedFolder(spark, str(tmp_path)).read().first().n_recipes == 360


def test_trained_model_scores_feed(spark, run, awkward_dir, tmp_path):
    model_path = tmp_path / "model"
    run(
        "train",
        "--data",
        awkward_dir,
        "--output",
        model_path,
        "--num-features",
        64,
        "--smoothing",
        0.5,
    )
    loaded_model = NaiveBayesModel.load(spark, str(model_path))
    assert (loaded_model.num_features, loaded_model.smoothing) == (64, 0.5)
    stdout = run(
        "score",
        "--data",
        awkward_dir,
        "--model",
        model_path,
        "--output",
        tmp_path / "out",
    )
    assert "predicted" in stdout


def test_linear_classifier_trains_with_per_class_fraction_and_scores_feed(
    spark, run, awkward_dir, tmp_path
):
    options = [
        "--classifier",
        "logistic_regression",
        "--fraction",
        "north=0",
        "--num-features",
        8,
    ]
    assert "macro_f1" in run(
        "train", "--data", awkward_dir, "--output", tmp_path / "m", *options
    )
    run(
        "score",
        "--data",
        awkward_dir,
        "--model",
        tmp_path / "m",
        "--output",
        tmp_path / "out",
    )
    predictions = collect_sorted_rows(
        VersionedFolder(spark, str(tmp_path / "out")).read(), "predicted"
    )
    assert predictions
    assert ("north",) not in predictions


def test_second_load_upserts_when_table_is_missing_from_catalog(spark, run, tmp_path):
    for i, csv_text in enumerate(["0,1,a,[]\n1,2,a,[]\n", "0,2,b,[]\n"]):
        spark.sql("DROP TABLE IF EXISTS from_cli")
        csv_path = tmp_path / f"{i}.csv"
        csv_path.write_text(csv_text)
        run(
            "load",
            "--csv",
            csv_path,
            "--table",
            "from_cli",
            "--output",
            tmp_path / "out",
        )
    assert collect_sorted_rows(spark.table("from_cli"), "id", "cuisine") == [
        (1, "a"),
        (2, "b"),
    ]


def test_missing_input_is_reported_without_traceback(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("query", "cuisine_counts", "--data", tmp_path)
    assert "recipes.parquet" in capsys.readouterr().err
