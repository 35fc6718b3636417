from __future__ import annotations

import pytest

from larder.models import tuning
from larder.plans import reports
from larder.plans.full_study import StudyMismatchError, run_full_study
from larder.plans.study import StudySettings
from larder.queries.catalog import QUERIES
from larder.sources.tables import SchemaError, register_view
from larder.sources.versioned import VersionedFolder
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def test_interrupted_study_resumes_with_correct_results(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = register_view(spark, awkward_dir, "recipes")
    output_dir = str(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(8).selectExpr(
            "IF(id < 7, id, raise_error('stopped')) AS id"
        )
        patch.setattr(reports, "tuned_report", lambda study: failing_df)
        run_full_study(spark, table, output_dir)
    assert VersionedFolder(spark, f"{output_dir}/cross_validate_grid").exists()
    assert not VersionedFolder(spark, f"{output_dir}/tuned_model_report").exists()

    monkeypatch.setattr(
        tuning, "search_naive_bayes", lambda *_: pytest.fail("searched again")
    )
    row_counts = dict(collect_sorted_rows(run_full_study(spark, table, output_dir)))
    assert len(row_counts) == 9
    assert (
        dict(collect_sorted_rows(run_full_study(spark, table, output_dir)))
        == row_counts
    )
    for name, row_count in row_counts.items():
        result_folder = VersionedFolder(spark, f"{output_dir}/{name}")
        expected = run_sql(QUERIES[name].sql, awkward_dir)
        assert_same_rows(result_folder.read(), expected)
        assert (row_count, len(result_folder.versions())) == (expected.num_rows, 1)

    with pytest.raises(StudyMismatchError):
        run_full_study(spark, table, output_dir, StudySettings(seed=1))
    spark.table(table).replace("north", "south", "cuisine").createOrReplaceTempView(
        "relabelled"
    )
    with pytest.raises(StudyMismatchError):
        run_full_study(spark, "relabelled", output_dir)


def test_validates_input_schema_before_writing(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("only_ids")
    with pytest.raises(SchemaError):
        run_full_study(spark, "only_ids", str(tmp_path))
    assert not list(tmp_path.iterdir())
