"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from larder.queries.catalog import QUERIES
from larder.runtime import limits
from larder.runtime.session import build_session
from tests import brute_force
from tests.awkward_data import build_edge_case_tables, write_table
from tests.frames import get_physical_plan

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "4g",
        # Test inputs are tiny, so favour fast JIT compilation over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(sample_dir) -> str:
    """Return the path to a sample dataset with over 5,000 training recipes."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_result(spark, awkward_dir):
    """Provide a cached runner that returns a query's result and physical plan on edge-case data."""

    @cache
    def run_query(name: str):
        result_df = QUERIES[name].run(spark, awkward_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    return run_query


@pytest.fixture(scope="session")
def awkward_recipes() -> list[tuple]:
    """Return the edge-case recipes as (id, cuisine, tokens) tuples."""
    rows = build_edge_case_tables()["recipes"]
    return [
        (recipe_id, cuisine, brute_force.parse_tokens(literal))
        for recipe_id, _, cuisine, literal in rows
    ]


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_limits(set_conf):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    set_conf(limits.SMALL_TABLE_ROWS.key, 3)
    set_conf(limits.HOT_KEY_ROWS.key, 10)
    set_conf(limits.MODEL_CELLS.key, 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
