"""Helpers for building small test DataFrames and inspecting their physical plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.models.training_set import TrainingSet
from larder.operators.labels import ClassIndex
from larder.operators.splits import with_fold

TOKENIZED_SCHEMA = "id bigint, cuisine string, tokens array<string>"


def make_df(
    spark: SparkSession, rows, schema: str | StructType = TOKENIZED_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to keep Python workers out of the plan."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_training_set(
    spark: SparkSession, rows, num_features: int, names=None, folds=5
) -> TrainingSet:
    """Build a TrainingSet directly from (id, cuisine, tokens) rows; ``names`` sets the label order."""
    recipes_df = make_df(spark, rows).coalesce(2)
    class_index = (
        ClassIndex.of(recipes_df)
        if names is None
        else ClassIndex(tuple(names), (1,) * len(names))
    )
    train_df = with_fold(class_index.with_label(recipes_df), folds)
    return TrainingSet(train_df, class_index, num_features)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, return only the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, collected or counted in the block."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    action_names = ("collect", "count", "toArrow")
    patched_actions = {
        name: wrap_action(getattr(df_class, name)) for name in action_names
    }
    with patch.multiple(
        df_class, write=property(wrap_action(df_class.write.fget)), **patched_actions
    ):
        yield plans
