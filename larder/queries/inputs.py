"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.tokenize import tokenize
from larder.plans.study import Study
from larder.sources.tables import read_table, register_view


def read_tokenized_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recipe table and add a ``tokens`` column."""
    return tokenize(read_table(spark, data_dir, "recipes"))


def create_recipe_study(spark: SparkSession, data_dir: str) -> Study:
    """Create a study from the recipe table with the default settings."""
    return Study(read_table(spark, data_dir, "recipes"))


def create_named_table_study(spark: SparkSession, data_dir: str) -> Study:
    """Register the recipes as a view, validate its schema and create a default study from it."""
    return Study.of_table(spark, register_view(spark, data_dir, "recipes"))
