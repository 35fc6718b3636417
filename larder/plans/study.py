"""A dataset's train/test split, with the training set and models derived from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.models import naive_bayes, tuning
from larder.models.naive_bayes import NaiveBayesModel
from larder.models.term_counts import materialize_term_counts
from larder.models.training_set import TrainingSet
from larder.operators import metrics, splits
from larder.operators.cleaning import clean_training_set
from larder.operators.features import default_num_features
from larder.operators.joins import union_tagged
from larder.operators.labels import ClassIndex, filter_labelled
from larder.operators.tokenize import tokenize
from larder.runtime.execution import locked_cached_property, run_concurrently
from larder.runtime.scratch import materialize
from larder.sources.tables import read_named_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudySettings:
    """Configuration for the train/test split, model training and hyperparameter tuning.

    ``fractions`` overrides ``train_fraction`` for individual cuisines.
    ``num_features`` defaults to the vocabulary size across all recipes. It is always searched
    in addition to ``feature_grid``. ``metric`` is used to select the best grid point.
    """

    seed: int = splits.SEED
    train_fraction: float = splits.TRAIN_FRACTION
    fractions: Mapping[str, float] | None = None
    num_features: int | None = None
    smoothing: float = naive_bayes.SMOOTHING
    folds: int = splits.FOLDS
    feature_grid: tuple[int, ...] = (100, 500, 1000, 3000)
    smoothing_grid: tuple[float, ...] = naive_bayes.SMOOTHING_GRID
    metric: str = tuning.DEFAULT_METRIC

    def __post_init__(self) -> None:
        metrics.check_metric_names(self.metric)


class Study:
    """Pipeline stages shared by reports, each computed on first access and then cached.

    ``df`` has a unique key in ``id_column`` and a class label in ``class_column``; these appear in
    results as ``id`` and ``cuisine``. ``tokens`` is the tokenization expression and defaults to
    the items of ``ingredients``. To skip a stage, assign its saved result from an earlier run to
    the corresponding attribute.

    Test recipes influence the models only through the feature count and the label order.
    """

    def __init__(
        self,
        df: DataFrame,
        settings: StudySettings = StudySettings(),
        tokens: Column | None = None,
        id_column: str = "id",
        class_column: str = "cuisine",
    ):
        self.spark = df.sparkSession
        self.rows = df.withColumns(
            {"id": F.col(id_column), "cuisine": F.col(class_column)}
        )
        self.settings = settings
        self.parsed = tokenize(self.rows, tokens)
        self.side = splits.assign_split(
            settings.train_fraction, settings.seed, settings.fractions
        )
        self._models_by_size: dict[int, NaiveBayesModel] = {}

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        table_name: str,
        settings: StudySettings = StudySettings(),
    ) -> Study:
        """Create a study from a catalog table or view after validating its schema."""
        return cls(read_named_table(spark, table_name), settings)

    @locked_cached_property
    def recipes(self) -> DataFrame:
        """All recipes with their ``tokens``, materialized to avoid repeated parsing."""
        optional_columns = {"row_index"} & set(self.parsed.columns)
        return materialize(
            self.parsed.select("id", *optional_columns, "cuisine", "tokens")
        )

    @locked_cached_property
    def side_sizes(self) -> splits.SplitSizes:
        """The split sizes before cleaning. Raises ``LeakageError`` if the splits overlap."""
        return splits.check_disjoint(self._with_side(self.rows))

    @locked_cached_property
    def sides(self) -> DataFrame:
        """The labelled recipes before cleaning, with their split assignment in ``side``."""
        return self._with_side(self.recipes)

    @locked_cached_property
    def classes(self) -> ClassIndex:
        """The cuisines of all recipes, in label order."""
        return ClassIndex.of(self.rows)

    @locked_cached_property
    def num_features(self) -> int:
        return self.settings.num_features or default_num_features(self.recipes)

    @property
    def feature_counts(self) -> list[int]:
        """The candidate feature counts for the grid search."""
        return [*self.settings.feature_grid, self.num_features]

    @locked_cached_property
    def test(self) -> DataFrame:
        """The test split, including duplicates."""
        return self.sides.filter(splits.is_in_split(splits.TEST)).select(
            "id", "cuisine", "tokens"
        )

    @locked_cached_property
    def uncleaned_train(self) -> DataFrame:
        """The training split before label conflicts and duplicates are removed."""
        return self.sides.filter(splits.is_in_split(splits.TRAIN)).select(
            "id", "cuisine", "tokens"
        )

    @locked_cached_property
    def train(self) -> DataFrame:
        """The cleaned training recipes, each with its cross-validation ``fold``."""
        cleaned_df = clean_training_set(self.uncleaned_train)
        return splits.with_fold(cleaned_df, self.settings.folds, self.settings.seed)

    @locked_cached_property
    def training(self) -> TrainingSet:
        """The training set for models that are fitted in a single pass."""
        train_df, num_features = run_concurrently(
            self.spark,
            lambda: self.classes.with_label(self.train),
            lambda: self.num_features,
        )
        return TrainingSet(train_df, self.classes, num_features)

    @locked_cached_property
    def stored_training(self) -> TrainingSet:
        """The training set, materialized for repeated reads. Also replaces ``training``."""
        train_df, num_features = run_concurrently(
            self.spark,
            lambda: materialize(self.classes.with_label(self.train)),
            lambda: self.num_features,
        )
        self.training = TrainingSet(train_df, self.classes, num_features)
        return self.training

    @locked_cached_property
    def hashed_training(self) -> TrainingSet:
        """The training set with vectors and term counts materialized for tuning.

        Also replaces ``training``.
        """
        self.training = materialize_term_counts(self.training, self.feature_counts)
        return self.training

    @locked_cached_property
    def untuned_model(self) -> NaiveBayesModel:
        return NaiveBayesModel.fit(self.training, self.settings.smoothing)

    @locked_cached_property
    def grid(self) -> list[tuning.GridPoint]:
        """The cross-validated score of every grid point; each is also logged."""
        settings = self.settings
        grid_points = tuning.search_naive_bayes(
            self.hashed_training,
            self.feature_counts,
            settings.smoothing_grid,
            settings.folds,
            settings.metric,
        )
        for num_features, smoothing, score in grid_points:
            log.info(
                "%s features, smoothing %s: %s %s",
                num_features,
                smoothing,
                settings.metric,
                score,
            )
        return grid_points

    @property
    def best_point(self) -> tuning.GridPoint:
        return tuning.best_point(self.grid, self.settings.metric)

    def naive_bayes_at(self, num_features: int, smoothing: float) -> NaiveBayesModel:
        """Return a model with the given hyperparameters, fitted on the full cleaned training set.

        One fit per feature count is cached and reused across smoothing values.
        """
        if num_features == self.num_features:
            return replace(self.untuned_model, smoothing=smoothing)
        if num_features not in self._models_by_size:
            training_set = replace(self.training, num_features=num_features)
            self._models_by_size[num_features] = NaiveBayesModel.fit(training_set)
        return replace(self._models_by_size[num_features], smoothing=smoothing)

    @locked_cached_property
    def tuned_model(self) -> NaiveBayesModel:
        return self.naive_bayes_at(
            self.best_point.num_features, self.best_point.smoothing
        )

    @locked_cached_property
    def untuned_predictions(self) -> DataFrame:
        return self.untuned_model.predict(self.test).drop("tokens")

    @locked_cached_property
    def tuned_predictions(self) -> DataFrame:
        model = self.tuned_model
        param_columns = {
            "num_features": F.lit(model.num_features),
            "smoothing": F.lit(model.smoothing),
        }
        return model.predict(self.test).drop("tokens").withColumns(param_columns)

    def predictions_by_model(self) -> DataFrame:
        """Return ``cuisine`` and ``predicted`` per test recipe and ``model`` (tuned or untuned).

        Both models score the test set in a single pass, unless either has cached predictions.
        """
        if {"tuned_predictions", "untuned_predictions"} & vars(self).keys():
            prediction_dfs = {
                "tuned": self.tuned_predictions,
                "untuned": self.untuned_predictions,
            }
            label_pair_dfs = {
                name: df.select("cuisine", "predicted")
                for name, df in prediction_dfs.items()
            }
            return union_tagged("model", label_pair_dfs)
        scored_df = self.tuned_model.predict(self.test, untuned=self.untuned_model)
        wide_df = scored_df.withColumnRenamed("predicted", "tuned")
        long_df = wide_df.unpivot("cuisine", ["tuned", "untuned"], "model", "predicted")
        return long_df.select("model", "cuisine", "predicted")

    def _with_side(self, df: DataFrame) -> DataFrame:
        return filter_labelled(df).withColumn("side", self.side)
