"""The training data container shared by all classifiers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.operators.features import hash_tokens, hash_tokens_at_sizes
from larder.operators.labels import ClassIndex
from larder.runtime.limits import MODEL_CELLS
from larder.runtime.scratch import materialize


class MaterializedVectors(NamedTuple):
    """Materialized ``vectors`` from ``hash_tokens_at_sizes`` for the given recipes and sizes.

    ``counts`` holds the per-fold term counts once they have been computed.
    """

    recipes: DataFrame
    sizes: tuple[int, ...]
    vectors: DataFrame
    counts: DataFrame | None = None


@dataclass(frozen=True)
class TrainingSet:
    """Training recipes, their class index and the number of hash buckets.

    Recipes have ``id``, ``cuisine``, ``label`` and ``tokens``, plus ``fold`` for cross-validation.
    """

    recipes: DataFrame
    classes: ClassIndex
    num_features: int
    stored: MaterializedVectors | None = None

    def vectors(self) -> DataFrame:
        """Return the recipes with their hashed term frequency vectors."""
        return hash_tokens(self.recipes, self.num_features)

    def room_for_classifiers(self) -> int:
        """Return how many classifiers with dense weights fit within the model size limit."""
        return MODEL_CELLS.get(self.recipes.sparkSession) // self.num_features

    def hashed_for(self, feature_counts: Iterable[int]) -> TrainingSet:
        """Return this set with vectors materialized for ``feature_counts`` to avoid rehashing."""
        sizes = tuple(sorted(set(feature_counts)))
        if self.stored_sizes == sizes:
            return self
        hashed = hash_tokens_at_sizes(
            self.recipes.select("id", "label", "fold", "tokens"), sizes
        )
        stored = MaterializedVectors(
            self.recipes, sizes, materialize(hashed.drop("tokens"))
        )
        return replace(self, stored=stored)

    @property
    def stored_sizes(self) -> tuple[int, ...]:
        """The feature counts with materialized vectors; empty if ``recipes`` has been replaced."""
        return (
            self.stored.sizes
            if self.stored and self.stored.recipes is self.recipes
            else ()
        )
