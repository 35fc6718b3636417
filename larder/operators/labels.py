"""Label encoding and class weights."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import constant_array
from larder.operators.joins import lookup_join
from larder.operators.profile import frequency_sort_keys, count_by_class
from larder.operators.ranking import grand_total, with_row_number
from larder.runtime.scratch import materialize

# The weights within each class sum to the number of labelled recipes divided by this constant.
WEIGHT_DIVISOR = 10


def filter_labelled(recipes: DataFrame) -> DataFrame:
    """Return the recipes with a non-null cuisine."""
    return recipes.filter(F.isnotnull("cuisine"))


def build_label_table(recipes: DataFrame) -> DataFrame:
    """Map each ``cuisine`` to a ``label``: 0 for the most frequent, ties in code point order."""
    ranked = with_row_number(
        materialize(count_by_class(filter_labelled(recipes))),
        frequency_sort_keys("cuisine"),
    )
    return ranked.select("cuisine", (F.col("place") - 1).alias("label"))


def most_frequent_cuisine(recipes: DataFrame) -> str | None:
    """Return the most frequent cuisine (label 0), or None if no recipe is labelled."""
    top_row = (
        count_by_class(filter_labelled(recipes))
        .orderBy(*frequency_sort_keys("cuisine"))
        .first()
    )
    return top_row and top_row.cuisine


def with_label(df: DataFrame, labels: DataFrame, row_key: str = "id") -> DataFrame:
    """Add ``label`` from a label table; null or unknown cuisines get a null label."""
    return lookup_join(df, labels, ["cuisine"], row_key=row_key).select(
        *df.columns, "label"
    )


def with_class_weight(recipes: DataFrame, divisor: float = WEIGHT_DIVISOR) -> DataFrame:
    """Return labelled recipes with ``cuisine_count``, ``n_labelled`` and inverse-frequency weights.

    Class sizes are aggregated and joined back, since a window would send each cuisine to one task.
    """
    counts = materialize(count_by_class(filter_labelled(recipes)))
    sizes = counts.select(
        "cuisine",
        F.col("n").alias("cuisine_count"),
        grand_total(counts).alias("n_labelled"),
    )
    weights = sizes.withColumn(
        "weight", F.col("n_labelled") / (F.col("cuisine_count") * divisor)
    )
    weighted = lookup_join(
        filter_labelled(recipes), weights, ["cuisine"], key_counts=counts
    )
    return weighted.select(*recipes.columns, "cuisine_count", "n_labelled", "weight")


@dataclass(frozen=True)
class ClassIndex:
    """A classifier's cuisine names and their recipe counts, in label order."""

    names: tuple[str, ...]
    sizes: tuple[int, ...]

    @classmethod
    def of(cls, recipes: DataFrame) -> ClassIndex:
        """Build the index from recipes, using the same order as ``build_label_table``."""
        return cls.from_counts(count_by_class(filter_labelled(recipes)))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> ClassIndex:
        """Build the index from class counts with columns ``cuisine`` and ``n``."""
        rows = counts.select("cuisine", "n").toArrow()
        rows = rows.sort_by([("n", "descending"), ("cuisine", "ascending")])
        return cls(tuple(rows["cuisine"].to_pylist()), tuple(rows["n"].to_pylist()))

    def __len__(self) -> int:
        return len(self.names)

    def with_label(self, df: DataFrame, row_key: str = "id") -> DataFrame:
        """Add the ``label`` of each row's cuisine, or null if the cuisine is not in the index."""
        labels = {"cuisine": self.names, "label": range(len(self))}
        table = pa.table(
            labels, schema=pa.schema({"cuisine": pa.string(), "label": pa.int32()})
        )
        return with_label(df, df.sparkSession.createDataFrame(table), row_key)

    def name_of(self, label: Column | str = "label") -> Column:
        """Decode a label column to cuisine names."""
        return F.get(constant_array(self.names, "string"), label)

    def weights(self, divisor: float = WEIGHT_DIVISOR) -> tuple[float, ...]:
        """Return the per-recipe weight of each class, matching ``with_class_weight``."""
        return tuple(sum(self.sizes) / (size * divisor) for size in self.sizes)
