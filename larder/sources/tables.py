"""Input table schemas and their batch, streaming and catalog readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECIPES = _schema(
    id=LongType(), row_index=LongType(), cuisine=StringType(), ingredients=StringType()
)
RECIPE_FEED = _schema(
    message_id=LongType(),
    recipe_id=LongType(),
    sent_at=TimestampType(),
    arrived_at=TimestampType(),
    cuisine=StringType(),
    ingredients=StringType(),
)
UPLOAD_LINES = _schema(
    line_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    line_no=IntegerType(),
    line=StringType(),
)
GUESS_LOG = _schema(
    guess_id=LongType(),
    model=StringType(),
    scored_at=TimestampType(),
    cuisine=StringType(),
    guess=StringType(),
)
TRAINING_PICKS = _schema(recipe_id=LongType(), picked_at=TimestampType())
BLOCKED_LISTS = _schema(list_id=LongType(), entries=ArrayType(StringType()))
DOCUMENTS = _schema(doc_id=LongType(), text=StringType(), lang=StringType())

# The fields of an uploaded CSV line, in file order. The header leaves the first one unnamed.
UPLOAD_FIELDS = _schema(
    row_index=LongType(), id=LongType(), cuisine=StringType(), ingredients=StringType()
)
UPLOAD_HEADER = ",id,cuisine,ingredients"

SCHEMAS = {
    "recipes": RECIPES,
    "recipe_feed": RECIPE_FEED,
    "upload_lines": UPLOAD_LINES,
    "guess_log": GUESS_LOG,
    "training_picks": TRAINING_PICKS,
    "blocked_lists": BLOCKED_LISTS,
    "documents": DOCUMENTS,
}

# Approximate micro-batch size per core when processing a backlog.
_STREAM_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of existing and newly added files."""
    batch_bytes = _STREAM_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def register_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a Parquet table as a temp view with its inferred schema and return the view name."""
    view_name = f"larder_{name}"
    spark.read.parquet(f"{data_dir}/{name}.parquet").createOrReplaceTempView(view_name)
    return view_name


def read_named_table(
    spark: SparkSession, name: str, schema: StructType = RECIPES
) -> DataFrame:
    """Read the ``schema`` columns from a catalog table or view, validating names and types."""
    df = spark.table(name)
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {name} cannot be used: {'; '.join(errors)}")
    return df.select(*schema.names)
