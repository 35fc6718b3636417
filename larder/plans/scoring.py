"""Jobs for model training, persistence and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.models.classifiers import CLASSIFIERS, Model, load_model
from larder.models.naive_bayes import NaiveBayesModel
from larder.models.training_set import TrainingSet
from larder.operators.cleaning import clean_training_set
from larder.operators.labels import filter_labelled
from larder.operators.ranking import get_latest_per_key
from larder.operators.tokenize import tokenize
from larder.plans import ingest, reports
from larder.plans.study import Study, StudySettings
from larder.sources.versioned import VersionedFolder


def train_from_uploads(
    lines_df: DataFrame,
    output_dir: str,
    table_name: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Ingest raw CSV lines, train a model and return the saved per-cuisine test report.

    Recipes are loaded into the catalog table ``table_name``. ``output_dir`` holds that table, its
    quarantined records, and the ``model``, ``predictions`` and ``report`` outputs.
    """
    spark = lines_df.sparkSession
    ingest.load_latest(lines_df, table_name, output_dir)
    study = Study.of_table(spark, table_name, settings)
    study.untuned_model.save(f"{output_dir}/model")

    predictions_output = VersionedFolder(spark, f"{output_dir}/predictions")
    predictions_output.write(study.untuned_predictions)
    study.untuned_predictions = predictions_output.read()

    report_output = VersionedFolder(spark, f"{output_dir}/report")
    report_output.write(reports.build_class_report(study))
    return report_output.read()


def predict_messages(model: Model, messages_df: DataFrame) -> DataFrame:
    """Return the ``predicted`` cuisine and ``score`` for each feed message.

    Messages must already be deduplicated. Any existing cuisine label is ignored.
    """
    recipes_df = tokenize(messages_df).select(
        F.col("message_id").alias("id"), "recipe_id", "tokens"
    )
    return (
        model.predict(recipes_df).withColumnRenamed("id", "message_id").drop("tokens")
    )


def score_feed(feed_df: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score each recipe's latest version with a saved model, then write and return the predictions.

    The latest version is chosen by ``sent_at``, with ties broken by the highest ``message_id``.
    """
    spark = feed_df.sparkSession
    model = load_model(spark, model_dir)
    versions_df = feed_df.select("recipe_id", "message_id", "sent_at", "ingredients")
    latest_df = get_latest_per_key(
        versions_df, ["recipe_id"], ["sent_at", "message_id"]
    )
    predictions_df = predict_messages(model, latest_df)
    output = VersionedFolder(spark, output_dir)
    output.write(predictions_df.select("recipe_id", "message_id", "predicted", "score"))
    return output.read()


def train_and_score_feed(
    study: Study, classifier_name: str, feed_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit the named classifier, save it to ``model`` and write feed scores to ``predictions``."""
    CLASSIFIERS[classifier_name].fit(study.stored_training).save(f"{output_dir}/model")
    return score_feed(feed_df, f"{output_dir}/model", f"{output_dir}/predictions")


def fill_missing_cuisines(study: Study, output_dir: str) -> DataFrame:
    """Impute missing cuisines with predictions, write all rows and return the saved output.

    No evaluation follows, so the tuned model is refitted on the cleaned recipes from both splits.
    Imputed rows are flagged as ``filled`` and include the prediction's ``probability``.
    """
    best_params = study.best_point
    indexed_df = study.classes.with_label(filter_labelled(study.recipes))
    cleaned_df = clean_training_set(indexed_df, "label").withColumn(
        "cuisine", study.classes.name_of()
    )
    training_set = TrainingSet(cleaned_df, study.classes, best_params.num_features)
    model = NaiveBayesModel.fit(training_set, best_params.smoothing)

    should_impute = F.isnull("cuisine") & F.lit(model.n_train > 0)
    predictions_df = model.predict_with_probability(study.parsed.filter(should_impute))
    imputed_df = predictions_df.withColumns(
        {"cuisine": F.col("predicted"), "filled": F.lit(True)}
    )
    unchanged_df = study.rows.filter(~should_impute).withColumns(
        {"filled": F.lit(False), "probability": F.lit(None).cast("double")}
    )
    output = VersionedFolder(study.spark, output_dir)
    output.write(unchanged_df.union(imputed_df.select(*unchanged_df.columns)))
    return output.read()
