"""Queries for the untuned Naive Bayes classifier: parameters, predictions and ablations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.tokens import extract_regex_matches
from larder.plans import reports, scoring
from larder.plans.study import Study
from larder.queries import sql
from larder.queries.inputs import create_named_table_study, create_recipe_study
from larder.runtime.scratch import scratch_path
from larder.sources.tables import read_table

_WEIGHTED = sql.build_naive_bayes_ctes(
    "weighted",
    training="SELECT 0, id, cuisine, weight, tokens FROM train JOIN classes USING (cuisine)",
)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Naive Bayes parameters fitted on TF-IDF features of the cleaned training set."""
    parameters_df = create_recipe_study(spark, data_dir).untuned_model.parameters()
    return parameters_df.select(
        "cuisine", "bucket", "label", "idf", "log_prior", "log_likelihood"
    )


NAIVE_BAYES_MODEL_SQL = sql.build_statement(
    sql.UNTUNED,
    """SELECT cuisine, bucket, label, idf, log_prior, log_likelihood
    FROM untuned_model JOIN classes USING (cuisine)""",
)


def naive_bayes_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model per cuisine to show where smoothing outweighs the training data."""
    return create_recipe_study(spark, data_dir).untuned_model.class_summary()


NAIVE_BAYES_CLASS_SUMMARY_SQL = sql.build_statement(
    sql.UNTUNED,
    """SELECT cuisine, label, n_recipes, log_prior, count(total) AS n_buckets,
        sum(IF(total IS NULL, exp(log_likelihood), 0)) AS unused_share
    FROM untuned_model JOIN classes USING (cuisine) LEFT JOIN untuned_sums USING (cuisine, bucket)
    GROUP BY ALL""",
)


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cuisine of each test recipe."""
    return create_recipe_study(spark, data_dir).untuned_predictions


NAIVE_BAYES_PREDICTIONS_SQL = sql.build_statement(
    sql.UNTUNED, "SELECT id, cuisine, predicted, score FROM untuned_predictions"
)


def naive_bayes_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test recipe's class probabilities as a measure of prediction confidence."""
    study = create_recipe_study(spark, data_dir)
    probabilities_df = study.untuned_model.probabilities(study.test)
    return probabilities_df.select("id", "candidate", "score", "probability")


NAIVE_BAYES_PROBABILITIES_SQL = sql.build_statement(
    sql.UNTUNED,
    "odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY id)) AS e FROM untuned_scores)",
    """SELECT id, candidate, score, IF(p < 1e-12, 0, p) AS probability
    FROM (SELECT *, e / sum(e) OVER (PARTITION BY id) AS p FROM odds)""",
)


def weighted_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model parameters with class weights that balance rare and common cuisines."""
    study = create_recipe_study(spark, data_dir)
    parameters_df = study.untuned_model.weighted(study.classes.weights()).parameters()
    return parameters_df.select("cuisine", "bucket", "log_prior", "log_likelihood")


WEIGHTED_NAIVE_BAYES_MODEL_SQL = sql.build_statement(
    sql.STUDY,
    _WEIGHTED,
    "SELECT cuisine, bucket, log_prior, log_likelihood FROM weighted_model",
)


def telling_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cuisine's 20 most informative ingredients, mapped back from hash buckets."""
    study = create_recipe_study(spark, data_dir)
    train_df = study.stored_training.recipes
    return study.untuned_model.telling_tokens(train_df)


TELLING_INGREDIENTS_SQL = sql.build_statement(
    sql.UNTUNED,
    """strengths AS (
        SELECT cuisine, bucket,
            log_likelihood - avg(log_likelihood) OVER (PARTITION BY bucket) AS strength
        FROM untuned_model)""",
    """SELECT cuisine,
        row_number() OVER (
            PARTITION BY cuisine ORDER BY round(strength, 6) DESC, token)::INT AS place,
        token, bucket, strength
    FROM (SELECT DISTINCT cuisine, unnest(tokens) AS token FROM train)
    JOIN token_buckets USING (token) JOIN strengths USING (cuisine, bucket) QUALIFY place <= 20""",
)


def untuned_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the untuned pipeline (split, clean, fit, score, evaluate) and return test metrics."""
    return reports.build_untuned_report(create_named_table_study(spark, data_dir))


UNTUNED_MODEL_REPORT_SQL = sql.build_statement(
    sql.UNTUNED,
    sql.build_metrics_sql("untuned"),
    """SELECT num_features, smoothing, (SELECT count(*) FROM train) AS n_train,
        (SELECT count(*) FROM test) AS n_test,
        accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr, macro_f1
    FROM untuned_trials LEFT JOIN untuned_measures USING (trial)""",
)


def smoothing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test macro F1 for increasing smoothing values."""
    return reports.smoothing_curve(create_recipe_study(spark, data_dir))


SMOOTHING_CURVE_SQL = sql.build_statement(
    sql.STUDY,
    sql.build_naive_bayes_ctes(
        "curve",
        trials=f"SELECT range, {sql.VOCABULARY_SIZE}, range::INT FROM range(1, 8)",
        training="SELECT unnest(range(1, 8)), id, cuisine, 1, tokens FROM train",
        scoring="""SELECT unnest(range(1, 8)), id, cuisine, tokens
            FROM fates WHERE fate IN ('train', 'test')""",
    ),
    *[
        sql.measures(
            split,
            f"SELECT trial, cuisine, predicted FROM curve_predictions SEMI JOIN {split} USING (id)",
        )
        for split in ("train", "test")
    ],
    """SELECT smoothing, a.macro_f1 AS train_macro_f1, b.macro_f1 AS test_macro_f1
    FROM curve_trials LEFT JOIN train_measures a USING (trial)
    LEFT JOIN test_measures b USING (trial)""",
)


def class_weighting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-cuisine test metrics with and without class weights."""
    return reports.evaluate_class_weighting(create_recipe_study(spark, data_dir))


CLASS_WEIGHTING_EFFECT_SQL = sql.build_statement(
    sql.UNTUNED,
    _WEIGHTED,
    sql.build_metrics_sql("untuned"),
    sql.build_metrics_sql("weighted"),
    """SELECT cuisine, a.n_true, a.recall AS recall_plain, b.recall AS recall_weighted,
        a.f1 AS f1_plain, b.f1 AS f1_weighted
    FROM untuned_classes a JOIN weighted_classes b USING (cuisine)""",
)


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing label conflicts and duplicates from training affects test metrics."""
    return reports.evaluate_cleaning_stages(create_recipe_study(spark, data_dir))


_TRAINING_SETS = "unnest(['uncleaned', 'no_conflicts', 'cleaned'])"

CLEANING_EFFECT_SQL = sql.build_statement(
    sql.STUDY,
    sql.build_naive_bayes_ctes(
        "stage",
        trials=f"SELECT {_TRAINING_SETS}, {sql.VOCABULARY_SIZE}, 2",
        training="""SELECT 'uncleaned', id, cuisine, 1, tokens FROM fates WHERE side = 'train'
            UNION ALL SELECT 'no_conflicts', id, cuisine, 1, tokens
                FROM fates WHERE fate IN ('train', 'duplicate')
            UNION ALL SELECT 'cleaned', id, cuisine, 1, tokens FROM train""",
        scoring=f"SELECT {_TRAINING_SETS}, id, cuisine, tokens FROM test",
    ),
    sql.build_metrics_sql("stage"),
    """SELECT trial AS training_set,
        (SELECT count(*) FROM stage_training t WHERE t.trial = stage_trials.trial) AS n_train,
        accuracy, weighted_f1, macro_f1
    FROM stage_trials LEFT JOIN stage_measures USING (trial)""",
)


def score_feed_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, reload it in a separate step and write a prediction for each feed recipe."""
    output_dir = scratch_path(spark, "feed-scoring")
    create_recipe_study(spark, data_dir).untuned_model.save(f"{output_dir}/model")
    feed_df = read_table(spark, data_dir, "recipe_feed")
    return scoring.score_feed(
        feed_df, f"{output_dir}/model", f"{output_dir}/predictions"
    )


SCORE_FEED_WITH_SAVED_MODEL_SQL = sql.build_statement(
    sql.SCORED_MESSAGES,
    """SELECT recipe_id, message_id, predicted, score FROM scored_messages
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1""",
)


def document_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classification pipeline on labelled documents and return per-language metrics."""
    documents_df = read_table(spark, data_dir, "documents")
    words = extract_regex_matches("text")
    study = Study(documents_df, tokens=words, id_column="doc_id", class_column="lang")
    return reports.build_class_report(study).withColumnRenamed("cuisine", "lang")


_PARSED_DOCUMENTS = f"""parsed AS (
    SELECT doc_id AS id, lang AS cuisine, {sql.WORDS} AS tokens, list_sort(tokens) AS list
    FROM documents)"""

DOCUMENT_LANGUAGE_REPORT_SQL = f"SELECT * RENAME (cuisine AS lang) FROM ({sql.build_class_report_sql(_PARSED_DOCUMENTS)})"
