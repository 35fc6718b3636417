"""Queries that run each streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.tokens import join_tokens
from larder.queries import sql
from larder.queries.inputs import create_recipe_study
from larder.runtime.scratch import scratch_path
from larder.sources.tables import stream_table
from larder.streaming import feed
from larder.streaming.guesses import DailyModelMetrics
from larder.streaming.uploads import UploadedRecipes

_MESSAGES = sql.parsed("(SELECT DISTINCT message_id AS id, * FROM recipe_feed)")


def _utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed CSV uploads into a recipe table, quarantining invalid lines."""
    job = UploadedRecipes(spark, scratch_path(spark, "uploaded-recipes"))
    return job.catch_up(stream_table(spark, data_dir, "upload_lines"))


STREAM_CSV_UPLOADS_SQL = sql.build_statement(
    sql.VALIDATED_LINES,
    "SELECT id, line_id, row_index, cuisine, ingredients FROM latest_lines",
)


def stream_score_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cuisine of incoming messages, storing one prediction per message."""
    model = create_recipe_study(spark, data_dir).untuned_model
    job = feed.FeedPredictions(spark, scratch_path(spark, "feed-predictions"), model)
    return job.catch_up(stream_table(spark, data_dir, "recipe_feed"))


STREAM_SCORE_RECIPES_SQL = sql.build_statement(
    sql.SCORED_MESSAGES,
    "SELECT message_id, recipe_id, predicted, score FROM scored_messages",
)


def stream_ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update ingredient counts and percentages as recipes arrive."""
    job = feed.IngredientCounts(spark, scratch_path(spark, "ingredient-counts"))
    return job.catch_up(stream_table(spark, data_dir, "recipe_feed"))


STREAM_INGREDIENT_COUNTS_SQL = sql.build_statement(
    _MESSAGES,
    sql.OCCURRENCES,
    """SELECT token, count(*) AS n, 100 * n / sum(n) OVER () AS percent_count
    FROM occurrences GROUP BY token""",
)


def stream_daily_cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily class distribution of incoming recipes, including late-arriving data."""
    job = feed.DailyCuisineCounts(spark, scratch_path(spark, "daily-cuisines"))
    return job.catch_up(stream_table(spark, data_dir, "recipe_feed"))


STREAM_DAILY_CUISINE_COUNTS_SQL = f"""
SELECT sent_on, cuisine, count(DISTINCT message_id) AS n,
    100 * n / sum(n) OVER (PARTITION BY sent_on) AS percent_count
FROM (SELECT *, {_utc_date("coalesce(sent_at, arrived_at)")} AS sent_on FROM recipe_feed)
WHERE cuisine IS NOT NULL GROUP BY sent_on, cuisine"""


def stream_clean_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated training set without label conflicts as recipes arrive."""
    job = feed.CleanTrainingSet(spark, scratch_path(spark, "clean-training-set"))
    training_set = job.catch_up(stream_table(spark, data_dir, "recipe_feed"))
    return training_set.select(
        "message_id", "cuisine", join_tokens("tokens").alias("sorted_list"), "n_copies"
    )


STREAM_CLEAN_TRAINING_SET_SQL = sql.build_statement(
    _MESSAGES,
    f"""SELECT min(id) AS message_id, any_value(cuisine) AS cuisine,
        {sql.joined("list")} AS sorted_list, count(*) AS n_copies
    FROM parsed WHERE cuisine IS NOT NULL
    GROUP BY list HAVING count(DISTINCT parsed.cuisine) = 1""",
)


def stream_daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each classifier's daily accuracy and F1 as labelled predictions arrive."""
    job = DailyModelMetrics(spark, scratch_path(spark, "daily-metrics"))
    return job.catch_up(stream_table(spark, data_dir, "guess_log"))


STREAM_DAILY_MODEL_METRICS_SQL = sql.build_statement(
    sql.measures(
        "daily",
        f"""SELECT {{'model': model, 'day': {_utc_date("scored_at")}}}, cuisine, guess
        FROM guess_log WHERE cuisine IS NOT NULL AND guess IS NOT NULL""",
    ),
    """SELECT trial.model AS model, trial.day AS scored_on, n_pairs, accuracy, weighted_f1, macro_f1
    FROM daily_measures""",
)


def stream_naive_bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a Naive Bayes model to match a batch fit on all labelled messages."""
    job = feed.CurrentModel(spark, scratch_path(spark, "current-model"))
    return job.catch_up(stream_table(spark, data_dir, "recipe_feed"))


STREAM_NAIVE_BAYES_UPDATE_SQL = sql.build_statement(
    _MESSAGES,
    sql.CLASSES,
    sql.TERM_COUNTS,
    sql.build_naive_bayes_ctes(
        "feed",
        trials="SELECT 0, 3000, 2",
        training="SELECT 0, id, cuisine, 1, tokens FROM parsed WHERE cuisine IS NOT NULL",
        scoring="SELECT 0, id, cuisine, tokens FROM parsed",
    ),
    "SELECT cuisine, bucket, n_recipes AS n_messages, log_prior, log_likelihood FROM feed_model",
)
