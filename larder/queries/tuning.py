"""Queries for cross-validated Naive Bayes hyperparameter tuning and the end-to-end study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.models import tuning
from larder.plans import reports, scoring, selection
from larder.plans.full_study import run_full_study
from larder.queries import sql
from larder.queries.inputs import create_named_table_study, create_recipe_study
from larder.runtime.scratch import scratch_path
from larder.sources.tables import register_view

_METRICS = ("accuracy", "weighted_precision", "weighted_f1", "weighted_fpr", "macro_f1")

_SEARCH = ",".join(
    [
        sql.STUDY,
        f"""plan AS (
        SELECT (num_features * 10 + smoothing) * 10 + held_out AS trial, * FROM (
            SELECT *, unnest(range(5)) AS held_out FROM (
                SELECT *, unnest(range(1, 8))::INT AS smoothing FROM (
                    SELECT DISTINCT unnest([100, 500, 1000, 3000, {sql.VOCABULARY_SIZE}])
                        AS num_features))))""",
        "others AS (SELECT trial, (held_out + unnest(range(1, 5))) % 5 AS fold FROM plan)",
        sql.build_naive_bayes_ctes(
            "search",
            trials="SELECT trial, num_features, smoothing FROM plan",
            training="SELECT trial, id, cuisine, 1, tokens FROM train JOIN others USING (fold)",
            scoring="SELECT trial, id, cuisine, tokens FROM train JOIN plan ON fold = held_out",
        ),
        sql.build_metrics_sql("search"),
        """grid AS MATERIALIZED (
        SELECT num_features, smoothing, avg(weighted_f1) AS mean_f1
        FROM plan LEFT JOIN search_measures USING (trial) GROUP BY ALL)""",
        """best AS (
        FROM grid QUALIFY coalesce(mean_f1 >= max(mean_f1) OVER () - 1e-12, true)
        ORDER BY num_features, smoothing LIMIT 1)""",
        sql.build_naive_bayes_ctes(
            "tuned", trials="SELECT 0, num_features, smoothing FROM best"
        ),
    ]
)


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a five-fold grid search over feature count and smoothing, flagging the best pair."""
    return tuning.build_grid_table(spark, create_recipe_study(spark, data_dir).grid)


CROSS_VALIDATE_GRID_SQL = sql.build_statement(
    _SEARCH,
    """SELECT grid.*, best.smoothing IS NOT NULL AS is_best
    FROM grid LEFT JOIN best USING (num_features, smoothing)""",
)


def tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set cuisines with the best model, refitted on the full cleaned training set."""
    return create_recipe_study(spark, data_dir).tuned_predictions


TUNED_PREDICTIONS_SQL = sql.build_statement(
    _SEARCH,
    """SELECT id, cuisine, predicted, score, num_features, smoothing
    FROM tuned_predictions JOIN tuned_trials USING (trial)""",
)


def tuned_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and tune a classifier from raw recipes and report its test set metrics."""
    return reports.tuned_report(create_named_table_study(spark, data_dir))


TUNED_MODEL_REPORT_SQL = sql.build_statement(
    _SEARCH,
    sql.build_metrics_sql("tuned"),
    """SELECT num_features, smoothing, (SELECT mean_f1 FROM best) AS cv_f1,
        (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
        accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr, macro_f1
    FROM tuned_trials LEFT JOIN tuned_measures USING (trial)""",
)


def holdout_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set confusion matrices of the tuned and untuned classifiers."""
    return reports.build_confusion_matrices(create_recipe_study(spark, data_dir))


HOLDOUT_CONFUSION_MATRICES_SQL = sql.build_statement(
    _SEARCH,
    sql.build_naive_bayes_ctes("untuned"),
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, cuisine, predicted, count(*) AS n
        FROM {model}_predictions GROUP BY cuisine, predicted"""
        for model in ("tuned", "untuned")
    ),
)


def tuning_metric_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters selected by each of five metrics, with their test set scores."""
    return selection.metric_effect(create_recipe_study(spark, data_dir), _METRICS)


def _unpivot_metrics(metrics_table: str) -> str:
    return f"""(SELECT trial, weighted_f1 AS f1, unnest({list(_METRICS)}) AS metric,
        unnest([{", ".join(_METRICS)}]) AS score FROM {metrics_table})"""


TUNING_METRIC_EFFECT_SQL = sql.build_statement(
    _SEARCH,
    f"""means AS (
    SELECT metric, num_features, smoothing, avg(score) AS cv_score,
        avg(IF(metric = 'weighted_fpr', -score, score)) AS merit
    FROM (SELECT *, unnest({list(_METRICS)}) AS metric FROM plan)
    LEFT JOIN {_unpivot_metrics("search_measures")} USING (trial, metric) GROUP BY ALL)""",
    """picks AS MATERIALIZED (
    FROM (FROM means QUALIFY coalesce(merit >= max(merit) OVER (PARTITION BY metric) - 1e-12, true))
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY num_features, smoothing) = 1)""",
    sql.build_naive_bayes_ctes(
        "picked",
        trials="SELECT metric, num_features, smoothing FROM picks",
        training=f"SELECT unnest({list(_METRICS)}), id, cuisine, 1, tokens FROM train",
        scoring=f"SELECT unnest({list(_METRICS)}), id, cuisine, tokens FROM test",
    ),
    sql.build_metrics_sql("picked"),
    f"""SELECT metric, num_features, smoothing, cv_score, score AS test_score, f1 AS test_f1
    FROM picks LEFT JOIN (FROM {_unpivot_metrics("picked_measures")} WHERE trial = metric) USING (metric)
    """,
)


def fill_missing_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cuisines in the recipe table with the tuned classifier's predictions."""
    study = create_recipe_study(spark, data_dir)
    imputed = scoring.fill_missing_cuisines(study, scratch_path(spark, "completed"))
    return imputed.select("id", "cuisine", "filled", "probability")


FILL_MISSING_CUISINES_SQL = sql.build_statement(
    _SEARCH,
    sql.build_naive_bayes_ctes(
        "final",
        trials="SELECT 0, num_features, smoothing FROM best",
        training="""SELECT 0, min(id), min(cuisine), 1, list FROM sides
            GROUP BY list HAVING count(DISTINCT cuisine) = 1""",
        scoring="SELECT 0, id, cuisine, tokens FROM parsed WHERE cuisine IS NULL",
    ),
    """guesses AS (
    SELECT id, predicted, 1 / sum(exp(other.score - winner.score)) AS probability
    FROM final_predictions winner JOIN final_scores other USING (id) GROUP BY id, predicted)""",
    """SELECT id, coalesce(cuisine, predicted) AS cuisine, predicted IS NOT NULL AS filled,
        probability
    FROM recipes LEFT JOIN guesses USING (id)""",
)


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study, write its nine outputs, and return the row count of each."""
    view_name = register_view(spark, data_dir, "recipes")
    return run_full_study(spark, view_name, scratch_path(spark, "study"))
