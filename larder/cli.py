"""Profile, clean and classify recipes on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from larder.models import tuning
from larder.models.classifiers import CLASSIFIERS, BayesClassifier, load_model
from larder.models.naive_bayes import NAIVE_BAYES
from larder.operators import metrics, uploads
from larder.plans import ingest, reports, scoring, selection
from larder.plans.full_study import run_full_study
from larder.plans.study import Study, StudySettings
from larder.plans.training_data import prepare_training_data
from larder.queries.catalog import QUERIES
from larder.runtime.session import build_session
from larder.sources.csv_files import read_upload_files
from larder.sources.tables import read_table, register_view, stream_table
from larder.sources.versioned import VersionedFolder, attach_named_table
from larder.streaming import feed
from larder.streaming.guesses import DailyModelMetrics
from larder.streaming.uploads import UploadedRecipes

# Maps each streaming job name to its class and source table.
_STREAM_JOBS = {
    "uploads": (UploadedRecipes, "upload_lines"),
    "predictions": (feed.FeedPredictions, "recipe_feed"),
    "ingredient-counts": (feed.IngredientCounts, "recipe_feed"),
    "daily-cuisines": (feed.DailyCuisineCounts, "recipe_feed"),
    "clean-training-set": (feed.CleanTrainingSet, "recipe_feed"),
    "model": (feed.CurrentModel, "recipe_feed"),
    "daily-metrics": (DailyModelMetrics, "guess_log"),
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query."""
    result = QUERIES[args.name].run(spark, args.data)
    if args.output is None:
        return result
    output = VersionedFolder(spark, args.output)
    output.write(result)
    return output.read()


def _validate_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the valid line count and rejection reasons for each CSV file."""
    return uploads.build_validation_report(
        uploads.parse_lines(read_upload_files(spark, args.csv))
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a recipe table, or upsert them if the table already exists."""
    lines = read_upload_files(spark, args.csv)
    if attach_named_table(spark, args.table, f"{args.output}/table"):
        ingest.merge_lines(lines, args.table, args.output)
    else:
        ingest.load_latest(lines, args.table, args.output)
    return spark.table(args.table)


def _prepare_datasets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a cleaned training set and an unmodified test set."""
    return (
        prepare_training_data(_open_study(spark, args), args.output)
        .groupBy("fate")
        .count()
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a classifier, save it, and report its metrics on the held-out set."""
    study = _open_study(spark, args)
    if args.classifier != NAIVE_BAYES:
        classifier = CLASSIFIERS[args.classifier]
        training = study.stored_training
        params = None
        if args.tune:
            cv_scores = classifier.validate(training, args.folds, args.metric)
            params = list(cv_scores)[
                tuning.best_score_index(list(cv_scores.values()), args.metric)
            ]
        model = classifier.fit(training, params)
        model.save(args.output)
        return reports.build_model_report(study, model)
    report = (
        reports.tuned_report(study)
        if args.tune
        else reports.build_untuned_report(study)
    )
    (study.tuned_model if args.tune else study.untuned_model).save(args.output)
    return report


def _select_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune every classifier on the same folds; save the best model of each and the best overall."""
    classifiers = CLASSIFIERS | {NAIVE_BAYES: BayesClassifier(grid=args.smoothing_grid)}
    return selection.select_classifier(
        _open_study(spark, args), args.output, classifiers
    )


def _impute_cuisines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Impute missing cuisines with model predictions and write the recipes."""
    return scoring.fill_missing_cuisines(_open_study(spark, args), args.output)


def _train_from_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a table, then produce a saved model, predictions and a cuisine report."""
    lines = read_upload_files(spark, args.csv)
    return scoring.train_from_uploads(
        lines, args.output, args.table, _build_study_settings(args)
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each recipe in the feed with a saved model and write the predictions."""
    return scoring.score_feed(
        read_table(spark, args.data, "recipe_feed"), args.model, args.output
    )


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full study and write all results; rerun to resume."""
    return run_full_study(
        spark,
        _resolve_recipe_table(spark, args),
        args.output,
        _build_study_settings(args),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the available data, or keep it running on a trigger interval."""
    job_class, table = _STREAM_JOBS[args.job]
    if (args.model is None) == (job_class is feed.FeedPredictions):
        raise ValueError("--model is needed by the predictions job, and by no other")
    models = [] if args.model is None else [load_model(spark, args.model)]
    job = job_class(spark, args.output, *models)
    job.start(stream_table(spark, args.data, table), args.every).awaitTermination()
    return job.read()


def _resolve_recipe_table(spark: SparkSession, args: argparse.Namespace) -> str:
    return args.table or register_view(spark, args.data, "recipes")


def _open_study(spark: SparkSession, args: argparse.Namespace) -> Study:
    return Study.of_table(
        spark, _resolve_recipe_table(spark, args), _build_study_settings(args)
    )


def _build_study_settings(args: argparse.Namespace) -> StudySettings:
    return StudySettings(
        seed=args.seed,
        train_fraction=args.train_fraction,
        num_features=args.num_features,
        smoothing=args.smoothing,
        folds=args.folds,
        fractions=dict(args.fraction) or None,
        feature_grid=tuple(args.feature_grid),
        smoothing_grid=tuple(args.smoothing_grid),
        metric=args.metric,
    )


def _parse_cuisine_fraction(argument: str) -> tuple[str, float]:
    cuisine, fraction = argument.rsplit("=", 1)
    return cuisine, float(fraction)


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    data_help = "folder of input tables, each named <table>.parquet"
    common, data, recipes, csv, output, settings = (
        make_parent_parser() for _ in range(6)
    )
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    data.add_argument("--data", required=True, help=data_help)
    source = recipes.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=data_help)
    source.add_argument("--table", help="catalog table of recipes")
    csv.add_argument("--csv", required=True, help="CSV file, or folder of them")
    output.add_argument("--output", required=True, help="folder to store results in")
    settings.add_argument("--seed", type=int, default=StudySettings.seed)
    settings.add_argument(
        "--train-fraction", type=float, default=StudySettings.train_fraction
    )
    settings.add_argument(
        "--num-features", type=int, help="default: one per distinct token"
    )
    settings.add_argument("--smoothing", type=float, default=StudySettings.smoothing)
    settings.add_argument("--folds", type=int, default=StudySettings.folds)
    settings.add_argument(
        "--fraction",
        type=_parse_cuisine_fraction,
        action="append",
        default=[],
        metavar="CUISINE=SHARE",
        help="a training fraction for one cuisine; may be repeated",
    )
    settings.add_argument(
        "--feature-grid", type=int, nargs="+", default=StudySettings.feature_grid
    )
    settings.add_argument(
        "--smoothing-grid", type=float, nargs="+", default=StudySettings.smoothing_grid
    )
    settings.add_argument(
        "--metric", choices=metrics.METRIC_NAMES, default=StudySettings.metric
    )

    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, run, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(run)
        subparser = commands.add_parser(
            name, parents=[*parents, common], help=doc, description=doc
        )
        subparser.set_defaults(run=run)
        return subparser

    query = add_command("query", _run_query, data)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `larder list`"
    )
    query.add_argument("--output", help="folder to store the result in")
    add_command("validate", _validate_csv, csv)
    for name, run, parents in (
        ("load", _load_csv, []),
        ("train-csv", _train_from_csv, [settings]),
    ):
        loader = add_command(name, run, csv, output, *parents)
        loader.add_argument("--table", default="recipes", help="catalog table to write")
    add_command("prepare", _prepare_datasets, recipes, output, settings)
    train = add_command("train", _train, recipes, output, settings)
    train.add_argument(
        "--tune", action="store_true", help="choose settings by cross-validation"
    )
    train.add_argument("--classifier", choices=CLASSIFIERS, default=NAIVE_BAYES)
    add_command("select", _select_model, recipes, output, settings)
    add_command("fill", _impute_cuisines, recipes, output, settings)
    score = add_command("score", _score, data, output)
    score.add_argument("--model", required=True, help="folder of a saved model")
    add_command("study", _run_study, recipes, output, settings)
    stream = add_command("stream", _run_stream, data, output)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--model", help="folder of a saved model, for the predictions job"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. every "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query.run)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args).show(args.show, truncate=80)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"larder: {error}\n")
