"""Explore flight delays, train a model on them and score new flights."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import OffblockError
from offblock.jobs import score
from offblock.jobs.explore import explore
from offblock.jobs.history import update_history
from offblock.jobs.prepare import prepare
from offblock.jobs.retrain import retrain
from offblock.jobs.train import train
from offblock.jobs.workflow import STAGES, Workflow
from offblock.models.families import FAMILIES_BY_NAME, Family
from offblock.models.scoring import DEFAULT_FLOOR
from offblock.schema import CATEGORY_INPUTS
from offblock.session import get_session

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PATH_ARG_HELP = {
    "flights": "flight history: a file or folder of Parquet, or of plain or compressed CSV",
    "planes": "aircraft register: Parquet or CSV",
    "reports": "flight reports: Parquet",
    "table": "folder of the training table",
    "model": "folder of the saved model",
    "log": "folder of the training log",
    "output": "folder for the results",
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary. Return exit code 1 on an ``OffblockError``."""
    args = _parser().parse_args(argv)
    try:
        summary = args.command(get_session(), args)
    except OffblockError as error:
        print(f"offblock: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    add_command("explore", _explore, "flights", "output")
    prepare_parser = add_command("prepare", _prepare, "flights", "planes", "table")
    train_parser = add_command("train", _train, "table", "model", "log")
    add_command("retrain", _retrain, "flights", "reports", "planes", "model", "log")
    score_files_parser = add_command(
        "score-files", _score_files, "model", "planes", "output"
    )
    score_reports_parser = add_command(
        "score-reports", _score_reports, "model", "reports", "planes", "output"
    )
    score_legacy_parser = add_command(
        "score-legacy", _score_legacy, "model", "reports", "planes", "output"
    )
    predict_parser = add_command(
        "predict", _predict, "model", "reports", "planes", "output"
    )
    workflow_parser = add_command(
        "workflow", _workflow, "flights", "planes", "reports", "output"
    )
    add_command("update-history", _update_history, "flights", "reports", "output")

    prepare_parser.add_argument(
        "--fit-on-train-split",
        action="store_true",
        help="keep test rows out of the encoder",
    )
    prepare_parser.add_argument(
        "--drop-incomplete",
        action="store_true",
        help="drop flights instead of filling in 0",
    )
    train_parser.add_argument(
        "--select-on", choices=["test_rmse", "cv_rmse"], default="test_rmse"
    )
    score_files_parser.add_argument(
        "inputs", nargs="+", help="CSV files, folders or globs"
    )
    score_files_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid file instead of skipping it",
    )
    score_files_parser.add_argument(
        "--quoted", action="store_true", help="allow names and fields in double quotes"
    )
    for category in CATEGORY_INPUTS:
        score_legacy_parser.add_argument(
            f"--{category}",
            required=True,
            help="the model's label,index CSV dictionary",
        )
    score_reports_parser.add_argument("--datasets", nargs="+", help="score only these")
    workflow_parser.add_argument(
        "--stage",
        choices=STAGES,
        help="run only this stage, even if it has finished before",
    )
    for subparser, tune in ((train_parser, True), (workflow_parser, False)):
        subparser.add_argument(
            "--families",
            nargs="+",
            choices=FAMILIES_BY_NAME,
            default=list(FAMILIES_BY_NAME),
        )
        subparser.add_argument(
            "--tune",
            action=argparse.BooleanOptionalAction,
            default=tune,
            help="search the grids",
        )
    for subparser in (score_files_parser, score_reports_parser, predict_parser):
        subparser.add_argument(
            "--allow-negative",
            action="store_true",
            help="do not raise predictions to 0",
        )
    return parser


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the exploratory study of arrival delay."""
    return explore(spark, args.flights, args.output)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the training table with its dictionaries and deviations."""
    table = prepare(
        spark,
        args.flights,
        args.planes,
        args.table,
        args.fit_on_train_split,
        not args.drop_incomplete,
    )
    return table.rows.groupBy().count()


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare model families on the training table, and save and log the best."""
    return train(
        spark,
        args.table,
        args.model,
        args.log,
        _get_model_families(args),
        args.tune,
        args.select_on,
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain with new reports, and replace the saved model if that predicts the latest month better."""
    return retrain(spark, args.flights, args.reports, args.planes, args.model, args.log)


def _score_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and score CSV files of flights."""
    paths = args.model, args.inputs, args.planes, args.output
    return score.score_files(
        spark, *paths, args.strict, _get_prediction_floor(args), args.quoted
    )


def _score_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score labelled flight reports, dataset by dataset."""
    paths = args.model, args.reports, args.planes, args.output
    return score.score_reports(
        spark, *paths, args.datasets, _get_prediction_floor(args)
    ).metrics


def _score_legacy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score labelled reports with a plain MLlib regressor, as the older scoring job did."""
    dictionaries = {category: getattr(args, category) for category in CATEGORY_INPUTS}
    paths = args.reports, args.planes, args.output
    return score.score_with_mllib_regressor(
        spark, args.model, dictionaries, *paths
    ).metrics


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the arrival delay of flights that have just taken off."""
    predictions = score.predict_takeoffs(
        spark,
        args.model,
        args.reports,
        args.planes,
        args.output,
        _get_prediction_floor(args),
    )
    return predictions.groupBy("scorable").count()


def _workflow(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Prepare, train and score, resuming after the stages that have finished."""
    workflow = Workflow(
        spark,
        args.flights,
        args.planes,
        args.reports,
        args.output,
        _get_model_families(args),
        args.tune,
    )
    workflow.run(args.stage)
    return workflow.metrics() if args.stage in (None, "score") else None


def _update_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge final reports and corrections into the stored flight history."""
    return (
        update_history(spark, args.flights, args.reports, args.output)
        .groupBy("merge_action")
        .count()
    )


def _get_model_families(args: argparse.Namespace) -> list[Family]:
    return [FAMILIES_BY_NAME[name] for name in args.families]


def _get_prediction_floor(args: argparse.Namespace) -> float | None:
    return None if args.allow_negative else DEFAULT_FLOOR
