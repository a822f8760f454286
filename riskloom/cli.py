"""Command line: run any job or query by name or one experiment, or work from a saved model or run."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import (
    batch,
    experiment,
    explanation,
    label_refresh,
    recalibration,
    review,
    saved_run,
    scoring,
    study,
    validation,
)
from riskloom.operators.policy import ALL_BANDS, BANDS
from riskloom.plans import (
    calibration,
    dashboard,
    evaluation,
    features,
    intake,
    labels,
    modelling,
    monitoring,
    policy,
)
from riskloom.session import build_session
from riskloom.settings import DEFAULTS, Settings
from riskloom.streaming import backfills

_JOB_MODULES = (
    batch,
    validation,
    experiment,
    study,
    scoring,
    explanation,
    saved_run,
    recalibration,
    review,
    label_refresh,
)
_QUERY_MODULES = (
    intake,
    labels,
    features,
    modelling,
    calibration,
    evaluation,
    monitoring,
    policy,
    dashboard,
)

_MODEL_COMMANDS = {
    "score": scoring.score_applicants,
    "decide": scoring.decide_applicants,
    "explain": explanation.explain_applicants,
    "recalibrate": recalibration.recalibrate_policy,
    "review": review.review_portfolio,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str, Settings], DataFrame]]:
    """Return the public jobs and queries with the signature ``(spark, data_dir, settings)``, keyed by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, backfills, *_QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)
        == ["spark", "data_dir", "settings"]
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--config", help="TOML file of settings")
    common.add_argument("--data-dir", help="folder of the input tables")
    common.add_argument("--output-dir", help="folder for published files")
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override one setting",
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )

    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and queries")
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job or query"
    )
    run_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    subparsers.add_parser(
        "experiment", parents=[common], help="run and record one experiment"
    ).add_argument("name")
    for name in _MODEL_COMMANDS:
        subparsers.add_parser(
            name, parents=[common], help=f"{name} with a saved model"
        ).add_argument("model_dir")
    subparsers.add_parser(
        "evaluate", parents=[common], help="judge a finished run's scores"
    ).add_argument("run_dir")
    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=[common], help="report on a finished run"
    )
    dashboard_parser.add_argument("run_dir")
    dashboard_parser.add_argument(
        "--band", choices=[ALL_BANDS, *(band.name for band in BANDS)], default=ALL_BANDS
    )
    return parser


def _load_base_settings(args: argparse.Namespace) -> Settings:
    paths = {"data_dir": args.data_dir, "output_dir": args.output_dir}
    settings = Settings.from_file(args.config) if args.config else DEFAULTS
    return settings.with_overrides(
        f"paths.{name}={path}" for name, path in paths.items() if path
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return

    try:
        base_settings = _load_base_settings(args)
        settings = base_settings.with_overrides(args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    data_dir = settings.paths.data_dir
    if not data_dir and "run_dir" not in args:
        parser.error("give --data-dir, or data_dir under [paths] in the configuration")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "experiment":
        result = experiment.run_experiments(
            spark, data_dir, {args.name: args.set}, base_settings
        )
    elif args.command in _MODEL_COMMANDS:
        result = _MODEL_COMMANDS[args.command](
            spark, data_dir, args.model_dir, settings
        )
    elif args.command == "evaluate":
        result = saved_run.publish_evaluation(spark, args.run_dir, settings)
    elif args.command == "dashboard":
        result = saved_run.publish_dashboard(spark, args.run_dir, args.band, settings)
    else:
        result = discover_queries()[args.name](spark, data_dir, settings)

    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
