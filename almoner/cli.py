"""Run any job from the command line."""

import argparse
import difflib
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from almoner.configuration import read_configuration, coerce_arguments
from almoner.evaluation import queries as evaluation
from almoner.extracts import queries as extracts
from almoner.features import queries as features
from almoner.labels import queries as labels
from almoner.modeling import queries as modeling
from almoner.plans import (
    best_model_run,
    blended_run,
    cohort_datasets,
    comparison_run,
    deliveries,
    end_to_end,
    export,
    feature_store,
    scoring,
    snapshots,
)
from almoner.session import build_session
from almoner.sources.tables import publish
from almoner.streaming import jobs as streams


def _get_public_functions(*modules) -> list[Callable]:
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        end_to_end.warehouse_to_scores_run,
        export.extracts_export_run,
        feature_store.feature_store_build,
        end_to_end.feature_store_from_extracts,
        deliveries.feature_store_from_delivery,
        deliveries.feature_store_export,
        deliveries.import_feature_store,
        deliveries.import_gifts,
        feature_store.warehouse_to_features,
        snapshots.snapshot_backfill,
        cohort_datasets.cohort_datasets_build,
        feature_store.label_task_types,
        feature_store.staged_feature_selection,
        comparison_run.cohort_model_comparison_run,
        comparison_run.cohort_regressor_comparison_run,
        best_model_run.best_classifier_run,
        best_model_run.best_regressor_run,
        blended_run.blended_classifier_run,
        scoring.score_new_donors,
        scoring.score_feature_store,
        streams.follow_share_months,
        streams.follow_email_months,
        streams.follow_site_days,
        streams.follow_lifetime_giving,
        *_get_public_functions(extracts, features, labels, modeling, evaluation),
    )
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.job not in jobs:
        suggestions = difflib.get_close_matches(args.job, jobs) or ["--help"]
        parser.error(f"there is no job {args.job}; try {' or '.join(suggestions)}")
    job = jobs[args.job]
    try:
        job_arguments = _build_job_arguments(job, args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    result = job(build_session(f"almoner {args.job}", args.master), **job_arguments)
    if args.output and "output" not in job_arguments:
        result = publish(result, args.output, args.job)
    if args.show:
        result.show(args.show, truncate=40)


def _build_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build all job arguments except the SparkSession and validate them before Spark starts."""
    signature = inspect.signature(job)
    settings = read_configuration(args.config) if args.config else {}
    for override in args.set:
        _apply_override(settings, override)
    if args.source:
        settings["source"] = args.source
    if args.output and "output" in signature.parameters:
        settings["output"] = args.output
    job_arguments = coerce_arguments(job, settings)
    signature.bind(None, **job_arguments)
    return job_arguments


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<33}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "almoner",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB")
    parser.add_argument("--source", help="folder with one <table>.parquet per table")
    parser.add_argument("--output", help="folder for the results")
    parser.add_argument(
        "--config", help="JSON or YAML file with the job's other arguments"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="as in config.blend=true",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    return parser


def _apply_override(settings: dict, override: str) -> None:
    path, _, raw_value = override.partition("=")
    *parents, name = path.split(".")
    for parent in parents:
        settings = settings.setdefault(parent, {})
    try:
        settings[name] = json.loads(raw_value)
    except json.JSONDecodeError:
        settings[name] = raw_value
