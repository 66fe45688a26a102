"""Command-line interface: ``python -m holdfast [JOB] (--data FOLDER | --csv PATH) [options]``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import Guardrails, SplitSettings, ThresholdRules, Tolerances
from holdfast.plans import (
    audit,
    configured,
    deployment,
    evaluation,
    experiments,
    exploration,
    feature_evaluation,
    final_models,
    ingest,
    models,
    monitoring,
    preparation,
    searches,
)
from holdfast.plans.study import ProtocolError
from holdfast.session import build_session
from holdfast.sources.outputs import MissingOutputError
from holdfast.streaming import feeds, predictions

JobFunction = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    audit,
    preparation,
    experiments,
    evaluation,
    models,
    searches,
    feature_evaluation,
    final_models,
    exploration,
    configured,
    deployment,
    monitoring,
    feeds,
    predictions,
)
PHASES: dict[str, JobFunction] = {
    "validate": ingest.default_validation_run,
    "phase1": audit.data_audit_run,
    "phase2": feature_evaluation.feature_evaluation_run,
    "phase3": final_models.final_models_run,
    "all": final_models.end_to_end_run,
}
MAX_DISPLAY_ROWS = 40


def discover_jobs() -> dict[str, JobFunction]:
    """Return the public functions in ``JOB_MODULES`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _read_json(path: str) -> Any:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Audit, model and monitor customer churn on Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        default="validate",
        help=f"{', '.join(PHASES)} or a job (default: validate)",
    )

    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", help="folder that holds the input tables as <name>.parquet"
    )
    source.add_argument(
        "--csv", help="CSV export of subscribers: a file, a folder or a glob pattern"
    )
    source.add_argument("--list", action="store_true", help="list the jobs and exit")

    parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder for the job's files; name it again to carry on",
    )
    parser.add_argument(
        "--save-result",
        help="new folder in which to save the returned table as Parquet",
    )
    parser.add_argument("--master", help="Spark master, if spark-submit gives none")

    split = parser.add_argument_group("split and folds")
    split.add_argument("--seed", type=int, help="seed of every random choice")
    split.add_argument("--test-size", type=float, help="share of the rows to hold out")
    split.add_argument("--n-folds", type=int, help="number of cross-validation folds")
    split.add_argument(
        "--max-fit-rows",
        type=int,
        help="most labelled rows that a forest or a network learns from",
    )

    rules = parser.add_argument_group("how the forests' thresholds are chosen")
    rules.add_argument(
        "--accuracy-thresholds",
        type=float,
        nargs="+",
        help="thresholds to try for accuracy",
    )
    rules.add_argument(
        "--recall-thresholds",
        type=float,
        nargs="+",
        help="thresholds to try for recall",
    )
    rules.add_argument(
        "--min-precision",
        type=float,
        help="least precision at the threshold for recall",
    )
    rules.add_argument(
        "--min-prauc",
        type=float,
        help="least average precision of the model for recall",
    )

    tolerances = parser.add_argument_group("what a candidate feature may cost")
    tolerances.add_argument(
        "--recall-drop",
        type=float,
        help="loss of recall, when the objective is accuracy",
    )
    tolerances.add_argument(
        "--precision-drop",
        type=float,
        help="loss of precision, when the objective is recall",
    )
    tolerances.add_argument(
        "--prauc-drop",
        type=float,
        help="loss of average precision, when the objective is recall",
    )
    tolerances.add_argument(
        "--std-increase",
        type=float,
        help="relative growth of the deviation across folds",
    )

    other = parser.add_argument_group("other settings")
    other.add_argument(
        "--grid",
        type=json.loads,
        help='parts of the search grid to replace: {"n_draws": 6}',
    )
    other.add_argument(
        "--document",
        type=_read_json,
        help="JSON file that describes a configured study",
    )
    other.add_argument(
        "--n-kept", type=int, help="number of features that a selection keeps"
    )
    other.add_argument(
        "--n-bins", type=int, help="cuts per column that the selecting tree tries"
    )
    other.add_argument(
        "--keep-copies",
        dest="deduplicate",
        action="store_const",
        const=False,
        help="leave copies in the model base",
    )
    other.add_argument(
        "--study",
        dest="study_dir",
        help="output folder of phase 3, whose models score the accounts",
    )
    other.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch of a stream"
    )
    return parser


def _parse_threshold_rules(options: Mapping[str, Any]) -> ThresholdRules:
    accuracy_rule = ThresholdRules().accuracy
    recall_rule = ThresholdRules().recall
    guardrail_overrides = {
        field.name: options[field.name]
        for field in fields(Guardrails)
        if field.name in options
    }
    recall_rule = replace(
        recall_rule, guardrails=replace(recall_rule.guardrails, **guardrail_overrides)
    )
    return ThresholdRules(
        replace(
            accuracy_rule,
            thresholds=options.get("accuracy_thresholds", accuracy_rule.thresholds),
        ),
        replace(
            recall_rule,
            thresholds=options.get("recall_thresholds", recall_rule.thresholds),
        ),
    )


def _build_job_kwargs(job: JobFunction, args: argparse.Namespace) -> dict[str, Any]:
    """Convert the supplied CLI options to job keyword arguments. Raise ``ValueError`` for unsupported options."""
    options = {name: value for name, value in vars(args).items() if value is not None}
    passthrough = (
        "output_dir",
        "grid",
        "document",
        "n_kept",
        "n_bins",
        "deduplicate",
        "study_dir",
        "files_per_batch",
    )
    job_kwargs = {name: options[name] for name in passthrough if name in options}
    for name, config_cls in (("settings", SplitSettings), ("tolerances", Tolerances)):
        if overrides := {
            field.name: options[field.name]
            for field in fields(config_cls)
            if field.name in options
        }:
            job_kwargs[name] = config_cls(**overrides)
    if (rules := _parse_threshold_rules(options)) != ThresholdRules():
        job_kwargs["rules"] = rules

    parameters = inspect.signature(job).parameters
    if unsupported := sorted(set(job_kwargs) - set(parameters)):
        raise ValueError(f"{job.__name__} does not take {unsupported}")
    if "grid" in job_kwargs:
        default_grid = parameters["grid"].default
        if unknown_keys := sorted(
            set(job_kwargs["grid"]) - {field.name for field in fields(default_grid)}
        ):
            raise ValueError(f"the grid of {job.__name__} has no {unknown_keys}")
        job_kwargs["grid"] = replace(default_grid, **job_kwargs["grid"])
    return job_kwargs


def _run_job(
    spark: SparkSession,
    job: JobFunction,
    args: argparse.Namespace,
    job_kwargs: dict[str, Any],
) -> DataFrame:
    if args.data:
        return job(spark, args.data, **job_kwargs)
    if job is feeds.stream_export_dedup:
        return feeds.stream_csv_folder(spark, args.csv, **job_kwargs)
    if job is ingest.record_table_merge:
        return ingest.merge_csv_files(spark, args.csv, **job_kwargs)
    staging_dir = f"{args.output_dir}/staged_export" if args.output_dir else None
    return job(
        spark, ingest.stage_csv_files(spark, args.csv, staging_dir), **job_kwargs
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show the first rows of its result, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.list:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    job = PHASES.get(args.job) or jobs.get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; --list names them all")
    try:
        job_kwargs = _build_job_kwargs(job, args)
        spark = build_session(args.master)
        result_df = _run_job(spark, job, args, job_kwargs)
    except (FileNotFoundError, MissingOutputError, ProtocolError, ValueError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = spark.read.parquet(args.save_result)
    result_df.show(MAX_DISPLAY_ROWS, truncate=80)
    return 0
