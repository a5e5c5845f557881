"""Command-line entry point for all jobs: `python -m faresift JOB --input IN --output OUT`."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from faresift.plans import (
    bookkeeping,
    combining,
    comparison,
    export_training,
    features,
    ingestion,
    preparation,
    publishing,
    sampling,
    scoring,
    sweeps,
    training,
    validation,
)
from faresift.runtime import session_builder
from faresift.schema import FeatureSpec
from faresift.settings import Settings
from faresift.streaming import monitors, tickets
from faresift.streaming.core import StreamHandle

JOBS: dict[str, Callable] = {
    "ingest": ingestion.ingest_exports,
    "merge-feed": ingestion.merge_feed,
    "dictionary": features.build_dictionary,
    "statistics": features.measure_numbers,
    "prepare": preparation.prepare,
    "split": sampling.split_tickets,
    "oversample": sampling.oversample_tickets,
    "undersample": sampling.undersample_tickets,
    "undersample-hardest": sampling.undersample_by_hardness,
    "smote": sampling.smote_tickets,
    "adasyn": sampling.adasyn_tickets,
    "compare-resampling": comparison.compare_methods,
    "train": training.train,
    "train-exports": export_training.train_on_exports,
    "retrain": publishing.retrain_and_publish,
    "predict": training.predict,
    "sweep": sweeps.sweep,
    "cross-validate": validation.cross_validate,
    "select-features": validation.select_features,
    "score-saved": scoring.score_tickets,
    "evaluate-saved": scoring.evaluate_models,
    "prune-saved": scoring.prune_tree,
    "collect-votes": combining.collect_votes,
    "register-runs": bookkeeping.register_runs,
    "merge-metrics": bookkeeping.merge_metrics,
    "stream-ingest": tickets.ingest_exports,
    "stream-upsert": tickets.upsert_tickets,
    "stream-score": tickets.score_tickets,
    "stream-predict": tickets.score_with_registered,
    "stream-statistics": monitors.scaler_statistics,
    "stream-unseen": monitors.unseen_categories,
    "stream-confusion": monitors.daily_confusion,
    "stream-leaders": monitors.sweep_leaders,
}


def _parse_assignment(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_help = (
        f"  {name:21}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="faresift",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="the folder to read")
    parser.add_argument("--output", required=True, help="the folder to write")
    parser.add_argument(
        "--learner", choices=training.LEARNERS, help="what to train or sweep"
    )
    parser.add_argument(
        "--categorical", nargs="*", default=(), help="columns of another table"
    )
    parser.add_argument(
        "--numeric", nargs="*", default=(), help="columns of another table"
    )
    parser.add_argument(
        "--set",
        nargs="+",
        action="extend",
        type=_parse_assignment,
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job, or a setting inside one, such as learner.max_depth=8",
    )
    return parser


def build_job_arguments(job: Callable, overrides: Mapping[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments. An `argument.setting` key overrides a nested setting."""
    parameters = list(inspect.signature(job).parameters.values())[3:]
    kwargs = {parameter.name: parameter.default for parameter in parameters}
    nested_overrides: dict[str, dict[str, Any]] = {}
    for key, value in overrides.items():
        name, _, nested = key.partition(".")
        if name not in kwargs:
            raise ValueError(f"the job takes {list(kwargs)}, not {name!r}")
        if nested:
            nested_overrides.setdefault(name, {})[nested] = value
        else:
            kwargs[name] = value
    missing = [
        name for name, value in kwargs.items() if value is inspect.Parameter.empty
    ]
    if missing:
        raise ValueError(f"the job needs {missing}")
    if "preparation" in kwargs:
        kwargs["preparation"] = kwargs["preparation"] or kwargs["learner"].preparation
    for name, nested in nested_overrides.items():
        if not isinstance(kwargs[name], Settings):
            raise ValueError(f"{name} has no settings of its own")
        kwargs[name] = kwargs[name].changed(nested)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    overrides = dict(args.set)
    if args.learner:
        overrides["learner"] = training.LEARNERS[args.learner]
    try:
        if args.categorical or args.numeric:
            overrides["spec"] = FeatureSpec(
                tuple(args.categorical), tuple(args.numeric)
            )
        job_kwargs = build_job_arguments(JOBS[args.job], overrides)
    except ValueError as error:
        parser.error(str(error))

    spark = session_builder(f"faresift {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input, args.output, **job_kwargs)
    if isinstance(result, export_training.ExportTrainingRun):
        result = result.run
    if isinstance(result, StreamHandle):
        result.finish()
    elif isinstance(result, publishing.PublishedModel):
        print(f"model {result.model_id} is in {result.models.folder}")
    elif isinstance(result, training.TrainingRun):
        print(f"run {result.run_id} is in {result.folder.path}")
        result.table("reports/summary").show(vertical=True)
    elif isinstance(result, sweeps.Sweep):
        print(f"best run {result.best_run.run_id} has an F1 of {result.best_f1:.2f}")
        result.trials.filter("is_best").show(vertical=True)
    elif isinstance(result, DataFrame):
        result.show()


if __name__ == "__main__":
    main()
