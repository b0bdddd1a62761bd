"""The command line: list the jobs, or run one."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskloom.plans import (
    exploration,
    feature_review,
    feature_runs,
    features,
    input_checks,
    models,
    neighbors,
    scores,
    studies,
)
from riskloom.session import get_session
from riskloom.streaming import features as feature_streams
from riskloom.streaming import ledger, profile, scoring

JOB_MODULES = (
    *(input_checks, features, feature_runs, feature_review, exploration),
    *(scores, models, neighbors, studies),
    *(feature_streams, ledger, scoring, profile),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that require just ``spark`` and ``data_dir``."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def get_job_options(job: Callable) -> dict[str, Any]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings, converting each value to the type of the option's default."""
    defaults, options = get_job_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}, only {list(defaults)}"
            )
        default = defaults[name]
        if default is None:
            options[name] = raw_value
        elif is_dataclass(default):
            options[name] = replace(default, **json.loads(raw_value))
        elif isinstance(default, date):
            options[name] = type(default).fromisoformat(raw_value)
        else:
            options[name] = type(default)(raw_value)
    return options


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="omit to list them"
    )
    parser.add_argument("data_dir", nargs="?", help="the folder of the input tables")
    parser.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's options"
    )
    parser.add_argument(
        "--output", help="write the result here as Parquet; else show its start"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(
                f"{name}({', '.join(get_job_options(job))})\n    {job.__doc__.splitlines()[0]}"
            )
        return
    if args.data_dir is None:
        parser.error("a job needs a data_dir")
    try:
        options = parse_options(jobs[args.job], args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = jobs[args.job](get_session(), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    elif len(result_df.columns) > 12:
        result_df.show(1, truncate=False, vertical=True)
    else:
        result_df.show(truncate=False)
