"""The command line: list the jobs, or run one and store its result."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]


def get_jobs() -> Jobs:
    """Return the jobs in `riskloom.plans`, keyed by name."""
    module_names = [
        f"{plans.__name__}.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    ]
    return discover_jobs(map(importlib.import_module, module_names))


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    available = available or get_jobs()
    parser = _build_parser(available)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = available[args.job]
    job_kwargs = dict(args.set)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig()
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = job(
        build_session(args.master, dict(args.conf)), args.data_dir, **job_kwargs
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _build_parser(available: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=available, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the job's input")
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument",
    )
    run_parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _setting(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, value = _pair(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
