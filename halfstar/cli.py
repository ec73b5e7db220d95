"""Run any job from the command line: ``python -m halfstar <job> --data-dir ... [--output-dir ...]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import halfstar
from halfstar.plans import (
    analysis,
    connectivity,
    evaluation,
    ingestion,
    maintenance,
    prediction,
    preparation,
    profiling,
    recommendation,
    screening,
    splitting,
    training,
    updates,
)
from halfstar.runtime import build_session
from halfstar.streaming import effects, intake, serving

JOB_MODULES = (
    ingestion,
    preparation,
    maintenance,
    profiling,
    connectivity,
    splitting,
    screening,
    training,
    analysis,
    evaluation,
    prediction,
    updates,
    recommendation,
    intake,
    effects,
    serving,
)
OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType], package: ModuleType
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each string or numeric parameter."""
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _flatten_parameters(job):
            if parameter.annotation in OPTION_TYPES:
                # Always require output_dir: the default is a temporary directory, unusable after the command exits.
                required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=OPTION_TYPES[parameter.annotation],
                    required=required,
                    default=None if required else parameter.default,
                    help=None if required else "default: %(default)s",
                )
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to as Parquet, instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
    return parser


def _flatten_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield a function's parameters, expanding any with a dataclass default into that dataclass's fields."""
    for parameter in inspect.signature(function).parameters.values():
        yield from (
            _flatten_parameters(type(parameter.default))
            if dataclasses.is_dataclass(parameter.default)
            else [parameter]
        )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    package: ModuleType = halfstar,
) -> None:
    options = vars(build_parser(modules, package).parse_args(argv))
    job, result_path, n_rows, master = (
        options.pop(name) for name in ("job", "result", "show", "master")
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(settings := parameter.default):
            options[name] = type(settings)(
                **{field: options.pop(field) for field in dataclasses.asdict(settings)}
            )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(n_rows, truncate=60)
