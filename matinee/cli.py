"""Run a job from the command line. Options are derived from the job function's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType, UnionType
from typing import Any

from matinee.plans import (
    content,
    evaluation,
    factorization,
    features,
    ingest,
    reports,
    sampling,
    streams,
    text,
    towers,
    trials,
)
from matinee.runtime.session import build_session

JOB_MODULES = (
    ingest,
    reports,
    features,
    sampling,
    content,
    text,
    factorization,
    towers,
    trials,
    evaluation,
    streams,
)


def get_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the source tables")
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir",
            help="new folder for the result as Parquet; without it, a few rows show",
        )
        for option, param_type, default in _iter_optional_params(job):
            if not dataclasses.is_dataclass(param_type):
                _add_option(subparser, option, param_type, default)
                continue
            for field, field_type, field_default in _iter_optional_params(param_type):
                _add_option(
                    subparser, field, field_type, getattr(default, field, field_default)
                )
    return parser


def build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for a job or its settings dataclass from the parsed options."""
    kwargs = {}
    for name, param_type, default in _iter_optional_params(job):
        if dataclasses.is_dataclass(param_type):
            settings = param_type(**build_job_kwargs(param_type, args))
            kwargs[name] = (
                None if default is None and settings == param_type() else settings
            )
        elif hasattr(args, name):
            value = getattr(args, name)
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return kwargs


def main(
    argv: list[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    job = get_jobs(modules)[args.job]
    result = job(
        build_session(args.master), args.data_dir, **build_job_kwargs(job, args)
    )
    if args.result_dir:
        result.write.parquet(args.result_dir)
    else:
        result.show(truncate=40)


def _iter_optional_params(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter that has a default."""
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.default is not parameter.empty:
            param_type = hints[name]
            yield name, (
                typing.get_args(param_type)[0]
                if isinstance(param_type, UnionType)
                else param_type
            ), parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add a CLI option for a parameter. Skip parameters that take Python objects, such as a custom model."""
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif typing.get_origin(param_type) is tuple:
        parser.add_argument(
            flag, type=typing.get_args(param_type)[0], nargs="*", **common_kwargs
        )
    elif param_type in (int, float, str):
        parser.add_argument(flag, type=param_type, **common_kwargs)
