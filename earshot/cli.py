"""Command-line interface: ``earshot JOB FOLDER [options]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from earshot.plans import (
    als,
    encoding,
    evaluation,
    experiment,
    popularity,
    preparation,
    profiling,
    sampling,
    serving,
    stages,
    views,
    warp,
)
from earshot.session import build_session
from earshot.sources.logs import SIZES
from earshot.streaming import counts, ingest, models, monitoring

JOB_MODULES = (
    preparation,
    sampling,
    encoding,
    profiling,
    views,
    popularity,
    als,
    warp,
    serving,
    evaluation,
    stages,
    experiment,
    ingest,
    counts,
    monitoring,
    models,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> Jobs:
    """Find the modules' public functions with the signature ``(spark, folder, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
        and typing.get_type_hints(function)["return"] is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_command("earshot", "Music recommendation jobs on Spark.", discover_jobs(), argv)


def run_command(
    program: str, description: str, jobs: Jobs, argv: Sequence[str] | None = None
) -> None:
    """Run the job named in the arguments and print the first rows of its result."""
    args = _build_parser(program, description, jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(f"{program} {args.job}")
    result_df = job(spark, args.folder, **_resolve_options(job, vars(args)))
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = spark.read.parquet(args.save_result)
    result_df.show(args.show, truncate=60)


def _build_parser(
    program: str, description: str, jobs: Jobs
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.add_argument("folder", help="folder of the input tables")
        hints = typing.get_type_hints(job)
        for option, default in _get_parameter_defaults(job).items():
            if not dataclasses.is_dataclass(default):
                _add_option(subparser, option, option, hints[option], default)
                continue
            # Fields of als_settings map to flags like --als-rank; fields of settings to --rank.
            prefix = (
                option.removesuffix("settings") if option.endswith("settings") else ""
            )
            for field, field_type in typing.get_type_hints(type(default)).items():
                dest = f"{option}.{field}"
                _add_option(
                    subparser, prefix + field, dest, field_type, getattr(default, field)
                )
        subparser.add_argument(
            "--show", type=int, default=30, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save-result", metavar="PATH", help="new table for the whole result"
        )
    return parser


def _get_parameter_defaults(job: Callable) -> dict[str, Any]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(
    parser: argparse.ArgumentParser, name: str, dest: str, arg_type: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(flag, dest=dest, action="store_true")
        return
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    kwargs = {"dest": dest, "default": default, "metavar": name.upper()}
    if typing.get_origin(arg_type) is Mapping:
        arg_type, kwargs["metavar"] = _renames, "THEIRS=OURS,..."
    elif typing.get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = typing.get_args(arg_type)[0], "+"
    if name == "size":
        kwargs.update(choices=SIZES, metavar=None)
    if default is not None and "\n" not in str(default):
        kwargs["help"] = "default: %(default)s"
    parser.add_argument(flag, type=arg_type, **kwargs)


def _renames(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _resolve_options(job: Callable, parsed_args: Mapping[str, Any]) -> dict[str, Any]:
    def resolve_value(option: str, default: Any) -> Any:
        if not dataclasses.is_dataclass(default):
            return parsed_args[option]
        fields = {
            field: parsed_args[f"{option}.{field}"]
            for field in dataclasses.asdict(default)
        }
        return dataclasses.replace(default, **fields)

    return {
        option: resolve_value(option, default)
        for option, default in _get_parameter_defaults(job).items()
    }
