"""Command-line interface: `python -m larder <job> <source> [<target>] [options]`.

Subcommands, options and help text are generated from the jobs' signatures and docstrings.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from larder import streaming
from larder.errors import LarderError
from larder.plans import (
    catalog,
    environment,
    full_study,
    grading,
    ingest,
    nutrition,
    profiling,
)
from larder.session import build_session
from larder.sources.csv_export import export_csv
from larder.streaming.arrivals import DumpStreamSource

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (
        ingest,
        profiling,
        catalog,
        nutrition,
        environment,
        grading,
        full_study,
        streaming,
    )
    for name in package.__all__
}


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text("utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# `add_argument` kwargs, keyed by the first type name in a parameter's annotation. Other types are parsed as strings.
_ARGUMENT_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence": {"nargs": "+", "metavar": "NAME"},
    "Mapping": {"type": json.loads, "metavar": "JSON"},
    "Options": {"type": json.loads, "metavar": "JSON"},
    "Layout": {"type": _read_text_file, "metavar": "FILE"},
}
_ARRIVAL_OPTION_FIELDS = [
    field for field in fields(DumpStreamSource) if field.name != "path"
]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="larder", description="Import, profile and analyse food product catalogs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
            else:
                subparser.add_argument(parameter.name)
        if name in streaming.__all__:
            for field in _ARRIVAL_OPTION_FIELDS:
                _add_option(subparser, field.name, field.type, field.default)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="export the whole result to FOLDER/<job>"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    type_kwargs = _ARGUMENT_KWARGS_BY_TYPE.get(
        annotation.replace("[", " ").split()[0], {}
    )
    if default is inspect.Parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {
            "default": default,
            "help": None if default is None else "default: %(default).200s",
        }
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
) -> None:
    """Run a job and print the first rows of its result, building a session if `spark` is not provided."""
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    name, rows_to_show, csv_folder = (
        arguments.pop(key) for key in ("job", "show", "csv")
    )
    if name in streaming.__all__:
        source_options = {
            field.name: arguments.pop(field.name) for field in _ARRIVAL_OPTION_FIELDS
        }
        arguments["source"] = DumpStreamSource(arguments["source"], **source_options)
    try:
        result = jobs[name](spark or build_session(), **arguments)
    except (AnalysisException, LarderError) as error:
        parser.exit(1, f"larder: {error}\n")
    if csv_folder:
        export_csv(result, f"{csv_folder}/{name}")
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
