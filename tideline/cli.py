"""Command-line interface: ``python -m tideline JOB DATA_DIR [--output FOLDER] [--result TABLE]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tideline.queries import (
    archive,
    exposure,
    layers,
    pixels,
    protection,
    registry,
    seagrass,
    streams,
)
from tideline.runtime import session_builder

_MODULES = (protection, layers, seagrass, registry, archive, pixels, exposure, streams)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job entry points (the public functions defined in ``modules``), keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    spark = session_builder().appName(f"tideline {job_name}").getOrCreate()
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tideline", description="Spark jobs on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result", help="a new folder for the result, as Parquet"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's type annotation."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    converter = {date: date.fromisoformat, datetime: _moment}.get(
        annotation, annotation
    )
    return {
        "type": converter,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
