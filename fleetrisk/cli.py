"""CLI: ``python -m fleetrisk JOB DATA_DIR [options]``. Options are derived from each job function's signature."""

import argparse
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fleetrisk.errors import InputError, NotTrainableError
from fleetrisk.plans import (
    alarm_types,
    analysis,
    estimates,
    evaluation,
    features,
    fleet,
    ingest,
    models,
    monthly,
    quality,
    routes,
    scores,
    streams,
    summaries,
    timelines,
    updates,
)
from fleetrisk.session import build_session

JOB_MODULES = (
    monthly,
    ingest,
    quality,
    summaries,
    features,
    alarm_types,
    fleet,
    routes,
    timelines,
    estimates,
    analysis,
    models,
    evaluation,
    scores,
    updates,
    streams,
)


def discover_jobs(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions defined in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fleetrisk", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result as a new Parquet table",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> int:
    """Run one job and return the exit code: 1 if the input is invalid or a stage fails, otherwise 0."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetrisk").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
    except (InputError, NotTrainableError, monthly.StageFailed) as error:
        print(f"fleetrisk: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if num_rows:
        result.show(num_rows, truncate=60)
    return 0


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Map a type annotation to argparse options: a flag, list, JSON or scalar. Optional scalars accept ``none``."""
    annotation = parameter.annotation
    origin = typing.get_origin(parameter.annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is tuple:
        return {"nargs": "*"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is types.UnionType:
        return {
            "type": lambda text: (
                None if text == "none" else typing.get_args(annotation)[0](text)
            )
        }
    return {"type": annotation}
