"""Command-line interface: ``python -m lapsewise JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lapsewise.plans import (
    deliveries,
    evaluation,
    holders,
    monitoring,
    policies,
    preparation,
    quality,
    saved_models,
    training,
)
from lapsewise.runtime import scratch_space
from lapsewise.session import build_session
from lapsewise.streaming import claims as claim_streams
from lapsewise.streaming import deliveries as delivery_streams
from lapsewise.streaming import holders as holder_streams
from lapsewise.streaming import scores as score_streams

JOB_MODULES = (
    *(
        deliveries,
        quality,
        holders,
        preparation,
        training,
        policies,
        saved_models,
        monitoring,
        evaluation,
    ),
    *(delivery_streams, holder_streams, claim_streams, score_streams),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``modules`` whose first parameters are ``(spark, source, output)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "source", "output"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job = discover_jobs(modules)[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    with scratch_space(spark):
        job(spark, args.input, args.output, **job_kwargs).show(args.show, truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of tables or deliveries"
    )
    common_parser.add_argument("--output", help="folder for the result and its reports")
    common_parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="Spark setting, as NAME=VALUE",
    )
    common_parser.add_argument(
        "--show", type=int, default=25, metavar="N", help="rows of the result to print"
    )

    parser = argparse.ArgumentParser(
        prog="lapsewise", description="Run one job and print its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in _get_job_options(job):
            arg_type = str if isinstance(parameter.default, str) else int
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, which must be strings or integers."""
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
