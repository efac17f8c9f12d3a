"""Command-line interface: ``python -m wellcast JOB --data-dir FOLDER [options]``.

Every job is a subcommand. Its docstring is the help text and its parameters are the options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wellcast.plans import (
    accuracy,
    analytics,
    drift,
    experiments,
    exploration,
    features,
    forecasting,
    governance,
    ingest,
    intervals,
    lifecycle,
    scoring,
    training,
    updates,
)
from wellcast.session import build_session
from wellcast.sources.published import publish
from wellcast.streaming import filings, forecasts
from wellcast.streaming.runner import Pace

JOB_MODULES = [
    ingest,
    updates,
    analytics,
    exploration,
    features,
    training,
    lifecycle,
    experiments,
    scoring,
    forecasting,
    accuracy,
    intervals,
    drift,
    governance,
    filings,
    forecasts,
]

_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "wellcast", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="folder in which to publish the whole result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the arguments and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    show_limit = options.pop("show")
    save_to = options.pop("save_to")
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wellcast").setLevel(logging.INFO)

    result_df = job(build_session(f"wellcast {job.__name__}"), **options)
    if save_to:
        result_df = publish(result_df, save_to)
    if show_limit:
        result_df.show(show_limit, truncate=64)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter. Sessions and learners can only be passed from Python."""
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation == Sequence[int]:
        parser.add_argument(
            flag, type=int, nargs="+", default=default, help=f"default: {default}"
        )
    elif annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, default=default.files_per_batch
        )
        parser.add_argument(
            "--every", help='keep running at an interval such as "5 minutes"'
        )
    elif annotation in _OPTION_TYPES and default is parameter.empty:
        parser.add_argument(flag, type=_OPTION_TYPES[annotation], required=True)
    elif annotation in _OPTION_TYPES:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(
            flag, type=_OPTION_TYPES[annotation], default=default, help=help_text
        )
