"""Command-line interface: ``kilocast <job> <source> [options]``. Options map to the job's keyword-only arguments."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from kilocast.plans import (
    arima,
    audits,
    autoregression,
    baselines,
    features,
    fetching,
    ingest,
    lag_regression,
    refresh,
    resampling,
    ridge,
    saved,
    scoring,
    training,
    warehouse,
)
from kilocast.session import build_session
from kilocast.streaming import feeds, forecasts, monitors

JOB_MODULES = (
    *(fetching, ingest, audits, resampling, features),
    *(
        baselines,
        ridge,
        autoregression,
        lag_regression,
        arima,
        training,
        scoring,
        saved,
        warehouse,
        refresh,
    ),
    *(feeds, monitors, forecasts),
)
INPUTS = {
    "source": "folder or catalog:<namespace> of the input tables, or a single table",
    "store": "output folder of the job that saved the models",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions defined in ``modules`` that take a session and a source or store."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", input_name] for input_name in INPUTS)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "kilocast",
    description: str = "Run a demand ingestion or forecasting job.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        help_text = re.sub(r":func:|`", "", inspect.getdoc(job))
        command = commands.add_parser(
            name,
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_options(parameter),
                )
            elif parameter.name in INPUTS:
                command.add_argument(parameter.name, help=INPUTS[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kilocast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` options for a parameter annotated as a scalar, optional scalar or tuple of scalars."""
    base_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    required = parameter.default is parameter.empty
    options = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default).60s"}
    )
    if base_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    is_tuple = get_origin(parameter.annotation) is tuple
    return {
        **options,
        "type": date.fromisoformat if base_type is date else base_type,
        "nargs": "+" if is_tuple else None,
    }
