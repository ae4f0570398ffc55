"""Command-line interface for running batch jobs on a directory of input tables."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from covercast.plans.registry import jobs
from covercast.session import build_session
from covercast.sources.catalog import InputFolder
from covercast.sources.schemas import InputError


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and display its result or write it as Parquet."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    forecasts = dict(options.pop("forecast"))
    options["data_dir"] = InputFolder(
        options["data_dir"], options.pop("single_line"), forecasts
    )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("covercast").setLevel(logging.INFO)
    try:
        result_df = job(
            build_session(options.pop("master")), **_build_job_kwargs(job, options)
        )
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covercast", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_common_options(subparser)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter_option(subparser, parameter.name, parameter.default)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="the folder of input tables, as Parquet or CSV"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    parser.add_argument(
        "--result-dir", help="store the result in this new folder, as Parquet"
    )
    parser.add_argument(
        "--single-line",
        action="append",
        default=[],
        metavar="TABLE",
        help="a CSV table without line breaks in its values, so that its files can be split",
    )
    parser.add_argument(
        "--forecast",
        action="append",
        default=[],
        nargs=2,
        metavar=("RUN", "PATH"),
        help="read this run from a CSV file, or from a folder that a forecast was delivered to",
    )


def _add_parameter_option(
    parser: argparse.ArgumentParser, name: str, default: Any
) -> None:
    """Add a CLI option for a job parameter, or one option per field for a model dataclass."""
    if dataclasses.is_dataclass(default):
        for field_name, value in dataclasses.asdict(default).items():
            _add_parameter_option(parser, f"{name}.{field_name}", value)
        return
    # Require output_dir because output in the default location is lost when the command exits.
    required = default is inspect.Parameter.empty or name == "output_dir"
    is_text = isinstance(default, str) or name.endswith(("_dir", "_name"))
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        dest=name,
        metavar="TEXT" if is_text else "LITERAL",
        type=str if is_text else _parse_literal,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {default!r}",
    )


def _parse_literal(text: str) -> Any:
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(f"{text!r} is not a Python literal") from None


def _build_job_kwargs(
    job: Callable[..., DataFrame], options: dict[str, Any]
) -> dict[str, Any]:
    """Convert CLI options to job kwargs, applying ``model.field`` overrides to their dataclass."""
    kwargs = {}
    for option, value in options.items():
        name, _, field_name = option.partition(".")
        if field_name:
            model = kwargs.get(name, inspect.signature(job).parameters[name].default)
            value = dataclasses.replace(model, **{field_name: value})
        kwargs[name] = value
    return kwargs
