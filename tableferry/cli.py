"""Command-line interface: run any job by name, with its keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.catalog import JOBS
from tableferry.operators.loading import LOAD_LOG
from tableferry.session import build_session
from tableferry.sources.folders import unique_name
from tableferry.sources.table import open_table
from tableferry.sources.workspace import freeing_intermediates, materialize

_FAILURE_INDICATORS = {"validation_status": "FAIL", "return_code": 1}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return 1 if a load or validation failed, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_dir = options.pop("result_dir")
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)

    spark = spark or build_session(settings=settings)
    with freeing_intermediates(spark):
        return _run_job(spark, job, options, result_dir)


def _run_job(
    spark: SparkSession, job: Callable, options: dict, result_dir: str | None
) -> int:
    start_marker = unique_name()
    result = job(spark, **options)
    if _FAILURE_INDICATORS.keys() & set(result.columns):
        result = materialize(result)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)

    dfs_to_check = [result]
    if "target_dir" in options:
        load_log = open_table(spark, options["target_dir"], LOAD_LOG)
        if load_log.exists():
            dfs_to_check.append(
                load_log.read().filter(F.col("batch_name") > start_marker)
            )
    return int(any(_has_failure(df) for df in dfs_to_check))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--result-dir", help="a new folder for the result; else it is shown"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    parsers: dict[type, Callable] = {
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    # CLI runs default load_date to the current time instead of the job's fixed default.
    is_load_date = parameter.name == "load_date"
    command.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=parsers.get(value_type, value_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=None if is_load_date else argparse.SUPPRESS,
        help=f"default: {'now' if is_load_date else parameter.default}",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _has_failure(df: DataFrame) -> bool:
    return any(
        not df.filter(F.col(column) == value).isEmpty()
        for column, value in _FAILURE_INDICATORS.items()
        if column in df.columns
    )
