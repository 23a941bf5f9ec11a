"""Command-line interface. Run with ``python -m wardcast`` or ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import discover_jobs
from wardcast.ml.models import Boosting
from wardcast.plans.end_to_end import STAGES, PipelineRun
from wardcast.plans.features import register_views
from wardcast.plans.loading import import_csv_files, load_csv_files
from wardcast.session import create_small_dataframe, start_session
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import Pace

_Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# argparse settings for a repeatable key-value option.
_KEY_VALUE_ARG_OPTIONS = {"nargs": 2, "action": "append", "default": []}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    if options.save and not options.output:
        parser.error("--save needs --output")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    spark = start_session(f"wardcast {options.name}")
    result = options.execute(spark, options)
    if options.save:
        warehouse = Warehouse(spark, options.output)
        target = (
            warehouse.report(options.name)
            if options.save == "csv"
            else warehouse.table(options.name)
        )
        target.replace(result)
        result = target.read()
    result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardcast", description="Hospital readmission analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    def add_command(
        name: str, handler: _Command, requires_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(execute=handler, name=name)
        subparser.add_argument("--input", required=True, help="the folder to read from")
        subparser.add_argument(
            "--output", required=requires_output, help="the folder to store results in"
        )
        subparser.add_argument(
            "--save", choices=["table", "csv"], help="store the result as well"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("name", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--set",
        metavar=("NAME", "JSON"),
        help="give a job's parameter",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    run_parser.add_argument(
        "--every", help="keep a stream running, with a batch every so often"
    )
    run_parser.add_argument(
        "--max-files-per-batch", type=int, help="bound a stream's micro-batches"
    )

    stage_parser = add_command("stage", _run_stage, requires_output=True)
    stage_parser.add_argument("name", choices=STAGES)
    stage_parser.add_argument(
        "--set",
        metavar=("NAME", "JSON"),
        help="give the boosting",
        **_KEY_VALUE_ARG_OPTIONS,
    )

    add_command("load-csv", _load_csv, requires_output=True)
    add_command("unused", _list_unused)

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--name", help="the name to save the result under")

    import_parser = add_command("import-csv", _import_csv, requires_output=True)
    import_parser.add_argument(
        "--rename",
        metavar=("OLD", "NEW"),
        help="map a header",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    import_parser.add_argument(
        "--single-line", action="store_true", help="split files among tasks"
    )
    return parser


def _list_jobs() -> None:
    for module, jobs in groupby(
        discover_jobs().values(), key=lambda job: job.__module__
    ):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run a job by name"""
    job = discover_jobs()[options.name]
    optional_kwargs = {
        "output_dir": options.output,
        "pace": Pace(options.max_files_per_batch, options.every),
    }
    accepted_params = optional_kwargs.keys() & inspect.signature(job).parameters.keys()
    return job(
        spark,
        options.input,
        **{name: optional_kwargs[name] for name in accepted_params},
        **_get_provided_options(options),
    )


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run one stage of the end-to-end pipeline and record its progress"""
    pipeline_run = PipelineRun(
        options.input,
        Warehouse(spark, options.output),
        **_get_provided_options(options),
    )
    return pipeline_run.execute(options.name)


def _get_provided_options(options: argparse.Namespace) -> dict[str, Any]:
    overrides = {name: json.loads(value) for name, value in options.set}
    if "boosting" in overrides:
        overrides["boosting"] = Boosting(**overrides["boosting"])
    return overrides


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """list old versions in a warehouse folder that are no longer referenced"""
    paths = [[unused.path] for unused in Warehouse(spark, options.input).unused()]
    return create_small_dataframe(spark, paths, "path string")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run a Spark SQL query over the tables and the feature views"""
    register_views(spark, options.input)
    return spark.sql(options.statement)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """load a folder of CSV files, and show control totals for each column"""
    return load_csv_files(spark, options.input, options.output)


def _import_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """convert a folder of CSV files to export lines for loading"""
    column_mapping = dict(options.rename)
    return import_csv_files(
        spark, options.input, options.output, column_mapping, not options.single_line
    )
