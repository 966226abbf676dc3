"""Run the jobs of the retail sales warehouse, query its tables, and look after its stores."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from salesmart.catalog import PACKAGES, get_all_jobs, get_package_jobs
from salesmart.reports.views import register_warehouse_views
from salesmart.session import build_session
from salesmart.storage import upkeep
from salesmart.storage.corrections import compact_all_corrections
from salesmart.storage.store import Store


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the session, except keyword-only ones (Python API only)."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if param.kind is not param.KEYWORD_ONLY]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=date.fromisoformat if param_type is date else param_type,
            nargs="*" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)


def _list_jobs(packages: Sequence[str]) -> None:
    for package in packages:
        print(package)
        for name, job in get_package_jobs(package).items():
            print(f"  {name:30} {_get_job_summary(job)}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = options.function
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_parameters(job)
    }
    _output_result(job(spark, **job_kwargs), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_warehouse_views(Store(spark, options.store).snapshot())
    _output_result(spark.sql(options.query), options)


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot = Store(spark, options.store).snapshot()
    for name, table in snapshot.tables.items():
        print(f"{name} ({table.ddl})", *snapshot.paths(table), sep="\n  ")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    for name in compact_all_corrections(store) + upkeep.compact(store):
        print(name)


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in upkeep.find_unused_folders(Store(spark, options.store)):
        print(folder)


def _parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output.add_argument(
        "--show", metavar="ROWS", type=int, default=50, help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs")

    run_parser = commands.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run_job)
    jobs = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_all_jobs(packages).items():
        job_parser = jobs.add_parser(
            name, parents=[output], description=inspect.getdoc(job)
        )
        job_parser.set_defaults(function=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(job_parser, parameter)

    def add_store_command(
        name: str, action: Callable, help_text: str, **kwargs
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text, **kwargs)
        command.add_argument("store", help="a folder that was a job's --output-dir")
        command.set_defaults(action=action)
        return command

    add_store_command(
        "sql", _run_sql, "query tables and KPI views", parents=[output]
    ).add_argument("query")
    add_store_command("tables", _list_tables, "list a store's tables and their folders")
    add_store_command(
        "compact", _compact, "fold corrections into their tables, and merge small files"
    )
    add_store_command(
        "unused", _list_unused, "list the folders that a store no longer needs"
    )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    options = _parser(packages).parse_args(argv)
    if options.command == "list":
        _list_jobs(packages)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
