"""Command-line interface for running a job or a Spark SQL query on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import Job, all_jobs, jobs_of
from starmart.functions.records import to_json_compatible
from starmart.plans.intake import RefusedExportError
from starmart.reports.adhoc import create_views
from starmart.session import start_session
from starmart.sources.csv_splits import UnclosedQuoteError
from starmart.sources.tables import open_tables
from starmart.storage.warehouse import FORMAT_OPTIONS, MissingTableError

OPTION_PARSERS = {int: int, float: float, date: date.fromisoformat}


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query with every table in the data directory registered as a view."""
    create_views(open_tables(spark, data_dir))
    return spark.sql(query)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (the retail jobs by default), then show its first rows or write the full result."""
    parser = _build_parser(
        jobs or all_jobs() | jobs_of("plans", "commands") | {"sql": sql}
    )
    options = vars(parser.parse_args(argv))
    job, output_path, file_format, n_rows = (
        options.pop(name) for name in ("job", "output", "format", "rows")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(start_session(), **options)
    except (
        FileNotFoundError,
        MissingTableError,
        RefusedExportError,
        UnclosedQuoteError,
    ) as error:
        parser.exit(1, f"{error}\n")
    if output_path:
        output_df = (
            to_json_compatible(result_df) if file_format == "json" else result_df
        )
        output_df.write.options(**FORMAT_OPTIONS[file_format]).save(
            output_path, file_format
        )
    else:
        result_df.show(n_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=summary.replace("%", "%%"), description=summary
            ),
            job,
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI argument for each job parameter after the session; those with a default become options."""
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        converter = OPTION_PARSERS.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument("--output", help="a new folder for the whole result")
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the format of --output",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
