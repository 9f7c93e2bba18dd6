"""Command-line interface. Commands print newline-delimited JSON."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyglass.functions.csv_text import (
    ANY_LINE_END,
    EITHER_ESCAPE,
    LINE_FEED_OR_CRLF,
    QUOTE,
    Dialect,
)
from tallyglass.operators.approximate import approx_profile_columns
from tallyglass.operators.profile import chart_columns
from tallyglass.plans.csv_tables import (
    SOURCE_FILE_COL,
    SOURCE_ROW_COL,
    csv_to_parquet,
    profile_csv,
)
from tallyglass.plans.file_profiles import profile_folder
from tallyglass.plans.header_check import compare_headers
from tallyglass.plans.job_results import JobResults
from tallyglass.plans.pages import read_table_page
from tallyglass.plans.report import as_json
from tallyglass.rules import PAGE_SIZE, ChartRules
from tallyglass.session import build_session
from tallyglass.sources.csv_files import CsvFiles
from tallyglass.sources.parquet import WRITE_MODES, TableExistsError
from tallyglass.sources.text_files import NoCsvDataError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (NoCsvDataError, TableExistsError, ValueError) as error:
        print(f"tallyglass: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyglass", description="Ingest and profile tables."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("source", help="a CSV file or a folder of them")
    csv_args.add_argument("--separator", default=",")
    csv_args.add_argument(
        "--doubled-quotes", action="store_true", help="backslashes escape nothing"
    )
    csv_args.add_argument(
        "--any-line-end", action="store_true", help="a lone CR ends a line too"
    )

    ingest_args = argparse.ArgumentParser(add_help=False, parents=[csv_args])
    ingest_args.add_argument("target", help="where to store the Parquet table")
    ingest_args.add_argument("--mode", choices=WRITE_MODES, default="errorifexists")

    rules_args = argparse.ArgumentParser(add_help=False)
    rules_args.add_argument(
        "--narrow-types",
        action="store_true",
        help="treat bigint, decimal and timestamp as text",
    )

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("profile-csv", _cmd_profile_csv, ingest_args, rules_args)
    add_command("convert", _cmd_convert, ingest_args)
    add_command("check-headers", _cmd_check_headers, csv_args)

    profile_files_parser = add_command("profile-files", _cmd_profile_files, rules_args)
    profile_files_parser.add_argument(
        "source", help="a folder of CSV files of any shape"
    )
    profile_files_parser.add_argument(
        "target", help="where to store their tables and results"
    )

    profile_parser = add_command("profile", _cmd_profile, rules_args)
    profile_parser.add_argument("table", help="a Parquet table")
    profile_parser.add_argument("--columns", nargs="+")
    profile_parser.add_argument(
        "--approximate", action="store_true", help="estimates, and no charts"
    )

    page_parser = add_command("page", _cmd_page)
    page_parser.add_argument("table", help="a Parquet table")
    page_parser.add_argument("--page", type=int, default=0)
    page_parser.add_argument("--size", type=int, default=PAGE_SIZE)
    page_parser.add_argument(
        "--order-by", nargs="+", help="unique columns; by default the stored order"
    )

    run_jobs_parser = add_command("run-jobs", _cmd_run_jobs, rules_args)
    run_jobs_parser.add_argument(
        "uploads", help="a Parquet table with a row per upload"
    )
    run_jobs_parser.add_argument(
        "records", help="a Parquet table with a row per CSV record"
    )
    run_jobs_parser.add_argument("results", help="the folder of the result store")

    result_parser = add_command("result", _cmd_result)
    result_parser.add_argument("results", help="the folder of the result store")
    result_parser.add_argument("job_id", type=int)
    return parser


def _cmd_profile_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store CSV files as Parquet and print the report on them."""
    _print_output(
        profile_csv(_files(spark, args), args.target, args.mode, _rules(args)).report()
    )


def _cmd_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store CSV files as Parquet and print the table's schema."""
    print(csv_to_parquet(_files(spark, args), args.target, args.mode).schema.json())


def _cmd_check_headers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the CSV files whose header differs from that of the first."""
    _print_output(
        compare_headers(_files(spark, args).headers(), "file").filter(
            "status != 'same'"
        )
    )


def _cmd_profile_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store and profile each CSV file as a table of its own, and print how many succeeded."""
    results_df = profile_folder(
        spark, args.source, args.target, rules=_rules(args)
    ).results()
    _print_output(
        results_df.selectExpr("count(*) AS files", "count_if(success) AS succeeded")
    )


def _cmd_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the profile and chart of each column of a Parquet table."""
    profile_fn = approx_profile_columns if args.approximate else chart_columns
    df = spark.read.parquet(args.table).drop(SOURCE_FILE_COL, SOURCE_ROW_COL)
    _print_output(profile_fn(df, args.columns, _rules(args)).orderBy("ordinal"))


def _cmd_page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one page of a Parquet table."""
    _print_output(
        read_table_page(spark, args.table, args.page, args.size, args.order_by)
    )


def _cmd_run_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the uploads that have no result yet and print their number."""
    uploads_df = spark.read.parquet(args.uploads)
    records_df = spark.read.parquet(args.records)
    print(
        JobResults(spark, args.results, _rules(args)).run_pending(
            uploads_df, records_df
        )
    )


def _cmd_result(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the result of one upload, or null if it has none."""
    print(JobResults(spark, args.results).result(args.job_id) or "null")


def _files(spark: SparkSession, args: argparse.Namespace) -> CsvFiles:
    escape = QUOTE if args.doubled_quotes else EITHER_ESCAPE
    line_end = ANY_LINE_END if args.any_line_end else LINE_FEED_OR_CRLF
    return CsvFiles(
        spark, args.source, Dialect(args.separator, escape, line_end=line_end)
    )


def _rules(args: argparse.Namespace) -> ChartRules:
    return ChartRules(wide_types=not args.narrow_types)


def _print_output(df: DataFrame) -> None:
    """Print each row as JSON. Collects to the driver, so `df` must be small."""
    for (line,) in df.select(as_json(struct("*"))).collect():
        print(line)
