"""CLI: ``tenderlens run`` runs the full pipeline and ``tenderlens job`` runs a single job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.cards import PORTAL_URL
from tenderlens.plans.registry import discover_jobs
from tenderlens.run import RunOptions, run
from tenderlens.session import build_session
from tenderlens.sources.html_files import read_result_page_files, read_search_page_files
from tenderlens.sources.json_arrays import (
    LoadResult,
    read_listing_files,
    read_record_files,
)
from tenderlens.sources.summary import as_text
from tenderlens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderlens").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"no input at {error.getMessageParameters()['path']}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenderlens", description="Tender analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="turn stored pages into the dataset and its summary"
    )
    run_parser.set_defaults(command=_run_pipeline_command)
    run_parser.add_argument("--data", default=".", help="folder with the input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for the checkpoint and the exports"
    )
    run_parser.add_argument(
        "--max-bids", type=_parse_count, default=0, help="only the first N listings"
    )
    run_parser.add_argument(
        "--saves", type=_parse_count, default=0, help="save progress N times"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="keep the bids of the checkpoint"
    )
    run_parser.add_argument(
        "--resume-from", help="JSON array of records to begin the checkpoint with"
    )
    run_parser.add_argument(
        "--checkpoint-format", choices=["parquet", "json"], default="parquet"
    )
    run_parser.add_argument(
        "--portal-url", default=PORTAL_URL, help="what the cards' links start with"
    )
    run_parser.add_argument(
        "--result-page-files", help="folder of HTML files to read results from"
    )
    listing_group = run_parser.add_mutually_exclusive_group()
    listing_group.add_argument(
        "--search-page-files", help="folder of HTML files to read cards from"
    )
    listing_group.add_argument(
        "--listing-files", help="JSON arrays of listings to use instead of cards"
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job and show its first rows"
    )
    job_parser.set_defaults(command=_run_job_command)
    job_parser.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="see 'jobs'"
    )
    job_parser.add_argument("--data", default=".", help="folder with the input tables")
    job_parser.add_argument(
        "--output", required=True, help="folder for the result and other outputs"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _parse_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number from 0 up")
    return int(text)


def _run_pipeline_command(arguments: argparse.Namespace) -> None:
    spark = build_session()
    options = RunOptions(
        output_dir=arguments.output,
        max_bids=arguments.max_bids,
        resume=arguments.resume or bool(arguments.resume_from),
        checkpoint_format=arguments.checkpoint_format,
        portal_url=arguments.portal_url,
        saves=arguments.saves,
    )
    if arguments.resume_from:
        options.checkpoint(spark).adopt(
            _get_valid_rows(read_record_files(spark, arguments.resume_from))
        )
    result = run(
        _read_listing_pages(spark, arguments),
        _read_result_pages(spark, arguments),
        options,
    )
    print(
        as_text({"failed_listings": result.failed_listings, **(result.summary or {})})
    )


def _read_listing_pages(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.listing_files:
        return _get_valid_rows(read_listing_files(spark, arguments.listing_files))
    if arguments.search_page_files:
        return read_search_page_files(spark, arguments.search_page_files)
    return read_table(spark, arguments.data, "listing_pages")


def _read_result_pages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.result_page_files:
        return read_result_page_files(spark, arguments.result_page_files)
    return read_table(spark, arguments.data, "result_pages")


def _get_valid_rows(load_result: LoadResult) -> DataFrame:
    if unreadable_file := load_result.unreadable.first():
        log.warning(
            "Unreadable files are left out, among them %s", unreadable_file.file_path
        )
    return load_result.rows


def _run_job_command(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        build_session(),
        arguments.data,
        *([arguments.output] if accepts_output_dir else []),
    )
    write_table(result, arguments.output, arguments.name).show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
