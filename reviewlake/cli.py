"""Command-line interface for the pipeline, its stages, streaming jobs and predefined queries."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.checks import PASS
from reviewlake.plans.gold import build_models
from reviewlake.plans.ingest import ingest
from reviewlake.plans.load_reports import LoadReport
from reviewlake.plans.options import MERGE, WRITE_MODES, LoadOptions
from reviewlake.plans.quality import CheckResults, run_checks
from reviewlake.plans.runs import run_for_merchant
from reviewlake.plans.upkeep import merge_small_folders
from reviewlake.queries.registry import QUERIES
from reviewlake.session import session_builder
from reviewlake.sources.folder import DataFolder
from reviewlake.sources.http import HttpService
from reviewlake.sources.live import REQUESTS_PER_CHUNK, fetch_listings, plan_listings
from reviewlake.sources.pages import DEFAULT_MAX_PAGES
from reviewlake.storage.warehouse import Warehouse
from reviewlake.streaming import loads, lookups, monitors
from reviewlake.streaming.sink import StreamJob

MAX_DISPLAY_ROWS = 40

Command = Callable[[argparse.Namespace], int]

# Maps each streaming job name to a factory that builds the job from a data folder's tables.
STREAMS: dict[str, Callable[[DataFolder], StreamJob]] = {
    "pages": lambda data: loads.merge_pages(data.stream("review_pages")),
    "catalog": lambda data: loads.merge_catalog(data.stream("rating_responses")),
    "summary": lambda data: loads.refresh_summary(data.stream("review_docs")),
    "lookup-queue": lambda data: lookups.queue_requests(data.stream("review_docs")),
    "lookup-matches": lambda data: lookups.match_answers(
        data.stream("review_docs"), data.stream("rating_responses")
    ),
    "daily-sentiment": lambda data: monitors.aggregate_daily_sentiment(
        data.stream("review_docs")
    ),
    "quality-counts": lambda data: monitors.count_quality_failures(
        data.stream("review_docs")
    ),
    "alerts": lambda data: monitors.alert_on_negative_reviews(
        data.stream("review_docs"), data.read("bronze_product_ratings")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    return args.command(args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    fetch = add_command("fetch", fetch_command)
    fetch.add_argument(
        "--base-url", required=True, help="root URL of the review service's API"
    )
    fetch.add_argument(
        "--merchant", required=True, nargs="+", help="one or more merchant ids"
    )
    fetch.add_argument(
        "--load-id", required=True, type=int, help="must rise from load to load"
    )
    fetch.add_argument("--connections", type=int, default=HttpService.connections)
    fetch.add_argument(
        "--chunk", type=int, default=REQUESTS_PER_CHUNK, help="requests landed at once"
    )
    _add_request_arguments(fetch, DEFAULT_MAX_PAGES)

    load = add_command("load", load_command)
    build = add_command("build", build_command)
    check = add_command("check", check_command)
    run = add_command("run", run_command)
    for stage in (load, build, check, run, add_command("upkeep", upkeep_command)):
        stage.add_argument("--warehouse", required=True, help="folder of the warehouse")
    for stage in (load, run):
        stage.add_argument(
            "--load-id", type=int, help="read only this landed load (default: all)"
        )
        stage.add_argument("--mode", choices=WRITE_MODES, default=MERGE)
        stage.add_argument(
            "--batch-id", help="load this name only once; needed to append"
        )
        _add_request_arguments(stage, None)
    for stage in (build, run):
        stage.add_argument("--merchant", required=True, help="the merchant to model")
    for stage in (check, run):
        stage.add_argument(
            "--today", type=date.fromisoformat, help="default: the UTC date"
        )

    stream = add_command("stream", stream_command)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--data", required=True, help="folder of the input tables")
    stream.add_argument("--warehouse", required=True, help="folder of the warehouse")
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute' (default: catch up, stop)"
    )

    query = add_command("query", query_command)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )
    add_command("list", list_command)
    return parser


def fetch_command(args: argparse.Namespace) -> int:
    """Fetch review pages and catalog lookups into the landing zone; fail if a page is missing."""
    spark = _get_spark_session()
    listings = plan_listings(
        spark, args.load_id, args.merchant, **_get_request_arguments(args)
    )
    service = HttpService(args.base_url, args.connections)
    result = fetch_listings(
        listings, service, DataFolder(spark, args.landing), args.chunk
    )
    _show(result.outcomes.orderBy(*result.outcomes.columns))
    if result.missing_pages.isEmpty():
        return 0
    print("Pages that could not be read; fetch again to retry them:")
    _show(result.missing_pages.orderBy(*result.missing_pages.columns))
    return 1


def load_command(args: argparse.Namespace) -> int:
    """Load API responses from the landing zone into the bronze tables."""
    options = _parse_load_options(args)
    _show_load_report(ingest(_get_warehouse(args), *_read_landing_data(args), options))
    return 0


def build_command(args: argparse.Namespace) -> int:
    """Build a merchant's silver and gold layers from the bronze tables."""
    build_models(_get_warehouse(args), args.merchant)
    return 0


def check_command(args: argparse.Namespace) -> int:
    """Run data quality checks on all three layers and store the results."""
    with _get_warehouse(args).transaction() as tx:
        checks = run_checks(tx, args.today)
    _show_failed_checks(checks)
    return 0 if checks.passed else 1


def run_command(args: argparse.Namespace) -> int:
    """Load, build and check, then print the top five products."""
    options = _parse_load_options(args)
    result = run_for_merchant(
        _get_warehouse(args),
        args.merchant,
        *_read_landing_data(args),
        options,
        args.today,
    )
    _show_load_report(result.load)
    _show_failed_checks(result.checks)
    if result.report is None:
        print("An error-level check failed, so there is no report.")
        return 1
    print("Top products by review count:")
    _show(result.report.orderBy("place"))
    return 0


def upkeep_command(args: argparse.Namespace) -> int:
    """Compact the small folders that repeated loads create in warehouse tables."""
    merge_small_folders(_get_warehouse(args))
    return 0


def stream_command(args: argparse.Namespace) -> int:
    """Update the warehouse with files that have arrived since the streaming job last ran."""
    job = STREAMS[args.name](DataFolder(_get_spark_session(), args.data))
    if args.every:
        job.start(_get_warehouse(args), processingTime=args.every).awaitTermination()
    else:
        job.catch_up(_get_warehouse(args))
    return 0


def query_command(args: argparse.Namespace) -> int:
    """Run a predefined query against a data folder."""
    result_df = QUERIES[args.name](_get_spark_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
    return 0


def list_command(args: argparse.Namespace) -> int:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def _add_request_arguments(
    parser: argparse.ArgumentParser, max_pages: int | None
) -> None:
    parser.add_argument("--landing", required=True, help="folder of the landed replies")
    parser.add_argument(
        "--max-pages", type=int, default=max_pages, help="page cap per listing"
    )
    parser.add_argument(
        "--include-ratings", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument("--period-days", type=int, help="period of the catalog ratings")
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of the reviews"
    )
    parser.add_argument(
        "--until", type=date.fromisoformat, help="last day of the reviews"
    )


def _get_request_arguments(args: argparse.Namespace) -> dict:
    arg_names = ("max_pages", "include_ratings", "period_days", "since", "until")
    return {name: getattr(args, name) for name in arg_names}


def _parse_load_options(args: argparse.Namespace) -> LoadOptions:
    try:
        return LoadOptions(
            args.mode, batch_id=args.batch_id, **_get_request_arguments(args)
        )
    except ValueError as error:
        raise SystemExit(f"reviewlake: {error}") from error


def _read_landing_data(args: argparse.Namespace) -> tuple[DataFrame, DataFrame | None]:
    """Read review pages and, if ratings are enabled, rating responses from the landing zone."""
    landing = DataFolder(_get_spark_session(), args.landing)
    load_filter = (
        F.lit(True) if args.load_id is None else F.col("load_id") == args.load_id
    )
    responses_df = (
        landing.read("rating_responses").filter(load_filter)
        if args.include_ratings
        else None
    )
    return landing.read("review_pages").filter(load_filter), responses_df


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _show_load_report(report: LoadReport) -> None:
    print("Rows loaded:")
    _show(report.rows().orderBy("table_name"))


def _show_failed_checks(checks: CheckResults) -> None:
    print("Checks that did not pass:")
    _show(checks.report.filter(F.col("status") != PASS).orderBy("status", "table_name"))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)
