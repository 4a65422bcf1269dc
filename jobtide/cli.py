"""Ingest change feeds of job advertisements and analyse the job market.

The exit status is 0 on success, and 1 if input was missing or rejected, or a check did not pass.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobtide.errors import JobtideError
from jobtide.operators.constraints import require_passed
from jobtide.plans import (
    demand,
    feed,
    history,
    incremental,
    index_refresh,
    ingestion,
    learning,
    log_checks,
    market,
    quality,
    refresh,
    search,
    warehouse,
    warehouse_refresh,
)
from jobtide.session import build_session
from jobtide.sources.store import TableStore
from jobtide.sources.tables import AD_VECTORS, DELIVERIES, FEED_PAGES, STATE_REQUESTS
from jobtide.streaming import backfill
from jobtide.streaming.ingestion import delivery_sink, page_sink, request_sink

_JOB_MODULES = (
    ingestion,
    incremental,
    feed,
    history,
    quality,
    warehouse,
    warehouse_refresh,
    refresh,
    market,
    demand,
    search,
    index_refresh,
    learning,
    log_checks,
    backfill,
)

_STREAMS = {
    "pages": (FEED_PAGES, page_sink),
    "deliveries": (DELIVERIES, delivery_sink),
    "requests": (STATE_REQUESTS, request_sink),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""

    def get_required_params(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and get_required_params(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    try:
        options.command(options)
    except (JobtideError, AnalysisException) as error:
        print(f"FAILED: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:28} {summary}\n" for name, summary in summaries.items())
    )


def _init_store(options: argparse.Namespace) -> None:
    """Create a store with an empty log, current table and progress table."""
    TableStore(_get_or_create_session(), options.store).starting_from(
        None, *quality.INGESTION_TABLES
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run a job, show the first rows of its result, and save the result if a store is given."""
    job = jobs()[options.job]
    job_params = inspect.signature(job).parameters
    if options.strict and "strict" not in job_params:
        raise JobtideError(f"{options.job} has no strict mode.")
    if options.index and "index_dir" not in job_params:
        raise JobtideError(f"{options.job} uses no stored index.")
    kwargs = {
        "output_dir": options.store,
        "strict": options.strict,
        "index_dir": options.index,
    }
    spark = _get_or_create_session()
    result_df = job(
        spark, options.data_dir, **{k: v for k, v in kwargs.items() if k in job_params}
    )
    if options.store and "output_dir" not in job_params:
        with TableStore(spark, options.store).transaction() as transaction:
            result_df = transaction.replace(options.job, result_df)
    result_df.show(options.rows, truncate=40)
    if inspect.getmodule(job) in (market, demand):
        print(market.SCOPE_NOTE)
    if "passed" in result_df.columns:
        require_passed(result_df)
        print("All checks passed.")


def _ingest_stream(options: argparse.Namespace) -> None:
    """Stream files from a landing directory into a store."""
    table, make_sink = _STREAMS[options.input]
    spark = _get_or_create_session()
    store = TableStore(spark, options.store).starting_from(
        None, *quality.INGESTION_TABLES
    )
    # By default, Spark ignores files more than a week older than the newest one.
    stream_df = table.stream(
        spark, options.landing, options.format, maxFileAge="36500d"
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    make_sink(options.strict).writer(stream_df, store).trigger(
        **trigger
    ).start().awaitTermination()


def _ingest_new_files(options: argparse.Namespace) -> None:
    """Ingest the unprocessed response files in a landing directory as one recorded run."""
    store = TableStore(_get_or_create_session(), options.store).starting_from(
        None, *quality.INGESTION_TABLES
    )
    feeds_df = incremental.landing_run(
        store, options.landing, options.strict, options.format
    )
    feeds_df.show(options.rows, truncate=40)


def _refresh_warehouse(options: argparse.Namespace) -> None:
    """Incrementally refresh a store's warehouse with the ads changed since it was last written."""
    store = TableStore(_get_or_create_session(), options.store)
    print(
        f"Ads refreshed: {warehouse_refresh.refresh_warehouse(store, strict=options.strict)}"
    )


def _refresh_indexes(options: argparse.Namespace) -> None:
    """Incrementally refresh a store's search indexes with opened, changed and closed ads."""
    spark = _get_or_create_session()
    vectors_df = AD_VECTORS.read(spark, options.vectors) if options.vectors else None
    refresh_counts = index_refresh.refresh_indexes(
        TableStore(spark, options.store), vectors_df
    )
    for index_name, count in refresh_counts.items():
        print(f"Ads refreshed in the index of {index_name}: {count}")


def _show_tables(options: argparse.Namespace) -> None:
    """List the tables in a store, or show the first rows of one table."""
    snapshot = TableStore(_get_or_create_session(), options.store).snapshot()
    if not snapshot.version:
        raise JobtideError(f"There is no store at {options.store}.")
    if options.table:
        snapshot.read(options.table).show(options.rows, truncate=40)
    else:
        print(*snapshot.table_names, sep="\n")


def _compact_table(options: argparse.Namespace) -> None:
    """Compact a table's appended batches into a single directory."""
    with TableStore(
        _get_or_create_session(), options.store
    ).transaction() as transaction:
        transaction.compact(options.table)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    add_command("init", _init_store).add_argument("store")

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="a folder of <table>.parquet inputs, or a store"
    )
    run_parser.add_argument("--store", help="where to keep what the job writes")
    run_parser.add_argument(
        "--index", help="a store whose search indexes the job should use"
    )

    follow_parser = add_command("follow", _ingest_stream)
    follow_parser.add_argument("input", choices=_STREAMS)
    follow_parser.add_argument(
        "--every", help="e.g. '1 minute'; without it, catch up and stop"
    )

    land_parser = add_command("land", _ingest_new_files)
    for subparser in (follow_parser, land_parser):
        subparser.add_argument("landing", help="the folder in which files land")
        subparser.add_argument("store")
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "json"), default="parquet"
        )

    refresh_parser = add_command("refresh", _refresh_warehouse)
    refresh_parser.add_argument("store")

    index_parser = add_command("index", _refresh_indexes)
    index_parser.add_argument("store")
    index_parser.add_argument(
        "--vectors", help="a data folder with ad_vectors, to index those as well"
    )

    show_parser = add_command("show", _show_tables)
    show_parser.add_argument("store")
    show_parser.add_argument("table", nargs="?")

    compact_parser = add_command("compact", _compact_table)
    compact_parser.add_argument("store")
    compact_parser.add_argument("table")

    for subparser in (run_parser, follow_parser, land_parser, refresh_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any bad input"
        )
    for subparser in (run_parser, land_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to show"
        )
    return parser
