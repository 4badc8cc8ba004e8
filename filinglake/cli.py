"""Command-line interface to list and run jobs, fetch API data and maintain tables."""

import argparse
import datetime
import inspect
import json
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filinglake.analytics import failures, industry, peers, sketches, structure, trends
from filinglake.audits import consistency, feeds, filings, tables
from filinglake.datasets import DATASET_FIELDS
from filinglake.jobs import (
    bronze,
    declarative,
    extracts,
    history,
    incremental,
    layers,
    warehouse,
)
from filinglake.models import (
    anomalies,
    business_models,
    capital,
    effects,
    failure_risk,
    margins,
)
from filinglake.session import get_session
from filinglake.sinks.compaction import TARGET_FILE_BYTES, compact_table
from filinglake.sinks.tables import ensure_database
from filinglake.sources.fetching import FetchPolicy, HttpFetcher
from filinglake.sources.paged import PAGE_SIZE, PagedService, plan_fetches
from filinglake.sources.tables import read_table
from filinglake.streaming import filings as filing_streams
from filinglake.streaming.documents import load_documents
from filinglake.streaming.ndjson import load_inferred_columns, load_ndjson_columns

JOB_MODULES = (
    *(extracts, bronze, layers, declarative, warehouse, history),
    *(feeds, filings, consistency, tables),
    *(industry, trends, peers, failures, structure, sketches),
    *(margins, effects, failure_risk, capital, business_models, anomalies),
)

STREAMING_JOBS = {
    "documents": load_documents,
    "ndjson": load_ndjson_columns,
    "inferred": load_inferred_columns,
    "layers": filing_streams.refresh_on_arrival,
    "positions": filing_streams.track_positions,
    "expectations": filing_streams.monitor_expectations,
    "distinct": filing_streams.pass_distinct_filings,
    "alerts": filing_streams.raise_capital_alerts,
}

MERGE_JOBS = {"silver": incremental.merge_silver, "master": incremental.merge_master}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark_conf = dict(setting.split("=", 1) for setting in arguments.conf)
    spark = SparkSession.getActiveSession() or get_session(arguments.master, spark_conf)
    return arguments.command(spark, arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = _call_job(
        discover_jobs()[arguments.job], spark, arguments.data, **dict(arguments.set)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)
    return 0


def _fetch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    policy = FetchPolicy(arguments.workers, arguments.requests_per_second)
    fetches = plan_fetches(
        spark,
        arguments.endpoint or list(DATASET_FIELDS),
        run_id=int(time.time()),
        filters=arguments.filters,
        sort_by=arguments.sort_by,
        page_size=arguments.page_size,
    )
    service = PagedService(HttpFetcher(arguments.url), policy)
    is_complete = extracts.record_fetches(
        service, fetches, arguments.data, arguments.max_records
    )
    return 0 if is_complete else 1


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    build_result = warehouse.build_and_test(spark, arguments.stage, arguments.database)
    build_result.tests.show(truncate=False)
    return 0 if build_result.passed else 1


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> int:
    table = f"{ensure_database(spark, arguments.database)}.{arguments.table}"
    MERGE_JOBS[arguments.kind](spark.read.parquet(arguments.delivery), table)
    return 0


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> int:
    table = f"{ensure_database(spark, arguments.database)}.{arguments.table}"
    bronze_df = read_table(spark, arguments.data, "financials")
    incremental.backfill_silver(bronze_df, table, arguments.first, arguments.last)
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    bronze_df = read_table(spark, arguments.data, "financials")
    database = ensure_database(spark, arguments.database)
    layers.refresh_silver_and_gold(bronze_df, database, arguments.number)
    return 0


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    stats_df = compact_table(
        spark, f"{arguments.database}.{arguments.table}", arguments.file_bytes
    )
    stats_df.show(stats_df.count(), truncate=False)
    return 0


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    print(
        tables.audit_database(spark, arguments.database)
        .toPandas()
        .to_string(index=False)
    )
    return 0


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    options = dict(arguments.set, every=arguments.every)
    if arguments.stream == "alerts":
        if not arguments.data:
            raise SystemExit(
                "alerts name their banks, so they need --data for the master data"
            )
        options["institutions"] = read_table(spark, arguments.data, "institutions")
    database = ensure_database(spark, arguments.database)
    query = _call_job(
        STREAMING_JOBS[arguments.stream], spark, arguments.folder, database, **options
    )
    query.awaitTermination()
    return 0


def _call_job(job: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Any:
    signature = inspect.signature(job)
    try:
        signature.bind(*args, **kwargs)
    except TypeError as error:
        accepted_params = (
            ", ".join(list(signature.parameters)[len(args) :]) or "nothing"
        )
        raise SystemExit(
            f"{job.__name__}: {error}; it takes {accepted_params}"
        ) from None
    return job(*args, **kwargs)


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filinglake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=None)

    run = subparsers.add_parser("run", help="run a job on a data folder")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--output", help="a new Parquet folder for the result, instead of showing it"
    )

    fetch = subparsers.add_parser(
        "fetch", help="add the service's replies to a data folder"
    )
    fetch.set_defaults(command=_fetch)
    fetch.add_argument("--url", required=True, help="the base address of the service")
    fetch.add_argument(
        "--endpoint", action="append", choices=DATASET_FIELDS, help="default: all"
    )
    fetch.add_argument("--filters", help="a filter in the service's syntax")
    fetch.add_argument("--sort-by", help="the field to page by, descending")
    fetch.add_argument("--max-records", type=int, help="a cap for each endpoint")
    fetch.add_argument("--page-size", type=int, default=PAGE_SIZE)
    fetch.add_argument("--workers", type=int, default=FetchPolicy.workers)
    fetch.add_argument(
        "--requests-per-second", type=float, default=FetchPolicy.requests_per_second
    )

    build = subparsers.add_parser(
        "build", help="load a stage, then build and test the warehouse"
    )
    build.set_defaults(command=_build)
    build.add_argument("--stage", required=True, help="the folder of staged files")

    merge = subparsers.add_parser(
        "merge", help="merge a delivery into a silver or master table"
    )
    merge.set_defaults(command=_merge)
    merge.add_argument("kind", choices=MERGE_JOBS)
    merge.add_argument(
        "--delivery", required=True, help="Parquet filings or institution rows"
    )

    backfill = subparsers.add_parser(
        "backfill", help="rebuild a range of dates of a silver table"
    )
    backfill.set_defaults(command=_backfill)
    backfill.add_argument("--first", required=True, type=datetime.date.fromisoformat)
    backfill.add_argument("--last", required=True, type=datetime.date.fromisoformat)

    refresh = subparsers.add_parser(
        "refresh", help="replace silver and gold, or leave them whole"
    )
    refresh.set_defaults(command=_refresh)
    refresh.add_argument(
        "--number", required=True, type=int, help="stored with each table"
    )

    compact = subparsers.add_parser(
        "compact", help="merge the small files of a partitioned table"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    audit = subparsers.add_parser(
        "audit", help="list a database's stored columns and sizes"
    )
    audit.set_defaults(command=_audit)

    watch = subparsers.add_parser(
        "watch", help="process the files that arrive in a folder"
    )
    watch.set_defaults(command=_watch)
    watch.add_argument("stream", choices=STREAMING_JOBS)
    watch.add_argument("--folder", required=True, help="where the files arrive")
    watch.add_argument("--data", help="the folder of raw tables, for alerts")
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    for subparser in (run, fetch, backfill, refresh):
        subparser.add_argument("--data", required=True, help="the folder of raw tables")
    for subparser in (build, merge, backfill, refresh, compact, audit, watch):
        subparser.add_argument("--database", required=True)
    for subparser in (merge, backfill, compact):
        subparser.add_argument("--table", required=True)
    for subparser in (run, watch):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_setting,
            metavar="NAME=VALUE",
            help="a parameter of the job; the value is read as JSON where it can be",
        )
    return parser
