"""Command-line interface. See ``python -m stockwarden --help`` for usage."""

import argparse
import dataclasses
import importlib
import inspect
import json
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwarden.incremental.deliveries import apply_delivery
from stockwarden.incremental.products import merge_product_versions
from stockwarden.incremental.sales import upsert_sales
from stockwarden.incremental.snapshots import refresh_snapshot_days
from stockwarden.operators.frames import create_literal_df
from stockwarden.plans.options import apply_overrides
from stockwarden.plans.tableset import track_lineage
from stockwarden.risk.report import REPORT_SORT_KEYS
from stockwarden.session import create_session
from stockwarden.sources.extracts import load_extracts
from stockwarden.sources.feeds import (
    FEEDS,
    FILES_PER_BATCH,
    feed_basename,
    read_feed,
    stream_feed,
)
from stockwarden.sources.files import Folder
from stockwarden.sources.tables import StoredTable, publish_views
from stockwarden.streaming import health, receipts, sales, tracking, warehouse

_JOB_PACKAGES = "plans staging mart forecasting risk quality inventory purchasing logistics sales".split()

# Only the first rows of a result are printed, so sort these jobs by earliest stockout.
_JOB_SORT_COLUMNS = {
    **REPORT_SORT_KEYS,
    "buyer_action_list": REPORT_SORT_KEYS["replenishment_risk"],
}

_MERGE_HANDLERS = {
    "sales": upsert_sales,
    "product_scd": merge_product_versions,
    "snapshots": refresh_snapshot_days,
}

# Output table -> (function that starts the query, streaming input feeds, static input tables).
_STREAMING_JOBS = {
    "stock_balances": (warehouse.stream_stock_ledger, ["movements"], []),
    "fulfillment_hourly": (warehouse.stream_fulfillment_hourly, ["fulfillments"], []),
    "daily_sales": (sales.stream_daily_sales, ["sales"], ["dim_product"]),
    "tracking_status": (tracking.stream_tracking_status, ["telemetry"], []),
    "receipt_verdicts": (
        receipts.stream_receipt_matching,
        ["receipts", "purchase_orders"],
        [],
    ),
    "feed_health": (health.stream_feed_health, ["sales", "movements", "snapshots"], []),
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``jobs`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"stockwarden.{package}.jobs")
        for package in _JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = _parser().parse_args(argv)
    arguments.action(create_session(), arguments).show(arguments.rows, truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[arguments.job]
    job_kwargs = {name: getattr(arguments, name) for name in _optional_parameters(job)}
    result_df, inputs, _ = track_lineage(
        lambda: job(spark, arguments.source_dir, **job_kwargs)
    )
    if arguments.save_in is not None:
        upstream_versions = {
            name: version for name, version in inputs.items() if name != arguments.job
        }
        table = StoredTable(spark, arguments.save_in, arguments.job)
        result_df = table.read(table.replace(result_df, made_from=upstream_versions))
    sort_columns = _JOB_SORT_COLUMNS.get(arguments.job)
    return (
        result_df.orderBy(*(col(name).asc_nulls_last() for name in sort_columns))
        if sort_columns
        else result_df
    )


def _deliver(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    folder = Folder(spark, arguments.delivery_dir)
    feeds = {
        feed: read_feed(spark, folder.path, feed)
        for feed in FEEDS
        if folder.has(feed_basename(feed))
    }
    if not feeds:
        raise FileNotFoundError(f"No raw tables in {folder.path}")
    return apply_delivery(
        spark, arguments.build_dir, feeds, arguments.delivery
    ).orderBy("table_name")


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    table = StoredTable(spark, arguments.output_dir, arguments.table)
    table.compact(*arguments.key)
    return create_literal_df(
        spark, [(folder,) for folder in table.unused_folders()], "unused_folder string"
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return load_extracts(
        spark, arguments.extract_dir, arguments.output_dir, arguments.feeds
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    raw_df = spark.read.parquet(arguments.path)
    return _MERGE_HANDLERS[arguments.feed](
        raw_df, arguments.output_dir, arguments.delivery
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    start_query, feeds, table_names = _STREAMING_JOBS[arguments.table]
    streams = [
        stream_feed(
            spark, f"{arguments.landing_dir}/{feed}", feed, arguments.batch_files
        )
        for feed in feeds
    ]
    static_dfs = [
        StoredTable(spark, arguments.output_dir, name).read() for name in table_names
    ]
    return start_query(
        *streams, *static_dfs, arguments.output_dir, arguments.interval
    ).result()


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return publish_views(spark, arguments.output_dir, arguments.database)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwarden", description="Supply-chain analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", help="run a build or a report")
    run.set_defaults(action=_run)
    jobs = run.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_batch_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_arguments(
            jobs.add_parser(name, help=summary, description=inspect.getdoc(job)), job
        )

    load = commands.add_parser("load", help="load CSV extracts into raw tables")
    load.set_defaults(action=_load)
    load.add_argument("extract_dir", help="holds one folder of CSV files per feed")
    load.add_argument("output_dir")
    load.add_argument("--feeds", nargs="+", choices=FEEDS, default=FEEDS)

    deliver = commands.add_parser(
        "deliver", help="carry a delivery of any feeds through all tables of a build"
    )
    deliver.set_defaults(action=_deliver)
    deliver.add_argument(
        "delivery_dir", help="holds the new raw rows, laid out like a source folder"
    )
    deliver.add_argument("build_dir", help="the output of a full refresh")
    deliver.add_argument(
        "--delivery",
        required=True,
        help="its name; one that was applied before is skipped",
    )

    compact = commands.add_parser(
        "compact", help="gather a table's small files, and list the folders that can go"
    )
    compact.set_defaults(action=_compact)
    compact.add_argument("output_dir")
    compact.add_argument("table")
    compact.add_argument(
        "--key",
        nargs="+",
        default=[],
        help="the columns that merges look its rows up by",
    )

    merge = commands.add_parser(
        "merge", help="merge one delivery of raw rows into its stored table"
    )
    merge.set_defaults(action=_merge)
    merge.add_argument("feed", choices=_MERGE_HANDLERS)
    merge.add_argument("path", help="the delivery, as Parquet")
    merge.add_argument("output_dir")
    merge.add_argument(
        "--delivery",
        required=True,
        help="its name; one that was merged before is skipped",
    )

    stream = commands.add_parser("stream", help="keep a live table current")
    stream.set_defaults(action=_stream)
    stream.add_argument("table", choices=_STREAMING_JOBS)
    stream.add_argument(
        "landing_dir", help="holds one folder of arriving Parquet files per feed"
    )
    stream.add_argument("output_dir")
    stream.add_argument(
        "--batch-files",
        type=int,
        default=FILES_PER_BATCH,
        help="files per feed in one batch",
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )

    publish = commands.add_parser(
        "publish", help="point catalog views at the stored tables of a folder"
    )
    publish.set_defaults(action=_publish)
    publish.add_argument("output_dir")
    publish.add_argument("database")
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "source_dir", help="holds the raw tables, or the output of an earlier build"
    )
    parser.add_argument(
        "--save-in",
        metavar="DIR",
        help="store the result in this folder, under the job's name",
    )
    for name, parameter in _optional_parameters(job).items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        parser.add_argument(
            option,
            type=_get_argument_converter(parameter),
            default=default,
            help=f"default: {_format_default(default)}",
        )


def _optional_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }


def _format_default(default: object) -> object:
    return (
        json.dumps(dataclasses.asdict(default))
        if dataclasses.is_dataclass(default)
        else default
    )


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the argparse type converter for a job parameter.

    Config dataclasses take a JSON object of overrides, and collections take a comma-separated list.
    """
    default = parameter.default

    def parse_overrides(text: str) -> object:
        try:
            return apply_overrides(default, json.loads(text))
        except (AttributeError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"expected part of {_format_default(default)}"
            ) from error

    if dataclasses.is_dataclass(default):
        return parse_overrides
    if isinstance(default, date):
        return date.fromisoformat
    if default is None:
        return {
            int | None: int,
            Collection[str] | None: lambda text: text.split(","),
        }.get(parameter.annotation, str)
    return type(default)
