"""Jobs that build an entire layer or run a full refresh."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from stockwarden import __version__
from stockwarden.functions.measures import total
from stockwarden.operators.frames import union_all
from stockwarden.plans.build import CLEAN_TABLES, MART_TABLES, REFRESHED_TABLES, Build
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.plans.options import DEFAULT_OPTIONS, Options
from stockwarden.quality.controls import mart_totals, staging_counts
from stockwarden.risk.exposure import build_action_list
from stockwarden.session import STORAGE_SETTINGS, settings


def build_staging_layer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Store and publish all 13 clean tables, and return raw, clean and quarantined row counts per table."""
    build = Build(spark, source_dir, output_dir, options)
    raw_feeds = _read_validated_feeds(build)
    return staging_counts(
        raw_feeds, build.store(*CLEAN_TABLES).named(list(CLEAN_TABLES))
    )


def build_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Store and publish the star schema and both reconciliations, and return control totals per table."""
    build = Build(spark, source_dir, output_dir, options).store(*MART_TABLES)
    return mart_totals(build.named(MART_TABLES))


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
    run_id: str | None = None,
) -> DataFrame:
    """Store all staging, mart, risk and data quality tables, and return summary metrics.

    Tables already stored under ``run_id`` are reused, so an interrupted refresh resumes where it
    stopped. The id defaults to a fingerprint of the raw files and options, so any change rebuilds every table.
    Incremental batches applied since are rolled back and can be reapplied. Failed checks are stored
    like any other table and do not fail the job.
    """
    build = Build(
        spark,
        source_dir,
        output_dir,
        options,
        run_id or _fingerprint(spark, source_dir, options),
    )
    _read_validated_feeds(build)
    with settings(spark, STORAGE_SETTINGS):
        build.store(*REFRESHED_TABLES)
    return _summary_metrics(build)


def _read_validated_feeds(build: Build) -> dict[str, DataFrame]:
    """Read all raw feeds, keyed by clean table name, so that schema validation fails before any write."""
    return run_concurrently(
        build.spark, lambda name: build.raw(CLEAN_TABLES[name]), list(CLEAN_TABLES)
    )


def _fingerprint(spark: SparkSession, source_dir: str, options: Options) -> str:
    """Hash the library version, the options, and each raw file's path, size and modification time."""
    files = spark.read.load(
        f"{source_dir}/raw_*", "binaryFile", recursiveFileLookup=True
    )
    files_hash = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(f"{__version__} {options} {files_hash}".encode()).hexdigest()[
        :16
    ]


def _summary_metrics(build: Build) -> DataFrame:
    actions = build_action_list(
        build.replenishment_risk, build.sales_forecast, build.dim_product
    )
    sales = build.fact_tally if build.is_ready("fact_tally") else build.fact_sales
    metrics = union_all(
        [
            sales.agg(to_date(F.max("order_timestamp")).alias("as_of_date")),
            build.sales_forecast.agg(count("*").alias("forecast_rows")),
            build.fact_daily_depletion.agg(count("*").alias("depletion_rows")),
            actions.agg(
                count("*").alias("products"),
                expr("count_if(risk_status != 'HEALTHY') AS products_needing_action"),
                total("recommended_reorder_qty").alias("recommended_reorder_qty"),
                total("revenue_at_risk").alias("revenue_at_risk"),
            ),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
