"""Data quality validation jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.mart.facts import EVENT_TIME_COLUMNS
from stockwarden.plans.build import Build
from stockwarden.quality.dates import DATED_FEEDS, profile_ambiguous_dates


def validate_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether joining facts to product versions duplicated rows."""
    return (
        Build(spark, source_dir)
        .hold("dim_product", "clean_purchase_orders")
        .validate_fanout
    )


def validate_unmatched_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows with no product version, by cause: unknown SKU or outside all effective date ranges."""
    return (
        Build(spark, source_dir)
        .hold("dim_product", "clean_purchase_orders")
        .validate_unmatched_products
    )


def validate_scd_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product versions that still overlap the next version after SCD repair."""
    return Build(spark, source_dir).hold("dim_product").validate_scd_overlap


def validate_quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and rank the quarantine reasons for each clean table."""
    return Build(spark, source_dir).validate_quarantine_reasons


def validate_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a one-row summary of the quarantine rate, top reason, phantom stock, and supplier and carrier delays."""
    reused_tables = [f"clean_{feed}" for feed in (*EVENT_TIME_COLUMNS, "shipments")]
    return (
        Build(spark, source_dir)
        .hold("clean_product", *reused_tables)
        .validate_quality_summary
    )


def validate_ambiguous_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the ambiguous and likely misparsed values in each business date column."""
    build = Build(spark, source_dir)
    return profile_ambiguous_dates({feed: build.raw(feed) for feed in DATED_FEEDS})
