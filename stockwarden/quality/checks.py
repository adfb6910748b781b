"""Data quality checks for the clean layer and the mart.

The checks take pre-aggregated counts so that they can share a single scan of each large table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from stockwarden.functions.measures import total, sum_if
from stockwarden.operators.frames import union_all
from stockwarden.operators.history import with_next_start
from stockwarden.quality.controls import (
    group_by_table,
    union_tables,
    select_validation_results,
)


def clean_tally(clean_tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Count rows as ``clean_rows``, grouped by table, validation result and any additional ``columns``."""
    validation_results = union_tables(
        (name, select_validation_results(df, *columns))
        for name, df in clean_tables.items()
    )
    return validation_results.groupBy(*validation_results.columns).agg(
        count("*").alias("clean_rows")
    )


def fact_tally(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact table's row count, null ``product_sk`` count and latest ``order_timestamp``, if any.

    Empty tables are included in the result.
    """

    def select_metric_columns(df: DataFrame) -> DataFrame:
        timestamp_expr = (
            "order_timestamp" if "order_timestamp" in df.columns else "timestamp(NULL)"
        )
        return df.selectExpr(
            "true AS is_fact", "product_sk", f"{timestamp_expr} AS order_timestamp"
        )

    return group_by_table(
        union_tables((name, select_metric_columns(df)) for name, df in facts.items()),
        facts,
    ).agg(
        count("is_fact").alias("fact_rows"),
        expr("count(is_fact) - count(product_sk) AS facts_without_product_sk"),
        F.max("order_timestamp").alias("order_timestamp"),
    )


def check_fanout(clean_counts: DataFrame, fact_counts: DataFrame) -> DataFrame:
    """Detect join fan-out by comparing ``fact_tally`` row counts with the valid counts from ``clean_tally``."""
    counts = (
        union_all([_valid_counts_by_fact(clean_counts), fact_counts])
        .groupBy("table_name")
        .agg(
            total("clean_rows").alias("valid_clean_rows"),
            total("fact_rows").alias("fact_rows"),
        )
    )
    return counts.selectExpr(
        "*", "fact_rows - valid_clean_rows AS extra_rows", "extra_rows = 0 AS passed"
    )


def count_unmatched_products(
    clean_counts: DataFrame, fact_counts: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows with no product version per fact table, by cause: unknown SKU or outside all effective date ranges.

    Expects the output of ``clean_tally`` grouped by ``sku_id`` and the output of ``fact_tally``.
    """
    unknown_skus = _valid_counts_by_fact(clean_counts).join(
        products, "sku_id", "left_anti"
    )
    unmatched_count = total("facts_without_product_sk").alias(
        "facts_without_product_sk"
    )
    counts = (
        union_all([unknown_skus, fact_counts])
        .groupBy("table_name")
        .agg(unmatched_count, total("clean_rows").alias("unknown_sku"))
    )
    return counts.selectExpr(
        "*", "facts_without_product_sk - unknown_sku AS outside_versions"
    )


def find_overlapping_versions(products: DataFrame) -> DataFrame:
    """Return product dimension versions that are open-ended or still effective when the next version starts."""
    versions = with_next_start(
        products.select("sku_id", "effective_from", "effective_to"),
        ["sku_id"],
        "next_from",
    )
    return versions.filter(
        "next_from IS NOT NULL AND (effective_to IS NULL OR effective_to >= next_from)"
    )


def rank_quarantine_reasons(clean_counts: DataFrame) -> DataFrame:
    """Rank each table's quarantine reasons by row count, using the output of ``clean_tally``."""
    by_reason = clean_counts.filter("quarantined").groupBy(
        "table_name", "exception_reason"
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("rows_quarantined"), "exception_reason"
    )
    return by_reason.agg(total("clean_rows").alias("rows_quarantined")).withColumn(
        "reason_rank", row_number().over(rank_window)
    )


def quality_summary(
    clean_counts: DataFrame, inventory: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Summarize a build in one row: quarantined rows, their top reason, stock discrepancies and delays by party."""
    reason_counts = clean_counts.groupBy("exception_reason").agg(
        total("clean_rows").alias("judged"),
        sum_if(col("quarantined"), "clean_rows").alias("held"),
    )
    stock_metrics = inventory.agg(
        expr("count_if(discrepancy_status = 'FALSE_STOCK') AS false_stock_pairs"),
        F.sum("discrepancy_qty").alias("net_discrepancy_qty"),
        F.sum(F.abs("discrepancy_qty")).alias("absolute_discrepancy_qty"),
    )
    delay_metrics = lead_times.agg(
        expr("count_if(fulfillment_status = 'SUPPLIER_LATE') AS supplier_late_lines"),
        expr("count_if(fulfillment_status = 'CARRIER_LATE') AS carrier_late_lines"),
    )
    metric_columns = [*stock_metrics.columns, *delay_metrics.columns]
    summary = union_all([reason_counts, stock_metrics, delay_metrics]).agg(
        total("judged").alias("clean_rows"),
        total("held").alias("quarantined_rows"),
        expr(
            "min(struct(-held, exception_reason, held)) FILTER (WHERE exception_reason IS NOT NULL) AS top"
        ),
        *(total(name).alias(name) for name in metric_columns),
    )
    return summary.selectExpr(
        "clean_rows",
        "quarantined_rows",
        "try_divide(quarantined_rows, clean_rows) AS quarantined_share",
        "top.exception_reason AS top_reason",
        "top.held AS top_reason_rows",
        *metric_columns,
    )


def _valid_counts_by_fact(clean_counts: DataFrame) -> DataFrame:
    """Filter ``clean_tally`` output to valid rows and map clean table names to fact table names."""
    return clean_counts.filter("NOT quarantined").withColumn(
        "table_name", expr("replace(table_name, 'clean_', 'fact_')")
    )
