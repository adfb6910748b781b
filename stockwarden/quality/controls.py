"""Row counts and control totals, one row per table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from stockwarden.functions.measures import total
from stockwarden.operators.frames import union_all

# The column summed for each table's control total.
CONTROL_COLUMNS = {
    "fact_sales": "fulfilled_qty",
    "fact_purchase_orders": "ordered_qty",
    "fact_movements": "quantity",
    "fact_receipts": "received_qty",
    "fact_snapshots": "on_hand_qty",
    "recon_inventory": "discrepancy_qty",
    "recon_lead_times": "shortage_qty",
    "sales_forecast": "predicted_sales_qty",
    "replenishment_risk": "starting_stock",
    "fact_daily_depletion": "projected_inventory_left",
}


def union_tables(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union named DataFrames, adding a ``table_name`` column so they can be aggregated in a single stage."""
    return union_all(df.withColumn("table_name", lit(name)) for name, df in tables)


def group_by_table(df: DataFrame, table_names: Iterable[str]) -> GroupedData:
    """Group by ``table_name``, adding a null placeholder row per table so empty tables appear in the result."""
    table_name_col = explode(lit(list(table_names))).alias("table_name")
    return union_all(
        [df.sparkSession.range(1, numPartitions=1).select(table_name_col), df]
    ).groupBy("table_name")


def staging_counts(
    raw_tables: Mapping[str, DataFrame], clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count raw, clean and quarantined rows per table. Both mappings are keyed by clean table name."""
    raw_flags = [
        (name, df.selectExpr("true AS is_raw")) for name, df in raw_tables.items()
    ]
    validation_results = [
        (name, select_validation_results(df)) for name, df in clean_tables.items()
    ]
    return group_by_table(
        union_tables(raw_flags + validation_results), clean_tables
    ).agg(
        count("is_raw").alias("raw_rows"),
        count("quarantined").alias("clean_rows"),
        count_if("quarantined").alias("quarantined_rows"),
    )


def select_validation_results(clean_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, ``quarantined`` and ``exception_reason`` from a clean table.

    If the table lacks the validation columns, ``quarantined`` defaults to false and ``exception_reason`` to null.
    """
    quarantined_expr = (
        "NOT is_valid_record" if "is_valid_record" in clean_df.columns else "false"
    )
    reason_expr = (
        "exception_reason" if "exception_reason" in clean_df.columns else "string(NULL)"
    )
    return clean_df.selectExpr(
        *columns,
        f"{quarantined_expr} AS quarantined",
        f"IF({quarantined_expr}, {reason_expr}, NULL) AS exception_reason",
    )


def mart_totals(mart_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart table's row count, distinct product count and control total, null where not applicable."""
    tables_with_products = [
        name for name, df in mart_tables.items() if "product_sk" in df.columns
    ]

    def build_metric_exprs(name: str) -> list[str]:
        product_expr = "product_sk" if name in tables_with_products else "string(NULL)"
        return [
            "true AS is_row",
            f"{product_expr} AS product_sk",
            f"bigint({CONTROL_COLUMNS.get(name, 'NULL')}) AS amount",
        ]

    table_name_col = col("table_name")
    combined_df = union_tables(
        (name, df.selectExpr(*build_metric_exprs(name)))
        for name, df in mart_tables.items()
    )
    return group_by_table(combined_df, mart_tables).agg(
        count("is_row").alias("row_count"),
        when(
            table_name_col.isin(tables_with_products), count_distinct("product_sk")
        ).alias("products"),
        when(table_name_col.isin(*CONTROL_COLUMNS), total("amount")).alias(
            "control_total"
        ),
    )
