"""Find discrepancies between stock counts and ledger balances, and track when they arose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit

from stockwarden.inventory.counts import daily_counts
from stockwarden.inventory.ledger import STOCK_KEY
from stockwarden.mart.reconciliation import discrepancy_status
from stockwarden.operators.frames import union_all
from stockwarden.operators.joins import lookup_join


def reconcile_by_sku(latest_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each warehouse and SKU's latest count with the ledger balance as of that day, across product versions."""
    as_of_condition = "snapshot_day IS NULL OR posting_day <= snapshot_day"
    reconciled = (
        latest_counts.join(ledger, list(STOCK_KEY), "full")
        .groupBy(
            *STOCK_KEY, "snapshot_day", col("on_hand_qty").alias("wms_reported_qty")
        )
        .agg(
            expr(
                f"coalesce(sum(units_in - units_out) FILTER (WHERE {as_of_condition}), 0) AS ledger_qty"
            )
        )
        .withColumn("discrepancy_qty", col("wms_reported_qty") - col("ledger_qty"))
    )
    return reconciled.withColumn(
        "discrepancy_status", discrepancy_status("discrepancy_qty")
    )


def compute_drift_history(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the stock counts at which a discrepancy with the ledger appeared, changed or was resolved.

    Counts and daily ledger rows are unioned, so a running sum per warehouse and SKU gives the balance
    at each count without a range join to earlier days.
    """
    net_movements = ledger.selectExpr(
        *STOCK_KEY, "posting_day AS snapshot_day", "units_in - units_out AS net_qty"
    )
    day_window = Window.partitionBy(*STOCK_KEY).orderBy("snapshot_day")
    counts = (
        union_all(
            [daily_counts(snapshots).withColumn("net_qty", lit(0)), net_movements]
        )
        .select(
            *STOCK_KEY,
            "snapshot_day",
            "on_hand_qty",
            F.sum("net_qty").over(day_window).alias("ledger_qty"),
        )
        .filter("on_hand_qty IS NOT NULL")
        .withColumn("discrepancy_qty", col("on_hand_qty") - col("ledger_qty"))
    )
    drift = col("discrepancy_qty") - lag("discrepancy_qty", default=0).over(day_window)
    return counts.withColumn("drift_qty", drift).filter("drift_qty != 0")


def summarize_phantom_stock(
    reconciliation: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate phantom and missing stock from the inventory reconciliation by warehouse and product category."""
    categories = products.select("product_sk", "category")
    regions = warehouses.groupBy("warehouse_id").agg(F.min("region").alias("region"))
    totals = (
        lookup_join(
            reconciliation,
            categories,
            ["product_sk"],
            spread_by=["warehouse_id", "discrepancy_qty"],
        )
        .groupBy("warehouse_id", "category")
        .agg(
            count("*").alias("pairs"),
            expr("count_if(discrepancy_qty > 0) AS false_stock_pairs"),
            expr("count_if(discrepancy_qty < 0) AS missing_stock_pairs"),
            expr("sum(greatest(discrepancy_qty, 0)) AS false_stock_qty"),
            expr("-sum(least(discrepancy_qty, 0)) AS missing_stock_qty"),
        )
    )
    return totals.join(regions, "warehouse_id", "left").select(
        *totals.columns[:2], "region", *totals.columns[2:]
    )
