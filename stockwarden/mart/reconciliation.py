"""Reconcile calculated inventory against warehouse counts, and deliveries against purchase orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockwarden.functions.measures import days_between, global_aggregate, total
from stockwarden.operators.frames import union_all
from stockwarden.operators.joins import lookup_join

_WAREHOUSE_PRODUCT_KEY = ("warehouse_id", "product_sk")
_FLOW_COLUMNS = (
    "total_received_qty",
    "total_transferred_in_qty",
    "total_transferred_out_qty",
    "total_sold_qty",
)
_QUANTITY_COLUMNS = (*_FLOW_COLUMNS, "wms_reported_qty")


def discrepancy_status(discrepancy_col: str) -> Column:
    """Classify the difference between reported and calculated stock. Over-reporting is ``FALSE_STOCK``."""
    return expr(f"""CASE WHEN {discrepancy_col} IS NULL THEN 'NOT_COUNTED'
                           WHEN {discrepancy_col} > 0 THEN 'FALSE_STOCK'
                           WHEN {discrepancy_col} < 0 THEN 'MISSING_STOCK'
                           ELSE 'ACCURATE' END""")


def closing_counts(snapshots: DataFrame) -> DataFrame:
    """Return on-hand quantities at the latest ``snapshot_date`` across all warehouses."""
    latest_date = global_aggregate(snapshots, F.max("snapshot_date"))
    return snapshots.filter(col("snapshot_date") == latest_date).select(
        *_WAREHOUSE_PRODUCT_KEY, "on_hand_qty"
    )


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Sum accepted quantities per warehouse and product."""
    return receipts.groupBy(*_WAREHOUSE_PRODUCT_KEY).agg(
        F.sum("received_qty").alias("total_received_qty")
    )


def movement_totals(
    movements: DataFrame, movement_types: Sequence[str] | None = None
) -> DataFrame:
    """Sum inbound and outbound quantities per warehouse and product, preserving their recorded signs.

    All movement types are included by default.
    """
    if movement_types is not None:
        movements = movements.filter(col("movement_type").isin(*movement_types))
    movement_legs = movements.selectExpr(
        "product_sk",
        "stack(2, to_warehouse_id, quantity, 0L, from_warehouse_id, 0L, quantity) AS (warehouse_id, inward, outward)",
    )
    return movement_legs.groupBy(*_WAREHOUSE_PRODUCT_KEY).agg(
        F.sum("inward").alias("total_transferred_in_qty"),
        F.sum("outward").alias("total_transferred_out_qty"),
    )


def reconcile_inventory(
    received: DataFrame, sales: DataFrame, transferred: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compare received + transferred in - transferred out - sold with ``closing_counts``, per warehouse and product.

    Movements are included only for keys that also have a receipt, sale or stock count. Keys containing
    a null never match: their receipt total, sales total and individual counts remain separate rows.
    The sources are unioned and aggregated, which takes one shuffle where outer joins would take four.
    """
    key_not_null = "warehouse_id IS NOT NULL AND product_sk IS NOT NULL"
    counts = counts.selectExpr(
        *_WAREHOUSE_PRODUCT_KEY, "on_hand_qty AS wms_reported_qty", "'count' AS source"
    )
    sources = [
        received.selectExpr("*", "'receipt' AS source"),
        sales.selectExpr(
            *_WAREHOUSE_PRODUCT_KEY,
            "fulfilled_qty AS total_sold_qty",
            "'sale' AS source",
        ),
        transferred,
        counts.filter(key_not_null),
    ]
    totals = (
        union_all(sources)
        .groupBy(
            *_WAREHOUSE_PRODUCT_KEY,
            expr(f"IF({key_not_null}, NULL, source) AS unmatched_source"),
        )
        .agg(
            count("source").alias("mentions"),
            *(total(name).alias(name) for name in _QUANTITY_COLUMNS),
        )
        .filter("mentions > 0")
    )
    quantities = union_all([totals, counts.filter(f"NOT ({key_not_null})")]).fillna(
        0, _QUANTITY_COLUMNS
    )
    return quantities.selectExpr(
        *_WAREHOUSE_PRODUCT_KEY,
        *_FLOW_COLUMNS,
        """total_received_qty + total_transferred_in_qty - total_transferred_out_qty - total_sold_qty
           AS calculated_physical_qty""",
        "wms_reported_qty",
        "wms_reported_qty - calculated_physical_qty AS discrepancy_qty",
    ).withColumn("discrepancy_status", discrepancy_status("discrepancy_qty"))


def order_line_outcomes(
    order_lines: DataFrame, receipts: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add the shortage, supplier and carrier delays, and ``fulfillment_status`` to each purchase order line.

    Supplier delay is the days from promised ship date to handover; carrier delay is the days from
    expected arrival to receipt. Shortages take precedence over delays in the status.
    """
    received = receipts.groupBy("po_id", "product_sk").agg(
        F.max("actual_receipt_date").alias("received_at"),
        F.sum("received_qty").alias("received_qty"),
    )
    shipped = shipments.groupBy("po_id").agg(
        F.max("supplier_handover_date").alias("handed_over_at"),
        F.max("expected_arrival_date").alias("expected_at"),
    )
    lines = lookup_join(
        order_lines, received, ["po_id", "product_sk"], spread_by=["po_line"]
    )
    lines = lookup_join(
        lines, shipped, ["po_id"], spread_by=["po_line"], proxy=order_lines
    ).fillna(0, "received_qty")
    line_metrics = lines.withColumns(
        {
            "shortage_qty": col("ordered_qty") - col("received_qty"),
            "supplier_delay_days": days_between(
                "supplier_promised_ship_date", "handed_over_at"
            ),
            "carrier_delay_days": days_between("expected_at", "received_at"),
        }
    )
    return line_metrics.selectExpr(
        "*",
        """CASE WHEN handed_over_at IS NULL THEN 'PENDING_SHIPMENT'
                WHEN received_at IS NULL THEN 'IN_TRANSIT'
                WHEN shortage_qty > 0 THEN 'SHORT_SHIPPED'
                WHEN supplier_delay_days > 0 THEN 'SUPPLIER_LATE'
                WHEN carrier_delay_days > 0 THEN 'CARRIER_LATE'
                ELSE 'ON_TIME' END AS fulfillment_status""",
    )


def reconcile_lead_times(outcomes: DataFrame) -> DataFrame:
    """Select the published columns from ``order_line_outcomes``."""
    return outcomes.select(
        "po_id",
        "product_sk",
        "ordered_qty",
        "received_qty",
        "shortage_qty",
        "supplier_delay_days",
        "carrier_delay_days",
        "fulfillment_status",
    )
