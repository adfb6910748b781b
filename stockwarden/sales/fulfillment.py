"""Reconcile order lines with shipping events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockwarden.functions.measures import month_start
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging.orders import SALES_KEY

_SHIPPED_LATE = "to_date(last_shipped_at) > to_date(customer_promised_delivery_date)"

# Deduplication key for valid fulfillment events, which may be delivered more than once.
EVENT_FIELDS = (*SALES_KEY, "event_timestamp", "warehouse_id", "event_type", "qty")


def audit_fulfillment(sales: DataFrame, fulfillments: DataFrame) -> DataFrame:
    """Check that each order line shipped its fulfilled quantity by the promised date.

    Quantity mismatches take precedence over late shipment.
    """
    return _with_shipments(valid_rows(sales), fulfillments, "full").selectExpr(
        *SALES_KEY,
        "fulfilled_qty",
        "shipped_qty",
        "last_shipped_at",
        f"""CASE WHEN fulfilled_qty IS NULL THEN 'NO_VALID_ORDER'
                 WHEN shipped_qty < fulfilled_qty THEN 'UNDER_SHIPPED'
                 WHEN shipped_qty > fulfilled_qty THEN 'OVER_SHIPPED'
                 WHEN {_SHIPPED_LATE} THEN 'SHIPPED_LATE'
                 ELSE 'OK' END AS audit_status""",
    )


def service_levels(sales: DataFrame, fulfillments: DataFrame) -> DataFrame:
    """Calculate the unit fill rate and the share of lines shipped on time in full (OTIF) per warehouse and month.

    Open lines are excluded. Cancelled lines are included only if they were cancelled due to a stockout.
    """
    eligible_lines = valid_rows(sales).filter(
        "ordered_qty > 0 AND status != 'OPEN' AND (status != 'CANCELLED' OR cancel_reason = 'OUT_OF_STOCK')"
    )
    lines = _with_shipments(eligible_lines, fulfillments, "left")
    return lines.groupBy(
        "warehouse_id", month_start("order_timestamp").alias("order_month")
    ).agg(
        count("*").alias("order_lines"),
        expr(
            "sum(least(greatest(shipped_qty, 0), ordered_qty)) / sum(ordered_qty) AS fill_rate"
        ),
        expr(
            f"count_if(shipped_qty >= ordered_qty AND NOT {_SHIPPED_LATE}) / count(*) AS on_time_in_full_share"
        ),
    )


def _with_shipments(lines: DataFrame, fulfillments: DataFrame, how: str) -> DataFrame:
    shipment_totals = (
        valid_rows(fulfillments)
        .select(*EVENT_FIELDS)
        .filter("event_type = 'SHIPPED'")
        .distinct()
        .groupBy(*SALES_KEY)
        .agg(
            F.sum("qty").alias("shipped_qty"),
            F.max("event_timestamp").alias("last_shipped_at"),
        )
    )
    return lines.join(shipment_totals, list(SALES_KEY), how).fillna(0, "shipped_qty")
