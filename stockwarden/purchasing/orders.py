"""Comparison of purchase orders with their receipts and the agreed purchasing terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from stockwarden.operators.history import build_effective_periods
from stockwarden.operators.joins import point_in_time_join
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging.master import POLICY_KEY

_ORDER_ITEM = ("po_id", "sku_id", "warehouse_id")


def order_headers(purchase_orders: DataFrame) -> DataFrame:
    """Return one row per order, with the supplier and dates of its first valid line."""
    first_line = F.min(
        struct("po_line", "supplier_id", "po_date", "supplier_promised_ship_date")
    )
    return (
        valid_rows(purchase_orders)
        .groupBy("po_id")
        .agg(first_line.alias("line"))
        .select("po_id", "line.*")
    )


def open_orders(purchase_orders: DataFrame, accepted_receipts: DataFrame) -> DataFrame:
    """Return outstanding quantities (ordered minus accepted receipts) per order, SKU and warehouse."""
    ordered = (
        valid_rows(purchase_orders)
        .filter("status NOT IN ('CANCELLED', 'CLOSED')")
        .groupBy(*_ORDER_ITEM)
        .agg(
            expr("to_date(max(expected_delivery_date)) AS expected_day"),
            F.sum("ordered_qty").alias("ordered_qty"),
        )
    )
    received = accepted_receipts.groupBy(*_ORDER_ITEM).agg(
        F.sum("received_qty").alias("received_qty")
    )
    items = ordered.join(received, list(_ORDER_ITEM), "left").fillna(0, "received_qty")
    return items.withColumn(
        "open_qty", col("ordered_qty") - col("received_qty")
    ).filter("open_qty > 0")


def policy_compliance(purchase_orders: DataFrame, policies: DataFrame) -> DataFrame:
    """Check each valid order line against the terms in effect on its order date, using the latest if they overlap."""
    periods = build_effective_periods(
        policies,
        POLICY_KEY,
        ["moq", "lead_time_days", "unit_cost_foreign", "currency_code"],
    )
    terms = periods.withColumnsRenamed(
        {"unit_cost_foreign": "agreed_cost", "currency_code": "agreed_currency"}
    )
    lines = point_in_time_join(
        valid_rows(purchase_orders),
        terms,
        POLICY_KEY,
        "po_date",
        ("valid_from", "valid_to"),
    )
    cost_excess = _exact_difference("unit_cost_foreign", "agreed_cost")
    return lines.selectExpr(
        "po_id",
        "po_line",
        "effective_from AS terms_from",
        "ordered_qty < moq AS below_moq",
        f"IF(currency_code = agreed_currency, {cost_excess}, NULL) AS unit_cost_excess",
        "try_subtract(datediff(supplier_promised_ship_date, po_date), lead_time_days) AS extra_lead_days",
    )


def _exact_difference(left: str, right: str) -> str:
    """Build SQL for ``left - right``, trying precision 37 first because Spark drops the ninth decimal place at 38."""
    return f"""coalesce(try_cast({left} AS decimal(37,9)) - try_cast({right} AS decimal(37,9)),
                        try_cast({left} - {right} AS decimal(38,9)))"""
