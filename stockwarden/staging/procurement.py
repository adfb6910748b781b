"""Clean purchase order lines and validate goods receipts against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwarden.functions.fields import (
    IDENTIFIER,
    INTEGER,
    MONEY,
    TEXT,
    TIME,
    FieldType,
)
from stockwarden.operators.joins import lookup_join
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine
from stockwarden.operators.typed import cast_columns
from stockwarden.staging.audit import AUDIT_RULES, audit_fields

PURCHASE_ORDER_KEY = ("po_id", "po_line")

PURCHASE_ORDER_FIELDS = {
    "po_id": IDENTIFIER,
    "po_line": INTEGER,
    "po_date": TIME,
    "supplier_id": TEXT,
    "sku_id": IDENTIFIER,
    "warehouse_id": IDENTIFIER,
    "ordered_qty": INTEGER,
    "unit_cost_foreign": MONEY,
    "currency_code": TEXT,
    "expected_delivery_date": TIME,
    "supplier_promised_ship_date": TIME,
    "status": TEXT,
    **audit_fields(),
}

# Purchase order line validation rules, keyed by exception reason; the first match is reported.
PURCHASE_ORDER_RULES = {
    "MISSING_PO_ID": blank("po_id"),
    "INVALID_PO_LINE": absent("po_line"),
    "MISSING_PO_DATE": absent("po_date"),
    "MISSING_SUPPLIER_ID": blank("supplier_id"),
    "MISSING_SKU_ID": blank("sku_id"),
    "MISSING_WAREHOUSE_ID": blank("warehouse_id"),
    "INVALID_ORDERED_QUANTITY": absent("ordered_qty"),
    "INVALID_UNIT_COST": absent("unit_cost_foreign"),
    "MISSING_CURRENCY_CODE": blank("currency_code"),
    "MISSING_EXPECTED_DELIVERY_DATE": absent("expected_delivery_date"),
    "MISSING_PROMISED_SHIP_DATE": absent("supplier_promised_ship_date"),
    "MISSING_STATUS": blank("status"),
    **AUDIT_RULES,
}

RECEIPT_KEY = ("receipt_id", "sku_id")

RECEIPT_FIELDS = {
    "receipt_id": IDENTIFIER,
    "po_id": IDENTIFIER,
    "sku_id": IDENTIFIER,
    "warehouse_id": IDENTIFIER,
    "actual_receipt_date": TIME,
    "putaway_date": TIME,
    "received_qty": INTEGER,
    "rejected_qty": INTEGER,
    "wms_bin_location": TEXT,
    **audit_fields(),
}

# Receipt validation rules, keyed by exception reason; the first match is reported.
# These also use the joined columns order_lines (null if no purchase order matches) and po_date.
RECEIPT_RULES = {
    "MISSING_RECEIPT_ID": blank("receipt_id"),
    "MISSING_PO_ID": blank("po_id"),
    "MISSING_SKU_ID": blank("sku_id"),
    "MISSING_WAREHOUSE_ID": blank("warehouse_id"),
    "MISSING_ACTUAL_RECEIPT_DATE": absent("actual_receipt_date"),
    "MISSING_PUTAWAY_DATE": absent("putaway_date"),
    "INVALID_RECEIVED_QUANTITY": absent("received_qty"),
    "INVALID_REJECTED_QUANTITY": absent("rejected_qty"),
    "MISSING_WMS_BIN_LOCATION": blank("wms_bin_location"),
    **AUDIT_RULES,
    "ORPHAN_RECEIPT": absent("order_lines"),
    "TIMETRAVEL_RECEIPT": "actual_receipt_date < po_date",
    "INVALID_NEGATIVE_RECEIVED_QTY": "received_qty < 0",
    "INVALID_NEGATIVE_REJECTED_QTY": "rejected_qty < 0",
    "TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT": "putaway_date < actual_receipt_date",
}


def clean_purchase_orders(
    raw_df: DataFrame, money_type: FieldType = MONEY
) -> DataFrame:
    """Keep and validate the latest record for each purchase order line."""
    po_lines = keep_latest(
        cast_columns(
            raw_df, {**PURCHASE_ORDER_FIELDS, "unit_cost_foreign": money_type}
        ),
        PURCHASE_ORDER_KEY,
    )
    return quarantine(po_lines, PURCHASE_ORDER_RULES)


def deduplicate_receipt_scans(raw_df: DataFrame) -> DataFrame:
    """Cast receipt scans and keep the latest per receipt and SKU, without validating them."""
    return keep_latest(cast_columns(raw_df, RECEIPT_FIELDS), RECEIPT_KEY)


def clean_receipts(raw_df: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Deduplicate raw receipt scans and validate them against the clean purchase orders."""
    return validate_receipts(
        deduplicate_receipt_scans(raw_df),
        purchase_orders,
        cast_columns(raw_df, RECEIPT_FIELDS),
    )


def validate_receipts(
    scans: DataFrame, purchase_orders: DataFrame, proxy: DataFrame | None = None
) -> DataFrame:
    """Validate the output of ``deduplicate_receipt_scans`` against order lines with the same PO and SKU.

    Each scan yields one row per matching line, or a single orphan row if none match. Quarantined
    order lines are included in the join because they still show that the order exists.
    """
    po_lines = purchase_orders.selectExpr(
        "po_id", "sku_id", "po_date", "1 AS order_lines"
    )
    joined_df = lookup_join(
        scans, po_lines, ["po_id", "sku_id"], spread_by=["receipt_id"], proxy=proxy
    )
    return quarantine(joined_df, RECEIPT_RULES).drop("po_date", "order_lines")


def get_earliest_order_lines(purchase_orders: DataFrame) -> DataFrame:
    """Return the earliest ``po_date`` per order and SKU, or null if any of its lines has no date.

    A receipt passes the date check against this row if it would pass against any of the original lines.
    """
    earliest_po_date = expr(
        "IF(bool_or(po_date IS NULL), NULL, min(po_date)) AS po_date"
    )
    return purchase_orders.groupBy("po_id", "sku_id").agg(earliest_po_date)
