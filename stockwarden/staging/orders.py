"""Customer order lines and their fulfillment events."""

from pyspark.sql import DataFrame

from stockwarden.functions.fields import (
    IDENTIFIER,
    INTEGER,
    MONEY,
    MONTH_FIRST_TIME,
    NOTE,
    TEXT,
    TIME,
    FieldType,
)
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine
from stockwarden.operators.typed import cast_columns
from stockwarden.staging.audit import AUDIT_RULES, AUDIT_TIME_RULES, audit_fields

SALES_KEY = ("order_id", "order_line")

SALES_FIELDS = {
    "order_id": IDENTIFIER,
    "order_line": INTEGER,
    "order_timestamp": TIME,
    "sku_id": IDENTIFIER,
    "warehouse_id": IDENTIFIER,
    "ordered_qty": INTEGER,
    "fulfilled_qty": INTEGER,
    "unit_price_foreign": MONEY,
    "discount_amount_foreign": MONEY,
    "currency_code": TEXT,
    "status": TEXT,
    "cancel_reason": NOTE,
    "customer_promised_delivery_date": TIME,
    **audit_fields(),
}

# Order line validation rules, keyed by exception reason; the first match is reported.
SALES_RULES = {
    "MISSING_ORDER_ID": blank("order_id"),
    "INVALID_ORDER_LINE": absent("order_line"),
    "MISSING_ORDER_TIMESTAMP": absent("order_timestamp"),
    "MISSING_SKU_ID": blank("sku_id"),
    "MISSING_WAREHOUSE_ID": "warehouse_id = ''",
    "INVALID_ORDERED_QUANTITY": absent("ordered_qty"),
    "INVALID_FULFILLED_QUANTITY": absent("fulfilled_qty"),
    "INVALID_UNIT_PRICE": absent("unit_price_foreign"),
    "INVALID_DISCOUNT_AMOUNT": absent("discount_amount_foreign"),
    "MISSING_CURRENCY_CODE": blank("currency_code"),
    "MISSING_STATUS": blank("status"),
    "MISSING_CUSTOMER_PROMISED_DELIVERY_DATE": absent(
        "customer_promised_delivery_date"
    ),
    **AUDIT_RULES,
    "INVALID_FULFILLED_CANCELLED_ORDER": "status = 'CANCELLED' AND fulfilled_qty > 0",
}

FULFILLMENT_FIELDS = {
    "order_id": TEXT,
    "order_line": INTEGER,
    "event_timestamp": MONTH_FIRST_TIME,
    "warehouse_id": TEXT,
    "event_type": TEXT,
    "qty": INTEGER,
    **audit_fields(MONTH_FIRST_TIME),
}

# Fulfillment event validation rules, keyed by exception reason; the first match is reported.
FULFILLMENT_RULES = {
    "MISSING_ORDER_ID": blank("order_id"),
    "INVALID_ORDER_LINE": absent("order_line"),
    "INVALID_QUANTITY": absent("qty"),
    "MISSING_EVENT_TIMESTAMP": absent("event_timestamp"),
    **AUDIT_TIME_RULES,
}


def clean_sales(raw_df: DataFrame, money_type: FieldType = MONEY) -> DataFrame:
    """Keep and validate the latest record for each order line. A null warehouse (not yet assigned) is valid."""
    fields = {
        **SALES_FIELDS,
        "unit_price_foreign": money_type,
        "discount_amount_foreign": money_type,
    }
    return quarantine(keep_latest(cast_columns(raw_df, fields), SALES_KEY), SALES_RULES)


def validate_sales_updates(raw_df: DataFrame) -> DataFrame:
    """Cast and validate every raw sales row, including superseded records and duplicates."""
    return quarantine(cast_columns(raw_df, SALES_FIELDS), SALES_RULES)


def clean_fulfillments(raw_df: DataFrame) -> DataFrame:
    """Cast and validate fulfillment events, keeping duplicates. Ambiguous dates in this feed are month-first."""
    return quarantine(cast_columns(raw_df, FULFILLMENT_FIELDS), FULFILLMENT_RULES)
