"""The seven fact tables."""

from pyspark.sql import DataFrame

from stockwarden.operators.joins import point_in_time_join
from stockwarden.operators.quarantine import valid_rows
from stockwarden.sources.feeds import AUDIT_COLUMNS

# Event time column used in each feed's point-in-time join to the product dimension.
# Shipments and telemetry are excluded because carriers track trucks rather than products.
EVENT_TIME_COLUMNS = {
    "sales": "order_timestamp",
    "purchase_orders": "po_date",
    "movements": "movement_timestamp",
    "receipts": "actual_receipt_date",
    "snapshots": "snapshot_date",
}


def select_valid_records(clean_df: DataFrame) -> DataFrame:
    """Return the valid rows of a cleaned table without its audit and quarantine columns."""
    return valid_rows(clean_df).drop(
        *AUDIT_COLUMNS, "is_valid_record", "exception_reason"
    )


def with_product_version(
    events: DataFrame,
    products: DataFrame,
    time_column: str,
    proxy: DataFrame | None = None,
    all_short: bool = False,
) -> DataFrame:
    """Add the ``product_sk`` effective at event time. Unmatched events get null; multiple matches yield one row each."""
    versions = products.select("sku_id", "effective_from", "effective_to", "product_sk")
    return point_in_time_join(
        events, versions, ["sku_id"], time_column, proxy=proxy, all_short=all_short
    )


def build_product_fact(
    clean_df: DataFrame,
    products: DataFrame,
    feed: str,
    proxy: DataFrame | None = None,
    all_short: bool = False,
) -> DataFrame:
    """Build a fact table from the valid rows of an ``EVENT_TIME_COLUMNS`` feed, replacing the SKU with ``product_sk``."""
    events = select_valid_records(clean_df)
    columns = [name for name in events.columns if name != "sku_id"]
    joined = with_product_version(
        events, products, EVENT_TIME_COLUMNS[feed], proxy, all_short
    )
    return joined.selectExpr("product_sk", *columns)


def build_snapshot_fact(
    snapshots: DataFrame,
    products: DataFrame,
    proxy: DataFrame | None = None,
    all_short: bool = False,
) -> DataFrame:
    """Build the inventory snapshot fact table with its grain columns (product, warehouse and day) first."""
    return build_product_fact(
        snapshots, products, "snapshots", proxy, all_short
    ).select(
        "product_sk",
        "warehouse_id",
        "snapshot_date",
        "on_hand_qty",
        "reserved_qty",
        "damaged_qty",
    )
