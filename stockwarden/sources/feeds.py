"""All-string schemas and batch and streaming readers for the thirteen raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

AUDIT_COLUMNS = (
    "source_system",
    "record_updated_at",
    "ingestion_timestamp",
    "batch_id",
)

# The business columns of each feed in extract order. In the extracts they have a "_raw" suffix.
_BUSINESS_COLUMNS = {
    "sales": """order_id order_line order_timestamp sku_id warehouse_id ordered_qty fulfilled_qty
        unit_price_foreign discount_amount_foreign currency_code status cancel_reason
        customer_promised_delivery_date""",
    "fulfillments": "order_id order_line event_timestamp warehouse_id event_type qty",
    "movements": """movement_id movement_timestamp sku_id from_warehouse_id to_warehouse_id
        movement_type quantity reference_id transfer_id""",
    "snapshots": "snapshot_date warehouse_id sku_id on_hand_qty reserved_qty damaged_qty source_timestamp",
    "purchase_orders": """po_id po_line po_date supplier_id sku_id warehouse_id ordered_qty
        unit_cost_foreign currency_code expected_delivery_date supplier_promised_ship_date status""",
    "shipments": """shipment_id po_id tracking_id carrier_id supplier_handover_date ship_date
        expected_arrival_date destination_warehouse_id""",
    "receipts": """receipt_id po_id sku_id warehouse_id actual_receipt_date putaway_date received_qty
        rejected_qty wms_bin_location""",
    "telemetry": "tracking_id shipment_id carrier_payload",
    "product_scd": "sku_id category brand pack_size product_status effective_from effective_to is_current",
    "policy_scd": """supplier_id sku_id warehouse_id lead_time_days moq reorder_point safety_stock
        unit_cost_foreign currency_code effective_from effective_to is_current""",
    "fx_rates": "rate_date base_currency target_currency exchange_rate",
    "suppliers": "supplier_id supplier_name country timezone status",
    "warehouses": "warehouse_id warehouse_name region timezone capacity_units active_flag",
}

FEEDS = tuple(_BUSINESS_COLUMNS)
FILES_PER_BATCH = 1000

# These feeds share raw_site_master and are distinguished by its extract_name column.
_SITE_FEEDS = ("suppliers", "warehouses")


class FeedSchemaError(ValueError):
    """Raised when a required feed column is missing or is not a string."""


def feed_columns(feed: str) -> list[str]:
    """Return a feed's column names in extract order."""
    return [
        *(f"{name}_raw" for name in _BUSINESS_COLUMNS[feed].split()),
        *AUDIT_COLUMNS,
    ]


def feed_schema(feed: str) -> StructType:
    """Return a feed's schema. All columns are strings; casting happens in the clean layer."""
    return StructType([StructField(name, StringType()) for name in feed_columns(feed)])


def validate_feed_schema(raw_df: DataFrame, feed: str) -> DataFrame:
    """Select the feed's columns, raising ``FeedSchemaError`` if any is missing or is not a string."""
    dtypes = dict(raw_df.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name in feed_columns(feed)
        if dtypes.get(name) != "string"
    ]
    if errors:
        raise FeedSchemaError(
            f"Feed {feed} needs text columns, but {', '.join(errors)}"
        )
    return raw_df.selectExpr(*feed_columns(feed))


def feed_basename(feed: str) -> str:
    """Return the name of a feed's Parquet file or directory within the source directory."""
    return "raw_site_master.parquet" if feed in _SITE_FEEDS else f"raw_{feed}.parquet"


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read a feed from its ``feed_basename`` in ``source_dir`` and validate its schema."""
    raw_df = spark.read.parquet(f"{source_dir}/{feed_basename(feed)}")
    return validate_feed_schema(
        raw_df.filter(col("extract_name") == feed) if feed in _SITE_FEEDS else raw_df,
        feed,
    )


def stream_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's Parquet files from a landing directory and its subdirectories."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(feed_schema(feed))
        .options(**options)
        .parquet(landing_dir)
    )
