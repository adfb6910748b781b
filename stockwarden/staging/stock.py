"""Staging for stock movements and warehouse inventory snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from stockwarden.functions.fields import (
    BATCH,
    DOCUMENT_NUMBER,
    IDENTIFIER,
    INTEGER,
    LOCAL_TIME,
    TEXT,
    TIME,
)
from stockwarden.functions.measures import global_aggregate
from stockwarden.operators.frames import materialize
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine, valid_rows
from stockwarden.operators.typed import cast_columns
from stockwarden.staging.audit import AUDIT_TIME_RULES, audit_fields

# Movement types that can only decrease stock, and those that can only increase it.
OUTBOUND_TYPES = ("SALE", "TRANSFER_OUT", "DAMAGE")
INBOUND_TYPES = ("OPENING_BALANCE", "RECEIPT", "TRANSFER_IN", "RETURN")

MOVEMENT_FIELDS = {
    "movement_id": TEXT,
    "movement_timestamp": TIME,
    "sku_id": IDENTIFIER,
    "from_warehouse_id": IDENTIFIER,
    "to_warehouse_id": IDENTIFIER,
    "movement_type": TEXT,
    "quantity": INTEGER,
    "reference_id": DOCUMENT_NUMBER,
    "transfer_id": DOCUMENT_NUMBER,
    **audit_fields(LOCAL_TIME),
}

# Movement validation rules, keyed by exception reason; the first match is reported.
MOVEMENT_RULES = {
    "INVALID_POSITIVE_QUANTITY": f"quantity > 0 AND movement_type IN {OUTBOUND_TYPES}",
    "INVALID_NEGATIVE_QUANTITY": f"quantity < 0 AND movement_type IN {INBOUND_TYPES}",
    "INVALID_OR_MISSING_MOVEMENT_ID": blank("movement_id"),
    "INVALID_OR_MISSING_MOVEMENT_TIMESTAMP": absent("movement_timestamp"),
    "INVALID_OR_MISSING_SKU_ID": absent("sku_id"),
    "INVALID_OR_MISSING_MOVEMENT_TYPE": absent("movement_type"),
    "INVALID_OR_MISSING_QUANTITY": absent("quantity"),
    "INVALID_OR_MISSING_CLEAN_INGESTION_TIMESTAMP": absent("ingestion_timestamp"),
    "INVALID_OR_MISSING_CLEAN_BATCH_ID": absent("batch_id"),
}

SNAPSHOT_FIELDS = {
    "snapshot_date": TIME,
    "warehouse_id": IDENTIFIER,
    "sku_id": IDENTIFIER,
    "on_hand_qty": INTEGER,
    "reserved_qty": INTEGER,
    "damaged_qty": INTEGER,
    "source_timestamp": IDENTIFIER,
    "record_updated_at": TIME,
    "ingestion_timestamp": TIME,
    "batch_id": BATCH,
}

# Snapshot validation rules, keyed by exception reason; the first match is reported.
SNAPSHOT_RULES = {
    "MISSING_SNAPSHOT_DATE": absent("snapshot_date"),
    "MISSING_WAREHOUSE_ID": blank("warehouse_id"),
    "MISSING_SKU_ID": blank("sku_id"),
    "INVALID_ON_HAND_QUANTITY": absent("on_hand_qty"),
    "INVALID_RESERVED_QUANTITY": absent("reserved_qty"),
    "INVALID_DAMAGED_QUANTITY": absent("damaged_qty"),
    "MISSING_SOURCE_TIMESTAMP": absent("source_timestamp"),
    **AUDIT_TIME_RULES,
    "MISSING_BATCH_ID": absent("batch_id"),
    "NEGATIVE_ON_HAND_QTY": "on_hand_qty < 0",
    "NEGATIVE_RESERVED_QTY": "reserved_qty < 0",
    "NEGATIVE_DAMAGED_QTY": "damaged_qty < 0",
}


def clean_movements(raw: DataFrame) -> DataFrame:
    """Cast and validate movements, keeping duplicates. Rows with the wrong sign for their type are quarantined."""
    return quarantine(cast_columns(raw, MOVEMENT_FIELDS), MOVEMENT_RULES)


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Cast and validate snapshots, keeping the latest record per day, warehouse and SKU."""
    return quarantine(
        latest_count_per_day(cast_columns(raw, SNAPSHOT_FIELDS)), SNAPSHOT_RULES
    )


def parse_snapshot_day() -> Column:
    """Parse the date of a raw snapshot."""
    return to_date(SNAPSHOT_FIELDS["snapshot_date"].read("snapshot_date_raw"))


def distinct_snapshot_days(raw: DataFrame) -> DataFrame:
    """Return the distinct ``snapshot_day`` values, including null. Only distinct strings are parsed."""
    return (
        raw.select("snapshot_date_raw")
        .distinct()
        .select(parse_snapshot_day().alias("snapshot_day"))
        .distinct()
    )


def clean_latest_snapshots(raw: DataFrame) -> DataFrame:
    """Return a subset of ``clean_snapshots`` that contains the latest valid snapshots.

    Days are cleaned independently, so the full history is only processed if the last day has no valid rows.
    """
    last_day = global_aggregate(distinct_snapshot_days(raw), F.max("snapshot_day"))
    snapshots = materialize(
        clean_snapshots(raw.filter(parse_snapshot_day() == last_day)), "last_counts"
    )
    return clean_snapshots(raw) if valid_rows(snapshots).isEmpty() else snapshots


def validate_snapshot_updates(raw: DataFrame) -> DataFrame:
    """Cast and validate every raw snapshot, including recounts and duplicates."""
    return quarantine(cast_columns(raw, SNAPSHOT_FIELDS), SNAPSHOT_RULES)


def snapshot_key() -> list[str | Column]:
    """Return the deduplication key for typed snapshots: day, warehouse and SKU."""
    return [to_date("snapshot_date"), "warehouse_id", "sku_id"]


def latest_count_per_day(counts: DataFrame) -> DataFrame:
    """Deduplicate typed snapshots, keeping the latest record per day, warehouse and SKU."""
    return keep_latest(counts, snapshot_key())
