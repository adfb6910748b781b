"""Streaming matching of goods receipts to purchase orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stockwarden.incremental.merge import replace_by_key, upsert_latest
from stockwarden.operators.frames import materialize, union_all
from stockwarden.operators.joins import lookup_join, semi_join
from stockwarden.operators.quarantine import quarantine
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.staging.procurement import (
    PURCHASE_ORDER_KEY,
    RECEIPT_KEY,
    RECEIPT_RULES,
    clean_purchase_orders,
    deduplicate_receipt_scans,
)
from stockwarden.streaming.live import StreamingTable


def stream_receipt_matching(
    raw_receipts: DataFrame,
    raw_orders: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain ``receipt_verdicts``, releasing an orphan receipt from quarantine once its order arrives.

    A stream-stream join cannot retract a result, so the latest state of both sides is stored.
    Each batch revalidates the updated receipts and the receipts of updated orders.
    """
    sink = StreamingTable(
        raw_receipts.sparkSession, output_dir, "receipt_verdicts", interval
    )
    receipts = sink.state_table("receipts")
    orders = sink.state_table("order_lines")

    def process_batch(batch: DataFrame, label: str) -> None:
        sides = {
            "receipts": (
                receipts,
                deduplicate_receipt_scans(batch.filter("is_receipt")),
                RECEIPT_KEY,
            ),
            "orders": (
                orders,
                clean_purchase_orders(batch.filter("NOT is_receipt")),
                PURCHASE_ORDER_KEY,
            ),
        }

        def upsert_side(side: str) -> DataFrame:
            table, updates, key = sides[side]
            updates = materialize(updates, "batch")
            return semi_join(
                table.read(upsert_latest(table, updates, key, label)),
                updates.select(*key),
            )

        updated_receipts, updated_lines = run_concurrently(
            batch.sparkSession, upsert_side, list(sides)
        ).values()
        related_receipts = receipts.rows_with(
            materialize(updated_lines.select("po_id").dropna(), "orders")
        )
        affected = materialize(
            updated_receipts.union(related_receipts).distinct(), "receipts"
        )
        validated = _validate_against_orders(
            affected, orders.rows_with(affected.select("po_id"))
        )
        replace_by_key(sink.table, affected.select(*RECEIPT_KEY), validated, label)

    streams = [
        raw_receipts.withColumn("is_receipt", lit(True)),
        raw_orders.withColumn("is_receipt", lit(False)),
    ]
    return sink.feed(union_all(streams), process_batch)


def _validate_against_orders(receipts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Validate each receipt once, against the earliest order line with the same purchase order and SKU."""
    items = order_lines.groupBy("po_id", "sku_id").agg(
        count("*").alias("order_lines"), F.min("po_date").alias("po_date")
    )
    validated = quarantine(
        lookup_join(receipts, items, ["po_id", "sku_id"], spread_by=["receipt_id"]),
        RECEIPT_RULES,
    )
    return validated.fillna(0, "order_lines").select(
        *RECEIPT_KEY,
        "po_id",
        "received_qty",
        "order_lines",
        "po_date",
        "exception_reason"
    )
