"""Streaming stock balances and hourly warehouse throughput."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_trunc

from stockwarden.incremental.merge import upsert_totals
from stockwarden.inventory.ledger import IS_POSTED, POSTING_FIELDS, STOCK_KEY
from stockwarden.operators.frames import materialize
from stockwarden.sales.fulfillment import EVENT_FIELDS
from stockwarden.staging.orders import clean_fulfillments
from stockwarden.staging.stock import clean_movements
from stockwarden.streaming.live import StreamingTable


def stream_stock_ledger(
    raw: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``stock_balances`` per warehouse and SKU. Duplicate postings are counted only once."""
    sink = StreamingTable(raw.sparkSession, output_dir, "stock_balances", interval)

    def update_balances(new_postings: DataFrame, label: str) -> None:
        deltas = new_postings.groupBy(*STOCK_KEY).agg(
            count("*").alias("postings"),
            F.sum("quantity").alias("balance_qty"),
            F.max("movement_timestamp").alias("last_posted_at"),
        )
        upsert_totals(
            sink.table,
            materialize(deltas, "totals"),
            STOCK_KEY,
            label,
            latest=["last_posted_at"],
        )

    return sink.feed_new_events(
        clean_movements(raw), IS_POSTED, POSTING_FIELDS, update_balances
    )


def stream_fulfillment_hourly(
    raw: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``fulfillment_hourly`` per warehouse and event type. Late events update their event-time hour."""
    sink = StreamingTable(raw.sparkSession, output_dir, "fulfillment_hourly", interval)

    def update_hourly_totals(new_events: DataFrame, label: str) -> None:
        hour = date_trunc("hour", "event_timestamp").alias("hour_start")
        deltas = new_events.groupBy("warehouse_id", "event_type", hour).agg(
            count("*").alias("event_count"), F.sum("qty").alias("units")
        )
        upsert_totals(
            sink.table,
            materialize(deltas, "totals"),
            ["hour_start", "warehouse_id", "event_type"],
            label,
        )

    return sink.feed_new_events(
        clean_fulfillments(raw), "is_valid_record", EVENT_FIELDS, update_hourly_totals
    )
