"""Streaming shipment tracking status from carrier calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stockwarden.incremental.merge import replace_by_key, upsert_latest
from stockwarden.logistics.carriers import milestone_time
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import semi_join
from stockwarden.staging.transport import (
    MILESTONE_KEY,
    MILESTONE_RECENCY_COLUMNS,
    clean_telemetry,
)
from stockwarden.streaming.live import StreamingTable


def stream_tracking_status(
    raw: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain ``tracking_status``: the latest event and customs hold status per tracking ID.

    The latest record of every milestone is stored, and each batch recomputes the status of the tracking IDs
    it contains. A tracking ID's row is deleted when all of its milestones have become invalid.
    """
    sink = StreamingTable(raw.sparkSession, output_dir, "tracking_status", interval)
    milestones = sink.state_table("milestones")

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = materialize(
            clean_telemetry(batch).filter("tracking_id != ''"), "batch"
        )
        keys = updates.select("tracking_id")
        files = milestones.files_holding(keys)
        merged = milestones.read(
            upsert_latest(
                milestones,
                updates,
                MILESTONE_KEY,
                label,
                MILESTONE_RECENCY_COLUMNS,
                files,
            )
        )
        replace_by_key(
            sink.table,
            keys,
            _summarize_milestones(semi_join(merged, keys)).filter("milestones > 0"),
            label,
        )

    return sink.feed(raw, process_batch)


def _summarize_milestones(milestones: DataFrame) -> DataFrame:
    """Aggregate milestones per tracking ID. Those without a timestamp are invalid and are not counted."""
    held_at = milestone_time("customs_hold_at")
    cleared_at = milestone_time("customs_cleared_at")
    summary = milestones.groupBy("tracking_id").agg(
        count("event_timestamp").alias("milestones"),
        expr(
            "max(struct(event_timestamp, event_name, location, delivery_status)) AS latest"
        ),
        expr(
            f"coalesce({cleared_at} < {held_at}, {held_at} IS NOT NULL) AS held_in_customs"
        ),
    )
    return summary.selectExpr(
        "tracking_id",
        "milestones",
        "latest.event_name AS last_event",
        "latest.location AS last_location",
        "latest.event_timestamp AS last_event_at",
        "latest.delivery_status AS delivery_status",
        "held_in_customs",
    )
