"""Streaming health metrics for the high-volume feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stockwarden.functions.timestamps import SECONDS_PER_DAY
from stockwarden.operators.frames import union_all
from stockwarden.staging.orders import validate_sales_updates
from stockwarden.staging.stock import clean_movements, validate_snapshot_updates
from stockwarden.streaming.live import StreamingTable


def stream_feed_health(
    raw_sales: DataFrame,
    raw_movements: DataFrame,
    raw_snapshots: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain ``feed_health``: total, invalid and late (by over a day) row counts per feed and ingestion day.

    Rows are not deduplicated. The table has one row per feed and day, so each batch overwrites it in full.
    """
    sink = StreamingTable(raw_sales.sparkSession, output_dir, "feed_health", interval)
    validated_feeds = {
        "raw_sales": validate_sales_updates(raw_sales),
        "raw_movements": clean_movements(raw_movements),
        "raw_snapshots": validate_snapshot_updates(raw_snapshots),
    }
    health = (
        union_all(_ingestion_lags(feed, df) for feed, df in validated_feeds.items())
        .groupBy("feed", "ingestion_day")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(NOT is_valid_record) AS invalid_rows"),
            expr(f"count_if(lag_seconds > {SECONDS_PER_DAY}) AS late_rows"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )
    return sink.feed(health, sink.table.replace, "complete")


def _ingestion_lags(feed: str, df: DataFrame) -> DataFrame:
    lag_micros = "unix_micros(timestamp(ingestion_timestamp)) - unix_micros(timestamp(record_updated_at))"
    return df.selectExpr(
        f"'{feed}' AS feed",
        "to_date(ingestion_timestamp) AS ingestion_day",
        "is_valid_record",
        f"({lag_micros} - pmod({lag_micros}, 1000000)) DIV 1000000 AS lag_seconds",
    )
