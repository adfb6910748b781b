"""Inventory metrics derived from stock counts only. Each warehouse and SKU has at most one count per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, max_by

from stockwarden.functions.measures import days_between, global_aggregate
from stockwarden.inventory.ledger import STOCK_KEY
from stockwarden.operators.quarantine import valid_rows


def daily_counts(snapshots: DataFrame) -> DataFrame:
    """Return valid daily stock counts with the available quantity, which excludes reserved and damaged stock."""
    return valid_rows(snapshots).selectExpr(
        *STOCK_KEY,
        "to_date(snapshot_date) AS snapshot_day",
        "on_hand_qty",
        "greatest(greatest(on_hand_qty - reserved_qty, 0) - damaged_qty, 0) AS available_qty",
    )


def last_counts(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid stock count for each warehouse and SKU, regardless of its age."""
    return (
        daily_counts(snapshots)
        .groupBy(*STOCK_KEY)
        .agg(
            F.max("snapshot_day").alias("snapshot_day"),
            *(
                max_by(name, "snapshot_day").alias(name)
                for name in ("on_hand_qty", "available_qty")
            ),
        )
    )


def with_staleness(latest_counts: DataFrame) -> DataFrame:
    """Add ``days_stale`` to the output of ``last_counts``: the days between each count and the latest one overall."""
    return latest_counts.withColumn(
        "days_stale",
        days_between(
            "snapshot_day", global_aggregate(latest_counts, F.max("snapshot_day"))
        ),
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Find periods of consecutive zero stock counts by grouping them on the date of the next non-zero count."""
    newest_first_window = Window.partitionBy(*STOCK_KEY).orderBy(desc("snapshot_day"))
    restocked_day = expr("min(IF(on_hand_qty != 0, snapshot_day, NULL))").over(
        newest_first_window
    )
    periods = (
        daily_counts(snapshots)
        .withColumn("restocked_day", restocked_day)
        .filter("on_hand_qty = 0")
        .groupBy(*STOCK_KEY, "restocked_day")
        .agg(
            F.min("snapshot_day").alias("first_day"),
            F.max("snapshot_day").alias("last_day"),
            count("*").alias("zero_counts"),
        )
    )
    days_out = days_between("first_day", "restocked_day").alias("days_out")
    return periods.select(
        *STOCK_KEY, "first_day", "last_day", "zero_counts", "restocked_day", days_out
    )
