"""Apply late-arriving recounts to stored stock snapshots, which are partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, to_date

from stockwarden.functions.measures import sum_if
from stockwarden.incremental.merge import merge_changes
from stockwarden.operators.frames import temporary_scratch
from stockwarden.plans.build import Build
from stockwarden.sources.feeds import validate_feed_schema
from stockwarden.sources.tables import StoredTable
from stockwarden.staging.stock import (
    snapshot_key,
    distinct_snapshot_days,
    latest_count_per_day,
    validate_snapshot_updates,
)


def refresh_snapshot_days(raw: DataFrame, output_dir: str, delivery: str) -> DataFrame:
    """Merge one delivery into the stored ``clean_snapshots``, rewriting only the affected day partitions.

    Returns the table's daily totals, with a flag for the days this delivery replaced.
    """
    table = StoredTable(raw.sparkSession, output_dir, "clean_snapshots")
    days = [
        row.snapshot_day
        for row in distinct_snapshot_days(
            validate_feed_schema(raw, "snapshots")
        ).collect()
    ]
    with temporary_scratch(raw.sparkSession):
        merge_counts(table, validate_snapshot_updates(raw), days, delivery)
    return _compute_daily_totals(table.read(), days)


def merge_counts(
    table: StoredTable, snapshots: DataFrame, days: Collection[date | None], label: str
) -> None:
    """Merge validated snapshots by rewriting the partitions for ``days``, once per ``label``."""
    if label not in table.labels():
        files = table.files_of_days(days)
        if files:
            merged = merge_changes(
                table.read(files), snapshots, snapshot_key(), latest_count_per_day
            )
        else:
            merged = latest_count_per_day(snapshots)
        table.replace(merged, label, files, Build.DAY_FOLDERS["clean_snapshots"])


def _compute_daily_totals(
    snapshots: DataFrame, replaced_days: Collection[date | None]
) -> DataFrame:
    totals = snapshots.groupBy(to_date("snapshot_date").alias("snapshot_day")).agg(
        count("*").alias("stored_rows"),
        count_if("is_valid_record").alias("valid_rows"),
        sum_if(col("is_valid_record"), "on_hand_qty").alias("on_hand_qty"),
    )
    replaced_days_sql = ", ".join(f"'{day}'" for day in replaced_days) or "''"
    return totals.withColumn(
        "replaced",
        expr(f"coalesce(string(snapshot_day), '{None}') IN ({replaced_days_sql})"),
    )
