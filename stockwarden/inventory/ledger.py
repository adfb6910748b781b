"""Inventory metrics derived from the movement ledger only."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    lit,
    spark_partition_id,
    to_date,
)

from stockwarden.functions.measures import days_between, global_aggregate, sum_if
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging.stock import INBOUND_TYPES, OUTBOUND_TYPES

STOCK_KEY = ("warehouse_id", "sku_id")
FAST_MOVER_SHARE = 0.002
AGE_BUCKET_DAYS = (30, 90)

# Sketches are pre-aggregated into this many groups, so that no single task merges a sketch from every input task.
_SKETCH_GROUPS = 512

# The single warehouse whose stock is affected by a movement.
_WAREHOUSE = f"""CASE WHEN movement_type IN {OUTBOUND_TYPES} THEN from_warehouse_id
    WHEN movement_type IN {(*INBOUND_TYPES, "CYCLE_COUNT")} THEN to_warehouse_id END"""

IS_POSTED = f"is_valid_record AND {_WAREHOUSE} != '' AND sku_id != ''"
POSTING_FIELDS = (
    "movement_id",
    "movement_timestamp",
    f"{_WAREHOUSE} AS warehouse_id",
    "sku_id",
    "quantity",
)


def postings(movements: DataFrame) -> DataFrame:
    """Return valid movements with the warehouse they post to. Duplicate rows represent the same posting."""
    return movements.filter(IS_POSTED).selectExpr(*POSTING_FIELDS)


def build_daily_ledger(movements: DataFrame) -> DataFrame:
    """Compute units in, units out and the closing balance per warehouse and SKU for each day with postings."""
    daily_totals = (
        postings(movements)
        .distinct()
        .groupBy(*STOCK_KEY, to_date("movement_timestamp").alias("posting_day"))
        .agg(
            expr("sum(greatest(quantity, 0)) AS units_in"),
            expr("-sum(least(quantity, 0)) AS units_out"),
        )
    )
    running_window = Window.partitionBy(*STOCK_KEY).orderBy("posting_day")
    return daily_totals.withColumn(
        "closing_qty", expr("sum(units_in - units_out)").over(running_window)
    )


def compute_fifo_stock_aging(ledger: DataFrame) -> DataFrame:
    """Compute the age of remaining stock per warehouse and SKU, assuming first in, first out (FIFO).

    The balance is allocated to inbound units, newest first. Ages are measured as of the last day in the
    entire ``build_daily_ledger`` output. Warehouse and SKU pairs without a positive balance are excluded.
    """
    stock_window = Window.partitionBy(*STOCK_KEY)
    balance = expr("sum(units_in - units_out)").over(stock_window)
    later_units_in = F.sum("units_in").over(
        stock_window.orderBy(desc("posting_day"))
    ) - col("units_in")
    fifo_layers = ledger.withColumn(
        "remaining", least("units_in", balance - later_units_in)
    ).filter("remaining > 0")
    layers_with_age = fifo_layers.withColumn(
        "age",
        days_between("posting_day", global_aggregate(ledger, F.max("posting_day"))),
    )
    return layers_with_age.groupBy(*STOCK_KEY).agg(
        F.sum("remaining").alias("ledger_qty"),
        *(
            sum_if(col("age") > days, "remaining").alias(f"over_{days}_days_qty")
            for days in AGE_BUCKET_DAYS
        ),
        expr("sum(double(remaining) * age) / sum(remaining) AS mean_age_days"),
        F.min("posting_day").alias("oldest_day"),
    )


def find_transfer_mismatches(movements: DataFrame) -> DataFrame:
    """Find transfers, per SKU, with a missing leg or mismatched quantities. Movements are deduplicated first."""
    transfer_legs = (
        valid_rows(movements)
        .filter(
            "movement_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND transfer_id IS NOT NULL"
        )
        .selectExpr(
            "upper(transfer_id) AS transfer_id",
            "sku_id",
            "movement_id",
            "movement_type",
            "quantity",
        )
        .distinct()
    )
    transfers = transfer_legs.groupBy("transfer_id", "sku_id").agg(
        expr("-sum(quantity) FILTER (WHERE movement_type = 'TRANSFER_OUT') AS sent"),
        expr("sum(quantity) FILTER (WHERE movement_type = 'TRANSFER_IN') AS arrived"),
    )
    return transfers.filter("sent IS DISTINCT FROM arrived").selectExpr(
        "transfer_id",
        "sku_id",
        "coalesce(sent, 0) AS sent_qty",
        "coalesce(arrived, 0) AS arrived_qty",
        """CASE WHEN arrived IS NULL THEN 'MISSING_IN'
                WHEN sent IS NULL THEN 'MISSING_OUT'
                ELSE 'QUANTITY_MISMATCH' END AS problem""",
    )


def find_fast_movers(
    movements: DataFrame, share: float = FAST_MOVER_SHARE
) -> DataFrame:
    """Return every SKU with at least ``share`` of all valid movements, and none below half that threshold.

    Uses a single pass with frequent-items sketches whose size is independent of SKU cardinality. A sketch of m
    items has a count error of at most 3.5 / m of the rows, which is kept below a quarter of ``share``.
    """
    sketch_size = math.ceil(16 / share)
    sketches = (
        valid_rows(movements)
        .filter("sku_id != ''")
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(sku_id, {sketch_size}) AS sketch"),
            count("*").alias("movements"),
        )
    )
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("movements").alias("total_movements"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (sku_id, approx_movements)",
        "total_movements",
    )
    return estimates.filter(
        col("approx_movements") >= 0.75 * share * col("total_movements")
    )
