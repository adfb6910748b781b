"""Sales volumes by category, warehouse and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
)

from stockwarden.functions.measures import month_start
from stockwarden.operators.history import with_next_start
from stockwarden.operators.joins import point_in_time_join
from stockwarden.operators.quarantine import valid_rows

# 2 ** 14 registers per sketch give a standard error of 0.8%.
_HLL_PRECISION = 14


def sales_by_asof_and_current_category(
    sales: DataFrame, products: DataFrame, proxy: DataFrame | None = None
) -> DataFrame:
    """Aggregate monthly sales by each SKU's category at order time and its current category.

    Each product version is treated as effective until the next one starts, so every order line is
    counted once even if the history has gaps or overlaps. Lines are pre-aggregated by SKU before
    the join to the current category.
    """
    versions = products.filter("effective_from IS NOT NULL").select(
        "sku_id", "effective_from", "category"
    )
    category_periods = with_next_start(
        versions, ["sku_id"], "effective_to"
    ).withColumnRenamed("category", "category_then")
    current_categories = versions.groupBy("sku_id").agg(
        max_by("category", "effective_from").alias("category_now")
    )
    quantity_sums = [
        F.sum(name).alias(name) for name in ("ordered_qty", "fulfilled_qty")
    ]
    order_lines = valid_rows(sales).select(
        "sku_id", "order_timestamp", "ordered_qty", "fulfilled_qty"
    )
    sales_by_sku = (
        point_in_time_join(
            order_lines, category_periods, ["sku_id"], "order_timestamp", proxy=proxy
        )
        .groupBy(
            "sku_id",
            month_start("order_timestamp").alias("order_month"),
            "category_then",
        )
        .agg(count("*").alias("order_lines"), *quantity_sums)
    )
    return (
        sales_by_sku.join(current_categories, "sku_id", "left")
        .groupBy("order_month", "category_then", "category_now")
        .agg(F.sum("order_lines").alias("order_lines"), *quantity_sums)
    )


def estimate_distinct_orders(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders and SKUs per warehouse and month; a null in either dimension marks a total.

    HyperLogLog sketches are built once from the order lines, then merged to compute the totals.
    """
    sketches = (
        valid_rows(sales)
        .filter("warehouse_id IS NOT NULL")
        .groupBy("warehouse_id", month_start("order_timestamp").alias("order_month"))
        .agg(
            count("*").alias("order_lines"),
            hll_sketch_agg("order_id", _HLL_PRECISION).alias("orders"),
            hll_sketch_agg("sku_id", _HLL_PRECISION).alias("skus"),
        )
    )
    return sketches.cube("warehouse_id", "order_month").agg(
        F.sum("order_lines").alias("order_lines"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("orders", "skus")
        ),
    )
