"""Inter-warehouse transfers that cover shortages before new stock is purchased."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, struct, when


def suggest_transfers(inputs: DataFrame) -> DataFrame:
    """Suggest transfers of each SKU's surplus to warehouses in ``reorder_inputs`` at or below their reorder point.

    A warehouse's target stock is its reorder point plus safety stock. Its surplus is the stock above
    that target, capped at the available quantity. The largest surplus goes to the largest deficit first.

    Surpluses and deficits each get a running total. Each interval between consecutive totals becomes
    one transfer, which avoids a cross join and yields fewer transfers than warehouses per SKU.
    """
    balances = inputs.selectExpr(
        "sku_id",
        "warehouse_id",
        "try_cast(ceil(reorder_point + greatest(safety_stock, 0)) AS bigint) AS aim",
        "stock_position > reorder_point AS gives",
        "IF(gives, least(available_qty, stock_position - aim), aim - stock_position) AS units",
    ).filter("aim IS NOT NULL AND units > 0")
    running_total_window = Window.partitionBy("sku_id", "gives").orderBy(
        desc("units"), "warehouse_id"
    )
    interval_window = Window.partitionBy("sku_id").orderBy(desc("end"))

    def find_interval_warehouse(condition: Column) -> Column:
        return F.min(when(condition, struct("end", "warehouse_id"))).over(
            interval_window
        )["warehouse_id"]

    transfers = balances.withColumn(
        "end", F.sum("units").over(running_total_window)
    ).select(
        "sku_id",
        find_interval_warehouse(col("gives")).alias("from_warehouse_id"),
        find_interval_warehouse(~col("gives")).alias("to_warehouse_id"),
        (col("end") - lead("end", default=0).over(interval_window)).alias(
            "transfer_qty"
        ),
    )
    return transfers.dropna().filter("transfer_qty > 0")
