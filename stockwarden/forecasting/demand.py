"""Daily demand per product version, and the as-of date and horizon shared by all forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    explode,
    lead,
    sequence,
    to_date,
)

from stockwarden.functions.measures import global_aggregate
from stockwarden.operators.quarantine import valid_rows

HORIZON_DAYS = 30


def dated_sales(sales: DataFrame) -> DataFrame:
    """Add ``sale_date`` to the sales fact table, derived from the order timestamp."""
    return sales.withColumn("sale_date", to_date("order_timestamp"))


def warehouse_sales(sales: DataFrame) -> DataFrame:
    """Aggregate ``dated_sales`` by warehouse, product and day, the finest grain that stock and forecast jobs need."""
    return sales.groupBy("warehouse_id", "product_sk", "sale_date").agg(
        F.sum("fulfilled_qty").alias("fulfilled_qty")
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Sum fulfilled ``units`` per product and day from ``dated_sales`` or its aggregates, keeping null product keys."""
    return sales.groupBy("product_sk", "sale_date").agg(
        F.sum("fulfilled_qty").alias("units")
    )


def sku_demand(clean_sales: DataFrame) -> DataFrame:
    """Compute ``daily_demand`` per SKU across all its versions, with the SKU id in ``product_sk``."""
    return daily_demand(
        dated_sales(valid_rows(clean_sales).withColumnRenamed("sku_id", "product_sk"))
    )


def aggregate_archived_demand(archive: DataFrame) -> DataFrame:
    """Compute ``daily_demand`` from ``item_id``, ``sale_date`` and ``units``, dropping rows with null date or units."""
    valid_df = archive.dropna(subset=["sale_date", "units"]).withColumnRenamed(
        "item_id", "product_sk"
    )
    return daily_demand(valid_df.withColumnRenamed("units", "fulfilled_qty"))


def filter_known_products(demand: DataFrame) -> DataFrame:
    """Drop demand with no matching product version, since it cannot be forecast."""
    return demand.filter("product_sk IS NOT NULL")


def as_of_day(demand: DataFrame) -> Column:
    """Return the latest sale date, used instead of the current date to keep forecasts reproducible."""
    return global_aggregate(demand, F.max("sale_date"))


def horizon_dates(as_of: Column) -> Column:
    """Return an array of the ``HORIZON_DAYS`` forecast dates after ``as_of``."""
    return sequence(date_add(as_of, 1), date_add(as_of, HORIZON_DAYS))


def fill_missing_dates(demand: DataFrame) -> DataFrame:
    """Zero-fill missing dates between each product's first and last sale.

    Dates after the last sale are not filled, because a stockout does not imply zero demand.
    """
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("product_sk").orderBy("sale_date")
    )
    intervals_df = filter_known_products(demand).withColumn(
        "until", coalesce(date_sub(next_sale_date, 1), "sale_date")
    )
    return intervals_df.withColumn(
        "day", explode(sequence("sale_date", "until"))
    ).selectExpr(
        "product_sk",
        "day AS sale_date",
        "IF(day = sale_date, units, 0) AS units",
        "day > sale_date AS is_filled",
    )
