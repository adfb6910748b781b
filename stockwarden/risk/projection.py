"""Project inventory depletion from reconciled stock and forecast demand."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, posexplode

from stockwarden.forecasting.demand import horizon_dates
from stockwarden.functions.measures import global_aggregate

CRITICAL_DAYS = 14
WARNING_DAYS = 30

_DAILY_QUANTITIES = ("daily_burn_qty", "daily_inbound_qty", "projected_inventory_left")


@dataclass(frozen=True)
class Restock:
    """A simulated delivery of ``quantity`` units on ``day`` for each product with stock less than ``below``."""

    quantity: int = 500
    day: int = 7
    below: int = 50


def replenishment_risk(inventory: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return each product's projected stockout date and a risk status based on the days until stockout.

    An in-stock product with no projected stockout, due to low demand or a missing forecast, is ``HEALTHY``.
    """
    products = _stock_and_demand(inventory, forecast).selectExpr(
        "*",
        "get(filter(demand, day -> day.to_date >= stock), 0).forecast_date AS projected_stockout_date",
    )
    return products.selectExpr(
        "product_sk",
        "greatest(stock, 0) AS starting_stock",
        "projected_stockout_date",
        "datediff(projected_stockout_date, demand[0].forecast_date) + 1L AS days_until_stockout",
        f"""CASE WHEN stock <= 0 THEN 'OUT_OF_STOCK'
                 WHEN days_until_stockout <= {CRITICAL_DAYS} THEN 'CRITICAL_REORDER'
                 WHEN days_until_stockout <= {WARNING_DAYS} THEN 'WARNING_LOW_STOCK'
                 ELSE 'HEALTHY' END AS risk_status""",
    )


def daily_depletion(
    inventory: DataFrame, forecast: DataFrame, restock: Restock = Restock()
) -> DataFrame:
    """Project each product's daily stock over the forecast horizon, including a simulated delivery.

    Stock is not floored at zero, so negative values represent a shortfall. An empty forecast has no
    horizon and produces no rows.
    """
    as_of = global_aggregate(forecast, date_sub(F.min("forecast_date"), 1))
    product_days = _stock_and_demand(inventory, forecast).select(
        "*",
        expr(
            f"IF(product_sk IS NOT NULL AND stock < {restock.below:d}, {restock.quantity:d}L, 0) AS delivery"
        ),
        posexplode(horizon_dates(as_of)).alias("step", "forecast_date"),
    )
    return product_days.selectExpr(
        "product_sk",
        "forecast_date",
        "stock AS starting_stock",
        "coalesce(get(demand, step).units, 0) AS daily_burn_qty",
        f"IF(step + 1 = {restock.day:d}, delivery, 0) AS daily_inbound_qty",
        f"""stock - coalesce(get(demand, step).to_date, 0) + IF({restock.day:d} BETWEEN 1 AND step + 1, delivery, 0)
            AS projected_inventory_left""",
    )


def depletion_by_sku(depletion: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``daily_depletion`` by SKU and date. Daily totals under scope ``ALL`` include unknown products."""
    curves = (
        _with_sku(depletion, products, "left")
        .groupingSets(
            [["forecast_date", "sku_id"], ["forecast_date"]], "sku_id", "forecast_date"
        )
        .agg(
            expr("IF(grouping(sku_id) = 1, 'ALL', 'SKU') AS scope"),
            *(F.sum(name).alias(name) for name in _DAILY_QUANTITIES),
        )
    )
    return curves.filter("scope = 'ALL' OR sku_id IS NOT NULL").select(
        "scope", "sku_id", "forecast_date", *_DAILY_QUANTITIES
    )


def depletion_with_orders(
    depletion: DataFrame, products: DataFrame, open_orders: DataFrame
) -> DataFrame:
    """Project each SKU's daily stock using open orders as inbound stock instead of the simulated delivery.

    Orders are assumed to arrive on their expected date. Overdue orders are excluded.
    """
    demand = (
        _with_sku(depletion, products, "inner")
        .groupBy("sku_id", "forecast_date")
        .agg(
            F.sum("starting_stock").alias("starting_stock"),
            F.sum("daily_burn_qty").alias("daily_burn_qty"),
        )
    )
    inbound = open_orders.groupBy(
        "sku_id", col("expected_day").alias("forecast_date")
    ).agg(F.sum("open_qty").alias("daily_inbound_qty"))
    daily_flows = demand.join(inbound, ["sku_id", "forecast_date"], "left").fillna(
        0, "daily_inbound_qty"
    )
    running_total_window = Window.partitionBy("sku_id").orderBy("forecast_date")
    net_flow = expr("sum(daily_inbound_qty - daily_burn_qty)").over(
        running_total_window
    )
    return daily_flows.withColumn(
        "projected_inventory_left", col("starting_stock") + net_flow
    )


def _stock_and_demand(inventory: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return one row per product with total ``stock`` across warehouses and a ``demand`` array of daily forecasts."""
    stock = inventory.groupBy("product_sk").agg(
        F.sum("calculated_physical_qty").alias("stock")
    )
    cumulative_demand = F.sum("predicted_sales_qty").over(
        Window.partitionBy("product_sk").orderBy("forecast_date")
    )
    demand = (
        forecast.withColumn("to_date", cumulative_demand)
        .groupBy("product_sk")
        .agg(
            expr(
                "sort_array(collect_list(struct(forecast_date, predicted_sales_qty AS units, to_date))) AS demand"
            )
        )
    )
    # Use a sort-merge join: both sides are already partitioned by product, and size estimates ignore array length.
    return stock.join(demand.hint("merge"), "product_sk", "left")


def _with_sku(depletion: DataFrame, products: DataFrame, how: str) -> DataFrame:
    return depletion.join(products.select("product_sk", "sku_id"), "product_sk", how)
