"""Review of agreed safety stock against observed demand and lead time variability."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, datediff, expr, greatest, lit, to_date, var_pop

from stockwarden.functions.measures import days_between, global_aggregate
from stockwarden.inventory.ledger import STOCK_KEY
from stockwarden.operators.joins import lookup_join
from stockwarden.operators.quarantine import valid_rows
from stockwarden.purchasing.orders import order_headers

DEMAND_HISTORY_DAYS = 91


def supplier_lead_times(
    purchase_orders: DataFrame, accepted_receipts: DataFrame
) -> DataFrame:
    """Compute the mean and variance of each supplier's lead time, in days from order date to first receipt."""
    first_receipts = accepted_receipts.groupBy("po_id").agg(
        F.min("actual_receipt_date").alias("arrived_at")
    )
    lead_days = greatest(days_between("po_date", "arrived_at"), lit(0))
    return (
        order_headers(purchase_orders)
        .join(first_receipts, "po_id")
        .groupBy("supplier_id")
        .agg(
            avg(lead_days).alias("mean_lead_days"),
            var_pop(lead_days).alias("lead_variance"),
        )
    )


def review_safety_stock(
    inputs: DataFrame, sales: DataFrame, lead_times: DataFrame, service_level: float
) -> DataFrame:
    """Compute the safety stock per ``reorder_inputs`` row that avoids a stockout in ``service_level`` of order cycles.

    Lead-time demand is assumed to be normally distributed, with variance from both daily demand and lead time.
    Daily demand is the quantity ordered, fulfilled or not, over the last ``DEMAND_HISTORY_DAYS``. The required
    safety stock is null for suppliers with no deliveries yet.
    """
    age_days = datediff(global_aggregate(inputs, F.max("today")), "order_timestamp")
    demand = (
        valid_rows(sales)
        .filter(age_days.between(0, DEMAND_HISTORY_DAYS - 1))
        .groupBy(*STOCK_KEY, to_date("order_timestamp"))
        .agg(F.sum("ordered_qty").cast("double").alias("units"))
        .groupBy(*STOCK_KEY)
        .agg(F.sum("units").alias("units"), expr("sum(units * units) AS squares"))
    )
    with_demand = inputs.join(demand, list(STOCK_KEY), "left").fillna(
        0, ["units", "squares"]
    )
    demand_variance = (
        f"greatest(squares / {DEMAND_HISTORY_DAYS} - power(mean_daily_qty, 2), 0)"
    )
    lead_time_demand_stddev = f"sqrt(mean_lead_days * {demand_variance} + power(mean_daily_qty, 2) * lead_variance)"
    return lookup_join(
        with_demand, lead_times, ["supplier_id"], spread_by=STOCK_KEY, proxy=inputs
    ).selectExpr(
        *STOCK_KEY,
        "supplier_id",
        f"units / {DEMAND_HISTORY_DAYS} AS mean_daily_qty",
        "mean_lead_days",
        "double(safety_stock) AS agreed_safety_stock",
        f"{NormalDist().inv_cdf(service_level)}D * {lead_time_demand_stddev} AS needed_safety_stock",
    )
