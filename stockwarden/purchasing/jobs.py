"""Purchasing jobs: open orders, reorder recommendations and supplier performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.functions.measures import global_aggregate
from stockwarden.plans.build import Build
from stockwarden.purchasing import orders, reorder, safety, suppliers, transfers


def open_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantities ordered but not yet received, per order, SKU and warehouse."""
    return Build(spark, source_dir).hold("clean_purchase_orders").open_purchase_orders


def purchase_policy_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each purchase order line against the minimum quantity, cost and lead time in effect on its order date."""
    build = Build(spark, source_dir).hold("clean_policy")
    return orders.policy_compliance(build.clean_purchase_orders, build.clean_policy)


def policy_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend today's orders per warehouse and SKU from the agreed lead time, reorder point and minimum quantity."""
    build = Build(spark, source_dir).hold("last_counts", "clean_purchase_orders")
    return reorder.recommend_orders(build.reorder_inputs)


def reorder_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the next 30 days of orders, including each planned order in the stock position for later days."""
    build = Build(spark, source_dir).hold("last_counts", "clean_purchase_orders")
    return reorder.plan_orders(build.reorder_inputs)


def transfer_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest stock transfers between warehouses for each SKU to reduce purchases."""
    build = Build(spark, source_dir).hold("last_counts", "clean_purchase_orders")
    return transfers.suggest_transfers(build.reorder_inputs)


def safety_stock_review(
    spark: SparkSession, source_dir: str, service_level: float = 0.95
) -> DataFrame:
    """Compare agreed safety stock per warehouse and SKU with the level required by actual demand and lead times."""
    build = Build(spark, source_dir)
    build.hold(
        "clean_sales",
        "clean_purchase_orders",
        "accepted_receipts",
        "last_counts",
        "reorder_inputs",
    )
    lead_times = safety.supplier_lead_times(
        build.clean_purchase_orders, build.accepted_receipts
    )
    sales = build.recent_sales(
        safety.DEMAND_HISTORY_DAYS,
        global_aggregate(build.reorder_inputs, F.max("today")),
    )
    return safety.review_safety_stock(
        build.reorder_inputs, sales, lead_times, service_level
    )


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize short, late and on-time order lines per supplier, separating out carrier-caused delays."""
    build = Build(spark, source_dir).hold("dim_product", "clean_purchase_orders")
    return suppliers.build_scorecard(build.order_line_outcomes, build.dim_supplier)


def supplier_late_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict the probability of a late handover for orders placed on or after ``cutoff``, training on earlier ones."""
    return suppliers.predict_late_probabilities(
        Build(spark, source_dir).hold("labelled_orders").labelled_orders, cutoff
    )
