"""Reorder quantities and revenue at risk for buyers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    expr,
    first,
    isnotnull,
    row_number,
)

from stockwarden.forecasting.demand import HORIZON_DAYS
from stockwarden.operators.joins import lookup_join

_MEASURES = ("forecast_30d_qty", "recommended_reorder_qty", "revenue_at_risk")


@dataclass(frozen=True)
class Assumptions:
    """Planning parameters applied uniformly to all products."""

    lead_time_days: int = 30
    safety_days: int = 14
    unit_price: float = 150.0


def build_action_list(
    risk: DataFrame,
    forecast: DataFrame,
    products: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return each product's stockout risk, forecast demand, recommended reorder quantity and revenue at risk.

    The reorder quantity brings stock up to the demand over the lead time plus safety days. Revenue
    at risk is the value of demand during the part of the lead time that stock does not cover.
    """
    demand = forecast.groupBy("product_sk").agg(
        F.sum("predicted_sales_qty").alias("forecast_30d_qty")
    )
    enriched_risk = (
        risk.join(demand.hint("merge"), "product_sk", "left")
        .fillna(0, "forecast_30d_qty")
        .join(
            products.select("product_sk", "sku_id", "brand", "category"),
            "product_sk",
            "left",
        )
    )
    cover_days = assumptions.lead_time_days + assumptions.safety_days
    target_stock = (
        f"(forecast_30d_qty * {cover_days:d} + {HORIZON_DAYS - 1}) DIV {HORIZON_DAYS}"
    )
    uncovered_days = f"greatest({assumptions.lead_time_days:d} - coalesce(days_until_stockout, 0), 0)"
    return enriched_risk.selectExpr(
        "product_sk",
        "sku_id",
        "brand",
        "category",
        "starting_stock",
        "projected_stockout_date",
        "days_until_stockout",
        "risk_status",
        "forecast_30d_qty",
        f"greatest({target_stock} - starting_stock, 0) AS recommended_reorder_qty",
        f"""IF(risk_status = 'HEALTHY', 0, {uncovered_days}) * forecast_30d_qty * {float(assumptions.unit_price)}D
            / {HORIZON_DAYS} AS revenue_at_risk""",
    )


def summarize_by_status(actions: DataFrame) -> DataFrame:
    """Aggregate ``build_action_list`` output by risk status, with a grand total under status ``ALL``."""
    status_totals = actions.rollup("risk_status").agg(
        F.count("*").alias("products"),
        count_distinct("sku_id").alias("skus"),
        *(F.sum(name).alias(name) for name in _MEASURES),
    )
    # The unpartitioned window covers at most five rows, and its maximum is the grand total.
    total_products = F.max("products").over(Window.partitionBy())
    return status_totals.fillna("ALL", "risk_status").select(
        "risk_status",
        "products",
        "skus",
        (col("products") / total_products).alias("product_share"),
        *_MEASURES,
    )


def top_skus(actions: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` SKUs by revenue at risk, with each one's share of the total across all SKUs."""
    at_risk = actions.filter("sku_id IS NOT NULL AND revenue_at_risk > 0")
    sku_totals = at_risk.rollup("sku_id").agg(
        F.sum("revenue_at_risk").alias("revenue_at_risk")
    )
    # Sort the grand total (null SKU) first so it survives the limit that keeps the unpartitioned window small.
    sort_order = [isnotnull("sku_id"), desc("revenue_at_risk"), asc("sku_id")]
    rank_window = Window.orderBy(*sort_order)
    top_rows = sku_totals.orderBy(*sort_order).limit(count + 1)
    return top_rows.select(
        (row_number().over(rank_window) - 1).alias("risk_rank"),
        "sku_id",
        "revenue_at_risk",
        (col("revenue_at_risk") / first("revenue_at_risk").over(rank_window)).alias(
            "share_of_total"
        ),
    ).filter("risk_rank > 0")


def revalue_at_selling_prices(
    actions: DataFrame,
    priced_lines: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Recalculate revenue at risk using each SKU's quantity-weighted average selling price in the home currency."""
    prices = (
        priced_lines.filter("fulfilled_qty > 0 AND unit_price_home IS NOT NULL")
        .groupBy("sku_id")
        .agg(
            expr(
                "sum(unit_price_home * fulfilled_qty) / sum(fulfilled_qty) AS mean_price_home"
            )
        )
    )
    at_risk = actions.filter("product_sk IS NOT NULL AND risk_status != 'HEALTHY'")
    return lookup_join(
        at_risk, prices, ["sku_id"], spread_by=["product_sk"]
    ).selectExpr(
        "product_sk",
        "sku_id",
        "risk_status",
        f"revenue_at_risk / {float(assumptions.unit_price)}D AS uncovered_units",
        "mean_price_home",
        "uncovered_units * mean_price_home AS revenue_at_risk_home",
    )
