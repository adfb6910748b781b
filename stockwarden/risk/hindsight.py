"""Backtest stockout warnings against actual shortages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwarden.sales.currency import IS_SHORT


def backtest_warnings(
    historical_risk: DataFrame, holdout_sales: DataFrame
) -> DataFrame:
    """Compare each known product's historical risk status with the shortages in subsequent order lines.

    ``days_early`` is positive if stock lasted longer than projected.
    """
    shortages = (
        holdout_sales.filter(IS_SHORT)
        .groupBy("product_sk")
        .agg(
            expr("to_date(min(order_timestamp)) AS first_short_day"),
            expr("sum(ordered_qty - fulfilled_qty) AS lost_units"),
        )
    )
    return (
        historical_risk.filter("product_sk IS NOT NULL")
        .join(shortages, "product_sk", "left")
        .selectExpr(
            "product_sk",
            "risk_status",
            "projected_stockout_date",
            "first_short_day",
            "coalesce(lost_units, 0) AS lost_units",
            """CASE WHEN risk_status != 'HEALTHY' THEN IF(first_short_day IS NULL, 'FALSE_ALARM', 'HIT')
                ELSE IF(first_short_day IS NULL, 'QUIET', 'MISSED') END AS outcome""",
            "bigint(datediff(first_short_day, projected_stockout_date)) AS days_early",
        )
    )
