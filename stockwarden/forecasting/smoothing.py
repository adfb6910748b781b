"""Moving-average and exponential smoothing forecasts that return fractional demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lead,
    lit,
    row_number,
    to_date,
    when,
)

from stockwarden.forecasting.demand import HORIZON_DAYS, filter_known_products
from stockwarden.functions.measures import days_between, sum_if
from stockwarden.operators.quarantine import valid_rows

DEFAULT_WINDOW_DAYS = 28


def compute_moving_average(
    demand: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Compute mean daily demand over the last ``window_days`` of each product's series, including zero-sales days."""
    windowed_df = filter_known_products(demand).withColumn(
        "window_end", F.max("sale_date").over(Window.partitionBy("product_sk"))
    )
    age_days = days_between("sale_date", "window_end")
    totals_df = windowed_df.groupBy("product_sk", "window_end").agg(
        (F.max(age_days) + 1).alias("days"),
        sum_if(age_days < window_days, "units").alias("recent_units"),
    )
    return totals_df.filter("days >= 2").selectExpr(
        "product_sk",
        "window_end",
        f"least(days, {window_days:d}) AS window_days",
        "greatest(recent_units / window_days, 0) AS daily_qty",
        f"daily_qty * {HORIZON_DAYS} AS forecast_30d_qty",
    )


def compute_croston_rates(
    sales: DataFrame, alpha: float = 0.1, min_mean_gap: float = 2
) -> DataFrame:
    """Compute Croston's (1972) daily rate for SKUs whose mean demand interval exceeds ``min_mean_gap`` days.

    Demand sizes and intervals are smoothed separately with factor ``alpha``, and the rate is their
    ratio. Exponential smoothing is expressed as a weighted sum, so no iteration is needed.
    """
    demand_df = (
        valid_rows(sales)
        .groupBy("sku_id", to_date("order_timestamp").alias("day"))
        .agg(F.sum("fulfilled_qty").alias("size"))
        .filter("size > 0")
    )
    recency_window = Window.partitionBy("sku_id").orderBy(desc("day"))
    intervals_df = demand_df.withColumn(
        "gap", days_between(lead("day").over(recency_window), "day")
    )

    def apply_weights(column: str) -> Column:
        base_weight = when(lead(column).over(recency_window).isNull(), 1.0).otherwise(
            alpha
        )
        return (
            col(column)
            * base_weight
            * F.pow(lit(1 - alpha), row_number().over(recency_window) - 1)
        )

    smoothed_df = (
        intervals_df.withColumns(
            {
                "weighted_size": apply_weights("size"),
                "weighted_gap": apply_weights("gap"),
            }
        )
        .groupBy("sku_id")
        .agg(
            count("*").alias("demand_days"),
            F.sum("weighted_size").alias("smoothed_size"),
            F.sum("weighted_gap").alias("smoothed_gap"),
            avg("gap").alias("mean_gap"),
        )
    )
    intermittent_df = smoothed_df.filter(col("mean_gap") > min_mean_gap).drop(
        "mean_gap"
    )
    return intermittent_df.withColumn(
        "daily_qty", col("smoothed_size") / col("smoothed_gap")
    )
