"""Backtest forecast models on a holdout set of the most recent days."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, expr, lit, to_date

from stockwarden.forecasting.changepoints import (
    changepoint_forecast,
    forecast_product_versions,
)
from stockwarden.forecasting.demand import HORIZON_DAYS, as_of_day, horizon_dates
from stockwarden.forecasting.smoothing import compute_moving_average
from stockwarden.forecasting.trend import trend_forecast
from stockwarden.functions.measures import total
from stockwarden.operators.frames import union_all

# Takes daily demand and an as-of date; returns product_sk, forecast_date and predicted_sales_qty.
Forecaster = Callable[[DataFrame, Column], DataFrame]


def flat_forecast(demand: DataFrame, as_of: Column) -> DataFrame:
    """Use the unrounded moving average as the prediction for every day of the horizon."""
    return compute_moving_average(demand).select(
        "product_sk",
        explode(horizon_dates(as_of)).alias("forecast_date"),
        col("daily_qty").alias("predicted_sales_qty"),
    )


STANDARD_MODELS = {"TREND_WEEKLY": trend_forecast, "MOVING_AVERAGE": flat_forecast}


def compute_holdout_errors(
    demand: DataFrame, models: Mapping[str, Forecaster] = STANDARD_MODELS
) -> DataFrame:
    """Compute errors per product and model on the last ``HORIZON_DAYS``, after training on the preceding days.

    ``wape`` is total absolute error divided by actual demand. ``mape`` is the mean relative error
    over days with positive demand.
    """
    cutoff = date_sub(as_of_day(demand), HORIZON_DAYS)
    train_df = demand.filter(col("sale_date") <= cutoff)
    holdout_df = demand.filter(col("sale_date") > cutoff).withColumnRenamed(
        "sale_date", "forecast_date"
    )
    predictions_df = union_all(
        model(train_df, cutoff).withColumn("model", lit(name))
        for name, model in models.items()
    )
    daily_errors_df = predictions_df.join(
        holdout_df, ["product_sk", "forecast_date"], "left"
    ).selectExpr(
        "product_sk",
        "model",
        "coalesce(units, 0) AS actual",
        "double(predicted_sales_qty) AS predicted",
        "abs(actual - predicted) AS error",
    )
    return daily_errors_df.groupBy("product_sk", "model").agg(
        F.sum("actual").alias("actual_qty"),
        F.sum("predicted").alias("predicted_qty"),
        F.sum("error").alias("absolute_error"),
        expr("IF(sum(actual) > 0, sum(error) / sum(actual), NULL) AS wape"),
        expr("avg(IF(actual > 0, error / actual, NULL)) AS mape"),
    )


def rank_models(errors_df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate ``compute_holdout_errors`` per model across products. A positive ``bias`` means over-forecasting."""
    totals_df = errors_df.groupBy(*group_columns, "model").agg(
        count("*").alias("products"),
        *(
            F.sum(name).alias(name)
            for name in ("actual_qty", "predicted_qty", "absolute_error")
        ),
    )
    return totals_df.selectExpr(
        "*",
        "IF(actual_qty > 0, absolute_error / actual_qty, NULL) AS wape",
        "IF(actual_qty > 0, predicted_qty / actual_qty - 1, NULL) AS bias",
    )


def compare_grains(
    version_demand: DataFrame, sku_demand: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each model's holdout error at version and SKU grain, against the same daily demand for all SKUs.

    Version-level forecasts are rolled up to their SKU. Missing predictions count as 0.
    """
    cutoff = date_sub(as_of_day(sku_demand), HORIZON_DAYS)
    is_training = col("sale_date") <= cutoff
    expired_df = products.filter(to_date("effective_to") <= cutoff)
    sku_models = {**STANDARD_MODELS, "CHANGEPOINTS": changepoint_forecast}
    version_models = {
        **STANDARD_MODELS,
        "CHANGEPOINTS": lambda train_df, as_of: forecast_product_versions(
            train_df, expired_df, as_of
        ),
    }

    def predict_holdout(
        grain: str, demand: DataFrame, models: Mapping[str, Forecaster]
    ) -> DataFrame:
        return union_all(
            model(demand.filter(is_training), cutoff).selectExpr(
                f"'{grain}' AS grain", f"'{name}' AS model", "*"
            )
            for name, model in models.items()
        )

    actuals_df = (
        sku_demand.filter(~is_training)
        .selectExpr("product_sk AS sku_id", "sale_date AS forecast_date", "units")
        .withColumn("grain", explode(lit(["VERSION", "SKU"])))
        .withColumn("model", explode(lit(list(sku_models))))
    )
    comparison_dfs = [
        predict_holdout("VERSION", version_demand, version_models).join(
            products.select("product_sk", "sku_id"), "product_sk"
        ),
        predict_holdout("SKU", sku_demand, sku_models).withColumnRenamed(
            "product_sk", "sku_id"
        ),
        actuals_df,
    ]
    daily_totals_df = (
        union_all(comparison_dfs)
        .groupBy("grain", "model", "sku_id", "forecast_date")
        .agg(
            total("units").alias("actual"),
            total(col("predicted_sales_qty").cast("double")).alias("predicted"),
        )
    )
    errors_df = daily_totals_df.groupBy("grain", "model", "sku_id").agg(
        F.sum("actual").alias("actual_qty"),
        F.sum("predicted").alias("predicted_qty"),
        expr("sum(abs(actual - predicted)) AS absolute_error"),
    )
    return rank_models(errors_df, "grain")
