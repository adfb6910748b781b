"""Demand forecasting and backtesting jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.forecasting import backtest, changepoints, demand, smoothing, trend
from stockwarden.operators.frames import materialize
from stockwarden.plans.build import Build
from stockwarden.session import configure


def daily_sales_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily demand per product version, zero-filled between its first and last sale."""
    return demand.fill_missing_dates(Build(spark, source_dir).daily_demand)


def sales_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 30-day demand forecast per product version, using a linear trend and weekly seasonality."""
    build = Build(spark, source_dir, output_dir).hold("daily_demand")
    return build.store("sales_forecast").sales_forecast


def sales_forecast_changepoints(
    spark: SparkSession,
    source_dir: str,
    flexibility: float = changepoints.DEFAULT_FLEXIBILITY,
) -> DataFrame:
    """Forecast 30 days of demand per product version, using a piecewise linear trend and weekly seasonality."""
    build = Build(spark, source_dir).hold("daily_demand")
    return changepoints.forecast_product_versions(
        build.daily_demand, build.dim_product, flexibility=flexibility
    )


def item_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    flexibility: float = changepoints.DEFAULT_FLEXIBILITY,
) -> DataFrame:
    """Forecast 30 days of demand per item in the typed ``demand_history`` archive, using the changepoint model."""
    archive_df = configure(spark).read.parquet(f"{source_dir}/demand_history.parquet")
    demand_df = materialize(demand.aggregate_archived_demand(archive_df), "item_demand")
    forecast_df = changepoints.changepoint_forecast(
        demand_df, demand.as_of_day(demand_df), flexibility
    )
    return forecast_df.withColumnRenamed("product_sk", "item_id")


def sku_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 30 days of demand per SKU from its full history.

    At version grain, an attribute change truncates the history and the expired version is still forecast to sell.
    """
    demand_df = Build(spark, source_dir).hold("sku_demand").sku_demand
    return trend.trend_forecast(
        demand_df, demand.as_of_day(demand_df)
    ).withColumnRenamed("product_sk", "sku_id")


def moving_average_forecast(
    spark: SparkSession,
    source_dir: str,
    window_days: int = smoothing.DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute the baseline forecast: each product version's mean demand over a window ending at its last sale."""
    return smoothing.compute_moving_average(
        Build(spark, source_dir).daily_demand, window_days
    )


def slow_seller_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate fractional daily rates for intermittent-demand SKUs, which integer forecasts round to zero."""
    return smoothing.compute_croston_rates(Build(spark, source_dir).clean_sales)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute trend and moving-average forecast errors per product version on a 30-day holdout."""
    return backtest.compute_holdout_errors(
        Build(spark, source_dir).hold("daily_demand").daily_demand
    )


def forecast_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare holdout error and bias of the three daily models at version and SKU grain, for model selection."""
    build = Build(spark, source_dir).hold(
        "dim_product", "clean_sales", "daily_demand", "sku_demand"
    )
    return backtest.compare_grains(
        build.daily_demand, build.sku_demand, build.dim_product
    )
