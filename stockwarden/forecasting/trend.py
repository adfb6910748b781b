"""Per-product least-squares trends with weekly seasonality, fitted in a single aggregation.

Zero-sales days contribute nothing to sums of units, and sums over consecutive day numbers have
closed forms. The fit is therefore equivalent to one on the zero-filled series, without building it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, unix_date

from stockwarden.forecasting.demand import horizon_dates, filter_known_products

# Weekly seasonality requires at least two observations of each weekday.
WEEKLY_PATTERN_MIN_DAYS = 14


def fit_trends(demand: DataFrame) -> DataFrame:
    """Fit one model per product whose series spans at least two days. Days are counted from the Unix epoch."""
    weekday_sums_sql = ", ".join(
        f"sum(IF(pmod(day, 7) = {weekday}, units, 0))" for weekday in range(7)
    )
    stats_df = (
        filter_known_products(demand)
        .withColumn("day", unix_date("sale_date"))
        .groupBy("product_sk")
        .agg(
            F.min("day").alias("first_day"),
            expr("max(day) - min(day) + 1 AS days"),
            F.sum("units").alias("total_units"),
            expr("sum(double(units) * day) AS day_weighted_units"),
            expr(f"array({weekday_sums_sql}) AS weekday_units"),
        )
    )
    return stats_df.filter("days >= 2").selectExpr(
        "product_sk",
        "first_day",
        "days",
        "weekday_units",
        "total_units / days AS mean_units",
        "first_day + (days - 1) / 2 AS middle_day",
        "(day_weighted_units - middle_day * total_units) * 12 / (power(days, 3) - days) AS slope",
    )


def predict_trends(models: DataFrame, as_of: Column) -> DataFrame:
    """Predict non-negative integer units for each model and each day of the horizon after ``as_of``.

    Adding a weekday's mean residual to the trend gives a line with the same slope through that weekday's
    mean. Values are rounded to six decimal places first, so floating-point error cannot affect ties at .5.
    """
    predictions_df = models.withColumn(
        "forecast_date", explode(horizon_dates(as_of))
    ).selectExpr(
        "product_sk",
        "forecast_date",
        "unix_date(forecast_date) AS day",
        "first_day + pmod(day - first_day, 7) AS first_same_weekday",
        "ceil((first_day + days - first_same_weekday) / 7) AS weeks",
        f"""IF(days >= {WEEKLY_PATTERN_MIN_DAYS},
               weekday_units[pmod(day, 7)] / weeks + slope * (day - first_same_weekday - 7 * (weeks - 1) / 2),
               mean_units + slope * (day - middle_day)) AS expected""",
    )
    return predictions_df.selectExpr(
        "product_sk",
        "forecast_date",
        "bigint(rint(round(greatest(expected, 0), 6))) AS predicted_sales_qty",
    )


def trend_forecast(demand: DataFrame, as_of: Column) -> DataFrame:
    """Fit every product's model to its daily demand and predict the days after ``as_of``."""
    return predict_trends(fit_trends(demand), as_of)
