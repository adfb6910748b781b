"""Convert order lines to the home currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnull,
    lead,
    least,
    to_date,
    when,
)

from stockwarden.functions.measures import month_start, total
from stockwarden.operators.joins import lookup_join
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging.orders import SALES_KEY

HOME_CURRENCY = "CAD"

# SQL predicate for order lines that were not completely fulfilled because of a stockout.
IS_SHORT = """ordered_qty > fulfilled_qty
    AND (status = 'PARTIAL' OR status = 'CANCELLED' AND cancel_reason = 'OUT_OF_STOCK')"""


def daily_rates(fx_rates: DataFrame, home_currency: str = HOME_CURRENCY) -> DataFrame:
    """Return the latest valid exchange rate to the home currency per ``currency_code`` and ``rate_day``."""
    valid_rates = fx_rates.filter(
        "exception_reason IS NULL AND exchange_rate > 0"
    ).filter(col("target_currency") == home_currency)
    return keep_latest(valid_rates, ["base_currency", to_date("rate_date")]).selectExpr(
        "base_currency AS currency_code",
        "to_date(rate_date) AS rate_day",
        "exchange_rate",
    )


def convert_to_home_currency(
    sales: DataFrame, fx_rates: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Convert valid order lines to the home currency using the latest exchange rate as of the order date.

    Rates are forward-filled over weekends and gaps, and the lookup date is capped at the currency's
    last quote date. Each line can then equi-join to a single rate instead of the full rate history.
    Lines with no rate are kept, with null converted values.
    """
    rates = daily_rates(fx_rates, home_currency).filter(
        col("currency_code") != home_currency
    )
    last_quote_dates = rates.groupBy("currency_code").agg(
        F.max("rate_day").alias("last_quote_day")
    )
    next_quote_date = lead("rate_day").over(
        Window.partitionBy("currency_code").orderBy("rate_day")
    )
    filled_rates = rates.withColumn(
        "until", coalesce(date_sub(next_quote_date, 1), "rate_day")
    ).selectExpr(*rates.columns, "explode(sequence(rate_day, until)) AS day")
    lines = lookup_join(
        valid_rows(sales), last_quote_dates, ["currency_code"], spread_by=SALES_KEY
    )
    lines = lines.withColumn("day", least(to_date("order_timestamp"), "last_quote_day"))
    lines = lookup_join(
        lines, filled_rates, ["currency_code", "day"], spread_by=SALES_KEY
    ).drop("day", "last_quote_day")
    rate = when(col("currency_code") == home_currency, 1.0).otherwise(
        col("exchange_rate")
    )
    return lines.withColumn("exchange_rate", rate).selectExpr(
        "*",
        "unit_price_foreign * exchange_rate AS unit_price_home",
        "(ordered_qty * double(unit_price_foreign) - discount_amount_foreign) * exchange_rate AS order_value_home",
    )


def select_home_currency_values(priced_lines: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``convert_to_home_currency``."""
    return priced_lines.select(
        *SALES_KEY,
        "sku_id",
        "currency_code",
        "rate_day",
        "exchange_rate",
        "unit_price_home",
        "order_value_home"
    )


def lost_sales(priced_lines: DataFrame) -> DataFrame:
    """Aggregate units and pre-discount revenue lost to stockouts per SKU and month.

    Expects the output of ``convert_to_home_currency``.
    """
    short_lines = priced_lines.filter(IS_SHORT)
    lost_units = col("ordered_qty") - col("fulfilled_qty")
    return short_lines.groupBy(
        "sku_id", month_start("order_timestamp").alias("order_month")
    ).agg(
        count("*").alias("short_lines"),
        F.sum(lost_units).alias("lost_units"),
        total(lost_units * col("unit_price_home")).alias("lost_revenue_home"),
        count_if(isnull("unit_price_home")).alias("unpriced_lines"),
    )
