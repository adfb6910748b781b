"""Sales analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.frames import materialize
from stockwarden.plans.build import Build
from stockwarden.sales import classes, currency, fulfillment, volumes


def sales_in_home_currency(
    spark: SparkSession, source_dir: str, home_currency: str = currency.HOME_CURRENCY
) -> DataFrame:
    """Convert valid order lines to the home currency using the latest exchange rate as of the order date."""
    build = Build(spark, source_dir).hold("precise_fx_rates")
    return currency.select_home_currency_values(
        currency.convert_to_home_currency(
            build.clean_sales, build.precise_fx_rates, home_currency
        )
    )


def lost_sales(
    spark: SparkSession, source_dir: str, home_currency: str = currency.HOME_CURRENCY
) -> DataFrame:
    """Return the units and revenue lost to past stockouts per SKU and month."""
    build = Build(spark, source_dir).hold("precise_fx_rates")
    return currency.lost_sales(
        currency.convert_to_home_currency(
            build.clean_sales, build.precise_fx_rates, home_currency
        )
    )


def sales_by_category_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales by each SKU's point-in-time and current category, counting each line once."""
    build = Build(spark, source_dir).hold("dim_product")
    return volumes.sales_by_asof_and_current_category(
        build.clean_sales, build.dim_product, build.sku_proxy("sales")
    )


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct order and SKU counts per warehouse and month, with subtotals for each and a grand total."""
    return volumes.estimate_distinct_orders(Build(spark, source_dir).clean_sales)


def order_fulfillment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each order line's fulfilled quantity and promised date against its shipping events."""
    build = Build(spark, source_dir)
    return fulfillment.audit_fulfillment(build.clean_sales, build.clean_fulfillments)


def warehouse_service_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fill rate and on-time in-full (OTIF) rate per warehouse and month."""
    build = Build(spark, source_dir)
    return fulfillment.service_levels(build.clean_sales, build.clean_fulfillments)


def sku_abc_classes(
    spark: SparkSession, source_dir: str, home_currency: str = currency.HOME_CURRENCY
) -> DataFrame:
    """Classify SKUs as A, B or C by revenue to help buyers prioritize stockouts."""
    build = Build(spark, source_dir).hold("precise_fx_rates")
    priced_lines = currency.convert_to_home_currency(
        build.clean_sales, build.precise_fx_rates, home_currency
    )
    return classes.abc_classes(
        materialize(classes.sku_revenue(priced_lines), "sku_revenue")
    )
