"""Sorted stockout risk and daily depletion reports for buyers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from stockwarden.operators.frames import union_all
from stockwarden.operators.ranges import with_row_numbers

# Sort keys for each report (ascending, nulls first).
REPORT_SORT_KEYS = {
    "replenishment_risk": ("days_until_stockout", "product_sk"),
    "fact_daily_depletion": ("product_sk", "forecast_date"),
}

_PRODUCT_COLUMNS = ("product_sk", "sku_id", "risk_status", "days_until_stockout")


def build_numbered_reports(
    risk: DataFrame,
    depletion: DataFrame,
    products: DataFrame,
    statuses: Collection[str] | None = None,
    max_days: int | None = None,
) -> DataFrame:
    """Union the risk and depletion reports, sorted for display, each with its own ``line_number`` starting at 1.

    The optional ``statuses`` and ``max_days`` (days until stockout) filters apply before numbering.
    Setting ``max_days`` excludes products with no projected stockout.
    """
    product_risk = risk.join(
        products.select("product_sk", "sku_id"), "product_sk", "left"
    )
    if statuses is not None:
        product_risk = product_risk.filter(col("risk_status").isin(list(statuses)))
    if max_days is not None:
        product_risk = product_risk.filter(col("days_until_stockout") <= max_days)
    daily_stock = depletion.selectExpr(
        "product_sk AS day_product", "forecast_date", "projected_inventory_left"
    )
    product_depletion = daily_stock.join(
        product_risk.select(*_PRODUCT_COLUMNS), expr("day_product <=> product_sk")
    )
    report_specs = {
        "replenishment_risk": (
            product_risk,
            "projected_stockout_date",
            "starting_stock",
        ),
        "fact_daily_depletion": (
            product_depletion,
            "forecast_date",
            "projected_inventory_left",
        ),
    }
    return union_all(
        with_row_numbers(
            df.select(*_PRODUCT_COLUMNS, date_col, stock_col),
            REPORT_SORT_KEYS[name],
            "line_number",
        ).selectExpr(
            f"'{name}' AS report",
            "line_number",
            *_PRODUCT_COLUMNS,
            f"{date_col} AS report_date",
            f"{stock_col} AS stock_qty",
        )
        for name, (df, date_col, stock_col) in report_specs.items()
    ).orderBy(desc("report"), "line_number")
