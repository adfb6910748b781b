"""Stockout risk jobs. Run them on the output of a full refresh to skip the cleaning step."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, to_date

from stockwarden.forecasting.demand import HORIZON_DAYS
from stockwarden.functions.measures import global_aggregate
from stockwarden.mart.facts import EVENT_TIME_COLUMNS
from stockwarden.plans.build import STOCK_SUMMARIES, Build
from stockwarden.plans.options import DEFAULT_OPTIONS, Options
from stockwarden.risk import exposure, hindsight, projection, report
from stockwarden.risk.exposure import Assumptions
from stockwarden.sales.currency import HOME_CURRENCY, convert_to_home_currency

# Most jobs read the forecast twice, so materialize it to avoid refitting.
_MATERIALIZED_TABLES = (*STOCK_SUMMARIES, "sales_forecast")


def replenishment_risk(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the projected stockout date and risk status for each product version."""
    return (
        Build(spark, source_dir, output_dir)
        .hold(*STOCK_SUMMARIES)
        .store("replenishment_risk")
        .replenishment_risk
    )


def fact_daily_depletion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write each product version's projected daily stock for the next 30 days, including a simulated delivery."""
    build = Build(spark, source_dir, output_dir, options).hold(*_MATERIALIZED_TABLES)
    return build.store("fact_daily_depletion").fact_daily_depletion


def sku_depletion_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily forecast demand and projected stock per SKU and across all products."""
    build = Build(spark, source_dir).hold(*_MATERIALIZED_TABLES)
    return projection.depletion_by_sku(build.fact_daily_depletion, build.dim_product)


def depletion_with_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project each SKU's stock for the next 30 days, using actual open purchase orders as inbound stock."""
    build = Build(spark, source_dir).hold(
        *_MATERIALIZED_TABLES, "clean_purchase_orders", "clean_receipts"
    )
    return projection.depletion_with_orders(
        build.fact_daily_depletion, build.dim_product, build.open_purchase_orders
    )


def buyer_action_list(
    spark: SparkSession, source_dir: str, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Return forecast demand, reorder quantity and revenue at risk for each product version."""
    return _build_actions(
        Build(spark, source_dir).hold(*_MATERIALIZED_TABLES), assumptions
    )


def risk_overview(
    spark: SparkSession, source_dir: str, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Summarize product count, demand, reorder quantity and revenue at risk per risk status and overall."""
    return exposure.summarize_by_status(
        buyer_action_list(spark, source_dir, assumptions)
    )


def top_revenue_at_risk(
    spark: SparkSession,
    source_dir: str,
    count: int = 10,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return the top SKUs by revenue at risk, with each one's share of the total."""
    return exposure.top_skus(buyer_action_list(spark, source_dir, assumptions), count)


def revenue_at_risk_priced(
    spark: SparkSession, source_dir: str, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Calculate revenue at risk using each SKU's actual selling price instead of a flat price."""
    build = Build(spark, source_dir).hold(
        *_MATERIALIZED_TABLES, "clean_sales", "precise_fx_rates", "replenishment_risk"
    )
    priced_lines = convert_to_home_currency(
        build.clean_sales, build.precise_fx_rates, home_currency
    )
    return exposure.revalue_at_selling_prices(
        _build_actions(build, Assumptions()), priced_lines
    )


def risk_report(
    spark: SparkSession,
    source_dir: str,
    statuses: Collection[str] | None = None,
    max_days: int | None = None,
) -> DataFrame:
    """Return sorted, line-numbered risk and depletion reports, optionally filtered by status or days until stockout."""
    build = Build(spark, source_dir).hold(
        *_MATERIALIZED_TABLES,
        "recon_inventory",
        "replenishment_risk",
        "fact_daily_depletion",
    )
    tables = build.replenishment_risk, build.fact_daily_depletion, build.dim_product
    return report.build_numbered_reports(*tables, statuses, max_days)


def stockout_warning_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest stockout warnings against actual shortages, using the last 30 days as the holdout period."""
    build = Build(spark, source_dir).hold("fact_sales", "fact_snapshots")
    holdout_start = date_sub(
        global_aggregate(build.fact_sales, to_date(F.max("order_timestamp"))),
        HORIZON_DAYS - 1,
    )
    historical_facts = {
        f"fact_{feed}": getattr(build, f"fact_{feed}").filter(
            to_date(EVENT_TIME_COLUMNS[feed]) < holdout_start
        )
        for feed in ("sales", "movements", "receipts", "snapshots")
    }
    historical_build = Build.of(
        spark, build.options, dim_product=build.dim_product, **historical_facts
    )
    historical_build.hold(*(name for name in STOCK_SUMMARIES if name != "dim_product"))
    holdout_sales = build.fact_sales.filter(to_date("order_timestamp") >= holdout_start)
    return hindsight.backtest_warnings(
        historical_build.replenishment_risk, holdout_sales
    )


def _build_actions(build: Build, assumptions: Assumptions) -> DataFrame:
    return exposure.build_action_list(
        build.replenishment_risk, build.sales_forecast, build.dim_product, assumptions
    )
