"""Jobs that report on inventory per warehouse and SKU."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.inventory import counts, discrepancies, ledger
from stockwarden.plans.build import STOCK_SUMMARIES, Build


def latest_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest stock count for each warehouse and SKU, with its staleness in days."""
    return counts.with_staleness(
        Build(spark, source_dir).hold("last_counts").last_counts
    )


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return historical stockout periods per warehouse and SKU, based on stock counts."""
    return counts.find_stockout_periods(Build(spark, source_dir).clean_snapshots)


def stock_ledger_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the running balance per warehouse and SKU, computed from deduplicated movements only."""
    return Build(spark, source_dir).stock_ledger_daily


def unmatched_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transfers between warehouses whose outbound and inbound legs do not match."""
    return ledger.find_transfer_mismatches(Build(spark, source_dir).clean_movements)


def approx_frequent_skus(
    spark: SparkSession, source_dir: str, share: float = ledger.FAST_MOVER_SHARE
) -> DataFrame:
    """Return fast-moving SKUs that account for at least ``share`` of all movements, with approximate counts."""
    return ledger.find_fast_movers(Build(spark, source_dir).clean_movements, share)


def recon_inventory_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each warehouse and SKU's latest stock count against the ledger balance as of that day."""
    build = Build(spark, source_dir)
    return discrepancies.reconcile_by_sku(build.last_counts, build.stock_ledger_daily)


def stock_drift_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every historical stock count at which a discrepancy with the ledger appeared, changed or was resolved."""
    build = Build(spark, source_dir)
    return discrepancies.compute_drift_history(
        build.clean_snapshots, build.stock_ledger_daily
    )


def phantom_inventory_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return phantom and missing stock per warehouse and product category."""
    build = Build(spark, source_dir).hold(*STOCK_SUMMARIES)
    return discrepancies.summarize_phantom_stock(
        build.recon_inventory, build.dim_product, build.dim_warehouse
    )


def stock_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return FIFO stock aging per warehouse and SKU, to identify slow-moving stock."""
    return ledger.compute_fifo_stock_aging(
        Build(spark, source_dir).hold("stock_ledger_daily").stock_ledger_daily
    )
