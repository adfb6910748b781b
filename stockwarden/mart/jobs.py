"""Jobs that each build one mart table. If ``output_dir`` is given, they write or overwrite the table there."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.mart import dimensions
from stockwarden.plans.build import STOCK_SUMMARIES, Build
from stockwarden.plans.options import DEFAULT_OPTIONS, Options


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the supplier dimension and publish it as a view."""
    return Build(spark, source_dir).publish("dim_supplier").dim_supplier


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse dimension and publish it as a view."""
    return Build(spark, source_dir).publish("dim_warehouse").dim_warehouse


def dim_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per product version, with a hashed surrogate key that is stable across rebuilds."""
    return Build(spark, source_dir, output_dir).store("dim_product").dim_product


def product_versions_gapless(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product history with contiguous, non-overlapping validity intervals."""
    return dimensions.close_version_gaps(
        Build(spark, source_dir).hold("dim_product").dim_product
    )


def fact_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid order lines with the product version effective at order time."""
    return Build(spark, source_dir, output_dir).store("fact_sales").fact_sales


def fact_purchase_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid purchase order lines with the product version effective on the PO date."""
    return (
        Build(spark, source_dir, output_dir)
        .store("fact_purchase_orders")
        .fact_purchase_orders
    )


def fact_movements(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid stock movements with the product version effective at movement time."""
    return Build(spark, source_dir, output_dir).store("fact_movements").fact_movements


def fact_receipts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid goods receipts with the product version effective on the receipt date."""
    return Build(spark, source_dir, output_dir).store("fact_receipts").fact_receipts


def fact_snapshots(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid daily inventory snapshots with the product version effective on the snapshot date."""
    return Build(spark, source_dir, output_dir).store("fact_snapshots").fact_snapshots


def fact_shipments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid inbound shipments per purchase order, including superseded updates."""
    return Build(spark, source_dir, output_dir).store("fact_shipments").fact_shipments


def fact_telemetry(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid carrier milestone events per tracking ID."""
    return Build(spark, source_dir, output_dir).store("fact_telemetry").fact_telemetry


def recon_inventory(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Reconcile calculated stock against the latest warehouse count to detect phantom and missing inventory."""
    build = Build(spark, source_dir, output_dir, options).hold(*STOCK_SUMMARIES)
    return build.store("recon_inventory").recon_inventory


def recon_lead_times(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each purchase order line as pending, in transit, short, late (with the responsible party) or on time."""
    build = Build(spark, source_dir, output_dir).hold(
        "dim_product", "clean_purchase_orders"
    )
    return build.store("recon_lead_times").recon_lead_times
