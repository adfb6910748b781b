"""Clean layer jobs. Each clean table is published as a view that includes quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.plans.build import Build
from stockwarden.plans.options import DEFAULT_OPTIONS, Options
from stockwarden.staging import master, profiles, transport


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast and deduplicate order lines, flagging invalid ones with a quarantine reason."""
    return Build(spark, source_dir).publish("clean_sales").clean_sales


def clean_fulfillments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast and validate fulfillment events, parsing ambiguous dates as month-first."""
    return Build(spark, source_dir).publish("clean_fulfillments").clean_fulfillments


def clean_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast, deduplicate and validate purchase order lines."""
    return (
        Build(spark, source_dir).publish("clean_purchase_orders").clean_purchase_orders
    )


def clean_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate goods receipts and check them against purchase orders for orphans and out-of-order dates."""
    return Build(spark, source_dir).publish("clean_receipts").clean_receipts


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast inbound shipments and quarantine those with missing values or out-of-order dates."""
    return Build(spark, source_dir).publish("clean_shipments").clean_shipments


def clean_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten carrier payloads into one validated row per tracking ID and milestone."""
    return Build(spark, source_dir).publish("clean_telemetry").clean_telemetry


def clean_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast stock movements and quarantine those that are incomplete or have the wrong sign."""
    return Build(spark, source_dir).publish("clean_movements").clean_movements


def clean_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the latest record for each daily stock snapshot and quarantine incomplete or negative counts."""
    return Build(spark, source_dir).publish("clean_snapshots").clean_snapshots


def clean_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the product SCD history: drop superseded records, trim overlaps and correct current flags."""
    return Build(spark, source_dir).publish("clean_product").clean_product


def clean_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the purchasing policy SCD history per supplier, SKU and warehouse."""
    return Build(spark, source_dir).publish("clean_policy").clean_policy


def clean_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast and validate daily exchange rates."""
    return Build(spark, source_dir).publish("clean_fx_rates").clean_fx_rates


def clean_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise and validate supplier master data."""
    return Build(spark, source_dir).publish("clean_suppliers").clean_suppliers


def clean_warehouses(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Normalise and validate warehouse master data, failing on an unparseable capacity or active flag."""
    return (
        Build(spark, source_dir, options=options)
        .publish("clean_warehouses")
        .clean_warehouses
    )


def dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per shipment and order, with the row count before deduplication."""
    return transport.latest_shipments(Build(spark, source_dir).clean_shipments)


def type_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the IDs, codes, numbers and flags of every raw purchasing policy row."""
    return profiles.parse_non_time_fields(
        Build(spark, source_dir).raw("policy_scd"), master.POLICY_FIELDS
    )


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile how each distinct order timestamp is parsed, treating ambiguous dates as day-first."""
    return profiles.profile_day_first_dates(
        Build(spark, source_dir).raw("sales"), "order_timestamp_raw"
    )


def parse_dates_month_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile how each distinct fulfillment timestamp is parsed and where day-first parsing would differ."""
    return profiles.profile_month_first_dates(
        Build(spark, source_dir).raw("fulfillments"), "event_timestamp_raw"
    )


def scrub_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile how the clean layer parses each distinct price, discount and cost."""
    build = Build(spark, source_dir)
    return profiles.profile_plain_amounts(
        profiles.extract_raw_amounts(build.raw("sales"), build.raw("purchase_orders"))
    )


def scrub_money_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse raw amounts with support for thousands separators, showing which values the clean layer loses."""
    build = Build(spark, source_dir)
    return profiles.profile_grouped_amounts(
        profiles.extract_raw_amounts(build.raw("sales"), build.raw("purchase_orders"))
    )
