"""Definitions and lineage of all shared tables, from the raw feeds to the buyer's action list."""

import json
import threading
from dataclasses import asdict
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from stockwarden.forecasting import changepoints, demand, trend
from stockwarden.functions.fields import (
    GROUPED_MONEY,
    IDENTIFIER,
    MONEY,
    TIME,
    FieldType,
)
from stockwarden.functions.measures import global_aggregate
from stockwarden.inventory import counts, ledger
from stockwarden.logistics import carriers
from stockwarden.mart import dimensions, facts, reconciliation
from stockwarden.operators.frames import union_all
from stockwarden.operators.joins import WEIGHT_COLUMN, histories_are_short
from stockwarden.operators.quarantine import valid_rows
from stockwarden.operators.typed import cast_columns
from stockwarden.plans.options import DEFAULT_OPTIONS, Options, apply_overrides
from stockwarden.plans.tableset import TableSet, table
from stockwarden.purchasing import orders as purchase_orders
from stockwarden.purchasing import reorder, suppliers
from stockwarden.quality import checks
from stockwarden.risk import projection
from stockwarden.session import scratch_dir
from stockwarden.sources.tables import DayFolders, list_stored_tables
from stockwarden.staging import master, orders, procurement, stock, transport

# Maps each clean table to its raw source feed.
CLEAN_TABLES = {
    "clean_product": "product_scd",
    "clean_purchase_orders": "purchase_orders",
    "clean_sales": "sales",
    "clean_movements": "movements",
    "clean_snapshots": "snapshots",
    "clean_fulfillments": "fulfillments",
    "clean_telemetry": "telemetry",
    "clean_policy": "policy_scd",
    "clean_shipments": "shipments",
    "clean_receipts": "receipts",
    "clean_fx_rates": "fx_rates",
    "clean_suppliers": "suppliers",
    "clean_warehouses": "warehouses",
}

# Tables loaded directly from a raw feed. SCD histories and receipts are stored as received, because
# their clean tables must be rebuilt when a later version or order arrives.
FEED_BY_TABLE = {
    **{
        name: feed
        for name, feed in CLEAN_TABLES.items()
        if feed not in ("product_scd", "policy_scd", "receipts")
    },
    "product_entries": "product_scd",
    "policy_entries": "policy_scd",
    "receipt_scans": "receipts",
    "precise_fx_rates": "fx_rates",
}

MART_TABLES = (
    "dim_product",
    "dim_supplier",
    "dim_warehouse",
    "fact_telemetry",
    "fact_shipments",
    "fact_sales",
    "fact_movements",
    "fact_snapshots",
    "fact_purchase_orders",
    "fact_receipts",
    "recon_inventory",
    "recon_lead_times",
)

RISK_TABLES = ("sales_forecast", "replenishment_risk", "fact_daily_depletion")

CHECK_TABLES = (
    "validate_scd_overlap",
    "validate_quarantine_reasons",
    "validate_unmatched_products",
    "validate_fanout",
    "validate_quality_summary",
)

REFRESHED_TABLES = (
    *{**CLEAN_TABLES, **FEED_BY_TABLE},
    *MART_TABLES,
    *RISK_TABLES,
    *CHECK_TABLES,
)

# Small summaries that the stock and risk tables depend on. Materializing them takes one scan per large feed.
STOCK_SUMMARIES = (
    "dim_product",
    "warehouse_sales",
    "movement_totals",
    "receipt_totals",
    "closing_counts",
)

# Clean source tables of the product facts, and the SCD tables, which have no exception reasons.
_FACT_SOURCES = tuple(f"clean_{feed}" for feed in facts.EVENT_TIME_COLUMNS)
_HISTORIES = ("clean_product", "clean_policy")

# Distinguishes options from tables in a stored table's lineage.
_OPTION_PREFIX = "option "


class Build(TableSet):
    """A pipeline run over a directory of feeds: ``Build(spark, source_dir).store("fact_sales").fact_sales``."""

    DAY_FOLDERS = {
        "clean_sales": DayFolders("order_day", "order_timestamp"),
        "clean_snapshots": DayFolders("snapshot_day", "snapshot_date"),
        "fact_snapshots": DayFolders("snapshot_day", "snapshot_date"),
    }

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        options: Options = DEFAULT_OPTIONS,
        run_id: str = "",
    ):
        super().__init__(spark, source_dir, output_dir, run_id)
        self._asked_options = options
        # Materialize the dimension: it is read to check for long histories, and again by every fact that joins it.
        self._held.add("dim_product")
        self._all_short: bool | None = None
        self._all_short_lock = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, options: Options, **tables: DataFrame) -> Self:
        """Create a build whose only inputs are the given tables or ``raw_`` feeds."""
        return cls(spark, scratch_dir(spark, "nothing"), options=options).given(
            **tables
        )

    @cached_property
    def options(self) -> Options:
        """The effective options: those passed explicitly, or else those recorded in the stored source tables."""
        if self._asked_options is not DEFAULT_OPTIONS:
            return self._asked_options
        recorded_options = {
            name.removeprefix(_OPTION_PREFIX): json.loads(value)
            for stored_table in list_stored_tables(self.spark, self.source_dir).values()
            for name, value in stored_table.current().made_from.items()
            if name.startswith(_OPTION_PREFIX)
        }
        return apply_overrides(Options(), recorded_options)

    def option(self, name: str) -> object:
        """Return an option and record it in the lineage, so that changing it invalidates the calling table."""
        self._note(_OPTION_PREFIX + name)
        return getattr(self.options, name)

    def version(self, name: str) -> str | None:
        if name.startswith(_OPTION_PREFIX):
            return json.dumps(asdict(self.options)[name.removeprefix(_OPTION_PREFIX)])
        return super().version(name)

    def store(self, *names: str) -> Self:
        if set(CHECK_TABLES) <= set(names):
            # Several checks share these row counts. Each is materialized when a stale check first needs it.
            self._mark(self._held, ["sku_tally", "other_tally", "fact_tally"])
        return super().store(*names)

    def money(self) -> FieldType:
        """Return the field type used to parse monetary amounts."""
        return GROUPED_MONEY if self.option("grouped_money") else MONEY

    def sku_proxy(self, feed: str) -> DataFrame | None:
        """Return a proxy for detecting SKU skew: row counts, else raw rows, or ``None`` if clean rows are persisted."""
        if self.is_kept("sku_tally"):
            sku_counts = self._untraced("sku_tally").filter(
                f"table_name = 'clean_{feed}' AND NOT quarantined"
            )
            return sku_counts.select("sku_id", col("clean_rows").alias(WEIGHT_COLUMN))
        if self.is_kept(f"clean_{feed}"):
            return None
        return cast_columns(
            self.raw(feed), {"sku_id": IDENTIFIER, facts.EVENT_TIME_COLUMNS[feed]: TIME}
        )

    def recent_sales(self, days: int, today: Column) -> DataFrame:
        """Return clean order lines for at least the last ``days`` days, pruning partitions if the table is stored."""
        stored_table = self.stored_table("clean_sales")
        return (
            stored_table.read_since(date_sub(today, days - 1))
            if stored_table
            else self.clean_sales
        )

    @table
    def clean_sales(self) -> DataFrame:
        return orders.clean_sales(self.raw("sales"), self.money())

    @table
    def clean_fulfillments(self) -> DataFrame:
        return orders.clean_fulfillments(self.raw("fulfillments"))

    @table
    def clean_purchase_orders(self) -> DataFrame:
        return procurement.clean_purchase_orders(
            self.raw("purchase_orders"), self.money()
        )

    @table
    def receipt_scans(self) -> DataFrame:
        return procurement.deduplicate_receipt_scans(self.raw("receipts"))

    @table
    def clean_receipts(self) -> DataFrame:
        if self.is_kept("receipt_scans"):
            return procurement.validate_receipts(
                self.receipt_scans, self.clean_purchase_orders
            )
        return procurement.clean_receipts(
            self.raw("receipts"), self.clean_purchase_orders
        )

    @table
    def clean_movements(self) -> DataFrame:
        return stock.clean_movements(self.raw("movements"))

    @table
    def clean_snapshots(self) -> DataFrame:
        return stock.clean_snapshots(self.raw("snapshots"))

    @table
    def clean_shipments(self) -> DataFrame:
        shipments = transport.clean_shipments(self.raw("shipments"))
        if self.option("latest_shipments_only"):
            return transport.latest_shipments(shipments).drop("copies")
        return shipments

    @table
    def clean_telemetry(self) -> DataFrame:
        return transport.clean_telemetry(self.raw("telemetry"))

    @table
    def product_entries(self) -> DataFrame:
        return master.product_entries(self.raw("product_scd"))

    @table
    def clean_product(self) -> DataFrame:
        return master.repair_product_history(self.product_entries)

    @table
    def policy_entries(self) -> DataFrame:
        return master.policy_entries(self.raw("policy_scd"))

    @table
    def clean_policy(self) -> DataFrame:
        return master.repair_policy_history(self.policy_entries)

    @table
    def clean_fx_rates(self) -> DataFrame:
        return master.clean_fx_rates(self.raw("fx_rates"))

    @table
    def precise_fx_rates(self) -> DataFrame:
        """FX rates to nine decimal places, for currency conversion. At two, the yen rate would be off by a tenth."""
        return master.clean_fx_rates(self.raw("fx_rates"), places=9)

    @table
    def clean_suppliers(self) -> DataFrame:
        return master.clean_suppliers(
            self.raw("suppliers"), self.option("require_supplier_name")
        )

    @table
    def clean_warehouses(self) -> DataFrame:
        return master.clean_warehouses(
            self.raw("warehouses"), self.option("blank_warehouse_fields")
        )

    @table
    def dim_supplier(self) -> DataFrame:
        return dimensions.dim_supplier(self.clean_suppliers)

    @table
    def dim_warehouse(self) -> DataFrame:
        return dimensions.dim_warehouse(self.clean_warehouses)

    @table
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.clean_product)

    @table
    def fact_sales(self) -> DataFrame:
        return self._product_fact("sales")

    @table
    def fact_purchase_orders(self) -> DataFrame:
        return self._product_fact("purchase_orders")

    @table
    def fact_movements(self) -> DataFrame:
        return self._product_fact("movements")

    @table
    def fact_receipts(self) -> DataFrame:
        return self._product_fact("receipts")

    @table
    def fact_snapshots(self) -> DataFrame:
        snapshots = self.clean_snapshots
        skew_proxy = self.sku_proxy("snapshots")
        return facts.build_snapshot_fact(
            snapshots, self.dim_product, skew_proxy, self._histories_are_short()
        )

    @table
    def fact_shipments(self) -> DataFrame:
        return facts.select_valid_records(self.clean_shipments)

    @table
    def fact_telemetry(self) -> DataFrame:
        return facts.select_valid_records(self.clean_telemetry)

    @table
    def dated_sales(self) -> DataFrame:
        return demand.dated_sales(
            self._narrow_fact("sales", "warehouse_id", "fulfilled_qty")
        )

    @table
    def warehouse_sales(self) -> DataFrame:
        return demand.warehouse_sales(self.dated_sales)

    @table
    def receipt_totals(self) -> DataFrame:
        return reconciliation.receipt_totals(
            self._narrow_fact("receipts", "warehouse_id", "received_qty")
        )

    @table
    def movement_totals(self) -> DataFrame:
        movements = self._narrow_fact(
            "movements",
            "from_warehouse_id",
            "to_warehouse_id",
            "movement_type",
            "quantity",
        )
        return reconciliation.movement_totals(movements, self.option("movement_types"))

    @table
    def closing_counts(self) -> DataFrame:
        if self.is_kept("fact_snapshots") or self.is_kept("clean_snapshots"):
            stored_table = self.stored_table("fact_snapshots")
            snapshots = (
                stored_table.read_since(stored_table.last_day())
                if stored_table
                else self.fact_snapshots
            )
            return reconciliation.closing_counts(snapshots)
        latest_snapshots = stock.clean_latest_snapshots(self.raw("snapshots"))
        return reconciliation.closing_counts(
            facts.build_snapshot_fact(latest_snapshots, self.dim_product)
        )

    @table
    def recon_inventory(self) -> DataFrame:
        return reconciliation.reconcile_inventory(
            self.receipt_totals,
            self._sales_to_sum(),
            self.movement_totals,
            self.closing_counts,
        )

    @table
    def order_line_outcomes(self) -> DataFrame:
        return reconciliation.order_line_outcomes(
            self.fact_purchase_orders, self.fact_receipts, self.fact_shipments
        )

    @table
    def recon_lead_times(self) -> DataFrame:
        return reconciliation.reconcile_lead_times(self.order_line_outcomes)

    @table
    def daily_demand(self) -> DataFrame:
        return demand.daily_demand(self._sales_to_sum())

    @table
    def sku_demand(self) -> DataFrame:
        return demand.sku_demand(self.clean_sales)

    @table
    def sales_forecast(self) -> DataFrame:
        if self.option("bending_trend"):
            return changepoints.forecast_product_versions(
                self.daily_demand, self.dim_product
            )
        sales = (
            demand.dated_sales(self._untraced("fact_tally"))
            if self.is_kept("fact_tally")
            else self.daily_demand
        )
        return trend.trend_forecast(self.daily_demand, demand.as_of_day(sales))

    @table
    def replenishment_risk(self) -> DataFrame:
        return projection.replenishment_risk(self.recon_inventory, self.sales_forecast)

    @table
    def fact_daily_depletion(self) -> DataFrame:
        return projection.daily_depletion(
            self.recon_inventory, self.sales_forecast, self.option("restock")
        )

    @table
    def stock_ledger_daily(self) -> DataFrame:
        return ledger.build_daily_ledger(self.clean_movements)

    @table
    def last_counts(self) -> DataFrame:
        return counts.last_counts(self.clean_snapshots)

    @table
    def accepted_receipts(self) -> DataFrame:
        """Valid receipts, without duplicates when a receipt matches several lines of its order."""
        if self.is_kept("clean_receipts"):
            return valid_rows(self.clean_receipts).distinct()
        order_lines = procurement.get_earliest_order_lines(self.clean_purchase_orders)
        return valid_rows(procurement.clean_receipts(self.raw("receipts"), order_lines))

    @table
    def open_purchase_orders(self) -> DataFrame:
        return purchase_orders.open_orders(
            self.clean_purchase_orders, self.accepted_receipts
        )

    @table
    def reorder_inputs(self) -> DataFrame:
        sales = self.recent_sales(
            reorder.DEMAND_DAYS,
            global_aggregate(self.last_counts, F.max("snapshot_day")),
        )
        return reorder.reorder_inputs(
            self.last_counts, self.clean_policy, self.open_purchase_orders, sales
        )

    @table
    def labelled_orders(self) -> DataFrame:
        return suppliers.labelled_orders(
            self.clean_purchase_orders, self.fact_shipments
        )

    @table
    def shipment_milestones(self) -> DataFrame:
        return carriers.milestones(self.fact_telemetry)

    @table
    def carrier_trips(self) -> DataFrame:
        return carriers.trips(
            transport.latest_shipments(self.clean_shipments), self.shipment_milestones
        )

    @table
    def sku_tally(self) -> DataFrame:
        return checks.clean_tally(self._fact_sources(), "sku_id")

    @table
    def other_tally(self) -> DataFrame:
        other_tables = [
            name for name in CLEAN_TABLES if name not in (*_FACT_SOURCES, *_HISTORIES)
        ]
        return checks.clean_tally(self.named(other_tables))

    @table
    def fact_tally(self) -> DataFrame:
        return checks.fact_tally(self._fact_keys())

    @table
    def validate_fanout(self) -> DataFrame:
        return checks.check_fanout(self._source_tally(), self.fact_tally)

    @table
    def validate_unmatched_products(self) -> DataFrame:
        return checks.count_unmatched_products(
            self.sku_tally, self.fact_tally, self.dim_product
        )

    @table
    def validate_scd_overlap(self) -> DataFrame:
        return checks.find_overlapping_versions(self.dim_product)

    @table
    def validate_quarantine_reasons(self) -> DataFrame:
        return checks.rank_quarantine_reasons(
            union_all([self._source_tally(), self.other_tally])
        )

    @table
    def validate_quality_summary(self) -> DataFrame:
        row_counts = [
            self._source_tally(),
            self.other_tally,
            checks.clean_tally(self.named(_HISTORIES)),
        ]
        return checks.quality_summary(
            union_all(row_counts), self.recon_inventory, self.recon_lead_times
        )

    def _product_fact(self, feed: str, *columns: str) -> DataFrame:
        df = getattr(self, f"clean_{feed}").select(*columns or "*")
        return facts.build_product_fact(
            df,
            self.dim_product,
            feed,
            self.sku_proxy(feed),
            self._histories_are_short(),
        )

    def _histories_are_short(self) -> bool:
        """Check once for all facts whether product histories are short. This affects only the join strategy."""
        products = self.dim_product
        with self._all_short_lock:
            if self._all_short is None:
                self._all_short = histories_are_short(products, ["sku_id"])
            return self._all_short

    def _narrow_fact(self, feed: str, *columns: str) -> DataFrame:
        """Return a fact table with at least ``columns``, pruning unneeded columns unless it is persisted."""
        if self.is_kept(f"fact_{feed}"):
            return getattr(self, f"fact_{feed}")
        return self._product_fact(
            feed, "sku_id", facts.EVENT_TIME_COLUMNS[feed], "is_valid_record", *columns
        )

    def _sales_to_sum(self) -> DataFrame:
        """Return daily totals if persisted, else order lines: pre-aggregating costs a shuffle and saves few rows."""
        return (
            self.warehouse_sales
            if self.is_kept("warehouse_sales")
            else self.dated_sales
        )

    def _source_tally(self) -> DataFrame:
        """Return row counts of the facts' source tables: by SKU if persisted, else by validation result only."""
        return (
            self.sku_tally
            if self.is_kept("sku_tally")
            else checks.clean_tally(self._fact_sources())
        )

    def _fact_keys(self) -> dict[str, DataFrame]:
        return {
            f"fact_{feed}": self._narrow_fact(feed) for feed in facts.EVENT_TIME_COLUMNS
        }

    def _fact_sources(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in _FACT_SOURCES}
