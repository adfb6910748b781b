"""Incrementally update a whole build by propagating a delivery of any feeds to every stored table.

Only the delivered raw rows are cleaned. They are merged into the staging tables loaded directly from feeds,
and downstream tables derived row by row are recomputed for the affected keys only.
Append-only rows are added to their fact table without reading the existing rows.
Reconciliations, forecast, risk and checks depend on the full history, and are rebuilt from the stored facts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros, to_date

from stockwarden.incremental.merge import replace_by_key, upsert_latest
from stockwarden.incremental.snapshots import merge_counts
from stockwarden.mart.facts import EVENT_TIME_COLUMNS
from stockwarden.operators.frames import materialize, temporary_scratch, union_all
from stockwarden.operators.joins import lookup_join, anti_join
from stockwarden.operators.latest import RECENCY_COLUMNS
from stockwarden.plans.build import (
    FEED_BY_TABLE,
    MART_TABLES,
    REFRESHED_TABLES,
    RISK_TABLES,
    Build,
)
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.quality.controls import mart_totals
from stockwarden.session import STORAGE_SETTINGS, settings
from stockwarden.sources.feeds import validate_feed_schema
from stockwarden.sources.tables import StoredTable
from stockwarden.staging.master import (
    POLICY_KEY,
    POLICY_VERSION_KEY,
    PRODUCT_VERSION_KEY,
)
from stockwarden.staging.orders import SALES_KEY
from stockwarden.staging.procurement import PURCHASE_ORDER_KEY, RECEIPT_KEY
from stockwarden.staging.transport import (
    MILESTONE_KEY,
    MILESTONE_RECENCY_COLUMNS,
    SHIPMENT_KEY,
)

# Upsert keys for staging tables that keep the latest row per key. Most other staging tables are append-only.
_UPSERT_KEYS = {
    "clean_sales": SALES_KEY,
    "clean_purchase_orders": PURCHASE_ORDER_KEY,
    "clean_telemetry": MILESTONE_KEY,
    "receipt_scans": RECEIPT_KEY,
    "product_entries": PRODUCT_VERSION_KEY,
    "policy_entries": POLICY_VERSION_KEY,
}

# Downstream tables that can be recomputed per key, as table -> (source table, key), grouped in dependency order.
_STATE_TABLES = (
    {
        "clean_product": ("product_entries", ["sku_id"]),
        "clean_policy": ("policy_entries", POLICY_KEY),
        "clean_receipts": ("receipt_scans", ["receipt_id"]),
        "fact_shipments": ("clean_shipments", ["shipment_id"]),
        "fact_telemetry": ("clean_telemetry", ["tracking_id"]),
    },
    {"dim_product": ("clean_product", ["sku_id"])},
    {
        "fact_sales": ("clean_sales", SALES_KEY),
        # Stored movements are only recomputed for new product versions, so the timestamp is used to prune scans.
        "fact_movements": ("clean_movements", ["movement_timestamp", "movement_id"]),
        "fact_snapshots": ("clean_snapshots", ["snapshot_date"]),
        "fact_purchase_orders": ("clean_purchase_orders", PURCHASE_ORDER_KEY),
        "fact_receipts": ("clean_receipts", ["receipt_id"]),
    },
)

# A new version can end-date the previous one a second before its own start, but affects nothing earlier.
_CHANGED_SINCE = "min(effective_from) - INTERVAL 1 SECOND"


def apply_delivery(
    spark: SparkSession, build_dir: str, feeds: Mapping[str, DataFrame], delivery: str
) -> DataFrame:
    """Apply raw rows, keyed by feed name, to the output of a full refresh and return control totals per table.

    Afterwards every stored table matches a full refresh of all rows received so far, using the build's
    options. The ``delivery`` name is recorded with each table, so the call is idempotent and can be
    retried after an interruption. A new full refresh clears the recorded names.
    """
    if not delivery:
        raise ValueError("A delivery needs a name")
    missing = [
        name
        for name in FEED_BY_TABLE
        if not StoredTable(spark, build_dir, name).exists()
    ]
    if missing:
        raise FileNotFoundError(
            f"{build_dir} lacks {', '.join(missing)}; run a full refresh first"
        )
    with settings(spark, STORAGE_SETTINGS), temporary_scratch(spark):
        updater = _DeliveryUpdate(spark, build_dir, feeds, delivery)
        run_concurrently(spark, updater.merge, list(updater.touched))
        for step in _STATE_TABLES:
            run_concurrently(
                spark,
                lambda name, step=step: updater.carry(name, *step[name]),
                list(step),
            )
        build = updater.build().update(*REFRESHED_TABLES)
    return mart_totals(build.named([*MART_TABLES, *RISK_TABLES]))


class _DeliveryUpdate:
    """Applies one delivery to a build. ``touched`` maps each table name to rows containing its affected keys."""

    def __init__(
        self,
        spark: SparkSession,
        build_dir: str,
        feeds: Mapping[str, DataFrame],
        label: str,
    ):
        self.spark = spark
        self.build_dir = build_dir
        self.label = label
        self.options = Build(spark, build_dir).options
        raw_feeds = {
            f"raw_{feed}": validate_feed_schema(df, feed) for feed, df in feeds.items()
        }
        staging_tables = [name for name, feed in FEED_BY_TABLE.items() if feed in feeds]
        self.touched = (
            Build.of(spark, self.options, **raw_feeds)
            .hold(*staging_tables)
            .named(staging_tables)
        )
        self.products_since = (
            _earliest_change_time(self.touched["product_entries"])
            if "product_entries" in staging_tables
            else None
        )
        self.build().update(*staging_tables)

    def build(self) -> Build:
        """Return a ``Build`` over the current state of the stored tables."""
        return Build(self.spark, self.build_dir, self.build_dir, self.options)

    def merge(self, name: str) -> None:
        """Merge the delivery's cleaned rows into a staging table."""
        table = self._table(name)
        changes = self.touched[name]
        if key := self._latest_by(name):
            upsert_latest(
                table,
                changes,
                key,
                self.label,
                (
                    MILESTONE_RECENCY_COLUMNS
                    if name == "clean_telemetry"
                    else RECENCY_COLUMNS
                ),
            )
        elif name == "clean_snapshots":
            merge_counts(table, changes, _collect_snapshot_dates(changes), self.label)
        else:
            table.append(changes, self.label)

    def carry(self, name: str, source: str, key: Sequence[str]) -> None:
        """Recompute a table for the affected keys, or rebuild it if it is behind by more than this delivery."""
        build, table = self.build(), self._table(name)
        input_versions = table.current().made_from
        changed_inputs = build.changed_inputs(input_versions)
        if not changed_inputs or not all(
            self._is_only_change(upstream, input_versions[upstream])
            for upstream in changed_inputs
        ):
            build.update(name)
            if (
                self.label in table.labels()
                and (affected_keys := self._keys(name, source, key)) is not None
            ):
                self.touched[name] = affected_keys
            return
        new_versions = {
            **input_versions,
            **{upstream: build.version(upstream) for upstream in changed_inputs},
        }
        affected_keys = self._keys(name, source, key)
        appended_rows = self._added(source)
        if affected_keys is None:
            table.replace(
                getattr(build.given(**{source: appended_rows}), name),
                self.label,
                files=(),
                made_from=new_versions,
            )
            return
        affected_keys = self.touched[name] = materialize(affected_keys, "keys")
        source_table = self._table(source)
        if name == "fact_snapshots":
            days = _collect_snapshot_dates(affected_keys)
            recomputed = build.given(
                clean_snapshots=source_table.read(source_table.files_of_days(days))
            ).fact_snapshots
            table.replace(
                recomputed,
                self.label,
                table.files_of_days(days),
                made_from=new_versions,
            )
        else:
            is_unique_key = tuple(key) == self._latest_by(source)
            source_rows = source_table.rows_with(affected_keys, is_unique_key)
            if appended_rows is not None:
                source_rows = source_rows.unionByName(
                    anti_join(appended_rows, affected_keys)
                )
            recomputed = getattr(
                build.given(**{source: materialize(source_rows, source)}), name
            )
            stored_keys, files = table.locate(affected_keys, is_unique_key)
            replace_by_key(
                table,
                stored_keys,
                recomputed,
                self.label,
                new_versions,
                files,
                is_unique_key,
            )

    def _latest_by(self, name: str) -> Sequence[str] | None:
        """Return the key for which a table keeps only the latest row, or None if it is not upserted."""
        deduplicate_shipments = (
            name == "clean_shipments" and self.options.latest_shipments_only
        )
        return SHIPMENT_KEY if deduplicate_shipments else _UPSERT_KEYS.get(name)

    def _added(self, source: str) -> DataFrame | None:
        """Return the rows delivered for a fact's source table if it is append-only, else None."""
        is_append_only = source in (
            "clean_movements",
            "clean_shipments",
        ) and not self._latest_by(source)
        return self.touched.get(source) if is_append_only else None

    def _keys(self, name: str, source: str, key: Sequence[str]) -> DataFrame | None:
        """Return keys updated in the source, plus stored keys affected by new purchase orders or product versions."""
        affected_dfs = (
            [self.touched[source]]
            if source in self.touched and self._added(source) is None
            else []
        )
        if name == "clean_receipts" and "clean_purchase_orders" in self.touched:
            affected_dfs.append(
                self._table(source).rows_with(
                    self.touched["clean_purchase_orders"].select("po_id").dropna()
                )
            )
        event_time_col = EVENT_TIME_COLUMNS.get(name.removeprefix("fact_"))
        if event_time_col and "product_entries" in self.touched:
            changed_skus = (
                self.touched["product_entries"]
                .groupBy("sku_id")
                .agg(expr(f"{_CHANGED_SINCE} AS since"))
            )
            recent_rows = self._table(source).read_since(to_date(self.products_since))
            events = recent_rows.filter("is_valid_record").filter(
                col(event_time_col) >= self.products_since
            )
            events = events.select(*{*key, "sku_id", event_time_col})
            affected_dfs.append(
                lookup_join(events, changed_skus, ["sku_id"]).filter(
                    col(event_time_col) >= col("since")
                )
            )
        return (
            union_all(df.select(*key) for df in affected_dfs).distinct()
            if affected_dfs
            else None
        )

    def _is_only_change(self, name: str, version: str) -> bool:
        """Return whether this delivery is the only change to a table since the given version."""
        if name not in self.touched:
            return False
        commit = self._table(name).current()
        return commit.labels[-1] == self.label and commit.changed_version == version

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.build_dir, name)


def _earliest_change_time(entries: DataFrame) -> Column:
    """Return the earliest timestamp new product entries can affect (or null), as a literal to enable file skipping."""
    return timestamp_micros(
        lit(entries.selectExpr(f"unix_micros({_CHANGED_SINCE})").first()[0])
    )


def _collect_snapshot_dates(snapshots: DataFrame) -> list[date | None]:
    return [
        day
        for (day,) in snapshots.select(to_date("snapshot_date")).distinct().collect()
    ]
