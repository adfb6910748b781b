"""Tests that a stored build applies incremental deliveries and never serves results from stale tables."""

import shutil
from pathlib import Path

import pytest

from stockwarden.cli import main
from stockwarden.forecasting.jobs import daily_sales_series
from stockwarden.incremental.deliveries import apply_delivery
from stockwarden.incremental.products import merge_product_versions
from stockwarden.incremental.sales import upsert_sales
from stockwarden.mart.jobs import recon_inventory
from stockwarden.plans.build import REFRESHED_TABLES, Build
from stockwarden.plans.concurrency import run_concurrently
from stockwarden.plans.jobs import full_refresh
from stockwarden.plans.options import Options
from stockwarden.plans.tableset import StaleTableError
from stockwarden.quality.jobs import validate_fanout
from stockwarden.sources.tables import StoredTable
from stockwarden.statements import expand_query, statement_names
from tests.feeds import day, raw, generate_random_feeds, write_feeds
from tests.support import (
    assert_same_rows,
    interrupted,
    physical_plan,
    run_sql,
    scanned_tables,
    sorted_tuples,
)

# Five units sold, five more at a price the default rules cannot parse, and a receipt with no purchase order.
FEEDS = {
    "product_scd": [{}],
    "sales": [{}, {"order_line": 2, "unit_price_foreign": "1,499.00"}],
    "receipts": [{}],
    "snapshots": [{}, {"snapshot_date": day(0)}],
}
LATE_LINE = {"order_line": 3, "fulfilled_qty": 100}


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    source_dir = write_feeds(tmp_path_factory.mktemp("source"), **FEEDS)
    output_dir = str(tmp_path_factory.mktemp("built"))
    full_refresh(spark, source_dir, output_dir)
    return source_dir, output_dir


@pytest.fixture
def built(first_build, tmp_path):
    return shutil.copytree(first_build[1], f"{tmp_path}/built")


def test_tables_match_full_rebuild_after_interrupted_and_replayed_deliveries(
    spark, tangled_dir, tmp_path
):
    feeds = generate_random_feeds()
    output_dir = f"{tmp_path}/built"
    full_refresh(
        spark,
        write_feeds(
            tmp_path / "source", **{feed: rows[::2] for feed, rows in feeds.items()}
        ),
        output_dir,
    )
    delivery_dir = write_feeds(
        tmp_path / "rest", **{feed: rows[1::2] for feed, rows in feeds.items()}
    )
    command = ["deliver", delivery_dir, output_dir, "--delivery", "rest"]
    with interrupted("clean_receipts", committed=True):
        main(command)
    main(command)
    commits = set(Path(output_dir).glob("*/commits/*.json"))
    main(command)
    assert set(Path(output_dir).glob("*/commits/*.json")) == commits

    def assert_matches_reference(name):
        columns = (
            "* REPLACE (exchange_rate::DOUBLE AS exchange_rate)"
            if name == "precise_fx_rates"
            else "*"
        )
        expected = run_sql(tangled_dir, expand_query(f"SELECT {columns} FROM {name}"))
        assert_same_rows(StoredTable(spark, output_dir, name).read(), expected)

    run_concurrently(
        spark,
        assert_matches_reference,
        sorted(statement_names().intersection(REFRESHED_TABLES)),
    )
    assert StoredTable(spark, output_dir, "fact_receipts").labels()[1:] == ["rest"]


def test_late_arriving_orders_and_product_versions_update_existing_facts(spark, built):
    original_keys = sorted_tuples(Build(spark, built).fact_sales, "product_sk")
    early_snapshot_files = StoredTable(spark, built, "fact_snapshots").files_of_days(
        [day(0)]
    )
    late_rows = {"purchase_orders": {}, "product_scd": {"effective_from": day(5)}}
    totals_df = apply_delivery(
        spark,
        built,
        {feed: raw(spark, feed, row) for feed, row in late_rows.items()},
        "late",
    )
    assert {
        ("fact_receipts", 2, 2, 40),
        ("fact_sales", 2, 2, 10),
        ("fact_snapshots", 3, 2, 45),
    } < set(sorted_tuples(totals_df))
    assert set(original_keys) < set(
        sorted_tuples(Build(spark, built).fact_sales, "product_sk")
    )
    assert (
        early_snapshot_files
        and early_snapshot_files < StoredTable(spark, built, "fact_snapshots").files()
    )


def test_new_movements_and_shipments_are_appended_without_scanning_existing_rows(
    spark, built
):
    # Synthetic rows, including a duplicate and a null ID.
    rows = {
        "movements": [{}, {}, {"movement_id": None}],
        "shipments": [{}, {}, {"shipment_id": None}],
    }
    with scanned_tables(spark) as scans:
        totals_df = apply_delivery(
            spark, built, {feed: raw(spark, feed, *rows[feed]) for feed in rows}, "new"
        )
    assert {("fact_movements", 2), ("fact_shipments", 2)} < set(
        sorted_tuples(totals_df, "table_name", "row_count")
    )
    # The remaining scans come from the data quality checks and reconciliations.
    expected_scans = {
        "clean_movements": 1,
        "clean_shipments": 1,
        "fact_movements": 2,
        "fact_shipments": 1,
    }
    assert {name: scans.count(name) for name in expected_scans} == expected_scans


def test_product_versions_with_duplicate_movements_reprocess_each_row_once(
    spark, built, tmp_path, no_broadcast
):
    # Synthetic movements sharing one ID: before a new version, in its cutoff second, after it, and with no timestamp.
    movements = [
        {"movement_timestamp": ts}
        for ts in (day(0), f"{day(4)} 23:59:59", day(9), day(9), None)
    ]
    movements += [{"sku_id": "SKU-2"}, {"sku_id": None}, {"movement_id": None}]
    versions = [
        {"effective_to": day(30), "record_updated_at": day(40)},
        {"effective_from": day(5)},
    ]
    versions += [{"effective_from": None}]
    for count, version in enumerate(versions, 1):
        feeds = {
            "movements": raw(spark, "movements", *movements),
            "product_scd": raw(spark, "product_scd", version),
        }
        apply_delivery(spark, built, feeds, f"d{count}")
        cumulative_feeds = {
            **FEEDS,
            "movements": movements * count,
            "product_scd": [{}, *versions[:count]],
        }
        source_dir = write_feeds(tmp_path / f"source-{count}", **cumulative_feeds)
        for name in ("fact_movements", "fact_sales", "fact_snapshots"):
            assert_same_rows(
                StoredTable(spark, built, name).read(),
                run_sql(source_dir, expand_query(f"FROM {name}")),
            )
    assert StoredTable(spark, built, "fact_movements").labels()[1:] == [
        "d1",
        "d2",
        "d3",
    ]


def test_reports_recompute_stale_tables_after_single_feed_merge(spark, built):
    upsert_sales(raw(spark, "sales", LATE_LINE), built, "d1")
    assert sorted_tuples(daily_sales_series(spark, built), "units") == [(105,)]
    merge_product_versions(
        raw(spark, "product_scd", {"effective_from": day(5)}), built, "d2"
    )
    assert ("fact_sales", 2, 4, 2, False) in sorted_tuples(
        validate_fanout(spark, built)
    )


def test_delivery_can_be_reapplied_after_full_refresh(spark, first_build, built):
    assert upsert_sales(raw(spark, "sales", LATE_LINE), built, "d1").count() == 3
    full_refresh(spark, first_build[0], built)
    assert StoredTable(spark, built, "clean_sales").read().count() == 2
    assert Build(spark, built).stored_table("replenishment_risk")
    assert upsert_sales(raw(spark, "sales", LATE_LINE), built, "d1").count() == 3


def test_changed_options_recompute_or_raise_and_build_options_persist(
    spark, first_build, built
):
    grouped_money_options = Options(grouped_money=True)
    with pytest.raises(StaleTableError, match="grouped_money"):
        recon_inventory(spark, built, options=grouped_money_options)
    shutil.copytree(
        first_build[0], built, dirs_exist_ok=True, copy_function=shutil.copy2
    )
    assert Build(spark, built, options=grouped_money_options).fact_sales.count() == 2
    Build(spark, built, f"{built}/grouped", grouped_money_options).store("clean_sales")
    sales_df = upsert_sales(
        raw(spark, "sales", {**LATE_LINE, "unit_price_foreign": "2,000.00"}),
        f"{built}/grouped",
        "d1",
    )
    assert sorted_tuples(sales_df, "is_valid_record") == [(True,)] * 3


def test_latest_snapshot_and_recent_sales_use_partition_pruning(spark, first_build):
    build = Build(spark, first_build[1])
    for df, partition_column in [
        (build.closing_counts, "snapshot_day"),
        (build.reorder_inputs, "order_day"),
    ]:
        assert f"PartitionFilters: [isnotnull({partition_column}" in physical_plan(df)
    assert sorted_tuples(build.closing_counts, "on_hand_qty") == [(15,)]
