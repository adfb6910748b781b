"""End-to-end tests for build metrics, build options and resuming after a failure."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwarden.plans.build import CHECK_TABLES, Build
from stockwarden.plans.jobs import build_mart, full_refresh
from stockwarden.plans.options import Options
from stockwarden.risk import jobs as risk
from stockwarden.risk.exposure import Assumptions
from stockwarden.risk.projection import Restock
from stockwarden.session import settings
from stockwarden.sources.feeds import FEEDS, FeedSchemaError
from stockwarden.sources.tables import StoredTable
from stockwarden.statements import build_statement
from tests.feeds import day, feed_table, write_feeds
from tests.support import (
    assert_same_rows,
    interrupted,
    run_sql,
    scanned_tables,
    count_shuffled_rows,
    sorted_tuples,
)

# 20 units received and 3 sold per day for 4 days leaves 8 units, under 3 days of supply.
SCENARIO_FEEDS = {
    **{feed: [{}] for feed in FEEDS},
    "sales": [
        {"order_line": line, "order_timestamp": day(9 + line), "fulfilled_qty": 3}
        for line in range(4)
    ],
    "movements": [],
}


def list_commit_files(output_dir):
    return set(Path(output_dir).glob("*/commits/*.json"))


@pytest.fixture(scope="module")
def story_build(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("story-output"))
    summary_df = full_refresh(
        spark,
        write_feeds(tmp_path_factory.mktemp("story"), **SCENARIO_FEEDS),
        output_dir,
    )
    return output_dir, sorted_tuples(summary_df)


def test_summary_metrics_match_hand_calculated_values(story_build):
    assert story_build[1] == [
        (date(2024, 7, 13), 30, 30, 1, 1, 3 * 44 - 8, (30 - 3) * 3 * 150.0)
    ]


def test_reports_require_only_stored_tables(spark, story_build):
    build = Build(spark, story_build[0])
    assert sorted_tuples(
        build.recon_inventory, "discrepancy_qty", "discrepancy_status"
    ) == [(7, "FALSE_STOCK")]
    assert sorted_tuples(build.recon_lead_times, "fulfillment_status") == [("ON_TIME",)]
    assert all(
        StoredTable(spark, story_build[0], name).exists() for name in CHECK_TABLES
    )
    actions_df = risk.buyer_action_list(
        spark,
        story_build[0],
        Assumptions(lead_time_days=10, safety_days=0, unit_price=2),
    )
    measures = sorted_tuples(
        actions_df, "risk_status", "recommended_reorder_qty", "revenue_at_risk"
    )
    assert measures == [("CRITICAL_REORDER", 3 * 10 - 8, (10 - 3) * 3 * 2.0)]


def test_interrupted_refresh_resumes_without_rebuilding_committed_tables(
    spark, tangled_dir, tmp_path
):
    with interrupted("recon_inventory"):
        full_refresh(spark, tangled_dir, str(tmp_path))
    assert StoredTable(spark, str(tmp_path), "fact_sales").exists()
    assert not StoredTable(spark, str(tmp_path), "replenishment_risk").exists()

    expected = run_sql(tangled_dir, build_statement("full_refresh"))
    for _ in range(2):
        assert_same_rows(full_refresh(spark, tangled_dir, str(tmp_path)), expected)
        assert len(list_commit_files(tmp_path)) == len(list(tmp_path.iterdir()))


def test_refresh_reuses_counts_without_rescanning(
    spark, tangled_dir, tmp_path, no_broadcast
):
    with scanned_tables(spark) as scans:
        summary_df = full_refresh(spark, tangled_dir, str(tmp_path))
        summary_df.collect()
    # Clean tables are scanned for check metrics and a join; fact_sales for metrics, reconciliation and forecasting.
    expected_scans = {
        "clean_sales": 2,
        "clean_movements": 2,
        "clean_snapshots": 2,
        "fact_sales": 3,
    }
    assert {name: scans.count(name) for name in expected_scans} == expected_scans
    # One scan to detect long version histories, five for fact tables, two for checks and one for the action list.
    assert scans.count("dim_product") == 9
    assert_same_rows(summary_df, run_sql(tangled_dir, build_statement("full_refresh")))
    for name in ("fact_sales", "sales_forecast"):
        table = StoredTable(spark, str(tmp_path), name)
        assert_same_rows(table.read(), run_sql(tangled_dir, build_statement(name)))
        assert "clean_movements" not in table.current().made_from


def test_changed_input_rebuilds_every_table(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = f"{tmp_path}/output"
    full_refresh(spark, write_feeds(source_dir, **SCENARIO_FEEDS), output_dir)
    initial_commits = list_commit_files(output_dir)
    summary_df = full_refresh(spark, write_feeds(source_dir), output_dir)
    assert sorted_tuples(summary_df) == [(None, 0, 0, 0, 0, 0, 0.0)]
    assert len(list_commit_files(output_dir)) == 2 * len(initial_commits)
    assert spark.table("fact_sales").count() == 0


def test_refresh_writes_int64_timestamps_and_restores_session_config(spark, tmp_path):
    config_key = "spark.sql.parquet.outputTimestampType"
    with settings(spark, {config_key: "INT96"}):
        full_refresh(
            spark,
            write_feeds(tmp_path / "source", **SCENARIO_FEEDS),
            f"{tmp_path}/output",
        )
        assert spark.conf.get(config_key) == "INT96"
    schemas = [
        pq.read_metadata(file).schema for file in tmp_path.glob("output/**/*.parquet")
    ]
    physical_types = {column.physical_type for schema in schemas for column in schema}
    assert "INT64" in physical_types and "INT96" not in physical_types


def test_inventory_reconciliation_does_not_shuffle_sales_at_daily_grain(
    spark, story_build
):
    sales_df = spark.range(2000, numPartitions=1).selectExpr(
        "'P' AS product_sk",
        "'W' AS warehouse_id",
        "timestamp_seconds(id * 86400) AS order_timestamp",
        "1L AS fulfilled_qty",
    )
    stored_tables = Build(spark, story_build[0]).named(
        ["receipt_totals", "movement_totals", "closing_counts"]
    )
    recon_df = Build.of(
        spark, Options(), fact_sales=sales_df, **stored_tables
    ).recon_inventory
    assert ("P", 2000) in sorted_tuples(recon_df, "product_sk", "total_sold_qty")
    assert count_shuffled_rows(recon_df) < 100


def test_invalid_feed_schema_fails_before_any_write(spark, tmp_path):
    source_dir = write_feeds(tmp_path / "source", **SCENARIO_FEEDS)
    pq.write_table(
        feed_table("fx_rates", [{}]).drop_columns("batch_id"),
        f"{source_dir}/raw_fx_rates.parquet",
    )
    with pytest.raises(FeedSchemaError, match="fx_rates"):
        full_refresh(spark, source_dir, f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_mart_has_no_audit_or_quarantine_columns(spark, story_build, tmp_path):
    for (name,) in sorted_tuples(
        build_mart(spark, story_build[0], str(tmp_path)), "table_name"
    ):
        assert not {"batch_id", "record_updated_at", "is_valid_record"} & set(
            spark.table(name).columns
        )


def test_options_override_default_rules(spark, tmp_path):
    return_movement = {
        "movement_type": "RETURN",
        "from_warehouse_id": "",
        "to_warehouse_id": "DC-1",
    }
    feeds = {
        "shipments": [{}, {}],
        "suppliers": [{"supplier_name": "N/A"}],
        "purchase_orders": [{"unit_cost_foreign": "1.499,00"}],
        "movements": [{}, {**return_movement, "quantity": 1}],
    }
    source_dir = write_feeds(tmp_path, **{**SCENARIO_FEEDS, **feeds})

    def compute_metrics(options):
        build = Build(spark, source_dir, options=options)
        counts = [
            df.count()
            for df in (
                build.fact_shipments,
                build.dim_supplier,
                build.fact_purchase_orders,
            )
        ]
        inbound_df = build.hold(
            "recon_inventory", "sales_forecast"
        ).fact_daily_depletion.filter("daily_inbound_qty > 0")
        return counts, sorted_tuples(
            inbound_df, "starting_stock", "forecast_date", "daily_inbound_qty"
        )

    assert compute_metrics(Options()) == ([2, 1, 0], [(14, date(2024, 7, 20), 500)])
    overrides = Options(
        True,
        True,
        True,
        movement_types=("RETURN",),
        restock=Restock(quantity=40, day=2, below=10),
    )
    assert compute_metrics(overrides) == ([1, 0, 1], [(9, date(2024, 7, 15), 40)])


def test_changepoint_trend_detects_plateau(spark, tmp_path):
    sales = [
        {"order_line": n, "order_timestamp": day(n), "fulfilled_qty": min(n, 40)}
        for n in range(100)
    ]
    source_dir = write_feeds(tmp_path, product_scd=[{}], sales=sales)
    linear_predictions, changepoint_predictions = (
        sorted_tuples(
            Build(
                spark, source_dir, options=Options(bending_trend=enabled)
            ).sales_forecast,
            "predicted_sales_qty",
        )
        for enabled in (False, True)
    )
    assert set(changepoint_predictions) == {(40,)} and min(linear_predictions) > (45,)
