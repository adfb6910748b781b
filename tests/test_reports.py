"""Test reconciliations and reports against hand-calculated results on small datasets."""

from datetime import date
from decimal import Decimal

import pytest

from stockwarden.inventory import jobs as inventory
from stockwarden.logistics import jobs as logistics
from stockwarden.mart import jobs as mart
from stockwarden.purchasing import jobs as purchasing
from stockwarden.quality import jobs as quality
from stockwarden.risk.exposure import top_skus
from stockwarden.risk.projection import replenishment_risk
from stockwarden.sales import jobs as sales
from stockwarden.sales.classes import abc_classes
from tests.feeds import day, write_feeds
from tests.support import sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given feeds and returns the selected columns as sorted tuples."""

    def run_job(job, *columns, **feeds):
        return sorted_tuples(job(spark, write_feeds(tmp_path, **feeds)), *columns)

    return run_job


def inbound_movement(number, day_offset, quantity):
    receipt_fields = {
        "movement_type": "RECEIPT",
        "from_warehouse_id": "VENDOR",
        "to_warehouse_id": "DC-1",
    }
    return {
        "movement_id": f"IN-{number}",
        "movement_timestamp": day(day_offset),
        "quantity": quantity,
        **receipt_fields,
    }


def test_fact_sales_fans_out_on_scd_overlaps_and_keeps_unmatched_lines(run):
    feeds = {
        "product_scd": [
            {"effective_to": day(1)},
            {"effective_from": day(2)},
            {"effective_from": day(3)},
        ],
        "sales": [
            {"order_line": offset, "order_timestamp": day(offset)}
            for offset in range(4)
        ],
    }
    lines = run(mart.fact_sales, "order_line", "product_sk", **feeds)
    assert [(line, bool(key)) for line, key in lines] == [
        (0, True),
        (1, False),
        (2, True),
        (3, True),
        (3, True),
    ]
    assert ("fact_sales", 4, 5, 1, False) in run(quality.validate_fanout, **feeds)


def test_recon_inventory_keeps_null_keys_separate_and_excludes_movement_only_keys(run):
    rows = run(
        mart.recon_inventory,
        *(
            "total_received_qty",
            "total_transferred_out_qty",
            "total_sold_qty",
            "wms_reported_qty",
        ),
        product_scd=[{"sku_id": "MOVED"}],
        purchase_orders=[{}],
        receipts=[{}],
        sales=[{}, {"order_line": 2}, {"order_line": 3, "warehouse_id": None}],
        movements=[{}, {"sku_id": "MOVED"}],
        snapshots=[
            {},
            {"sku_id": "SKU-2"},
            {"sku_id": "SKU-3", "snapshot_date": day(0)},
        ],
    )
    assert rows == [
        (0, 0, 0, 15),
        (0, 0, 0, 15),
        (0, 0, 5, 0),
        (0, 0, 10, 0),
        (20, 0, 0, 0),
    ]


def test_fulfillment_status_prioritizes_shortage_then_supplier_delay_then_carrier_delay(
    run,
):
    late_handover = {"supplier_handover_date": day(3)}
    late_receipt = {"actual_receipt_date": day(8)}
    statuses = run(
        mart.recon_lead_times,
        *("po_id", "fulfillment_status"),
        product_scd=[{}],
        purchase_orders=[{"po_id": po_id} for po_id in "ABCDEF"],
        shipments=[
            {"po_id": po_id, **(late_handover if po_id in "BCD" else {})}
            for po_id in "BCDEF"
        ],
        receipts=[
            {"receipt_id": 1, "po_id": "C", "received_qty": 19, **late_receipt},
            {"receipt_id": 2, "po_id": "D", **late_receipt},
            {"receipt_id": 3, "po_id": "E", **late_receipt},
            {
                "receipt_id": 4,
                "po_id": "F",
                "actual_receipt_date": "2024-07-08 23:59:59",
            },
        ],
    )
    expected = "PENDING_SHIPMENT IN_TRANSIT SHORT_SHIPPED SUPPLIER_LATE CARRIER_LATE ON_TIME".split()
    assert statuses == list(zip("ABCDEF", expected))


def test_risk_status_changes_after_14_and_30_days(spark):
    stock = [(str(qty), qty) for qty in (-4, 0, 28, 29, 60, 61)] + [(None, 1)]
    forecast = [
        (product_sk, date(2024, 7, day_num), 2)
        for product_sk, _ in stock[1:-1]
        for day_num in range(1, 31)
    ]
    risk_df = replenishment_risk(
        spark.createDataFrame(stock, ["product_sk", "calculated_physical_qty"]),
        spark.createDataFrame(
            forecast, ["product_sk", "forecast_date", "predicted_sales_qty"]
        ),
    )
    assert sorted_tuples(
        risk_df, "starting_stock", "days_until_stockout", "risk_status"
    ) == [
        (0, None, "OUT_OF_STOCK"),
        (0, 1, "OUT_OF_STOCK"),
        (1, None, "HEALTHY"),
        (28, 14, "CRITICAL_REORDER"),
        (29, 15, "WARNING_LOW_STOCK"),
        (60, 30, "WARNING_LOW_STOCK"),
        (61, None, "HEALTHY"),
    ]


def test_top_skus_computes_share_of_total_across_all_skus(spark):
    actions_df = spark.createDataFrame(
        [("B", 4.0), ("A", 1.0), ("A", 3.0), ("C", 2.0)], ["sku_id", "revenue_at_risk"]
    )
    assert sorted_tuples(top_skus(actions_df, 2)) == [
        (1, "A", 4.0, 0.4),
        (2, "B", 4.0, 0.4),
    ]
    assert sorted_tuples(top_skus(actions_df.filter("sku_id = 'C'"))) == [
        (1, "C", 2.0, 1.0)
    ]


def test_ledger_deduplicates_movements_and_ages_remaining_stock(run):
    movements = [
        inbound_movement(1, -60, 4),
        inbound_movement(2, -40, 6),
        inbound_movement(3, 60, 5),
        {},
        {"ingestion_timestamp": day(50)},
    ]
    balances = run(
        inventory.stock_ledger_daily, "posting_day", "closing_qty", movements=movements
    )
    assert [qty for _, qty in balances] == [4, 10, 5, 10]
    assert run(inventory.stock_aging, movements=movements) == [
        ("DC-1", "SKU-1", 10, 5, 5, 50.0, date(2024, 5, 22))
    ]


def test_stockout_periods_span_missing_snapshots_and_drift_reports_only_changes(run):
    on_hand = {0: 3, 1: 0, 2: -1, 5: 0, 7: 2, 8: 0}
    snapshots = [
        {"snapshot_date": day(offset), "on_hand_qty": qty}
        for offset, qty in on_hand.items()
    ]
    assert run(
        inventory.stockout_spells, "zero_counts", "days_out", snapshots=snapshots
    ) == [(1, None), (2, 6)]
    movements = [inbound_movement(1, 0, 3), inbound_movement(2, 6, 2)]
    drifts = run(
        inventory.stock_drift_history,
        "snapshot_day",
        "drift_qty",
        snapshots=snapshots,
        movements=movements,
    )
    assert drifts == [(date(2024, 7, 2), -3), (date(2024, 7, 9), -2)]


def test_fx_rates_are_forward_filled_but_not_backfilled(run):
    rates = [
        {"rate_date": day(offset), "exchange_rate": rate}
        for offset, rate in {0: 0.125, 2: 0, 4: 2}.items()
    ]
    lines = [
        {"order_line": offset, "order_timestamp": day(offset), "currency_code": "gbp"}
        for offset in (-1, 3, 400)
    ]
    values = run(
        sales.sales_in_home_currency,
        "order_line",
        "order_value_home",
        sales=[*lines, {}],
        fx_rates=rates,
    )
    assert values == [(-1, None), (1, 50.0), (3, 6.25), (400, 100.0)]


def test_open_ended_policy_resumes_after_newer_policy_expires(run):
    policies = [
        {"unit_cost_foreign": "3.999999999"},
        {"effective_from": day(1), "effective_to": day(2), "moq": 20.5},
    ]
    lines = [{"po_line": offset, "po_date": day(offset)} for offset in range(3)]
    columns = ("po_line", "below_moq", "unit_cost_excess")
    actual = run(
        purchasing.purchase_policy_compliance,
        *columns,
        policy_scd=policies,
        purchase_orders=lines,
    )
    assert actual == [
        (0, False, Decimal("1e-9")),
        (1, True, 0),
        (2, False, Decimal("1e-9")),
    ]


def test_low_reorder_point_causes_lost_sales_in_every_cycle(run):
    # At two units per day, stock runs out on days 8, 17 and 26. Ten units arrive five days after each stockout.
    feeds = {
        "snapshots": [{}],
        "sales": [{"fulfilled_qty": 56}],
        "policy_scd": [{"lead_time_days": 5, "reorder_point": 0.5, "safety_stock": 0}],
    }
    assert run(purchasing.reorder_plan, **feeds) == [
        ("DC-1", "SKU-1", 3, 30, date(2024, 7, 18), 60 - 35, 0)
    ]


@pytest.mark.parametrize(
    ("safety_stock", "quantity"), [("25", 13), ("25.000000001", 14)]
)
def test_reorder_quantity_rounds_up_without_precision_errors(
    run, safety_stock, quantity
):
    policy = {"lead_time_days": 28, "safety_stock": safety_stock}
    feeds = {"snapshots": [{}], "sales": [{"fulfilled_qty": 3}], "policy_scd": [policy]}
    assert run(purchasing.policy_reorder, "reorder_qty", **feeds) == [(quantity,)]


def test_transfers_preserve_target_stock_at_source_warehouses(run):
    stock = {"A": 55, "B": 30, "C": 0, "D": 10, "E": 22}
    transfers = run(
        purchasing.transfer_suggestions,
        snapshots=[
            {"warehouse_id": warehouse_id, "on_hand_qty": qty}
            for warehouse_id, qty in stock.items()
        ],
        policy_scd=[{"warehouse_id": warehouse_id} for warehouse_id in stock],
    )
    assert transfers == [
        ("SKU-1", "A", "C", 25),
        ("SKU-1", "A", "D", 5),
        ("SKU-1", "B", "D", 5),
    ]


def test_skus_with_equal_revenue_get_same_abc_class(spark):
    revenue_cents = [700_000, 100_001, 100_000, 49_999, 25_000, 25_000]
    classes_df = abc_classes(
        spark.createDataFrame(list(zip("UVWXYZ", revenue_cents)), ["sku_id", "cents"])
    )
    shares = [0.0, 0.7, 0.800001, 0.900001, 0.95, 0.95]
    assert sorted_tuples(classes_df, "sku_id", "share_above", "abc_class") == list(
        zip("UVWXYZ", shares, "AABBCC")
    )


def test_shared_shipments_transitively_group_orders_into_one_consignment(run):
    pairs = [(1, "D"), (1, "C"), (2, " c "), (2, "B"), (2, "B"), (3, "B"), (4, "A")]
    groups = run(
        logistics.consignment_groups,
        shipments=[{"shipment_id": shipment, "po_id": po} for shipment, po in pairs],
    )
    assert groups == [
        ("A", "A", 1, 1),
        ("B", "B", 3, 3),
        ("C", "B", 3, 3),
        ("D", "B", 3, 3),
    ]
