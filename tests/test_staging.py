"""Test the staging layer's cleaning and validation rules on synthetic rows."""

from datetime import datetime

import pytest

from stockwarden.functions.fields import GROUPED_MONEY
from stockwarden.mart.jobs import dim_supplier, dim_warehouse
from stockwarden.operators.quarantine import valid_rows
from stockwarden.staging import jobs, master, orders, procurement, stock, transport
from tests.feeds import raw, write_feeds
from tests.support import sorted_tuples

LATER = {"record_updated_at": "2024-08-01"}


def test_clean_sales_keeps_latest_record_even_if_invalid(spark):
    rows = [
        {"order_line": 1},
        {"order_line": 1, "order_id": " so-1 ", "status": "cancelled", **LATER},
        {"order_line": 2, "warehouse_id": "N/A"},
        {"order_line": 3, "warehouse_id": " ", "ordered_qty": "12.0"},
        {"order_line": 4, "unit_price_foreign": "1,499.00"},
    ]
    assert sorted_tuples(
        orders.clean_sales(raw(spark, "sales", *rows)), "order_line", "exception_reason"
    ) == [
        (1, "INVALID_FULFILLED_CANCELLED_ORDER"),
        (2, None),
        (3, "MISSING_WAREHOUSE_ID"),
        (4, "INVALID_UNIT_PRICE"),
    ]
    reparsed_df = orders.clean_sales(raw(spark, "sales", rows[-1]), GROUPED_MONEY)
    assert sorted_tuples(reparsed_df, "unit_price_foreign", "is_valid_record") == [
        (1499, True)
    ]


def test_receipts_are_validated_once_per_matching_po_line(spark):
    po_lines = [
        {},
        {"po_line": 2, "po_date": "2024-07-30"},
        {"po_id": "PO-2", "po_date": "tbd"},
        {"po_id": None},
    ]
    receipts = [
        {"receipt_id": "A"},
        {"receipt_id": "B", "po_id": "PO-2", "putaway_date": "2024-07-07 23:59:59"},
        {"receipt_id": "C", "po_id": "PO-9", "received_qty": -1},
        {"receipt_id": "D", "po_id": None},
    ]
    purchase_orders_df = procurement.clean_purchase_orders(
        raw(spark, "purchase_orders", *po_lines)
    )
    clean_df = procurement.clean_receipts(
        raw(spark, "receipts", *receipts), purchase_orders_df
    )
    assert sorted_tuples(clean_df, "receipt_id", "exception_reason") == [
        ("A", None),
        ("A", "TIMETRAVEL_RECEIPT"),
        ("B", "TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT"),
        ("C", "ORPHAN_RECEIPT"),
        ("D", "MISSING_PO_ID"),
    ]


def test_invalid_quantity_sign_takes_precedence_over_missing_fields(spark):
    rows = [
        {"quantity": 1, "movement_id": ""},
        {"quantity": -2, "movement_type": "return"},
        {"quantity": -3, "movement_type": "CYCLE_COUNT", "sku_id": ""},
        {"quantity": -4, "ingestion_timestamp": "2024-07-20T06:00:00Z"},
    ]
    assert sorted_tuples(
        stock.clean_movements(raw(spark, "movements", *rows)),
        "quantity",
        "exception_reason",
    ) == [
        (-4, "INVALID_OR_MISSING_CLEAN_INGESTION_TIMESTAMP"),
        (-3, None),
        (-2, "INVALID_NEGATIVE_QUANTITY"),
        (1, "INVALID_POSITIVE_QUANTITY"),
    ]


def test_latest_snapshots_fall_back_to_history_when_last_day_is_invalid(spark):
    rows = [{"snapshot_date": "2024-07-09", "on_hand_qty": 1}, {"on_hand_qty": 2}]
    invalid_update = {
        "snapshot_date": "2024-07-10 18:00:00",
        "on_hand_qty": -1,
        **LATER,
    }
    for extra_rows, expected in (([], [(2,)]), ([invalid_update], [(1,)])):
        latest_df = stock.clean_latest_snapshots(
            raw(spark, "snapshots", *rows, *extra_rows)
        )
        assert sorted_tuples(valid_rows(latest_df), "on_hand_qty") == expected


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (
            '{"status": " ok ", "events": [{"event": " a", "location": 7, "epoch_time": "60"}]}',
            ("OK", " a", "7", 1),
        ),
        (
            '{"events": [{"event": "a", "epoch_time": 120}, {"event": "a", "epoch_time": 60}]}',
            (None, "a", None, 2),
        ),
        (
            '{"status": [], "events": [{"event": "{x}", "location": {"gate": 1}}]}',
            (None, "{x}", None, None),
        ),
        (
            '{"events": [{"event": true, "location": "null", "epoch_time": 60.0}]}',
            (None, "true", "null", None),
        ),
        ('{"status": "ok", "events": [1, null, [], "x"]}', ("OK", None, None, None)),
        (
            '\n{"status": "ok", "note": 1, "note": 2, "events": {"event": "a"}} ',
            ("OK", None, None, None),
        ),
        (
            '{"Status": "ok", "events": [{"Event": "a", "epoch_time": 1720000000000}]}',
            (None, None, None, None),
        ),
        ('{"status": "ok", "events": [{"event": "a"}', (None, None, None, None)),
        ('{"status": "ok"} trailing', (None, None, None, None)),
        ('{"status": "ok"},"end"', (None, None, None, None)),
        ('{"status": "ok"},0] trailing', (None, None, None, None)),
        ('{"status": "ok"}, {"status": "ok"}', (None, None, None, None)),
        ("{'status': 'ok'}", (None, None, None, None)),
        ("", (None, None, None, None)),
        (None, (None, None, None, None)),
    ],
)
def test_clean_telemetry_returns_one_row_for_edge_case_payloads(
    spark, payload, expected
):
    clean_df = transport.clean_telemetry(
        raw(spark, "telemetry", {"carrier_payload": payload})
    )
    actual_df = clean_df.selectExpr(
        "delivery_status", "event_name", "location", "minute(event_timestamp)"
    )
    assert sorted_tuples(actual_df) == [expected]


def test_clean_product_repairs_scd_history(spark):
    periods = [
        ("", "2024-12-01"),
        ("2024-06-01", "2024-07-01"),
        ("2024-07-01", ""),
        ("2024-08-01", "2024-07-15"),
        ("2024-09-01", ""),
    ]
    raw_df = raw(
        spark,
        "product_scd",
        *({"effective_from": start, "effective_to": end} for start, end in periods)
    )
    repaired = sorted_tuples(
        master.clean_product(raw_df),
        "effective_from",
        "effective_to",
        "scd_status",
        "is_current",
    )
    assert [version[1:] for version in repaired] == [
        (datetime(2024, 12, 1), "MISSING_START_DATE", False),
        (datetime(2024, 6, 30, 23, 59, 59), "OVERLAP", False),
        (None, "OK", False),
        (datetime(2024, 7, 15), "END_BEFORE_START", False),
        (None, "OK", True),
    ]


def test_fx_rate_with_empty_currency_has_exception_reason_but_stays_valid(spark):
    rates_df = master.clean_fx_rates(
        raw(spark, "fx_rates", {"base_currency": "", "exchange_rate": "1.005"})
    )
    assert sorted_tuples(
        rates_df, "exchange_rate", "is_valid_record", "exception_reason"
    ) == [(1.01, True, "MISSING_BASE_CURRENCY")]


@pytest.mark.parametrize(
    "fault", [{"capacity_units": "12 pallets"}, {"active_flag": ""}]
)
def test_unparseable_warehouse_field_raises_even_when_counting_valid_rows(
    spark, tmp_path, fault
):
    source_dir = write_feeds(
        tmp_path, warehouses=[{}, {"warehouse_id": "", **fault}], suppliers=[{}]
    )
    with pytest.raises(Exception, match="Unreadable"):
        dim_warehouse(spark, source_dir).count()
    assert dim_supplier(spark, source_dir).count() == 1


def test_published_clean_tables_include_quarantined_rows(spark, tmp_path):
    jobs.clean_suppliers(
        spark,
        write_feeds(
            tmp_path, suppliers=[{"supplier_name": ""}, {"supplier_id": "n/a"}]
        ),
    )
    assert sorted_tuples(spark.table("clean_suppliers"), "exception_reason") == [
        (None,),
        ("MISSING_SUPPLIER_ID",),
    ]
