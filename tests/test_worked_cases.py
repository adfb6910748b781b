"""Test reports built from small raw feeds against hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from stockwarden.cli import discover_batch_jobs
from tests.feeds import day, write_feeds
from tests.support import sorted_tuples


class Case(NamedTuple):
    """A job's input feeds and expected rows, after applying a SQL filter and selecting the space-separated ``columns``."""

    feeds: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def july_date(number):
    return date(2024, 7, number)


def line(number, offset, quantity, **overrides):
    return {
        "order_line": number,
        "order_timestamp": day(offset),
        "fulfilled_qty": quantity,
        **overrides,
    }


def transfer(transfer_id, quantity, number=1):
    movement_type = "TRANSFER_IN" if quantity > 0 else "TRANSFER_OUT"
    return {
        "movement_id": number,
        "transfer_id": transfer_id,
        "movement_type": movement_type,
        "quantity": quantity,
    }


def carrier_call(tracking_id, **hour_offsets):
    """Build a carrier telemetry record, with event times given as hours since 2024-07-01 00:00 UTC."""
    events = [
        {"event": name, "epoch_time": 1_719_792_000 + 3600 * hours}
        for name, hours in hour_offsets.items()
    ]
    events[0]["exception_code"] = "WEATHER" if tracking_id == "A" else "NONE"
    return {
        "tracking_id": tracking_id,
        "carrier_payload": json.dumps({"events": events}),
    }


# On 13 July, SKU-1 has 8 units and sells 3 a day, SKU-2 has 98 and sells 1, and an unknown SKU has a balance of -5.
TWO_PRODUCTS = {
    "product_scd": [{}, {"sku_id": "SKU-2", "category": "Toys"}],
    "purchase_orders": [
        {},
        {"po_line": 2, "sku_id": "SKU-2"},
        {"po_id": "DUE", "ordered_qty": 40, "expected_delivery_date": day(15)},
        {"po_id": "OVERDUE"},
    ],
    "receipts": [{}, {"sku_id": "SKU-2", "received_qty": 100}],
    "sales": [
        *(line(offset, offset, 3) for offset in (9, 10)),
        *(
            line(offset, offset, 3, currency_code="GBP", unit_price_foreign=8)
            for offset in (11, 12)
        ),
        *(line(20 + offset, offset, 1, sku_id="SKU-2") for offset in (11, 12)),
        line(1, 9, 5, sku_id="UNLISTED"),
    ],
    "snapshots": [{}, {"sku_id": "SKU-2", "on_hand_qty": 90}],
    "fx_rates": [{}],
    "warehouses": [{}, {"region": "East"}],
}

PRODUCT_HISTORY = [
    {"effective_from": day(0)},
    {"effective_from": day(2), "effective_to": day(3), "category": "Garden"},
    {"effective_from": day(5), "effective_to": day(4), "category": "Toys"},
    {"effective_from": ""},
]

# Order A is on time, B is handed over two days late, C arrives late, and D is not shipped.
FOUR_ORDERS = {
    "product_scd": [{}],
    "suppliers": [{}, {"supplier_name": "Another name"}],
    "purchase_orders": [
        *({"po_id": po_id} for po_id in "ABCD"),
        {"po_id": "E", "status": "CANCELLED"},
    ],
    "shipments": [
        {"po_id": "A"},
        {"po_id": "B", "supplier_handover_date": day(4), "ship_date": day(4)},
        {"po_id": "C"},
    ],
    "receipts": [
        {
            "receipt_id": po_id,
            "po_id": po_id,
            "actual_receipt_date": day(7 + (po_id == "C")),
        }
        for po_id in "ABC"
    ],
    "snapshots": [{}, {"warehouse_id": "DC-2", "on_hand_qty": 4}],
    "fulfillments": [{"qty": "x"}, {"qty": "x"}, {"order_id": ""}, {"order_line": ""}],
    "sales": [{"order_id": ""}, {"order_id": ""}],
}

TRACKING_FEEDS = {
    "shipments": [
        {"shipment_id": tracking_id, "tracking_id": tracking_id, "po_id": po_id}
        for po_id, tracking_id in enumerate("AABC")
    ],
    "telemetry": [
        carrier_call(
            "A",
            SUPPLIER_HANDOVER=48,
            CUSTOMS_HOLD=60,
            CUSTOMS_CLEARED=62,
            DOCK_RECEIVED=192,
        ),
        carrier_call("B", SUPPLIER_HANDOVER=91, DOCK_RECEIVED=191),
        carrier_call("C", dock_received=100),
    ],
}

FULFILLMENT_FEEDS = {
    "sales": [
        line(1, 9, 5),
        line(2, 9, 5),
        line(3, 9, 5),
        line(4, 9, 2, status="PARTIAL"),
    ],
    "fulfillments": [
        *[{}, {}, {"order_line": 2, "event_timestamp": day(15)}],
        *[{"order_line": 4, "qty": 3}, {"order_line": 5}],
    ],
}

CASES = {
    "product_versions_gapless": Case(
        {"product_scd": PRODUCT_HISTORY},
        "valid_from valid_to repair",
        [
            (datetime(2024, 7, 1), datetime(2024, 7, 3), "CLOSED"),
            (datetime(2024, 7, 3), datetime(2024, 7, 6), "EXTENDED"),
            (datetime(2024, 7, 6), None, "OPENED"),
        ],
    ),
    "validate_scd_overlap": Case(
        {"product_scd": PRODUCT_HISTORY},
        "effective_from next_from",
        [(None, datetime(2024, 7, 1)), (datetime(2024, 7, 1), datetime(2024, 7, 3))],
    ),
    "sales_by_category_asof": Case(
        {
            "product_scd": PRODUCT_HISTORY,
            "sales": [line(1, -1, 1), line(2, 2, 2), line(3, 4, 4)],
        },
        "order_month category_then category_now order_lines fulfilled_qty",
        [
            (date(2024, 6, 1), None, "TOYS", 1, 1),
            (july_date(1), "GARDEN", "TOYS", 2, 6),
        ],
    ),
    "validate_unmatched_products": Case(
        {
            "product_scd": PRODUCT_HISTORY,
            "sales": [line(2, -1, 1), {}],
            "movements": [{"sku_id": "UNLISTED"}] * 2,
        },
        "table_name facts_without_product_sk unknown_sku outside_versions",
        [("fact_movements", 2, 2, 0), ("fact_sales", 1, 0, 1)],
        "facts_without_product_sk > 0",
    ),
    "daily_sales_series": Case(
        {
            "product_scd": [{}],
            "sales": [
                line(1, 0, 2),
                line(2, 0, 3),
                line(3, 2, 0),
                line(4, 9, 1, sku_id="X"),
            ],
        },
        "sale_date units is_filled",
        [(july_date(1), 5, False), (july_date(2), 0, True), (july_date(3), 0, False)],
    ),
    "sku_depletion_curve": Case(
        TWO_PRODUCTS,
        "scope sku_id daily_burn_qty daily_inbound_qty projected_inventory_left",
        [
            ("ALL", None, 4, 500, 487 + 91 - 5),
            ("SKU", "SKU-1", 3, 500, 8 - 21 + 500),
            ("SKU", "SKU-2", 1, 0, 98 - 7),
        ],
        "forecast_date = '2024-07-20'",
    ),
    "depletion_with_open_orders": Case(
        TWO_PRODUCTS,
        "forecast_date daily_inbound_qty projected_inventory_left",
        [
            (july_date(14), 0, 5),
            (july_date(15), 0, 2),
            (july_date(16), 40, 39),
            (july_date(17), 0, 36),
        ],
        "sku_id = 'SKU-1' AND forecast_date < '2024-07-18'",
    ),
    "risk_overview": Case(
        TWO_PRODUCTS,
        "risk_status products skus product_share forecast_30d_qty recommended_reorder_qty revenue_at_risk",
        [
            ("ALL", 3, 2, 1, 120, 124, 12_150),
            ("CRITICAL_REORDER", 1, 1, 1 / 3, 90, 3 * 44 - 8, 27 * 3 * 150),
            ("HEALTHY", 1, 1, 1 / 3, 30, 0, 0),
            ("OUT_OF_STOCK", 1, 0, 1 / 3, 0, 0, 0),
        ],
    ),
    "revenue_at_risk_priced": Case(
        TWO_PRODUCTS,
        "sku_id uncovered_units mean_price_home revenue_at_risk_home",
        [("SKU-1", 81, 12, 972)],
    ),
    "risk_report": Case(
        TWO_PRODUCTS,
        "line_number sku_id days_until_stockout report_date stock_qty",
        [
            (1, None, None, None, 0),
            (2, "SKU-2", None, None, 98),
            (3, "SKU-1", 3, july_date(16), 8),
        ],
        "report = 'replenishment_risk'",
    ),
    "phantom_inventory_by_warehouse": Case(
        TWO_PRODUCTS,
        "category region pairs false_stock_qty missing_stock_qty",
        [
            (None, "EAST", 1, 5, 0),
            ("TOOLS", "EAST", 1, 7, 0),
            ("TOYS", "EAST", 1, 0, 8),
        ],
    ),
    "open_purchase_orders": Case(
        {
            "purchase_orders": [
                {},
                {"po_line": 2, "expected_delivery_date": day(9)},
                {"po_line": 3, "status": "CLOSED"},
            ],
            "receipts": [{"received_qty": 15, "rejected_qty": 5}],
        },
        "expected_day ordered_qty received_qty open_qty",
        [(july_date(10), 40, 15, 25)],
    ),
    "stockout_warning_backtest": Case(
        {
            "product_scd": [{"sku_id": sku} for sku in "ABCD"],
            "purchase_orders": [
                {"po_line": number, "sku_id": sku} for number, sku in enumerate("ABCD")
            ],
            "receipts": [
                {"sku_id": sku, "received_qty": 20 if sku in "AB" else 1000}
                for sku in "ABCD"
            ],
            "sales": [
                *(
                    line(offset, offset, 4, order_id=sku, sku_id=sku)
                    for sku in "ABCD"
                    for offset in (8, 9)
                ),
                line(1, 14, 2, sku_id="A", ordered_qty=9, status="PARTIAL"),
                line(
                    2,
                    39,
                    0,
                    sku_id="A",
                    status="CANCELLED",
                    cancel_reason="OUT_OF_STOCK",
                ),
                line(3, 10, 4, sku_id="C", status="PARTIAL"),
                line(4, 10, 5000, sku_id="D", ordered_qty=5000),
            ],
        },
        "outcome projected_stockout_date first_short_day lost_units days_early",
        [
            ("FALSE_ALARM", july_date(13), None, 0, None),
            ("HIT", july_date(13), july_date(15), 7 + 5, 2),
            ("MISSED", None, july_date(11), 1, None),
            ("QUIET", None, None, 0, None),
        ],
    ),
    "supplier_scorecard": Case(
        FOUR_ORDERS, "", [("VN-1", "ANOTHER NAME", 4, 1, 0, 1, 1, 1, 1 / 3, 2 / 3)]
    ),
    "validate_quarantine_reasons": Case(
        FOUR_ORDERS,
        "table_name reason_rank exception_reason rows_quarantined",
        [
            ("clean_fulfillments", 1, "INVALID_QUANTITY", 2),
            ("clean_fulfillments", 2, "INVALID_ORDER_LINE", 1),
            ("clean_fulfillments", 3, "MISSING_ORDER_ID", 1),
            ("clean_sales", 1, "MISSING_ORDER_ID", 1),
        ],
    ),
    "validate_quality_summary": Case(
        FOUR_ORDERS, "", [(21, 5, 5 / 21, "INVALID_QUANTITY", 2, 1, -41, 49, 1, 1)]
    ),
    "validate_ambiguous_dates": Case(
        {
            "shipments": [
                {"supplier_handover_date": raw_date}
                for raw_date in ("07/03/2024", "03/07/2024", "13/07/2024")
            ],
            "fulfillments": [
                {"event_timestamp": "07/03/2024"},
                {"event_timestamp": "06/07/2024"},
            ],
        },
        "table_name column_name ambiguous_rows likely_misread_rows max_shift_days",
        [
            ("raw_fulfillments", "event_timestamp_raw", 2, 1, 29),
            ("raw_shipments", "supplier_handover_date_raw", 2, 1, 118),
        ],
        "ambiguous_rows > 0",
    ),
    "latest_stock_position": Case(
        {
            "snapshots": [
                {"reserved_qty": 4, "damaged_qty": 1},
                {"sku_id": "SKU-2", "snapshot_date": day(6), "reserved_qty": 99},
                {"sku_id": "SKU-2", "on_hand_qty": -1},
            ]
        },
        "sku_id snapshot_day available_qty days_stale",
        [("SKU-1", july_date(10), 10, 0), ("SKU-2", july_date(7), 0, 3)],
    ),
    "unmatched_transfers": Case(
        {
            "movements": [
                *[
                    transfer("ok", -3),
                    transfer("OK", 3),
                    transfer("OK", 3),
                    transfer("lost", -2),
                    transfer("found", 4),
                ],
                *[
                    transfer("short", -5),
                    transfer("short", 2),
                    transfer("short", 2, number=2),
                ],
            ]
        },
        "transfer_id sent_qty arrived_qty problem",
        [
            ("FOUND", 0, 4, "MISSING_OUT"),
            ("LOST", 2, 0, "MISSING_IN"),
            ("SHORT", 5, 4, "QUANTITY_MISMATCH"),
        ],
    ),
    "recon_inventory_by_sku": Case(
        {
            "snapshots": [{}, {"sku_id": "UNMOVED", "on_hand_qty": 0}],
            "movements": [
                {},
                {"movement_id": "LATER", "movement_timestamp": day(10)},
                {"sku_id": "UNCOUNTED"},
            ],
        },
        "sku_id ledger_qty discrepancy_qty discrepancy_status",
        [
            ("SKU-1", -5, 20, "FALSE_STOCK"),
            ("UNCOUNTED", -5, None, "NOT_COUNTED"),
            ("UNMOVED", 0, 0, "ACCURATE"),
        ],
    ),
    # One order of 91 units over 91 days gives a daily mean of 1 and variance of 90; the only delivery has a 7-day lead time.
    "safety_stock_review": Case(
        dict(
            snapshots=[{}],
            policy_scd=[{}],
            purchase_orders=[{}],
            receipts=[{}],
            sales=[{"ordered_qty": 91}],
        ),
        "mean_daily_qty mean_lead_days agreed_safety_stock needed_safety_stock",
        [(1, 7, 5, pytest.approx(1.644854 * (7 * 90) ** 0.5))],
    ),
    "shipment_milestones": Case(
        TRACKING_FEEDS,
        "tracking_id transit_seconds customs_seconds exceptions",
        [("A", 144 * 3600, 7200, 1), ("B", 100 * 3600, None, 0), ("C", None, None, 0)],
    ),
    "carrier_scorecard": Case(
        TRACKING_FEEDS, "", [("HAULIER", july_date(1), 3, 2, 1, 1, 0.5, 122)]
    ),
    "lost_sales": Case(
        {
            "sales": [
                line(1, 9, 2, status="PARTIAL"),
                line(
                    2,
                    9,
                    0,
                    status="CANCELLED",
                    cancel_reason="OUT_OF_STOCK",
                    currency_code="JPY",
                ),
                line(3, 9, 0, status="CANCELLED", cancel_reason="CHANGED_MIND"),
            ]
        },
        "short_lines lost_units lost_revenue_home unpriced_lines",
        [(2, 3 + 5, 30, 1)],
    ),
    "order_fulfillment_audit": Case(
        FULFILLMENT_FEEDS,
        "order_line audit_status",
        list(
            enumerate(
                [
                    "OK",
                    "SHIPPED_LATE",
                    "UNDER_SHIPPED",
                    "OVER_SHIPPED",
                    "NO_VALID_ORDER",
                ],
                1,
            )
        ),
    ),
    "warehouse_service_levels": Case(
        FULFILLMENT_FEEDS,
        "order_lines fill_rate on_time_in_full_share",
        [(4, 13 / 20, 1 / 4)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected cases to a thread pool and yield their futures by job name."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        feeds, columns, _, predicate = CASES[name]
        return sorted_tuples(
            discover_batch_jobs()[name](
                spark, write_feeds(base_dir / name, **feeds)
            ).filter(predicate),
            *columns.split(),
        )

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
