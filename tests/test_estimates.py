"""Tests comparing approximate aggregates with exact results, and model predictions with holdout outcomes."""

from bisect import bisect_left, bisect_right
from datetime import date
from statistics import fmean

import pytest

from stockwarden.inventory.jobs import approx_frequent_skus
from stockwarden.inventory.ledger import find_fast_movers
from stockwarden.logistics.jobs import approx_transit_quantiles
from stockwarden.purchasing.jobs import supplier_late_model
from stockwarden.sales.jobs import approx_distinct_orders
from stockwarden.statements import expand_query
from tests.feeds import write_feeds
from tests.support import run_sql, sorted_tuples

ORDERS_SQL = """
    SELECT po_id, supplier_id, handover_day > supplier_promised_ship_date::DATE, po_date >= '2024-11-01'
    FROM clean_purchase_orders
    NATURAL LEFT JOIN (SELECT po_id, max(supplier_handover_date)::DATE AS handover_day FROM fact_shipments GROUP BY ALL)
    WHERE is_valid_record
    QUALIFY po_line = min(po_line) OVER (PARTITION BY po_id)"""


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def run_exact_query(source_dir, sql):
    return sorted_tuples(run_sql(source_dir, expand_query(sql)))


def assert_fast_movers(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {sku for sku, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for sku, estimate, reported_total in reported:
        assert reported_total == total
        assert exact_counts[sku] >= 0.001 * total >= abs(estimate - exact_counts[sku])


def test_fast_movers(spark, source):
    sql = "SELECT sku_id, count(*) FROM clean_movements WHERE is_valid_record AND sku_id <> '' GROUP BY ALL"
    assert_fast_movers(
        sorted_tuples(approx_frequent_skus(spark, source)),
        dict(run_exact_query(source, sql)),
    )


def test_fast_movers_when_sku_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN floor(sqrt(id % 40000)) ELSE id END"
    movements_df = spark.range(600_000, numPartitions=12).selectExpr(
        f"string({sku_expr}) AS sku_id", "true AS is_valid_record"
    )
    assert_fast_movers(
        sorted_tuples(find_fast_movers(movements_df)),
        dict(sorted_tuples(movements_df.groupBy("sku_id").count())),
    )


def test_distinct_orders(spark, source):
    sql = """SELECT warehouse_id, date_trunc('month', order_timestamp)::DATE AS month,
            count(*), count(DISTINCT order_id), count(DISTINCT sku_id)
        FROM clean_sales WHERE is_valid_record AND warehouse_id IS NOT NULL GROUP BY CUBE (warehouse_id, month)"""
    for actual, expected in zip(
        sorted_tuples(approx_distinct_orders(spark, source)),
        run_exact_query(source, sql),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_transit_quantiles(spark, source):
    trips = run_exact_query(
        source,
        "SELECT transit_seconds, carrier_id FROM carrier_trips WHERE transit_seconds IS NOT NULL",
    )
    actual = sorted_tuples(approx_transit_quantiles(spark, source))
    assert {row[:2] for row in actual} == {
        ("ALL", None),
        *(("CARRIER", carrier) for _, carrier in trips),
    }
    for _, carrier, count, *estimates in actual:
        times = [
            seconds
            for seconds, trip_carrier in trips
            if carrier in (None, trip_carrier)
        ]
        assert count == len(times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_tolerance = 0.005 * count + 1
            assert estimate in times
            assert (
                bisect_left(times, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(times, estimate) + rank_tolerance
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_model_performs_on_par_with_smoothed_supplier_baseline(
    spark, data_dir, scale
):
    orders = run_exact_query(data_dir / scale, ORDERS_SQL)
    train_rows = [
        (supplier, late)
        for _, supplier, late, is_holdout in orders
        if not is_holdout and late is not None
    ]
    base_rate = fmean(late for _, late in train_rows)
    supplier_labels = {row[1]: [] for row in orders}
    for supplier, late in train_rows:
        supplier_labels[supplier].append(late)
    baseline = {
        supplier: (sum(labels) + 10 * base_rate) / (len(labels) + 10)
        for supplier, labels in supplier_labels.items()
    }

    scored = sorted_tuples(supplier_late_model(spark, str(data_dir / scale)))
    assert [row[:3] for row in scored] == [row[:3] for row in orders if row[3]]
    assert all(0 <= row[3] <= 1 for row in scored)
    shipped = [row[1:] for row in scored if row[2] is not None]
    brier_score = fmean((probability - late) ** 2 for _, late, probability in shipped)
    assert brier_score <= 1.03 * fmean(
        (baseline[supplier] - late) ** 2 for supplier, late, _ in shipped
    )
    assert brier_score < fmean((base_rate - late) ** 2 for _, late, _ in shipped)


def test_late_model_predicts_50_percent_without_training_data(spark, tmp_path):
    source_dir = write_feeds(
        tmp_path, purchase_orders=[{}, {"po_id": "PO-2"}], shipments=[{}]
    )
    scored_df = supplier_late_model(spark, source_dir, cutoff=date(2024, 7, 1))
    assert sorted_tuples(scored_df) == [
        ("PO-1", "VN-1", False, 0.5),
        ("PO-2", "VN-1", None, 0.5),
    ]
