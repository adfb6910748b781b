"""Test that streaming tables match their batch equivalents after late data, duplicates and mid-batch failures."""

import json
import uuid
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from stockwarden.plans.build import Build
from stockwarden.sources.feeds import stream_feed
from stockwarden.sources.tables import StoredTable
from stockwarden.statements import expand_query, build_statement
from stockwarden.streaming.health import stream_feed_health
from stockwarden.streaming.receipts import stream_receipt_matching
from stockwarden.streaming.sales import stream_daily_sales
from stockwarden.streaming.tracking import stream_tracking_status
from stockwarden.streaming.warehouse import (
    stream_fulfillment_hourly,
    stream_stock_ledger,
)
from tests.feeds import day, feed_table, generate_random_feeds
from tests.support import (
    assert_same_rows,
    interrupted,
    run_sql,
    scanned_tables,
    sorted_tuples,
)


class LandingZone:
    """Per-feed landing directories and the output directory for a streaming job under test."""

    def __init__(self, spark, base_dir, *feeds):
        self.folder = base_dir
        self.feeds = feeds
        self.output = str(base_dir / "output")
        for feed in feeds:
            (base_dir / feed).mkdir()
        self.streams = [
            stream_feed(spark, str(base_dir / feed), feed, files_per_batch=1)
            for feed in feeds
        ]

    def land(self, feed, *rows):
        pq.write_table(
            feed_table(feed, list(rows)), self.folder / feed / f"{uuid.uuid4()}.parquet"
        )

    def replay(self, start, failing_table, *tables):
        """Stream the random feeds in three chunks, injecting failures before and after the second chunk's commit."""
        feeds = generate_random_feeds()

        def ingest_chunks(*chunk_indices):
            for feed, chunk_index in product(self.feeds, chunk_indices):
                self.land(feed, *feeds[feed][chunk_index::3])
            return self.run(start, *tables)

        ingest_chunks(0)
        with interrupted(failing_table):
            ingest_chunks(1)
        with interrupted(failing_table, committed=True):
            ingest_chunks()
        return ingest_chunks(2)

    def run(self, start, *tables):
        return start(*self.streams, *tables, self.output).result()


@pytest.fixture(scope="module")
def products(spark, tangled_dir):
    return Build(spark, tangled_dir).hold("dim_product").dim_product


@pytest.mark.parametrize(
    ("start", "feed", "table"),
    [
        (stream_stock_ledger, "movements", "stock_balances"),
        (stream_fulfillment_hourly, "fulfillments", "fulfillment_hourly"),
    ],
)
def test_deduplicates_events_and_quarantines_invalid_records(
    spark, tangled_dir, tmp_path, start, feed, table
):
    landing = LandingZone(spark, tmp_path, feed)
    assert_same_rows(
        landing.replay(start, table), run_sql(tangled_dir, build_statement(table))
    )
    invalid_rows = run_sql(
        tangled_dir, expand_query(f"FROM clean_{feed} WHERE NOT is_valid_record")
    )
    assert_same_rows(
        StoredTable(spark, f"{landing.output}/{table}", "quarantine").read(),
        invalid_rows,
    )


def test_stock_balances_match_batch_without_broadcast_joins(
    spark, tangled_dir, tmp_path, no_broadcast
):
    balances_df = LandingZone(spark, tmp_path, "movements").replay(
        stream_stock_ledger, "quarantine"
    )
    assert_same_rows(
        balances_df, run_sql(tangled_dir, build_statement("stock_balances"))
    )


def test_each_raw_row_is_read_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "movements")
    landing.land("movements", {}, {}, {"quantity": "x"})
    job = stream_stock_ledger(*landing.streams, landing.output)
    assert job.result().count() == job.quarantine.read().count() == 1
    assert [
        progress.numInputRows
        for query in job.queries
        for progress in query.recentProgress
    ] == [3]


def test_daily_sales_are_not_double_counted_after_failure_between_commits(
    spark, tangled_dir, tmp_path, products
):
    daily_sales_df = LandingZone(spark, tmp_path, "sales").replay(
        stream_daily_sales, "order_lines", products
    )
    assert_same_rows(
        daily_sales_df, run_sql(tangled_dir, build_statement("daily_sales"))
    )


def test_micro_batch_looks_up_existing_records_once_with_saturated_bloom_filter(
    spark, tangled_dir, tmp_path, products, no_broadcast, monkeypatch
):
    monkeypatch.setattr("stockwarden.operators.joins._FILTER_WORDS", 4)
    landing = LandingZone(spark, tmp_path, "sales")
    rows = generate_random_feeds()["sales"]
    landing.land("sales", *rows[::2])
    landing.land("sales", *rows[1::2])
    with scanned_tables(spark) as scans:
        landing.run(stream_daily_sales, products)
    # One scan each to find the affected files, copy out the previous record versions and retain the other order lines.
    assert scans.count("order_lines") == 3
    landing.land("sales")
    assert_same_rows(
        landing.run(stream_daily_sales, products),
        run_sql(tangled_dir, build_statement("daily_sales")),
    )


def test_tracking_status_matches_batch(spark, tangled_dir, tmp_path):
    status_df = LandingZone(spark, tmp_path, "telemetry").replay(
        stream_tracking_status, "tracking_status"
    )
    assert_same_rows(
        status_df, run_sql(tangled_dir, build_statement("tracking_status"))
    )


def test_receipt_verdicts_match_batch(spark, tangled_dir, tmp_path):
    verdicts_df = LandingZone(spark, tmp_path, "receipts", "purchase_orders").replay(
        stream_receipt_matching, "order_lines"
    )
    assert_same_rows(
        verdicts_df, run_sql(tangled_dir, build_statement("receipt_verdicts"))
    )


def test_feed_health_matches_batch(spark, tangled_dir, tmp_path):
    health_df = LandingZone(spark, tmp_path, "sales", "movements", "snapshots").replay(
        stream_feed_health, "feed_health"
    )
    assert_same_rows(health_df, run_sql(tangled_dir, build_statement("feed_health")))


def test_daily_sales_reassign_units_on_date_change_and_retract_invalidated_lines(
    spark, tmp_path, products
):
    landing = LandingZone(spark, tmp_path, "sales")
    order_line = {"sku_id": "UNLISTED"}
    landing.land("sales", order_line)
    landing.land(
        "sales", {**order_line, "order_timestamp": day(0), "record_updated_at": day(40)}
    )
    assert sorted_tuples(landing.run(stream_daily_sales, products)) == [
        (None, date(2024, 7, 1), 1, 5)
    ]
    landing.land("sales", {**order_line, "status": "", "record_updated_at": day(41)})
    assert sorted_tuples(landing.run(stream_daily_sales, products)) == []


def test_orphan_receipt_matches_late_order_and_is_orphaned_again_on_sku_change(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "receipts", "purchase_orders")
    for feed, row, expected in [
        ("receipts", {}, (0, "ORPHAN_RECEIPT")),
        ("purchase_orders", {}, (1, None)),
        (
            "purchase_orders",
            {"sku_id": "SKU-2", "record_updated_at": day(40)},
            (0, "ORPHAN_RECEIPT"),
        ),
    ]:
        landing.land(feed, row)
        assert sorted_tuples(
            landing.run(stream_receipt_matching), "order_lines", "exception_reason"
        ) == [expected]


def test_query_with_processing_time_trigger_stays_active(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "telemetry")
    payload = json.dumps({"events": [{"event": "CUSTOMS_HOLD", "epoch_time": 60}]})
    landing.land("telemetry", {"carrier_payload": payload})
    job = stream_tracking_status(*landing.streams, landing.output, interval="1 second")
    try:
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive
        assert sorted_tuples(job.table.read(), "held_in_customs") == [(True,)]
    finally:
        job.stop()
