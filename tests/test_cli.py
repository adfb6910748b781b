"""Tests for the command-line interface."""

import re

import pyarrow.parquet as pq

from stockwarden.cli import discover_batch_jobs, main
from stockwarden.plans.build import RISK_TABLES, Build
from stockwarden.sources.extracts import write_extract
from stockwarden.sources.tables import StoredTable
from tests.feeds import day, feed_table, raw, write_feeds
from tests.support import sorted_tuples


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_batch_jobs().values())


def test_run_passes_parameters_and_saves_result(spark, tmp_path):
    source_dir = write_feeds(
        tmp_path,
        product_scd=[{}],
        sales=[{}, {"order_line": 2, "order_timestamp": day(10)}],
    )
    main(
        [
            "run",
            "fact_daily_depletion",
            source_dir,
            "--options",
            '{"restock": {"quantity": 9}}',
            "--save-in",
            source_dir,
        ]
    )
    stored_df = StoredTable(spark, source_dir, "fact_daily_depletion").read()
    assert sorted_tuples(
        stored_df.selectExpr("count(*)", "sum(daily_inbound_qty)")
    ) == [(30, 9)]


def test_reports_sort_and_filter_products_by_urgency(spark, tmp_path, capsys):
    stock = {"SLOW": 1000, "SOON": 20, "LATER": 110}
    source_dir = write_feeds(
        tmp_path,
        product_scd=[{"sku_id": sku} for sku in stock],
        purchase_orders=[
            {"po_line": number, "sku_id": sku} for number, sku in enumerate(stock)
        ],
        receipts=[
            {"sku_id": sku, "received_qty": units} for sku, units in stock.items()
        ],
        sales=[
            {"order_id": f"{sku}{n}", "sku_id": sku, "order_timestamp": day(n)}
            for sku in stock
            for n in (8, 9)
        ],
    )
    Build(spark, source_dir, source_dir).store(
        "dim_product", "recon_inventory", *RISK_TABLES
    )

    def get_printed_skus(*command):
        main(["--rows", "3", "run", command[0], source_dir, *command[1:]])
        return re.findall("SLOW|SOON|LATER", capsys.readouterr().out)

    assert get_printed_skus("buyer_action_list") == ["SOON", "LATER", "SLOW"]
    assert (
        get_printed_skus(
            "risk_report", "--max-days", "20", "--statuses", "HEALTHY,WARNING_LOW_STOCK"
        )
        == ["LATER"] * 3
    )


def test_load_merge_compact_and_stream_commands(spark, tmp_path, capsys):
    output_dir = f"{tmp_path}/output"
    write_extract(raw(spark, "fx_rates", {}), f"{tmp_path}/fx_rates")
    for feed in ("sales", "movements"):
        (tmp_path / feed).mkdir()
        pq.write_table(feed_table(feed, [{}]), tmp_path / feed / "rows.parquet")
    for command, expected_output in [
        (
            ["load", str(tmp_path), output_dir, "--feeds", "fx_rates"],
            "exchange_rate_raw",
        ),
        (
            ["merge", "sales", f"{tmp_path}/sales", output_dir, "--delivery", "first"],
            "SO-1",
        ),
        (
            ["compact", output_dir, "clean_sales", "--key", "order_id"],
            "clean_sales/data",
        ),
        (["stream", "stock_balances", str(tmp_path), output_dir], "-5"),
    ]:
        main(command)
        assert expected_output in capsys.readouterr().out
