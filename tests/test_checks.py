"""Tests that the stored data quality checks share scans of the large tables."""

import shutil

import pytest

from stockwarden.incremental.sales import upsert_sales
from stockwarden.mart.facts import EVENT_TIME_COLUMNS
from stockwarden.plans.build import CHECK_TABLES, CLEAN_TABLES, MART_TABLES, Build
from stockwarden.statements import build_statement
from tests.feeds import raw
from tests.support import assert_same_rows, run_sql, scanned_tables, sorted_tuples


@pytest.fixture(scope="module")
def mart_dir(spark, tangled_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("mart"))
    Build(spark, tangled_dir, output_dir).store(*CLEAN_TABLES, *MART_TABLES)
    return output_dir


@pytest.fixture
def built(mart_dir, tmp_path):
    return shutil.copytree(mart_dir, f"{tmp_path}/built")


def test_checks_scan_each_table_once_and_handle_nulls_and_duplicates(
    spark, tangled_dir, built
):
    with scanned_tables(spark) as scans:
        build = Build(spark, built, built).update(*CHECK_TABLES)
    large_tables = [*CLEAN_TABLES, *(f"fact_{feed}" for feed in EVENT_TIME_COLUMNS)]
    assert {name: scans.count(name) for name in large_tables} == dict.fromkeys(
        large_tables, 1
    )
    for name, df in build.named(CHECK_TABLES).items():
        assert_same_rows(df, run_sql(tangled_dir, build_statement(name)))


def test_checks_are_recomputed_only_when_tables_change(spark, built):
    before = (
        Build(spark, built, built)
        .update(*CHECK_TABLES)
        .validate_quality_summary.first()
    )
    with scanned_tables(spark) as scans:
        Build(spark, built, built).update(*CHECK_TABLES)
    assert scans == []
    upsert_sales(
        raw(spark, "sales", {"order_id": "NEW", "sku_id": None}), built, "late"
    )
    after = Build(spark, built, built).update(*CHECK_TABLES).validate_quality_summary
    assert sorted_tuples(after, "clean_rows", "quarantined_rows") == [
        (before.clean_rows + 1, before.quarantined_rows + 1)
    ]
