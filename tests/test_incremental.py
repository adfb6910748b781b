"""Incremental merges match a full rebuild despite out-of-order, replayed and interrupted batches."""

from datetime import date
from unittest import mock

import pytest

from stockwarden.incremental.merge import upsert_latest
from stockwarden.incremental.products import merge_product_versions
from stockwarden.incremental.sales import restate_sales, write_sales_fact, upsert_sales
from stockwarden.incremental.snapshots import merge_counts, refresh_snapshot_days
from stockwarden.mart.dimensions import dim_product
from stockwarden.operators.frames import materialize
from stockwarden.plans.build import Build
from stockwarden.sources.tables import StoredTable
from stockwarden.staging.master import clean_product
from stockwarden.staging.orders import SALES_KEY
from stockwarden.statements import build_statement
from tests.feeds import day, raw, generate_random_feeds, write_feeds
from tests.support import (
    assert_same_rows,
    interrupted,
    run_sql,
    scanned_tables,
    count_shuffled_rows,
    sorted_tuples,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


def split_into_three_batches(spark, feed):
    rows = generate_random_feeds()[feed]
    return [
        materialize(raw(spark, feed, *rows[start::3]).coalesce(1), "delivery")
        for start in range(3)
    ]


def test_upsert_sales_matches_full_rebuild(spark, tangled_dir, tmp_path, either_join):
    first, second, third = split_into_three_batches(spark, "sales")
    upsert_sales(third, str(tmp_path), "c")
    with interrupted("clean_sales"):
        upsert_sales(first, str(tmp_path), "a")
    for label, batch_df in [
        ("a", first),
        ("a", first),
        ("b", second),
        ("c again", third),
        ("empty", third.limit(0)),
    ]:
        stored_df = upsert_sales(batch_df, str(tmp_path), label)
    assert_same_rows(stored_df, run_sql(tangled_dir, build_statement("clean_sales")))
    assert StoredTable(spark, str(tmp_path), "clean_sales").labels() == [
        "c",
        "a",
        "b",
        "c again",
        "empty",
    ]


def test_upsert_does_not_rewrite_unaffected_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "clean_sales")
    upsert_sales(raw(spark, "sales", {"order_id": "OLD"}), str(tmp_path), "a")
    old_files = table.files()
    upsert_sales(raw(spark, "sales", {"order_id": "NEW"}), str(tmp_path), "b")
    upsert_sales(
        raw(spark, "sales", {"order_id": "NEW", "ordered_qty": 9}), str(tmp_path), "c"
    )
    assert old_files < table.files() and len(table.files()) == 2
    table.compact(*SALES_KEY)
    assert len(table.files()) == 1 and table.labels() == ["a", "b", "c"]
    assert sorted_tuples(table.read(), "order_id", "ordered_qty") == [
        ("NEW", 9),
        ("OLD", 5),
    ]


def test_upsert_skips_skew_detection_for_unique_keys(spark, tmp_path, no_broadcast):
    upsert_sales(raw(spark, "sales", {"order_id": "SO-2"}), str(tmp_path), "a")
    new_rows = [{"order_id": order_id} for order_id in ("SO-1", "SO-3", "SO-3", None)]
    with scanned_tables(spark) as scanned:
        stored_df = upsert_sales(raw(spark, "sales", *new_rows), str(tmp_path), "b")
    assert scanned == ["clean_sales"]
    assert sorted_tuples(stored_df, "order_id") == [
        (None,),
        ("SO-1",),
        ("SO-2",),
        ("SO-3",),
    ]


def test_upsert_skips_data_outside_batch_key_ranges(spark, tmp_path):
    upsert_sales(raw(spark, "sales", {"order_id": "SO-1"}), str(tmp_path), "a")
    [file] = tmp_path.glob("clean_sales/data/*/*.parquet")
    content = file.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    # Corrupt everything except the Parquet footer and delete the checksum, so only metadata is readable.
    file.write_bytes(b"\xff" * (len(content) - footer_size) + content[-footer_size:])
    file.with_name(f".{file.name}.crc").unlink()
    stored_df = upsert_sales(
        raw(spark, "sales", {"order_id": "SO-2"}, {"order_id": ""}), str(tmp_path), "b"
    )
    assert sorted_tuples(stored_df.filter("order_id = 'SO-2'"), "order_id") == [
        ("SO-2",)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stored_df.collect()


@pytest.mark.parametrize("layout", ["key ranges", "days"])
def test_small_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, layout):
    def build_snapshots(ids_df, updated_expr):
        return ids_df.selectExpr(
            f"timestamp_seconds({updated_expr}) AS snapshot_date",
            "string(NULL) AS warehouse_id",
            "string(nullif(id, 0)) AS sku_id",
            f"{updated_expr} AS record_updated_at",
            "0 AS ingestion_timestamp",
        )

    table = StoredTable(spark, str(tmp_path), "counts")
    table.replace(build_snapshots(spark.range(20_000, numPartitions=2), "5"))
    changes_df = materialize(
        build_snapshots(spark.range(0, 20_001, 5000, 1), "IF(id = 5000, 1, 9)"),
        "changes",
    )
    with mock.patch.object(table, "replace", wraps=table.replace) as replace_spy:
        if layout == "days":
            merge_counts(table, changes_df, [date(1970, 1, 1)], "late")
        else:
            upsert_latest(table, changes_df, ["warehouse_id", "sku_id"], "late")
    assert_same_rows(
        table.read(),
        build_snapshots(spark.range(20_001), "IF(id % 5000 = 0 AND id != 5000, 9, 5)"),
    )
    assert count_shuffled_rows(replace_spy.call_args.args[0]) < 100


def test_merged_dimension_matches_full_rebuild_after_each_batch(
    spark, tmp_path, either_join
):
    first, second, third = split_into_three_batches(spark, "product_scd")
    merge_product_versions(first, str(tmp_path), "a")
    with interrupted("dim_product"):
        merge_product_versions(second, str(tmp_path), "b")
    combined_df = first
    for label, batch_df in [("b", second), ("c", third), ("a again", first)]:
        combined_df = combined_df.union(batch_df)
        assert_same_rows(
            merge_product_versions(batch_df, str(tmp_path), label),
            dim_product(clean_product(combined_df)),
        )


def test_merge_rejects_dimension_without_source_records(spark, tangled_dir, tmp_path):
    Build(spark, tangled_dir, str(tmp_path)).store("dim_product")
    with pytest.raises(ValueError, match="not built by merging"):
        merge_product_versions(raw(spark, "product_scd", {}), str(tmp_path), "a")


def test_restate_sales_updates_fact_table_and_logs_changes(
    spark, tangled_dir, tmp_path, either_join
):
    build = Build(spark, tangled_dir).hold("clean_sales", "dim_product")
    old_products_df = materialize(
        dim_product(clean_product(split_into_three_batches(spark, "product_scd")[0])),
        "products",
    )
    fact_table = StoredTable(spark, str(tmp_path), "fact_sales")
    write_sales_fact(build.clean_sales, old_products_df, str(tmp_path))
    expected_df = run_sql(tangled_dir, build_statement("fact_sales"))
    before, after = (
        set(sorted_tuples(df, *SALES_KEY, "product_sk"))
        for df in (fact_table.read(), expected_df)
    )

    def restate(label):
        change_log_df = restate_sales(
            build.clean_sales, old_products_df, build.dim_product, str(tmp_path), label
        )
        return sorted_tuples(change_log_df, *SALES_KEY, "product_sk", "change_type")

    with interrupted("fact_sales"):
        restate("late")
    change_log = restate("late")
    assert len(change_log) == len(before ^ after) > 0
    assert set(change_log) == {
        (*row, "ADDED" if row in after else "REMOVED") for row in before ^ after
    }
    assert restate("late") == change_log
    assert restate("once more") == []
    assert_same_rows(fact_table.read(), expected_df)


def test_snapshot_refresh_matches_full_rebuild(spark, tangled_dir, tmp_path):
    first, second, third = split_into_three_batches(spark, "snapshots")
    assert refresh_snapshot_days(first.limit(0), str(tmp_path), "empty").collect() == []
    refresh_snapshot_days(first.union(third), str(tmp_path), "a")
    with interrupted("clean_snapshots"):
        refresh_snapshot_days(second, str(tmp_path), "b")
    assert_same_rows(
        *(refresh_snapshot_days(second, str(tmp_path), "b") for _ in range(2))
    )
    stored_df = StoredTable(spark, str(tmp_path), "clean_snapshots").read()
    assert_same_rows(
        stored_df, run_sql(tangled_dir, build_statement("clean_snapshots"))
    )


def test_snapshot_refresh_after_full_build_does_not_duplicate_rows(spark, tmp_path):
    Build(spark, write_feeds(tmp_path, snapshots=[{}]), str(tmp_path)).store(
        "clean_snapshots"
    )
    totals_df = refresh_snapshot_days(
        raw(spark, "snapshots", {"on_hand_qty": 16}), str(tmp_path), "a"
    )
    assert sorted_tuples(totals_df, "stored_rows", "on_hand_qty") == [(1, 16)]


def test_stale_snapshot_batch_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "clean_snapshots")
    snapshots = [{"snapshot_date": raw_date} for raw_date in (day(0), day(1), "tbd")]
    refresh_snapshot_days(raw(spark, "snapshots", *snapshots), str(tmp_path), "a")
    old_files = table.files()
    stale_rows = [
        {**snapshot, "on_hand_qty": 99, "record_updated_at": day(2)}
        for snapshot in snapshots[1:]
    ]
    assert sorted_tuples(
        refresh_snapshot_days(raw(spark, "snapshots", *stale_rows), str(tmp_path), "b")
    ) == [
        (None, 1, 0, 0, True),
        (date(2024, 7, 1), 1, 1, 15, False),
        (date(2024, 7, 2), 1, 1, 15, True),
    ]
    assert [path.split("/")[1] for path in old_files & table.files()] == [
        "snapshot_day=2024-07-01"
    ]
