"""Test feeds, CSV extracts and stored tables."""

import gzip
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import date_sub, lit

from stockwarden.operators.frames import materialize, temporary_scratch
from stockwarden.plans.options import Options
from stockwarden.session import scratch_dir
from stockwarden.sources.extracts import load_extracts, read_extract, write_extract
from stockwarden.sources.feeds import (
    FeedSchemaError,
    validate_feed_schema,
    feed_columns,
)
from stockwarden.sources.tables import DayFolders, StoredTable, publish_views
from stockwarden.staging.jobs import clean_fx_rates, clean_warehouses
from tests.feeds import field_names, raw
from tests.support import assert_same_rows, interrupted, sorted_tuples

# Synthetic values that CSV readers tend to alter.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " padded\t",
        "007",
        "NULL",
        "null",
        "\\N",
        "#note",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'say ""hi""',
    ],
    *[
        "back\\",
        '\\"',
        "\\\\",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "\r",
        "\n\n",
        "\u2028",
        "\ufeffmark",
    ],
    *["nul\x00byte", "\x00", "中継所 🚚", "x" * 200_000],
]
HEADER = ",".join(feed_columns("fx_rates"))


def test_csv_extract_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        dict.fromkeys(field_names("fx_rates"), text) for text in EDGE_CASE_TEXTS * 2
    ]
    rows.append(dict(zip(field_names("fx_rates"), feed_columns("fx_rates"))))
    source_df = raw(spark, "fx_rates", *rows)
    write_extract(source_df.repartition(3), f"{tmp_path}/csv")
    assert_same_rows(
        read_extract(spark, f"{tmp_path}/csv", "fx_rates"), source_df.fillna("")
    )


def test_gzip_extract_is_smaller_and_matches_uncompressed_csv(spark, tmp_path):
    source_df = raw(
        spark, "sales", *({"order_id": f"SO-{number}"} for number in range(500))
    ).coalesce(1)
    write_extract(source_df, f"{tmp_path}/packed")
    [gzip_file] = tmp_path.glob("packed/part-*")
    csv_bytes = gzip.decompress(gzip_file.read_bytes())
    assert gzip_file.stat().st_size < len(csv_bytes) / 5
    write_extract(source_df, f"{tmp_path}/plain", compression="none")
    assert [file.read_bytes() for file in tmp_path.glob("plain/*.csv")] == [csv_bytes]
    assert_same_rows(
        read_extract(spark, f"{tmp_path}/packed", "sales"), source_df.fillna("")
    )


def test_read_extract_handles_crlf_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        f'\ufeff{HEADER}\r\n1,,"",4, 5 ,6,7,8\r\n'.encode()
    )
    assert sorted_tuples(read_extract(spark, str(tmp_path), "fx_rates")) == [
        ("1", "", "", "4", " 5 ", "6", "7", "8")
    ]


@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace(
            "base_currency_raw,target_currency_raw",
            "target_currency_raw,base_currency_raw",
        )
        + "\n,,,,,,,",
        HEADER.upper() + "\n,,,,,,,",
        HEADER + ",extra\n,,,,,,,,",
        HEADER.removesuffix(",batch_id") + "\n",
        HEADER + "\n1,2,3\n",
    ],
    ids=["swapped", "upper-case", "extra column", "missing column", "short row"],
)
def test_malformed_extract_is_rejected_without_creating_table(spark, tmp_path, content):
    (tmp_path / "fx_rates").mkdir()
    (tmp_path / "fx_rates" / "good.csv").write_text(f"{HEADER}\n1,2,3,4,5,6,7,8\n")
    (tmp_path / "fx_rates" / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        load_extracts(spark, str(tmp_path), f"{tmp_path}/raw", ["fx_rates"])
    assert not StoredTable(spark, f"{tmp_path}/raw", "raw_fx_rates").exists()


def test_reload_overwrites_rows_and_jobs_read_loaded_tables(spark, tmp_path):
    write_extract(
        raw(spark, "fx_rates", {}, {"base_currency": None}), f"{tmp_path}/fx_rates"
    )
    write_extract(raw(spark, "suppliers"), f"{tmp_path}/suppliers")
    for _ in range(2):
        profile = sorted_tuples(
            load_extracts(
                spark, str(tmp_path), f"{tmp_path}/raw", ["fx_rates", "suppliers"]
            )
        )
    assert ("fx_rates", "base_currency_raw", 2, 1, 3) in profile
    assert ("suppliers", "batch_id", 0, 0, 0) in profile
    assert sorted_tuples(clean_fx_rates(spark, f"{tmp_path}/raw"), "base_currency") == [
        ("",),
        ("GBP",),
    ]


def test_blank_warehouse_fields_option_allows_missing_capacity_from_csv(
    spark, tmp_path
):
    write_extract(
        raw(spark, "warehouses", {"capacity_units": None}), f"{tmp_path}/warehouses"
    )
    load_extracts(spark, str(tmp_path), f"{tmp_path}/raw", ["warehouses"])
    with pytest.raises(Exception, match="Unreadable capacity_units"):
        clean_warehouses(spark, f"{tmp_path}/raw").collect()
    lenient_df = clean_warehouses(
        spark, f"{tmp_path}/raw", Options(blank_warehouse_fields=True)
    )
    assert sorted_tuples(lenient_df, "capacity_units", "active_flag") == [(None, True)]


def test_schema_validation_rejects_missing_and_non_string_columns(spark):
    invalid_df = (
        raw(spark, "sales", {}).drop("status_raw").withColumn("order_line_raw", lit(1))
    )
    with pytest.raises(
        FeedSchemaError, match="order_line_raw is int, status_raw is missing"
    ):
        validate_feed_schema(invalid_df, "sales")


def test_interrupted_write_preserves_previous_commit(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/with space/data", "numbers")
    table.replace(spark.range(2), "first/try")
    with interrupted("numbers"):
        table.replace(spark.range(5), "second")
    assert (sorted_tuples(table.read()), table.labels()) == (
        [(0,), (1,)],
        ["first/try"],
    )
    table.replace(spark.range(7, 8), "third")
    assert sorted_tuples(table.read()) == [(7,)]
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_read_uses_latest_commit(spark, tmp_path):
    for version in range(10):
        table = StoredTable(spark, str(tmp_path), "numbers", label_history=False)
        table.replace(spark.range(version, version + 1, numPartitions=1), str(version))
        assert (sorted_tuples(table.read()), table.labels()) == (
            [(version,)],
            [str(version)],
        )


def test_replace_rewrites_only_specified_files(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/with space/data", "numbers")
    table.replace(spark.range(6, numPartitions=3))
    affected_files = table.files_holding(spark.range(2, 3))
    unaffected_files = table.files() - affected_files
    table.replace(spark.range(9, 10), files=affected_files)
    assert sorted_tuples(table.read()) == [(0,), (1,), (4,), (5,), (9,)]
    assert len(unaffected_files) == 2 and unaffected_files < table.files()


def test_catalog_views_reflect_last_published_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "numbers")
    table.replace(spark.range(2))
    (tmp_path / "notes.txt").write_text("not a table")
    assert sorted_tuples(
        publish_views(spark, str(tmp_path), "showroom"), "viewName"
    ) == [("numbers",)]
    table.append(spark.range(5, 6))
    assert spark.newSession().table("showroom.numbers").count() == 2
    publish_views(spark, str(tmp_path), "showroom")
    assert sorted_tuples(spark.newSession().table("showroom.numbers")) == [
        (0,),
        (1,),
        (5,),
    ]


def test_date_partitioned_table_supports_pruning_and_publishing_even_when_empty(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "dated")
    df = spark.range(4).selectExpr(
        "id", "timestamp_seconds(nullif(id, 0) * 86400) AS at"
    )
    table.replace(df.limit(0), by_day=DayFolders("day", "at"))
    publish_views(spark, str(tmp_path), "calendar")
    assert_same_rows(spark.table("calendar.dated"), table.read_since(table.last_day()))
    table.append(df)
    table.replace(
        df.filter("id = 2").selectExpr("9L AS id", "at"),
        files=table.files_of_days(["1970-01-03"]),
    )
    assert sorted_tuples(table.read_since(date_sub(table.last_day(), 1)), "id") == [
        (3,),
        (9,),
    ]
    table.compact()
    publish_views(spark, str(tmp_path), "calendar")
    assert_same_rows(spark.table("calendar.dated"), table.read())


def test_temporary_scratch_deletes_only_files_written_in_its_context(spark):
    retained_df = materialize(spark.range(1), "kept")
    with temporary_scratch(spark):
        temp_files = materialize(retained_df, "inside").inputFiles()
    assert retained_df.count() == 1
    assert temp_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in temp_files
    )


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path), "absent").read()


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_cluster():
    mock_spark = mock.Mock(conf={"spark.checkpoint.dir": "hdfs://shared/"})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert scratch_dir(mock_spark, "links").startswith(
        "hdfs://shared/stockwarden/links-"
    )
    mock_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(mock_spark, "links")
