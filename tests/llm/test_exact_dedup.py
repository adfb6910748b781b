"""Test exact deduplication against reference SQL and hand-computed results."""

from unittest import mock

from pyspark.sql.functions import col, raise_error, when

from stockwarden.llm import exact_dedup, jobs
from stockwarden.llm.exact_dedup import exact_duplicates, text_digest
from stockwarden.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows, sorted_tuples


def test_sample_and_edge_cases_match_reference_sql(
    spark, sample_dir, tmp_path, no_broadcast
):
    long_text = random_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÉCOLE İ Σ ß K",
        long_text + "a",
        long_text.upper() + "A",
        long_text + "b",
    ]
    source_dir = write_tables(
        tmp_path,
        documents=read_rows(sample_dir, "documents") + list(enumerate(texts, -50)),
    )
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, source_dir),
        run_sql(source_dir, EXACT_DUPLICATE_GROUPS_SQL),
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (7, "Ab"),
        (7, "Ab"),
        (None, "aB"),
        (7, "other"),
        (None, "É"),
        (1, "é"),
        (2, None),
        (3, ""),
    ]
    result = exact_duplicates(
        make_df(
            spark, "documents", rows, clashing="keep_id kept count _length _digest _row"
        )
    )
    assert sorted_tuples(result) == [
        *[
            (None, None, 1, True),
            (None, 7, 3, False),
            (1, 1, 1, True),
            (2, 3, 2, False),
            (3, 3, 2, True),
        ],
        *[(7, 7, 1, True), (7, 7, 3, False), (7, 7, 3, True)],
    ]


def test_hashes_full_text_only_when_length_and_prefix_collide(spark):
    rows = enumerate(
        [
            "same start 1",
            "same start 2",
            "same start 2",
            "same start but longer",
            "other start!",
        ]
    )
    guarded_digest = when(col("doc_id") <= 2, text_digest()).otherwise(
        raise_error("hashed in vain")
    )
    with mock.patch.object(exact_dedup, "text_digest", lambda: guarded_digest):
        result = exact_duplicates(
            make_df(spark, "documents", list(rows)), prefix_chars=5
        )
    assert sorted_tuples(result, "doc_id", "keep_id") == [
        (0, 0),
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_FILTER_BLOCKS", 1)
    result = exact_duplicates(
        make_df(
            spark,
            "documents",
            [(doc_id, f"text {doc_id % 200}") for doc_id in range(300)],
        )
    )
    assert sorted_tuples(result, "doc_id", "keep_id") == [
        (doc_id, doc_id + 200 * (doc_id < 100)) for doc_id in range(300)
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_df(spark, "documents", [])).collect() == []
