"""Test WARC archive round trips, file layout, deterministic output and corruption detection. All pages are synthetic."""

import gzip
import hashlib
import io
import zlib
from unittest import mock

import pytest

from stockwarden.llm import jobs
from stockwarden.llm.statements import ARCHIVED_PAGES_SQL
from stockwarden.llm.warc import MANIFEST_FILE, read_archive, write_archive
from stockwarden.llm.warc_files import write_shard
from stockwarden.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    parse_records,
)
from stockwarden.sources.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows, sorted_tuples

PAGES = [
    (
        n,
        f"http://site{n % 2 and n % 7}.example/",
        f"<p>{random_text(n)}\r\n\r\nWARC/1.1</p>",
    )
    for n in range(300)
]
LAYOUT = {"shards": 3, "max_file_bytes": 30_000}


def test_archived_pages_match_sql_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path, no_broadcast
):
    long_text = random_text(1, 30)
    edge_cases = [
        (-n, f"http://a/{n}", html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999, long_text] * 2, 1
        )
    ]
    edge_cases += [
        (None, None, long_text),
        (10**9, "http://a/\r\nWARC-Type: x", long_text),
        *[(10**9 + 1, "", long_text * 900)] * 3,
    ]
    data_dir = write_tables(tmp_path, pages=read_rows(sample_dir, "pages") + edge_cases)
    assert_same_rows(
        jobs.archived_pages(spark, data_dir), run_sql(data_dir, ARCHIVED_PAGES_SQL)
    )


def test_archive_round_trips_with_sorted_balanced_shards_and_size_based_rollover(
    spark, tmp_path
):
    archive_dir = tmp_path / "with space"
    manifest = write_archive(
        make_df(spark, "pages", PAGES, clashing="shard digest original"),
        str(archive_dir),
        **LAYOUT,
    )
    sort_keys, records_per_shard = [], [0, 0, 0]
    for file in manifest:
        content = (archive_dir / file.name).read_bytes()
        assert (
            len(content) == file.size <= 30_000
            and hashlib.sha1(content).hexdigest() == file.sha1
        )
        assert zlib.decompressobj(31).decompress(content).count(b"WARC-Type") == 1
        warcinfo, *page_headers = (
            headers
            for headers, _ in parse_records(io.BytesIO(gzip.decompress(content)))
        )
        assert warcinfo["WARC-Type"] == "warcinfo" and len(page_headers) == file.records
        sort_keys += [
            (headers["WARC-Target-URI"], int(headers["WARC-Page-ID"]))
            for headers in page_headers
        ]
        records_per_shard[int(file.name.split("-")[1])] += file.records
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in PAGES)
    assert len(manifest) > 3 and max(records_per_shard) < 140
    actual = sorted_tuples(
        read_archive(spark, str(archive_dir)), "page_id", "url", "payload"
    )
    assert actual == [(page_id, url, html.encode()) for page_id, url, html in PAGES]

    (archive_dir / manifest[0].name).write_bytes(
        build_compressed_record({"WARC-Type": "warcinfo"}, b"")
    )
    with pytest.raises(Exception, match="0 records instead of"):
        read_archive(spark, str(archive_dir)).count()


def test_shard_count_scales_with_data_size_when_all_pages_share_a_url(spark, tmp_path):
    pages_df = make_df(
        spark,
        "pages",
        [(page_id, "http://one.example/", html) for page_id, _, html in PAGES],
    )
    manifest = write_archive(pages_df, str(tmp_path), shards=2, shard_bytes=60_000)
    uncompressed_sizes = [
        len(gzip.decompress((tmp_path / file.name).read_bytes())) for file in manifest
    ]
    assert len(manifest) >= 6 and max(uncompressed_sizes) < 2 * 60_000
    assert sorted_tuples(read_archive(spark, str(tmp_path)), "page_id") == [
        (page_id,) for page_id, _, _ in PAGES
    ]


def test_interrupted_write_is_not_committed_and_retry_with_reordered_rows_is_byte_identical(
    spark, tmp_path
):
    with mock.patch.object(
        Folder, "create_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        write_archive(make_df(spark, "pages", PAGES), str(tmp_path), **LAYOUT)
    first_run_files = {path.name: path.read_bytes() for path in tmp_path.glob("*.gz")}
    assert first_run_files and not (tmp_path / MANIFEST_FILE).exists()
    manifest = write_archive(
        make_df(spark, "pages", PAGES[::-1]).repartition(3), str(tmp_path), **LAYOUT
    )
    assert {
        file.name: (tmp_path / file.name).read_bytes() for file in manifest
    } == first_run_files
    assert not list((tmp_path / "_temporary").iterdir())
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, "pages", []), str(tmp_path))


def test_failed_task_does_not_commit_partial_file(tmp_path):
    def yield_record_then_fail():
        yield build_compressed_record({}, b"block")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(
            write_shard(
                f"file:{tmp_path}",
                0,
                yield_record_then_fail(),
                10**6,
                "2024-07-01T00:00:00Z",
            )
        )
    assert not list(tmp_path.glob("*.gz"))


def test_rejects_corrupted_or_truncated_records():
    record = gzip.decompress(
        build_compressed_record({"WARC-Type": "resource"}, b"payload")
    )
    # Synthetic corruptions: modified payload, truncated record and leading garbage.
    for corrupted_record in (
        record.replace(b"payload", b"paylOad"),
        record[:-5],
        b"junk\r\n" + record,
    ):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupted_record)))


def test_handles_empty_input(spark, tmp_path):
    assert jobs.archived_pages(spark, write_tables(tmp_path)).collect() == []
