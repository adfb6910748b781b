"""Read and write sorted, sharded WARC archives.

The same pages and parameters produce byte-identical files regardless of input partitioning. Payloads are
shuffled once, range-partitioned by URL and page ID. Writing the manifest commits the archive.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    isnull,
    length,
    lit,
    pmod,
    sha1,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwarden.llm import warc_records as records
from stockwarden.llm.warc_files import ArchiveFile, open_archive, write_shard
from stockwarden.operators.frames import materialize
from stockwarden.operators.joins import lookup_join
from stockwarden.operators.ranges import with_row_numbers
from stockwarden.sources.files import Folder

MANIFEST_FILE = "manifest.json"

_SORT_KEY = ("url", "page_id")
_RECORD_KEY = (*_SORT_KEY, "digest")
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 8 << 20
_ROWS_PER_CONVERSION = 500
# Approximate header size per record.
_HEADER_BYTES = 512

_RECORD_SCHEMA = """file string, record_id string, record_type string, page_id bigint, url string,
    refers_to string, payload_digest string, payload binary"""


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = 1 << 30,
) -> list[ArchiveFile]:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID is
    written as a response, and all others, including duplicates of that row, as revisits. A null ID sorts
    first and is omitted from the record, a null or empty URL becomes ``about:blank``, and null HTML becomes
    an empty payload. Other columns are ignored. Empty input produces an empty manifest.

    ``shards`` is the minimum number of range partitions and write tasks, and defaults to the session's shuffle
    partition count. It is increased if the average uncompressed shard would exceed ``shard_bytes``.
    Executors write through Arrow filesystems. An interrupted run can be retried in the same directory; a
    committed archive is never overwritten.
    """
    spark = pages.sparkSession
    target = Folder(spark, archive_dir)
    if target.has(MANIFEST_FILE):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    location = target.full_path()
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "url",
        col("page_id").cast("long"),
        sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    metadata = materialize(
        rows.select(*_RECORD_KEY, length("payload").alias("size")), "page_digests"
    )
    total_bytes = metadata.agg(F.sum(_estimate_record_bytes())).first()[0] or 0
    shards = max(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / shard_bytes),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(_iter_row_dicts(batches), itemgetter("shard")):
            for file in write_shard(
                location,
                shard,
                _iter_page_records(shard_rows, date),
                max_file_bytes,
                date,
            ):
                yield pa.RecordBatch.from_pylist([file._asdict()])

    # Union in marker rows for duplicates and sort them before their pages; a join would shuffle the payloads again.
    combined = rows.unionByName(
        _find_revisit_originals(metadata, min_revisit_bytes), allowMissingColumns=True
    )
    partitioned = combined.withColumn(
        "shard", _shard_id(_compute_shard_boundaries(metadata, total_bytes, shards))
    ).repartitionById(shards, "shard")
    ordered = partitioned.sortWithinPartitions(
        "shard", *_RECORD_KEY, isnull("original")
    )
    written_files = ordered.mapInArrow(
        write_partition, "name string, records bigint, size bigint, sha1 string"
    )
    manifest = sorted(ArchiveFile(*file) for file in written_files.collect())
    target.create_text(
        MANIFEST_FILE, json.dumps([file._asdict() for file in manifest], indent=1)
    )
    return manifest


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read response and revisit records from the files in the manifest, streaming each file in its own task.

    A revisit has a null ``payload``, and ``refers_to`` holds the ``record_id`` of its response. The job
    fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    source = Folder(spark, archive_dir)
    location = source.full_path()
    manifest = [
        ArchiveFile(**file) for file in json.loads(source.read_text(MANIFEST_FILE))
    ]
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_row in _iter_row_dicts(batches):
            rows, buffered_bytes = [], 0
            for row in _read_page_records(location, manifest[index_row["id"]]):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.range(len(manifest), numPartitions=max(len(manifest), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _find_revisit_originals(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each page with a large duplicate payload to the key of the ``original`` that is stored in full."""
    candidates = metadata.where(col("size") >= min_revisit_bytes).select(*_RECORD_KEY)
    groups = candidates.groupBy("digest").agg(
        expr("max(struct(page_id, url)) AS original"), count("*").alias("pages")
    )
    return lookup_join(
        candidates, groups.where("pages > 1").drop("pages"), ["digest"]
    ).where("original IS NOT NULL")


def _estimate_record_bytes() -> Column:
    return col("size") + _HEADER_BYTES


def _compute_shard_boundaries(
    metadata: DataFrame, total_bytes: int, shards: int
) -> list[dict]:
    """Return the lower bound (URL and page ID) of each shard after the first, roughly balancing bytes per shard.

    Spark's range partitioning resamples on every run, so pages are instead sampled deterministically by hash,
    weighted by size. The sample is sorted on the executors, and only the boundaries are collected.
    """
    stride = 1 + total_bytes // (shards * _SAMPLES_PER_SHARD)
    sampled_pages = metadata.where(
        pmod(xxhash64(*_RECORD_KEY), lit(stride)) < _estimate_record_bytes()
    )
    sampled_keys = with_row_numbers(
        sampled_pages.select(*_SORT_KEY).distinct(), _SORT_KEY, "line"
    )
    by_shard = sampled_keys.groupBy(
        expr(f"(line - 1) * {shards} DIV {max(sampled_keys.count(), 1)} AS shard")
    )
    lower_bounds = by_shard.agg(F.min(struct(*_SORT_KEY))).where("shard > 0").collect()
    return [bound.asDict() for _, bound in sorted(lower_bounds)]


def _shard_id(boundaries: list[dict]) -> Column:
    """Compute each row's shard ID by binary search over the shard boundaries."""
    lower_bounds = from_json(
        lit(json.dumps(boundaries)), "array<struct<url: string, page_id: bigint>>"
    )
    steps = [
        1 << power for power in reversed(range((len(boundaries) + 1).bit_length()))
    ]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step - 1) <= struct(*_SORT_KEY), index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CONVERSION):
            yield from batch.slice(offset, _ROWS_PER_CONVERSION).to_pylist()


def _iter_page_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield one compressed record per page. Rows must be sorted, with any ``original`` marker before its page."""
    for (url, page_id, digest), group in groupby(rows, itemgetter(*_RECORD_KEY)):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            fields = {
                "WARC-Type": records.RESPONSE,
                "WARC-Record-ID": records.record_id(url, page_id, digest, occurrence),
                "WARC-Date": date,
                "WARC-Target-URI": records.encode_target_uri(url),
                records.PAGE_ID: page_id,
                "WARC-Payload-Digest": records.format_digest(bytes.fromhex(digest)),
                "Content-Type": "application/http; msgtype=response",
            }
            block = records.build_http_headers(len(row["payload"]))
            original_id = original and records.record_id(
                original["url"], original["page_id"], digest, 0
            )
            if original_id in (None, fields["WARC-Record-ID"]):
                block += row["payload"]
            else:
                fields |= {
                    "WARC-Type": records.REVISIT,
                    "WARC-Profile": records.REVISIT_PROFILE,
                    "WARC-Refers-To": original_id,
                    "WARC-Refers-To-Target-URI": records.encode_target_uri(
                        original["url"]
                    ),
                    "WARC-Refers-To-Date": date,
                }
            yield records.build_compressed_record(fields, block)
            occurrence += 1


def _read_page_records(archive_dir: str, file: ArchiveFile) -> Iterator[dict]:
    record_count = 0
    with open_archive(archive_dir, file.name) as stream:
        for fields, block in records.parse_records(stream):
            if fields["WARC-Type"] not in (records.RESPONSE, records.REVISIT):
                continue
            digest = fields["WARC-Payload-Digest"]
            payload = (
                records.extract_http_payload(block)
                if fields["WARC-Type"] == records.RESPONSE
                else None
            )
            if (
                payload is not None
                and records.format_digest(hashlib.sha1(payload).digest()) != digest
            ):
                raise records.CorruptArchiveError(
                    f"The payload of {fields['WARC-Record-ID']} does not match its digest"
                )
            record_count += 1
            yield {
                "file": file.name,
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "page_id": (
                    int(fields[records.PAGE_ID]) if records.PAGE_ID in fields else None
                ),
                "url": fields["WARC-Target-URI"],
                "refers_to": fields.get("WARC-Refers-To"),
                "payload_digest": digest,
                "payload": payload,
            }
    if record_count != file.records:
        raise records.CorruptArchiveError(
            f"{file.name} has {record_count} records instead of {file.records}"
        )
