"""Executor-side I/O for WARC files on shared storage."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

from stockwarden.llm.warc_records import build_compressed_record, record_id

_BUFFER_BYTES = 1 << 20
_WARCINFO_BLOCK = b"software: stockwarden\r\nformat: WARC File Format 1.1\r\n"


class ArchiveFile(NamedTuple):
    """Manifest entry for one file. The ``records`` count excludes the leading ``warcinfo`` record."""

    name: str
    records: int
    size: int
    sha1: str


def write_shard(
    archive_dir: str, shard: int, records: Iterator[bytes], max_bytes: int, date: str
) -> Iterator[ArchiveFile]:
    """Write compressed records to files of at most ``max_bytes``; an oversized record gets its own file.

    Each file is written to a temporary path and then renamed with its digest as a suffix. Failed tasks
    therefore leave no partial files at a final path, and retries are idempotent.
    """
    filesystem, root = _resolve_filesystem(archive_dir)
    filesystem.create_dir(f"{root}/_temporary")
    record = next(records, None)
    for file_index in count():
        if record is None:
            return
        stem = f"part-{shard:05d}-{file_index:05d}"
        temp_path = f"{root}/_temporary/{uuid.uuid4().hex}"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(stem, hashlib.sha1(record).hexdigest()),
        }
        warcinfo = build_compressed_record(
            {**fields, "WARC-Date": date, "Content-Type": "application/warc-fields"},
            _WARCINFO_BLOCK,
        )
        digest = hashlib.sha1(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                not record_count or size + len(record) <= max_bytes
            ):
                stream.write(record)
                digest.update(record)
                size, record_count = size + len(record), record_count + 1
                record = next(records, None)
        name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        if filesystem.get_file_info(f"{root}/{name}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{name}")
        yield ArchiveFile(name, record_count, size, digest.hexdigest())


def open_archive(archive_dir: str, name: str) -> BinaryIO:
    """Open an archive file as a decompressed binary stream."""
    filesystem, root = _resolve_filesystem(archive_dir)
    return io.BufferedReader(
        filesystem.open_input_stream(f"{root}/{name}", compression="gzip"),
        _BUFFER_BYTES,
    )


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path, escaping it and mapping s3a/s3n to s3."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path.rstrip("/")), safe=":/@")
    )
