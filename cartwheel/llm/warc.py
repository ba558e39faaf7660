"""Read and write WARC files (ISO 28500), either uncompressed or with one gzip member per record.

Spark lists the files and distributes them across tasks. Tasks stream them through PyArrow's file systems (local, HDFS,
S3 and GCS), so a whole file is never held in memory.
"""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substr

from cartwheel.functions.columns import total
from cartwheel.functions.times import to_utc
from cartwheel.llm.batches import flat_map_rows
from cartwheel.session import default_settings, materialize, get_shuffle_partitions
from cartwheel.sources.folders import Folder

CHUNK_BYTES = 2**14
BYTES_PER_TASK = 2**30

# Records are written one by one, so large Arrow batches would only make each task allocate large buffers.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}
_MAX_HEADER_BYTES = 2**16
_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_SCHEMA = "file string, offset bigint, length bigint, record_type string, url string, content binary"


class Frame(NamedTuple):
    """A byte range in a file: either a record with lower-cased header names, or corrupt data with no headers."""

    offset: int
    length: int
    headers: dict[str, str] | None


def write_archives(
    pages: DataFrame, folder: str, date: datetime, file_bytes: int = 2**30
) -> DataFrame:
    """Write each page (``url``, ``html``) as a resource record and return the record and byte counts per ``file``.

    Each partition writes files of about ``file_bytes``, named by partition id, so there is no shuffle and a retried
    task overwrites its own files. Every row becomes a record: null HTML is written as empty content and a null URL as
    ``about:blank``. Other columns are not read. Raises ``FileExistsError`` if the folder is not empty.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.create()
    root = target.qualified()
    timestamp = to_utc(date).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            gzip.compress(
                _serialize_record(url.as_py(), html.as_py(), timestamp), 3, mtime=0
            )
            for url, html in rows
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
            )
            num_records = bytes_written = 0
            with create_file(f"{root}/{file_name}") as file:
                for member in chain([first_member], members):
                    num_records, bytes_written = (
                        num_records + 1,
                        bytes_written + file.write(member),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [num_records],
                    "bytes": [bytes_written],
                }
            )

    content = pages.select("url", col("html").cast("binary"))
    with default_settings(pages.sparkSession, _SMALL_BATCH_CONF):
        return materialize(
            content.mapInArrow(
                write_partition, "file string, records bigint, bytes bigint"
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list WARC files by full ``path`` and relative ``file`` name, partitioned for parallel reads."""
    root = Folder(spark, folder).qualified()
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(root)
    num_files, total_bytes = files.agg(count("*"), total("length")).first()
    num_partitions = max(
        1,
        min(num_files, get_shuffle_partitions(spark)),
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    return files.select(
        "path", substr("path", lit(len(root) + 2)).alias("file")
    ).repartitionByRange(num_partitions, "file")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, type, URL and content of every record under a folder. Corrupt ranges have only a location."""

    def read_archive(path: str, file_name: str) -> Iterator[tuple]:
        with open_file(path) as file:
            for offset, length, headers in iter_frames(file, file_name):
                if headers is None:
                    yield file_name, offset, length, None, None, None
                    continue
                raw_bytes = b"".join(read_range(file, offset, length))
                record = (
                    gzip.decompress(raw_bytes)
                    if file_name.endswith(".gz")
                    else raw_bytes
                )
                content = record.partition(_BLANK_LINE)[2][
                    : int(headers["content-length"])
                ]
                yield file_name, offset, length, headers.get("warc-type"), headers.get(
                    "warc-target-uri"
                ), content

    return flat_map_rows(
        list_archives(spark, folder), read_archive, _RECORD_SCHEMA, batch_rows=256
    )


def iter_frames(file: BinaryIO, file_name: str) -> Iterator[Frame]:
    """Yield frames covering every byte of a file exactly once, resuming at the next valid record after corrupt data."""
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if file_name.endswith(".gz")
        else (_read_plain_record, _WARC_MAGIC)
    )
    size = file.seek(0, io.SEEK_END)
    prev_end = 0
    offset = 0
    while offset < size:
        file.seek(offset)
        headers, end = read_record(file, size)
        if headers is None:
            offset = _find_marker(file, magic, offset + 1, size)
            continue
        if prev_end < offset:
            yield Frame(prev_end, offset - prev_end, None)
        yield Frame(offset, end - offset, headers)
        prev_end = offset = end
    if prev_end < size:
        yield Frame(prev_end, size - prev_end, None)


def read_range(file: BinaryIO, offset: int, length: int) -> Iterator[bytes]:
    file.seek(offset)
    for bytes_read in range(0, length, CHUNK_BYTES):
        yield file.read(min(CHUNK_BYTES, length - bytes_read))


def open_file(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 2**20)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Open a hidden, uniquely named temporary file and rename it to ``path`` once the write completes."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _serialize_record(url: str | None, html: bytes | None, timestamp: str) -> bytes:
    url, content = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="), html or b""
    digest = hashlib.sha256(content).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {timestamp} {digest}').urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header_block = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_block.encode() + _BLANK_LINE + content + _BLANK_LINE


def _parse_headers(head: bytes) -> dict[str, str] | None:
    """Parse the headers at the start of a record. Return None if they are malformed or lack a valid Content-Length."""
    header_block, separator, _ = head.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    return (
        headers
        if separator
        and head.startswith(_WARC_MAGIC)
        and length.isdecimal()
        and len(length) < 20
        else None
    )


def _read_plain_record(file: BinaryIO, size: int) -> tuple[dict[str, str] | None, int]:
    offset = file.tell()
    head = file.read(_MAX_HEADER_BYTES)
    if (headers := _parse_headers(head)) is None:
        return None, offset
    end = (
        offset
        + head.index(_BLANK_LINE)
        + int(headers["content-length"])
        + 2 * len(_BLANK_LINE)
    )
    is_terminated = (
        end <= size
        and next(read_range(file, end - len(_BLANK_LINE), len(_BLANK_LINE)))
        == _BLANK_LINE
    )
    return headers if is_terminated else None, end


def _read_gzip_record(file: BinaryIO, size: int) -> tuple[dict[str, str] | None, int]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    try:
        while not decompressor.eof and file.tell() < size:
            head += decompressor.decompress(file.read(CHUNK_BYTES))[
                : _MAX_HEADER_BYTES - len(head)
            ]
    except zlib.error:
        return None, file.tell()
    return _parse_headers(head) if decompressor.eof else None, file.tell() - len(
        decompressor.unused_data
    )


def _find_marker(file: BinaryIO, marker: bytes, offset: int, size: int) -> int:
    """Return the position of the first ``marker`` at or after ``offset``, or the file size if there is none."""
    for start in range(offset, size, CHUNK_BYTES):
        file.seek(start)
        if (index := file.read(CHUNK_BYTES + len(marker) - 1).find(marker)) >= 0:
            return start + index
    return size
