"""Write WARC archives, index them for random access, and read them in parallel.

A ``.warc.gz`` compressed as a single stream is not splittable, so one task must read it sequentially.
:func:`normalise_archives` decompresses such a file once, rewrites each record as a separate gzip
member and lists the members in a sidecar index. Any task can then seek to any record.

Executors access files through PyArrow. Files are written under a temporary name and renamed once
complete, and a retried task overwrites its earlier output.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small, stored, text_bytes
from tillhouse.llm.tasks import map_rows
from tillhouse.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    encode_record,
    payload,
    read_block,
    read_header,
)
from tillhouse.storage.files import Files, escape_glob_path

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORDS_SCHEMA = (
    "record_type string, record_id string, refers_to_record string, page_id bigint, url string, payload binary, "
    "file string, offset bigint"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BUFFER_BYTES = 1 << 20
_READ_RANGE_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return each file's ``path``.

    Each file is a single gzip stream capped at roughly ``file_bytes``. The payload is the UTF-8 encoded
    HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    rows with the smallest ID become response records and the rest become revisit records, with null IDs
    sorting last. URLs are percent-encoded, and a null URL is written as ``about:blank``. Other columns
    are ignored, and empty input produces no files.
    """
    folder = _create_folder(pages.sparkSession, folder)
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        text_bytes("url").alias("url"),
        text_bytes("html").alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    by_digest = hashed_df.filter(F.length("body") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    captures_df = hashed_df.join(
        broadcast_if_small(stored(duplicates_df), 128), "digest", "left"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(captures):
        partition_id = TaskContext.get().partitionId()
        records = (_encode_capture_record(*capture, date) for capture in captures)
        for file_index, first_record in zip(count(), records):
            path = f"{folder}/pages-{partition_id:05d}-{file_index:03d}.warc.gz"
            with (
                _atomic_write(path) as file,
                gzip.GzipFile("", "wb", zlib.Z_BEST_SPEED, file, mtime=0) as stream,
            ):
                for record in chain([first_record], records):
                    stream.write(record)
                    if file.tell() >= file_bytes:
                        break
            yield (path,)

    return stored(
        map_rows(
            captures_df.select("page_id", "url", "body", "digest", "first_id"),
            write_partition,
            "path string",
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc.gz`` file under a folder without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return reader.load(escape_glob_path(folder)).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each ``path`` into ``folder`` with one gzip member per record and a sidecar index.

    Returns ``source``, the new ``path``, ``n_records`` and ``damage``. Sources may be single- or multi-member
    gzip files and are not modified. Headers and blocks are copied byte for byte. For a corrupt source, the
    records before the corruption are kept and ``damage`` holds the error message; otherwise it is null.
    Null paths are skipped and duplicate paths are processed once. Memory use doesn't grow with files or records.
    """
    spark = archives.sparkSession
    folder = _create_folder(spark, folder)
    paths_df = archives.select("path").dropna()

    def normalise_partition(sources):
        for (source,) in sources:
            # Prefix a hash of the path, since sources in different folders may share a file name.
            name = (
                f"{uuid5(NAMESPACE_URL, source).hex[:12]}-{source.rsplit('/', 1)[-1]}"
            )
            yield source, f"{folder}/{name}", *_normalise_archive(
                source, folder, name, compression_level
            )

    # Gzip streams aren't splittable, so use one task per file.
    partitioned_df = paths_df.distinct().repartitionByRange(
        max(paths_df.count(), 1), "path"
    )
    return stored(
        map_rows(
            partitioned_df,
            normalise_partition,
            "source string, path string, n_records bigint, damage string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``file``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(escape_glob_path(folder))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by any subset of :func:`read_index` rows. Large files are split across tasks.

    A revisit record has an empty ``payload``; its ``refers_to_record`` identifies the response that contains it.
    """
    folder = Files(index.sparkSession, folder).qualified(folder)

    def read_partition(entries):
        for name, members in groupby(entries, itemgetter(0)):
            with _open_input(f"{folder}/{name}") as file:
                for _, offset, length in members:
                    file.seek(offset)
                    yield *_decode_member(file.read(length)), name, offset

    ranges_df = index.select("file", "offset", "length").repartition(
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "file",
        F.expr(f"offset div {_READ_RANGE_BYTES}"),
    )
    return map_rows(
        ranges_df.sortWithinPartitions("file", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_capture_record(
    page_id: int | None,
    url: bytes,
    body: bytes,
    digest: str,
    first_id: int | None,
    date: str,
) -> bytes:
    is_revisit = first_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(first_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADERS % len(body) + (b"" if is_revisit else body)
    )


def _decode_member(member: bytes) -> tuple:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    header = read_header(stream)
    get_field = header.fields.get
    page_id = int(get_field("page-id")) if get_field("page-id") else None
    body = payload(header, b"".join(read_block(stream, header)))
    return (
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-refers-to"),
        page_id,
        get_field("warc-target-uri"),
        body,
    )


def _normalise_archive(
    source: str, folder: str, name: str, compression_level: int
) -> tuple[int, str | None]:
    """Rewrite and index one archive. The index is committed last, so it never references a missing file."""
    record_count = 0
    with (
        _atomic_write(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{folder}/{name}") as target,
        _open_input(source) as file,
        gzip.GzipFile(fileobj=file) as stream,
    ):
        try:
            while header := read_header(stream):
                offset, get_field = target.tell(), header.fields.get
                _write_member(
                    chain([header.raw], read_block(stream, header), [RECORD_END]),
                    target,
                    compression_level,
                )
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": target.tell() - offset,
                }
                metadata = {
                    "record_type": get_field("warc-type"),
                    "record_id": get_field("warc-record-id"),
                }
                index.write(
                    json.dumps(
                        entry | metadata | {"url": get_field("warc-target-uri")}
                    ).encode()
                    + b"\n"
                )
                record_count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return record_count, str(error)
    return record_count, None


def _write_member(
    chunks: Iterator[bytes], target: BinaryIO, compression_level: int
) -> None:
    """Write chunks as one gzip member. A read failure leaves at most a partial, unindexed member at the end of the file."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    buffer = bytearray()
    for chunk in chunks:
        buffer += compressor.compress(chunk)
        if len(buffer) >= 16 * _BUFFER_BYTES:
            target.write(buffer)
            buffer.clear()
    target.write(buffer + compressor.flush())


def _create_folder(spark: SparkSession, folder: str) -> str:
    files = Files(spark, folder)
    files.make_folder(folder)
    return files.qualified(folder)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), ":/@"))


def _open_input(path: str) -> BinaryIO:
    filesystem, resolved_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(resolved_path), _BUFFER_BYTES)


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rsplit('/', 1)[0]}/.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, resolved_path)
