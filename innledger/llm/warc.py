"""Read and write WARC archives as DataFrames of chunks, so no step buffers a whole record.

Each chunk row has ``record_id``, ``chunk_no`` (zero-based), ``is_last``, the record's ``warc_head``
and ``http_head``, and ``data``, a slice of the payload. Reading adds the running size and digest
``bytes_so_far`` and ``digest_so_far``, which cover the whole payload on the last chunk.

Tasks stream files through Arrow, so archives can be on any filesystem that it supports (a shared
mount, HDFS, S3, GCS or Azure).
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    desc_nulls_last,
    get,
    greatest,
    inline,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.llm.batches import map_batches
from innledger.llm.sieve import BloomFilter, deduplicate_by_key
from innledger.operators.skew import join_aggregate
from innledger.sources import files
from innledger.sources.workspace import materialize

CHUNK_BYTES = 1 << 20
SEGMENT_BYTES = 16 << 20
FILE_BYTES = 1 << 30
PAGE_ID_FIELD = "Page-ID"

# Constants defined by the WARC 1.1 standard and RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_END = b"\r\n\r\n"

_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "warc_head", "http_head", "data"]
_READ_SCHEMA = (
    "chunk_no int, is_last boolean, warc_head string, http_head binary, data binary, "
    "bytes_so_far bigint, digest_so_far string"
)
_SEGMENT_SCHEMA = "file string, offset bigint, length bigint, records bigint"
_BATCH_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.I)
_HTTP_CONTENT_TYPE = re.compile(rb"\ncontent-type:[ \t]*application/http", re.I)


def header(name: str) -> Column:
    """Extract a header field from ``warc_head``, or null if the field is absent."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all("warc_head", lit(pattern)), 0)


def build_page_records(
    pages: DataFrame,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per ``(page_id, url, html)`` row. ``date`` defaults to now.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes a response record, and the others become revisit records with no payload. Only those
    responses are shuffled.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort last.
    Rows that match on all three columns produce a single record. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    row_hash = md5(to_json(struct("page_id", "url", "sha1")))
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "$1-$2-8$3-8$4-$5"
    )
    rows = rows.withColumns(
        {
            "record_id": concat(lit("<urn:uuid:"), uuid, lit(">")),
            "size": F.length("payload"),
        }
    )
    dedup_key = when(col("size") >= min_revisit_bytes, col("sha1"))
    rows = rows.withColumn("content", coalesce(dedup_key, "record_id"))

    metadata = materialize(rows.drop("payload"))
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    groups = metadata.groupBy("content").agg(original, count("*").alias("pages"))
    duplicate_groups = materialize(groups.where(col("pages") > 1).drop("pages"))
    order = [desc_nulls_last("page_id"), desc("record_id")]
    responses = BloomFilter(duplicate_groups.select("content")).treat(
        rows, col("content"), lambda df: deduplicate_by_key(df, col("content"), order)
    )
    duplicates = join_aggregate(metadata, duplicate_groups, ["content"])
    revisits = duplicates.where(
        col("record_id") != col("original.record_id")
    ).distinct()
    records = responses.unionByName(revisits, allowMissingColumns=True)
    return _split_into_chunks(
        _with_headers(records, date or datetime.now(UTC)), chunk_bytes
    )


def _with_headers(records: DataFrame, date: datetime) -> DataFrame:
    warc_date = lit(
        f"{date.astimezone(UTC) if date.tzinfo else date:%Y-%m-%dT%H:%M:%SZ}"
    )
    is_revisit = col("original").isNotNull()
    payload = coalesce("payload", lit(b""))
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = concat(lit(http_prefix), col("size").cast("string"), lit("\r\n\r\n"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _sanitize_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), _encode_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, _sanitize_uri(col("original.url"))
        ),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head).cast("long") + F.length(payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return records.select(
        "record_id",
        concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).alias("warc_head"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def _sanitize_uri(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection. Null becomes ``about:blank``."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def _encode_base32(sha1: Column) -> Column:
    groups = (
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return translate(
        concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_index = greatest(ceil(F.length("payload") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )

    def build_chunk(index: Column) -> Column:
        data = substring("payload", index * chunk_bytes + 1, chunk_bytes).alias("data")
        return struct(
            index.alias("chunk_no"), (index == last_index).alias("is_last"), data
        )

    chunks = inline(transform(sequence(lit(0), last_index), build_chunk))
    return records.select("record_id", "warc_head", "http_head", chunks).select(
        _WRITE_COLUMNS
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    compression_level: int = 3,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Stream chunk rows into ``.warc.gz`` files in a new directory, one gzip member per record.

    A record's chunks must be contiguous and in order, as this module produces them, or the write
    fails. After a shuffle, repartition by ``record_id`` and sort by it and ``chunk_no``.

    Each task attempt writes its own files and lists them as record-aligned segments. Spark commits
    only one attempt's segments to ``manifest``, which drives reads, so executor loss cannot drop
    or duplicate records. Incomplete files keep the ``.open`` suffix.
    """
    output_dir = files.qualify_path(chunks.sparkSession, output_dir)
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _compress_chunks(_iter_rows(batches), compression_level)
        for first in parts:
            segments = _write_file(
                output_dir, chain([first], parts), segment_bytes, file_bytes
            )
            yield pa.record_batch(list(zip(*segments)), schema=schema)

    manifest = map_batches(
        chunks.select(_WRITE_COLUMNS), write_partition, _SEGMENT_SCHEMA
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            columns = batch.slice(start, 256).columns
            yield from zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )


def _compress_chunks(
    chunks: Iterator[tuple], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Validate and gzip each chunk, yielding ``(compressed_bytes, ends_record)``."""
    current_id = None
    expected_chunk_no = 0
    remaining_bytes = 0
    for record_id, chunk_no, is_last, warc_head, http_head, data in chunks:
        if chunk_no != expected_chunk_no or (chunk_no and record_id != current_id):
            raise ValueError(f"Chunk {chunk_no} of {record_id} is out of order")
        if chunk_no == 0:
            current_id = record_id
            compressor = zlib.compressobj(level, wbits=31)
            raw_header = warc_head.encode()
            remaining_bytes = len(raw_header) + int(
                _CONTENT_LENGTH.search(raw_header)[1]
            )
            data = raw_header + http_head + data
        remaining_bytes -= len(data)
        if not is_last:
            expected_chunk_no += 1
            yield compressor.compress(data), False
        elif remaining_bytes:
            raise ValueError(
                f"The chunks of {record_id} do not add up to its Content-Length"
            )
        else:
            expected_chunk_no = 0
            yield compressor.compress(data + _RECORD_END) + compressor.flush(), True
    if expected_chunk_no:
        raise ValueError(f"The last chunk of {current_id} is missing")


def _write_file(
    output_dir: str,
    parts: Iterator[tuple[bytes, bool]],
    segment_bytes: int,
    file_bytes: int,
) -> list[list]:
    """Write whole records until the file reaches ``file_bytes``, and return its segments."""
    filesystem, path = _resolve_filesystem(output_dir)
    filesystem.create_dir(path)
    name = f"{uuid4().hex}.warc.gz"
    segments, start, size, record_count = [], 0, 0, 0
    with filesystem.open_output_stream(
        f"{path}/{name}.open", None, CHUNK_BYTES
    ) as stream:
        for data, ends_record in parts:
            size, record_count = size + stream.write(data), record_count + ends_record
            if ends_record and size >= file_bytes:
                break
            if ends_record and size - start >= segment_bytes:
                segments.append([name, start, size - start, record_count])
                start, record_count = size, 0
    filesystem.move(f"{path}/{name}.open", f"{path}/{name}")
    return (
        segments + [[name, start, size - start, record_count]]
        if record_count
        else segments
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records in a directory as chunks, with running payload sizes and SHA-1 digests.

    Reads are split by segment if there is a manifest, otherwise by ``.warc`` or ``.warc.gz`` file.
    An empty payload produces one empty chunk. Corrupt or truncated records raise an error.
    """
    input_dir = files.qualify_path(spark, input_dir)
    if files.exists(spark, f"{input_dir}/manifest"):
        listing = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{input_dir}/manifest")
        segments = listing.select(
            concat(lit(f"{input_dir}/"), "file"), "offset", "length"
        )
    else:
        listing = spark.read.load(
            input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        )
        segments = listing.select("path", lit(0), "length")
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for segment in _iter_rows(batches):
            for chunk in _read_segment(*segment, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += sum(map(len, chunk[2:5]))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    num_segments, total_bytes = segments.agg(count("*"), F.sum("length")).first()
    num_partitions = min(
        num_segments,
        max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // SEGMENT_BYTES),
    )
    repartitioned = segments.toDF("path", "offset", "length").repartition(
        max(num_partitions, 1)
    )
    chunks = map_batches(repartitioned, read_partition, _READ_SCHEMA)
    return chunks.select(header("WARC-Record-ID").alias("record_id"), "*")


def _read_segment(
    uri: str, offset: int, length: int, chunk_bytes: int
) -> Iterator[tuple]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        raw = file.get_stream(offset, length)
        decompressed = (
            pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
        )
        stream = io.BufferedReader(decompressed, _BUFFER_BYTES)
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(
                    stream, line + _read_header(stream, _MAX_HEADER_BYTES), chunk_bytes
                )
            elif line.strip():
                raise ValueError(
                    f"Expected a WARC record in {uri}, found {line[:40]!r}"
                )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    buffer = bytearray()
    while line := stream.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)


def _read_record(
    stream: BinaryIO, raw_header: bytes, chunk_bytes: int
) -> Iterator[tuple]:
    if not (length_match := _CONTENT_LENGTH.search(raw_header)):
        raise ValueError(f"A WARC record has no Content-Length: {raw_header[:200]!r}")
    content_length = int(length_match[1])
    http_head = (
        _read_header(stream, min(content_length, _MAX_HEADER_BYTES))
        if _HTTP_CONTENT_TYPE.search(raw_header)
        else b""
    )
    size = content_length - len(http_head)
    warc_head = raw_header.decode(errors="replace")
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"A WARC record is cut off: {raw_header[:200]!r}")
        digest.update(data)
        yield chunk_no, end == size, warc_head, http_head, data, end, b32encode(
            digest.digest()
        ).decode()


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read: ``record_id``, ``record_type``, ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``intact``.

    A revisit takes its size, digest and ``refers_to`` (a page id) from the referenced response, or
    null if that is missing. ``intact`` is true when the computed digest matches the declared one.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            header("WARC-Type").alias("record_type"),
            header(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            header("WARC-Target-URI").alias("url"),
            header("WARC-Payload-Digest").alias("declared"),
            header("WARC-Refers-To").alias("original"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = non_revisits.unionByName(
        revisits.join(originals, "original", "left"), True
    )
    digest_matches = col("declared") == concat(lit("sha1:"), "payload_digest")
    return resolved.withColumn("intact", digest_matches).drop("declared", "original")
