"""Shared helpers for ARC and WARC files, which both hold length-prefixed records and may be gzipped."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, nullif, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.llm.workers import prepare_workers

MAX_LINE_BYTES = 2**24

# Parses one archive into rows, given its name and uncompressed byte stream.
Parser = Callable[[str, BinaryIO], Iterator[dict[str, Any]]]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES, _BYTES_PER_ROW = 4 * 2**20, 512
_READ_BYTES, _BUFFER_BYTES = 2**24, 2**17


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files as (path, content) rows. Archives are not splittable, so each is one unit of work."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archives(archives: DataFrame, parser: Parser, columns_ddl: str) -> DataFrame:
    """Parse archives (path, content) into records, with ``archive`` before the given columns and ``problem`` after.

    Each file is decompressed as a stream, without being copied. Corrupt data never fails the job: it produces a row
    with the error in ``problem``. Null or empty content produces no rows, and an archive listed twice is read twice.
    """
    prepare_workers()
    schema = StructType.fromDDL(f"archive string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def iter_records(name: str, content: pa.Buffer | bytes) -> Iterator[dict[str, Any]]:
        stream = io.BufferedReader(pa.BufferReader(content), _BUFFER_BYTES)
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            yield from parser(name, stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "broken_compression"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for row in iter_records(name, content.as_buffer() or b""):
                    rows.append(row | {"archive": name})
                    buffered_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives.select("path", "content").mapInArrow(parse_batches, schema)


def read_block(stream: BinaryIO, length: int) -> bytes | None:
    """Read ``length`` bytes, or return None if truncated. Reads in chunks so a corrupt length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers, including the blank line, and payload. Other content is all payload."""
    separator = _BLANK_LINE.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def header_field(headers: Column | str, name: str) -> Column:
    """Extract the value of a "Name: value" line from HTTP or WARC headers, or null if missing or empty."""
    text = make_valid_utf8(
        (col(headers) if isinstance(headers, str) else headers).cast("string")
    )
    return nullif(
        regexp_extract(text, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1), lit("")
    )
