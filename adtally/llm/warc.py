"""Read and write WARC 1.1 files, with payload deduplication."""

import gzip
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from adtally.llm.archive_files import (
    MAX_LINE_BYTES,
    digest,
    header_field,
    parse_archives,
    read_block,
    split_http,
)
from adtally.llm.workers import prepare_workers
from adtally.operators.skew import Lookup
from adtally.session import materialize

RECORD_COLUMNS = (
    "record_id string, record_type string, date timestamp, url string, ip string, info_id string,"
    " content_type string, http_head binary, payload binary, payload_digest string"
)
# The HTTP response content type and the identical-payload revisit profile, as defined by the WARC standard.
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Each file is read in full by a single task, so cap its record count: about 100 MB of compressed web pages.
RECORDS_PER_FILE = 5000

_CONTENT_LENGTH_PATTERN = re.compile(rb"\n(?i:content-length):[ \t]*(\d{1,18})\s")
_BLOCK_DIGEST_PATTERN = re.compile(
    rb"\n(?i:warc-block-digest):[ \t]*sha1:([A-Z2-7]{32})\s"
)
_MEMBER_BYTES = 2**24 - 1


def mark_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Convert responses with duplicate payloads of at least ``min_bytes`` to "revisit" records with empty payloads.

    The response with the highest ``precedence`` (by default the earliest) is kept, with ties broken by highest id.
    Revisits reference it in ``refers_to``, ``refers_to_url`` and ``refers_to_date``. Duplicates are found by shuffling
    digests rather than payloads, and are aggregated before the shuffle, so frequent payloads do not cause skew.
    """
    is_eligible = (col("record_type") == "response") & (
        octet_length("payload") >= min_bytes
    )
    rank = -unix_micros("date") if precedence is None else precedence
    first = F.max(struct(rank.alias("rank"), "record_id", "url", "date"))
    digests = (
        records.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(first.alias("first"), count("*").alias("count"))
    )
    duplicates = Lookup(digests.filter("count > 1").drop("count"), ["payload_digest"])
    is_revisit = is_eligible & (col("first.record_id") != col("record_id"))
    updates = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        "refers_to": when(is_revisit, col("first.record_id")),
        "refers_to_url": when(is_revisit, col("first.url")),
        "refers_to_date": when(is_revisit, col("first.date")),
    }
    return (
        duplicates.join(records.drop("first"), "left")
        .withColumns(updates)
        .drop("first")
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 1,
    file_records: int = RECORDS_PER_FILE,
) -> None:
    """Write :func:`mark_revisits` output to a new directory as gzip members, up to ``file_records`` records per file.

    Uses Spark's text writer, so any supported file system works and retried tasks leave no partial output.
    That writer always appends a line separator to each row. A gzip member of under 16 MiB ends in a zero byte, so that
    byte is stripped from each row and used as the separator. The files are standard .warc.gz except for their names.
    """
    prepare_workers()

    def gzip_record(header: bytes, block: bytes) -> bytes:
        header_suffix = f"\r\nWARC-Block-Digest: sha1:{digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
        record = memoryview(
            b"".join([header, header_suffix.encode(), block, b"\r\n\r\n"])
        )
        chunks = (
            record[offset : offset + _MEMBER_BYTES]
            for offset in range(0, len(record), _MEMBER_BYTES)
        )
        return b"".join(
            gzip.compress(chunk, compression_level, mtime=0) for chunk in chunks
        )

    @arrow_udf("binary")
    def gzip_batch(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        return pa.array(
            [
                row[:-1]
                for row in map(gzip_record, headers.to_pylist(), blocks.to_pylist())
            ],
            pa.binary(),
        )

    block = concat(coalesce("http_head", lit(b"")), coalesce("payload", lit(b"")))
    rows = records.select(
        gzip_batch(_build_header().cast("binary"), block).cast("string")
    )
    rows.write.option("maxRecordsPerFile", file_records).text(path, lineSep="\0")


def _build_header() -> Column:
    def format_field(name: str, value: Column | str, template: str = "%s") -> Column:
        prefix, _, suffix = template.partition("%s")
        return concat(
            lit(f"{name}: {prefix}"), regexp_replace(value, r"[\r\n]", " "), lit(suffix)
        )

    def format_utc(column: str) -> Column:
        utc_time = timestamp_add(
            "MICROSECOND", unix_micros(column), lit("1970-01-01").cast("timestamp_ntz")
        )
        return concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))

    return concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        format_field("WARC-Type", "record_type"),
        format_field("WARC-Record-ID", "record_id", "<%s>"),
        format_field("WARC-Date", format_utc("date")),
        format_field("WARC-Target-URI", replace("url", lit(" "), lit("%20"))),
        format_field("WARC-IP-Address", "ip"),
        format_field("WARC-Warcinfo-ID", "info_id", "<%s>"),
        format_field(
            "WARC-Profile",
            when(col("record_type") == "revisit", IDENTICAL_PAYLOAD_PROFILE),
        ),
        format_field("WARC-Refers-To", "refers_to", "<%s>"),
        format_field(
            "WARC-Refers-To-Target-URI", replace("refers_to_url", lit(" "), lit("%20"))
        ),
        format_field("WARC-Refers-To-Date", format_utc("refers_to_date")),
        format_field(
            "WARC-Payload-Digest",
            when(col("record_type") != "warcinfo", col("payload_digest")),
            "sha1:%s",
        ),
        format_field("Content-Type", "content_type"),
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files (path, content) into records, with ``refers_to`` and a ``problem`` that is null if valid.

    ``payload_digest`` is computed from the payload. Revisits have no payload, so their declared digest is used.
    Possible ``problem`` values are "bad_header", "cut_off", "bad_digest" and "broken_compression".
    """

    def get_field(name: str) -> Column:
        return btrim(header_field("header", name), lit("<>"))

    records = parse_archives(
        archives,
        _parse_warc,
        "header binary, http_head binary, payload binary, computed string",
    )
    declared = substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    return records.select(
        "archive",
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("record_type"),
        get_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-IP-Address").alias("ip"),
        get_field("WARC-Warcinfo-ID").alias("info_id"),
        get_field("Content-Type").alias("content_type"),
        "http_head",
        "payload",
        when(get_field("WARC-Type") == "revisit", declared)
        .otherwise(col("computed"))
        .alias("payload_digest"),
        get_field("WARC-Refers-To").alias("refers_to"),
        "problem",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct: the referenced row for a revisit (null if missing), or the row itself otherwise.

    Select the required columns before calling this. They must include ``record_id`` and ``refers_to``.
    """
    records = materialize(records.drop("original"))
    row = struct(*records.columns)
    ref_ids = Lookup(records.select("refers_to").dropna().distinct(), ["refers_to"])
    originals = ref_ids.join(
        records.select(col("record_id").alias("refers_to"), row.alias("original")),
        "left_semi",
    )
    joined = Lookup(originals.dropDuplicates(["refers_to"]), ["refers_to"]).join(
        records, "left"
    )
    return joined.withColumn(
        "original", when(isnull("refers_to"), row).otherwise(col("original"))
    )


def _parse_warc(_: str, stream: BinaryIO) -> Iterator[dict[str, Any]]:
    resyncing = False
    while header := stream.readline(MAX_LINE_BYTES):
        if header.isspace():
            continue
        length_match = None
        if header.startswith(b"WARC/"):
            while (
                len(header) < MAX_LINE_BYTES
                and (line := stream.readline(MAX_LINE_BYTES)).strip()
            ):
                header += line
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match:
            if not resyncing:
                yield {"problem": "bad_header"}
            resyncing = True
            continue
        block = read_block(stream, int(length_match[1]))
        resyncing = False
        if block is None:
            yield {"header": header, "problem": "cut_off"}
            return
        digest_match = _BLOCK_DIGEST_PATTERN.search(header)
        http_head, payload = split_http(block)
        yield {
            "header": header,
            "http_head": http_head,
            "payload": payload,
            "computed": digest(payload),
            "problem": (
                "bad_digest"
                if digest_match and digest_match[1].decode() != digest(block)
                else None
            ),
        }
