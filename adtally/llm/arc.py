"""Convert legacy ARC web archives (version 1 or 2) to WARC."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnull

from adtally.llm import warc
from adtally.llm.archive_files import (
    MAX_LINE_BYTES,
    digest,
    parse_archives,
    read_block,
    split_http,
)

# Record header patterns for each ARC version. Old crawlers wrote spaces in URLs and content types and omitted
# seconds from dates, so fields are matched by pattern rather than split on spaces.
_COMMON_HEADER_PATTERN = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.+)"
HEADER_PATTERNS = {
    2: re.compile(
        _COMMON_HEADER_PATTERN
        + r" (?P<status>-?\d{1,4}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d{1,18})"
    ),
    1: re.compile(_COMMON_HEADER_PATTERN + r" (?P<length>\d{1,18})"),
}
_VERSION_BLOCK_PREFIX = "filedesc://"
_COLUMNS = f"offset long, version int, status int, checksum string, location string, {warc.RECORD_COLUMNS}"


def read_arc(archives: DataFrame) -> DataFrame:
    """Parse ARC files (path, content) into one row per record, with the equivalent WARC fields.

    A file's version block becomes a "warcinfo" record and determines how later headers are parsed. A capture is a
    "response" if it is an HTTP message and a "resource" otherwise. Record ids are UUIDs derived from the file path and
    the record's uncompressed offset, so they are deterministic across reruns. Dates are interpreted as UTC.

    Consecutive invalid header lines produce one row with the problem "bad_header", and parsing resumes at the next
    valid header. An invalid date is reported as "bad_date", and a record shorter than its declared length as "cut_off".
    """
    return parse_archives(archives, _parse_arc, _COLUMNS)


def convert_archives(
    archives: DataFrame, path: str, precedence: Column | None = None, min_bytes: int = 0
) -> dict[str, int]:
    """Convert ARC files (path, content) to WARC files in a new directory, deduplicating payloads.

    ``precedence`` and ``min_bytes`` are passed to :func:`warc.mark_revisits`. Returns counts of ``records`` written,
    ``revisits`` among them, and ``damaged`` records. Use :func:`read_arc` to locate the damaged records.
    """
    observation = Observation()
    is_valid = isnull("problem")
    records = warc.mark_revisits(read_arc(archives), precedence, min_bytes).observe(
        observation,
        count_if(is_valid).alias("records"),
        count_if(col("record_type") == "revisit").alias("revisits"),
        count_if(~is_valid).alias("damaged"),
    )
    warc.write_warc(records.filter(is_valid), path)
    return observation.get


def _parse_arc(name: str, stream: BinaryIO) -> Iterator[dict[str, Any]]:
    file_version = None
    info_id = None
    resyncing = False
    position = 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if not (text := line.decode(errors="replace").strip()):
            continue
        is_version_block = text.startswith(_VERSION_BLOCK_PREFIX)
        candidate_versions = (
            HEADER_PATTERNS if is_version_block or not file_version else [file_version]
        )
        matches = (
            (version, HEADER_PATTERNS[version].fullmatch(text))
            for version in candidate_versions
        )
        version, header = next((match for match in matches if match[1]), (None, None))
        if not header:
            if not resyncing:
                yield {"offset": offset, "problem": "bad_header"}
            resyncing = True
            continue
        block = read_block(stream, int(header["length"]))
        resyncing = False
        metadata = {"offset": offset, "version": version, "url": header["url"]}
        if block is None:
            yield metadata | {"problem": "cut_off"}
            return
        position += len(block)
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}").urn
        record = (
            metadata
            | _to_warc_record(header.groupdict(), block)
            | {"record_id": record_id, "info_id": info_id}
        )
        if is_version_block and not record.get("http_head"):
            file_version, info_id = version, record_id
            record |= {
                "record_type": "warcinfo",
                "url": None,
                "ip": None,
                "info_id": None,
            }
        yield record


def _to_warc_record(header: dict[str, str], block: bytes) -> dict[str, Any]:
    fields = {
        field: value
        for field, value in header.items()
        if value not in ("-", "no-type", "0.0.0.0")
    }
    date_str = header["date"]
    try:
        date = datetime(
            int(date_str[:4]),
            *(int(date_str[i : i + 2]) for i in range(4, len(date_str), 2)),
            tzinfo=UTC,
        )
    except ValueError:
        return {"problem": "bad_date"}
    http_head, payload = split_http(block)
    return {
        "record_type": "response" if http_head else "resource",
        "date": date,
        "ip": fields.get("ip"),
        "content_type": (
            warc.HTTP_RESPONSE
            if http_head
            else fields.get("content_type", "application/octet-stream")
        ),
        "status": int(fields["status"]) if "status" in fields else None,
        "checksum": fields.get("checksum"),
        "location": fields.get("location"),
        "http_head": http_head,
        "payload": payload,
        "payload_digest": digest(payload),
    }
