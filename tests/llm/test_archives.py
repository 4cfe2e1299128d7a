"""Tests for converting ARC to WARC and reading it back. Records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

from adtally.llm import arc, warc
from adtally.llm.archive_files import read_archive_files
from tests.llm.support import table
from tests.support import collect_dicts, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A binary payload containing bytes that look like ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\xff\x00\r\n\r\nhttp://x.example/ 1.2.3.4 20000101000000 text/html 5\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def make_arc_record(
    version, url, block, date="20010203040506", content_type="text/html"
):
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://made-up.arc",
        f"{version} 0 test\nURL IP-address\n".encode(),
    )


def make_archives(spark, *contents):
    return table(
        spark,
        "path string, content binary",
        [(f"file{i}", content) for i, content in enumerate(contents)],
    )


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_arc_v1_and_v2_round_trip_through_warc(spark, tmp_path, as_if_large):
    large_payload = bytes(2**24 + 5)
    v1_records = [
        make_version_block(1),
        make_arc_record(
            1,
            "http://a.example/two words",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
            "200302030405",
        ),
        make_arc_record(
            1,
            "dns:a.example",
            b"20010203040506\na.example. 1 IN A 192.0.2.1",
            content_type="text/dns",
        ),
        make_arc_record(
            1,
            "http://a.example/empty",
            HTTP_HEADER,
            content_type="text/html; charset=utf-8",
        ),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(2, "http://b.example/", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        make_arc_record(2, "http://b.example/é", HTTP_HEADER + large_payload),
    ]
    archives = make_archives(
        spark, b"".join(v1_records), b"".join(map(gzip.compress, v2_records)), None, b""
    )
    assert arc.convert_archives(archives, str(tmp_path / "out")) == {
        "records": 7,
        "revisits": 1,
        "damaged": 0,
    }

    records = collect_dicts(
        warc.resolve_revisits(
            warc.read_warc(read_archive_files(spark, str(tmp_path / "out")))
        )
    )
    assert len({row["record_id"] for row in records}) == 7 and {
        row["problem"] for row in records
    } == {None}
    warcinfo_ids = {
        row["record_id"] for row in records if row["record_type"] == "warcinfo"
    }
    by_url = {row["url"]: row for row in records if row["info_id"] in warcinfo_ids}
    assert {
        url: (row["record_type"], row["payload_digest"]) for url, row in by_url.items()
    } == {
        "http://a.example/two%20words": ("revisit", sha1_base32(HEADER_LIKE_PAYLOAD)),
        "dns:a.example": (
            "resource",
            sha1_base32(b"20010203040506\na.example. 1 IN A 192.0.2.1"),
        ),
        "http://a.example/empty": ("response", sha1_base32(b"")),
        "http://b.example/": ("response", sha1_base32(HEADER_LIKE_PAYLOAD)),
        "http://b.example/é": ("response", sha1_base32(large_payload)),
    }
    revisit = by_url["http://a.example/two%20words"]
    assert (
        revisit["http_head"],
        revisit["payload"],
        revisit["original"]["payload"],
    ) == (HTTP_HEADER, b"", HEADER_LIKE_PAYLOAD)
    assert (revisit["date"], revisit["ip"]) == (
        datetime(2003, 2, 3, 4, 5, tzinfo=UTC),
        "192.0.2.1",
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    duplicate_records = make_arc_record(1, "http://a.example/", HTTP_HEADER + b"hi") * 2
    assert (
        arc.convert_archives(
            make_archives(spark, duplicate_records), str(tmp_path / "out"), min_bytes=3
        )["revisits"]
        == 0
    )
    content = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    decompressor = zlib.decompressobj(wbits=31)
    record = decompressor.decompress(content)
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2001-02-03T04:05:06Z\r\n" in record
    last_headers = f"WARC-Block-Digest: sha1:{sha1_base32(HTTP_HEADER + b'hi')}\r\nContent-Length: {len(HTTP_HEADER) + 2}\r\n\r\n"
    assert record.endswith(last_headers.encode() + HTTP_HEADER + b"hi\r\n\r\n")
    assert len(gzip.decompress(decompressor.unused_data)) == len(record)


def test_large_partition_is_split_into_valid_files(spark, tmp_path):
    payloads = [b"page %d" % i for i in range(7)]
    archives = make_archives(
        spark,
        b"".join(
            make_arc_record(1, "http://a.example/", HTTP_HEADER + payload)
            for payload in payloads
        ),
    )
    warc.write_warc(
        warc.mark_revisits(arc.read_arc(archives)),
        str(tmp_path / "out"),
        file_records=3,
    )
    records = warc.read_warc(read_archive_files(spark, str(tmp_path / "out")))
    assert collect_sorted_tuples(records.groupBy("archive").count(), "count") == [
        (1,),
        (3,),
        (3,),
    ]
    assert collect_sorted_tuples(records, "payload", "problem") == [
        (payload, None) for payload in payloads
    ]


def test_reports_corrupt_records_and_reads_valid_ones(spark):
    valid_record = make_arc_record(1, "http://a.example/", HTTP_HEADER)
    corrupt_archive = (
        make_version_block(1)
        + b"no header\nnor this\n"
        + valid_record
        + make_arc_record(1, "u", b"", "20011399000000")
        + valid_record[:-9]
    )
    records = arc.read_arc(
        make_archives(
            spark,
            corrupt_archive,
            gzip.compress(valid_record) + gzip.compress(valid_record)[:15],
        )
    )
    assert collect_sorted_tuples(records, "archive", "record_type", "problem") == [
        ("file0", "response", None),
        ("file0", "warcinfo", None),
        ("file0", None, "bad_date"),
        ("file0", None, "bad_header"),
        ("file0", None, "cut_off"),
        ("file1", "response", None),
        ("file1", None, "broken_compression"),
    ]
    bad_digest_record = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{sha1_base32(b'a')}\r\nContent-Length: 1\r\n\r\nb\r\n\r\n".encode()
    corrupt_records = warc.read_warc(
        make_archives(spark, b"junk\n" + bad_digest_record + bad_digest_record[:-5])
    )
    assert collect_sorted_tuples(corrupt_records, "problem") == [
        ("bad_digest",),
        ("bad_header",),
        ("cut_off",),
    ]


def test_empty_input(spark, tmp_path):
    assert arc.convert_archives(make_archives(spark), str(tmp_path / "out")) == {
        "records": 0,
        "revisits": 0,
        "damaged": 0,
    }
    assert warc.read_warc(read_archive_files(spark, str(tmp_path / "out"))).count() == 0
