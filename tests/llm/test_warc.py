"""Test WARC round trips and record recovery from artificially corrupted archives."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from playtally.llm import queries, warc, warc_format
from playtally.llm.sql import ARCHIVE_RECORD_TYPES_SQL
from playtally.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)
from tests.llm.support import generated, pages, generate_text, fetch_sql_rows
from tests.support import assert_same_rows, rows

PAYLOADS = [generate_text(n, 8).encode() for n in range(3)]


def build_warc_records(compressed, payloads=PAYLOADS):
    ids = [f"<urn:x:{n}>" for n in range(len(payloads))]
    fields = [
        {"WARC-Type": "resource", "WARC-Record-ID": record_id} for record_id in ids
    ]
    records = list(map(format_record, fields, payloads))
    return (
        [gzip.compress(record, mtime=0) for record in records]
        if compressed
        else records
    )


def read(data):
    """Return an archive's payloads and corrupt ranges, checking each byte is covered once."""
    items = list(recover_records(io.BytesIO(data)))
    ranges = list(dict.fromkeys(item[:2] for item in items))
    assert [0, *(stop for _, stop in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ]
    payloads = [item.payload for item in items if isinstance(item, Record)]
    return payloads, [item for item in items if isinstance(item, CorruptRange)]


def test_query_matches_reference_sql_and_payload_digests(spark, tmp_path, as_if_large):
    records = generated("pages", "page_id", "url", "html")
    records += [
        (1000 + n, None, html)
        for n, html in enumerate([None, "", *[records[3][2]] * 30])
    ]
    pages(spark, records).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.archive_round_trip(spark, str(tmp_path))
    expected = fetch_sql_rows(ARCHIVE_RECORD_TYPES_SQL, "pages", tmp_path)
    assert_same_rows(result.drop("payload_digest").collect(), expected)
    digests = [
        (n, hashlib.sha1((html or "").encode()).digest()) for n, _, html in records
    ]
    actual_digests = rows(result, "page_id", "payload_digest")
    assert [(n, base64.b32decode(digest)) for n, digest in actual_digests] == digests


def test_edge_case_rows_round_trip(spark, tmp_path):
    nested_warc = build_warc_records(False)[0].decode()
    long_text = generate_text(1, 200_000)
    records = [
        (1, "http://a.test/x y\r\nWARC-Type: z", nested_warc),
        (2, None, long_text),
        (2, None, long_text),
    ]
    records += [
        (None, "http://é.test/", "é\x00\r\n\r\n"),
        (-5, "u", None),
        (None, "v", ""),
    ]
    output_dir = str(tmp_path / "new archives")
    manifest = warc.write_archives(pages(spark, records), output_dir).collect()
    assert sum(file.records for file in manifest) == len(records)
    archive_df = warc.read_archives(spark, output_dir)
    fields = archive_df["fields"]
    actual_df = archive_df.select(
        warc.extract_page_id(fields["warc-record-id"]),
        fields["warc-target-uri"],
        archive_df["payload"].cast("string"),
        warc.extract_page_id(fields["warc-refers-to"]),
    )
    expected = [
        (1, "http://a.test/x%20y%0D%0AWARC-Type:%20z", nested_warc, None),
        (*records[3], None),
    ]
    expected += [(2, "about:blank", long_text, None)] * 2 + [
        (-5, "u", "", None),
        (None, "v", "", -5),
    ]
    assert_same_rows(actual_df.collect(), expected)
    for file in (tmp_path / "new archives").glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, records), output_dir)


def test_payloads_below_size_threshold_are_never_revisits(spark, tmp_path):
    records = [(n, "u", html) for n, html in enumerate(["é", "é", "a", "a"])]
    warc.write_archives(pages(spark, records), str(tmp_path), min_revisit_bytes=2)
    types = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "fields['warc-type'] AS type"
    )
    assert rows(types) == [("response",)] * 3 + [("revisit",)]


def test_no_pages(spark, tmp_path):
    assert rows(warc.write_archives(pages(spark, []), str(tmp_path))) == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_recovery_returns_valid_records_and_logs_corrupt_ranges(spark, tmp_path):
    first, second, third = build_warc_records(True)
    (tmp_path / "cut.warc.gz").write_bytes(first + second[:-3] + third)
    (tmp_path / "plain.warc").write_bytes(b"junk" + build_warc_records(False)[1])
    (tmp_path / "empty.warc").touch()
    records, corrupt_ranges = warc.recover_archives(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert [payload for (payload,) in rows(records, "payload")] == sorted(PAYLOADS)
    assert rows(corrupt_ranges, "start", "stop", "damage") == [
        (0, 4, "no version line"),
        (len(first), len(first + second) - 3, "corrupt gzip member"),
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_split_read_matches_whole_file_read(spark, tmp_path, compressed):
    payloads = [random.Random(n).randbytes(300) for n in range(30)]
    # A nested archive stored verbatim looks like top-level records to a task that starts inside it.
    (outer,) = build_warc_records(
        False, [b"".join(build_warc_records(compressed, payloads[:14]))]
    )
    outer = gzip.compress(outer, compresslevel=0) if compressed else outer
    records = build_warc_records(compressed, payloads[14:])
    content = [
        b"junk",
        *records[:5],
        outer,
        *records[5:9],
        b"?" * 5000,
        *records[9:],
        records[0][:-9],
    ]
    (tmp_path / "large.warc").write_bytes(b"".join(content))
    (tmp_path / "small.warc").write_bytes(records[0])
    columns = "file", "start", "stop", "damage", "payload"
    expected = rows(warc.read_archives(spark, str(tmp_path)), *columns)
    split_df = warc.read_archives(spark, str(tmp_path), split_bytes=2000)
    actual = rows(split_df.selectExpr(*columns, "spark_partition_id() AS task"))
    assert [row[:-1] for row in actual] == expected
    assert len(expected) == 18 + 3 and len({row[-1] for row in actual}) >= 4


@pytest.mark.parametrize("compressed", [True, False])
def test_corruption_at_any_offset_loses_at_most_the_affected_record(compressed):
    first, second, third = build_warc_records(compressed)
    for offset in range(len(second)):
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0x55]) + second[offset + 1 :]
        )
        for corrupted in (flipped, second[:offset], second[offset:]):
            payloads, corrupt_ranges = read(first + corrupted + third)
            record_lost = payloads != PAYLOADS
            assert not record_lost or payloads == PAYLOADS[::2]
            expected = (
                [(len(first), len(first + corrupted))]
                if record_lost and corrupted
                else []
            )
            assert [corrupt_range[:2] for corrupt_range in corrupt_ranges] == expected


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"Content-Length: 5", b"Content-Length: 4", "wrong content length"),
        (b"Content-Length: 5", b"Content-Length: 99999999999", "truncated record"),
        (b"Content-Length: 5", b"Content-Length: -5", "malformed header"),
        (b"WARC-Type", b"WARC-Kind", "mandatory field missing"),
        (b"hello", b"jello", "wrong block digest"),
        (
            b"Content-",
            b"WARC-Payload-Digest: md5:00\r\nContent-",
            "wrong payload digest",
        ),
    ],
)
def test_corrupt_range_reports_failure_reason(old, new, reason):
    corrupted = build_warc_records(False, [b"hello"])[0].replace(old, new)
    assert read(corrupted) == ([], [CorruptRange(0, len(corrupted), reason)])


@pytest.mark.parametrize("compressed", [True, False])
def test_resync_handles_chunk_boundaries_and_false_record_markers(compressed):
    record = build_warc_records(compressed)[0]
    for size in range(warc_format._CHUNK_BYTES - 12, warc_format._CHUNK_BYTES + 12):
        corrupt_prefix = b"\x1f\x8b\x08 WARC/1.0\r\n".ljust(size + 4, b"?")
        payloads, (corrupt_range,) = read(corrupt_prefix + record)
        assert payloads == PAYLOADS[:1] and corrupt_range[:2] == (
            0,
            len(corrupt_prefix),
        )


def test_reads_multi_record_gzip_member_and_folded_headers():
    first, second, third = build_warc_records(False)
    folded = first.replace(b"WARC/1.1\r\n", b"WARC/1.0\r\nNote: a\r\n\tb\r\n")
    assert next(recover_records(io.BytesIO(folded))).fields["note"] == "a b"
    payloads, corrupt_ranges = read(gzip.compress(folded + second[:-1] + third))
    assert payloads == PAYLOADS[::2] and len(corrupt_ranges) == 1


def test_gzip_member_exceeding_decompressed_size_limit_is_quarantined(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_MEMBER_BYTES", 1000)
    members = build_warc_records(True, [b"0" * 5000, b"small"])
    corrupt_range = CorruptRange(0, len(members[0]), "oversized gzip member")
    assert read(b"".join(members)) == ([b"small"], [corrupt_range])
