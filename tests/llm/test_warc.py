"""Tests for WARC archives. The pages are synthetic and include a header injection attempt in a URL."""

import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from switchcast.llm import queries, warc
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "https://a.example/1", "<p>same é</p>"),
    (5, "https://a.example/ü 5", "<p>same é</p>"),
    (5, "https://a.example/ü 5", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (2, "https://a.example/2\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (3, None, None),
    (4, "", ""),
    (6, "https://a.example/long", generate_text(200_000, 1)),
]
REFERS_TO = {1: 5, None: 5, 3: 4}


def expected_record(page_id, html, refers_to) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_type, stored_payload = (
        ("revisit", None) if refers_to else ("response", payload)
    )
    return page_id, len(payload), digest, record_type, refers_to, stored_payload


def round_trip(spark, output_dir: Path, rows, **options):
    warc.write_archives(
        add_conflicting_columns(make_df(spark, SCHEMA, rows)),
        str(output_dir),
        **options,
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(output_dir)))
    columns = "page_id payload_bytes payload_digest record_type refers_to payload"
    return records_df.select(columns.split())


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    expected = [expected_record(n, html, REFERS_TO.get(n)) for n, _, html in PAGES]
    assert_same_rows(round_trip(spark, tmp_path / "out", PAGES), expected)


def test_small_payloads_are_stored_and_revisits_work_without_broadcast(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(warc, "_BROADCAST_BYTES", 0)
    expected = [
        expected_record(n, html, REFERS_TO.get(n) if html else None)
        for n, _, html in PAGES
    ]
    assert_same_rows(
        round_trip(spark, tmp_path / "out", PAGES, min_revisit_bytes=1), expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []).isEmpty()


def test_each_record_decompresses_independently_with_archive_dictionary(
    spark, sample_dir, tmp_path
):
    output_dir = tmp_path / "out"
    pages_df = queries.read_table(spark, sample_dir, "pages")
    warc.write_archives(pages_df, str(output_dir), archive_bytes=100_000)
    records = warc.read_archives(spark, str(output_dir)).collect()
    assert len(records) == 250 and len(list(output_dir.glob("*.warc.zst"))) > 1

    bytes_with_dict = bytes_without_dict = 0
    for row in records:
        data = Path(row.archive.removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        frame = data[row.offset : row.offset + row.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        bytes_with_dict += len(frame)
        bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < 0.8 * bytes_without_dict

    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_frames(memoryview(data[:-20])))
