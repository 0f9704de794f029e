"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import random
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from lakeworks.llm import queries
from lakeworks.llm.warc_reader import read_archives
from lakeworks.llm.warc_records import (
    BLANK_LINE,
    format_record,
    parse_records,
    decode_chunked,
)
from lakeworks.llm.warc_writer import ArchiveLayout, write_archives
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_RESPONSE_FIELDS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}
CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_BLOCK = (
    CHUNKED_HEAD + b"3;ext=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_segment_records(record_id, block=CHUNKED_BLOCK, total=None):
    segments = [block[:20], block[20:55], block[55:]]
    first = HTTP_RESPONSE_FIELDS | {
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
    }
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    last = {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total or len(block)}
    fields = [first, continuation | {"WARC-Segment-Number": 2}, continuation | last]
    return list(map(format_record, fields, segments))


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    def make_record(record_id, block, **fields):
        return format_record(
            HTTP_RESPONSE_FIELDS | {"WARC-Record-ID": record_id} | fields, block
        )

    valid = make_segment_records("good")
    records = [
        *(valid[2], valid[1], valid[1]),
        *make_segment_records("gap")[::2],
        *make_segment_records("endless")[:2],
        *make_segment_records("long", total=999),
        *make_segment_records("torn"),
        make_segment_records("torn", CHUNKED_BLOCK.replace(b"Chunked", b"chunked"))[1],
        make_record("frames", CHUNKED_HEAD + b"9\r\nabc\r\n"),
        make_record("garbled", b"hello"),
        make_record(
            "altered", CHUNKED_BLOCK, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
        ),
        make_record("plain", b"HTTP/1.0 404 No\r\n\r\ngone\r\n"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(
        b"noise\r\n\r\n" + valid[0] + make_record("cut", CHUNKED_BLOCK)[:-30]
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select(
            "record_id", "n_segments", "payload", "problem"
        ),
        [
            ("good", 3, b"abc0123456789", None),
            ("gap", 2, None, "missing_segment"),
            ("endless", 2, None, "missing_segment"),
            ("long", 3, None, "wrong_total_length"),
            ("torn", 4, None, "conflicting_segments"),
            ("frames", 1, None, "bad_chunks"),
            ("garbled", 1, None, "bad_http"),
            ("altered", 1, b"abc0123456789", "wrong_digest"),
            ("plain", 1, b"gone\r\n", None),
            ("cut", 1, None, "wrong_length"),
            (None, 1, None, "not_a_record"),
        ],
    )


def test_blocks_with_arbitrary_line_breaks_round_trip():
    rng = random.Random(4)
    tokens = [b"\r\n", b"\r", b"\n", b"x", b"\xff", b"WARC/1.1\r\nContent-Length: 1"]
    blocks = [b"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3000)]
    archive = b"".join(
        format_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    parsed = parse_records(archive.split(BLANK_LINE))
    assert [record[1:] for record in parsed] == [(block, None) for block in blocks]


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n"]
)
def test_malformed_chunked_body_decodes_to_none(body):
    assert decode_chunked(body) is None


def test_payloads_round_trip_with_small_segments_and_chunks(spark, folder):
    htmls = [None, "", "é\r\n\r\n0\r\n\r\nWARC/1.1\r\n", "😀" * 70, "\x00" * 500]
    rows = [(n, "http://example.org/a b\r\nü", html) for n, html in enumerate(htmls)]
    layout = ArchiveLayout(segment_bytes=33, chunk_bytes=7)
    write_archives(
        table(spark, PAGES_SCHEMA, rows), f"{folder}/out", datetime(2026, 1, 2), layout
    )

    records = read_archives(spark, f"{folder}/out").select("url", "payload", "problem")
    url = "http://example.org/a%20b%0D%0A%C3%BC"
    assert_rows(records, [(url, (html or "").encode(), None) for html in htmls])
    data = max((file.read_bytes() for file in Path(folder).rglob("*.warc.gz")), key=len)
    first_member = zlib.decompressobj(wbits=31).decompress(data)
    [(fields, block, _)] = parse_records(first_member.split(BLANK_LINE))
    assert fields["warc-date"] == "2026-01-02T00:00:00Z" and len(block) == 33


def test_duplicate_payload_is_stored_under_max_page_id(spark, folder):
    large = "é" * 500
    small = "é" * 499
    huge = "long " * 700_000
    duplicated = "again " * 9000
    rows = [(n, "u", large) for n in (None, *range(300))]
    rows += [(400, None, small), (401, "u", small), (402, "u", huge), (403, "u", huge)]
    rows += [(404, "u", duplicated), (404, "u", duplicated), (405, None, None)]
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        f"{folder}/pages.parquet"
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = {large: 299, huge: 403}.get(html, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(queries.archived_pages(spark, folder), expected)


def test_empty_input_produces_no_records(spark, folder):
    table(spark, PAGES_SCHEMA, []).write.parquet(f"{folder}/pages.parquet")
    assert queries.archived_pages(spark, folder).isEmpty()


def test_sample_pages_match_sql(spark, sample_data):
    result = queries.archived_pages(spark, sample_data)
    assert_matches_sql(result, queries.ARCHIVED_PAGES_SQL, sample_data)
