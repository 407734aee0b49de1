import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from almoner.llm.queries import warc_round_trip
from almoner.llm.warc_reader import read_warc
from almoner.llm.warc_writer import write_warc
from almoner.operators.frames import create_small_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def make_warc_record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n {record_id}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_frame(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Synthetic payloads that look like WARC records. The second ends exactly where its enclosing record does, so it leads to a real record boundary.
FAKE_RECORD_PAYLOADS = (
    make_warc_record("quoted", b"x") * 30,
    b"\r\n\r\n" + make_warc_record("rejoining", b"y" * 300)[:-4],
    b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n",
    b"WARC/1.0\r\n" * 50,
)


@pytest.mark.parametrize(
    ("split_bytes", "gzipped"),
    [(61, False), (700, False), (1 << 20, False), (150, True)],
)
def test_reader_ignores_records_embedded_in_payloads(
    spark, tmp_path, split_bytes, gzipped
):
    blocks = [
        *FAKE_RECORD_PAYLOADS,
        b"",
        bytes(range(256)),
        gzip.compress(make_warc_record("zipped", b"z")),
        *FAKE_RECORD_PAYLOADS,
    ]
    records = [make_warc_record(f"r{i}", block) for i, block in enumerate(blocks)]
    stored_records = (
        [gzip.compress(record, compresslevel=0) for record in records]
        if gzipped
        else records
    )
    (tmp_path / "an archive%20.warc").write_bytes(b"".join(stored_records))
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), split_bytes).select(
        "offset", "record_id", "payload"
    )
    offsets = accumulate(map(len, stored_records), initial=0)
    assert sorted(map(tuple, result_df.collect())) == [
        (next(offsets), f"r{i}", block) for i, block in enumerate(blocks)
    ]


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    first_record = make_warc_record("first", b"a")
    (tmp_path / "broken.warc").write_bytes(
        first_record
        + make_warc_record("cut", b"b" * 500)[:200]
        + make_warc_record("lost", b"c")
    )
    with pytest.raises(
        Exception, match=f"no WARC record at offset {len(first_record)} of"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert [
        row.record_id
        for row in read_warc(spark, str(tmp_path), 64, strict=False).collect()
    ] == ["first"]


def test_pages_round_trip_with_digests_and_revisit_records(
    spark, tmp_path, either_plan
):
    htmls = [
        *EDGE_CASE_TEXTS,
        *(fake_payload.decode() for fake_payload in FAKE_RECORD_PAYLOADS),
        generate_text("long", 100_000),
        *["<p>same</p>"] * 20,
    ]
    urls = [
        None,
        "http://example.com/\r\nContent-Length: 0",
        "http://example.com/" + "é" * 100_000,
    ]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    rows += [rows[-1], rows[-2], (None, None, "<p>same</p>")]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def compute_expected_row(page_id, html):
        payload = (html or "").encode()
        response_page_id = max(
            i
            for i, other_html in enumerate(htmls)
            if (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id in (response_page_id, None)
            else ("revisit", response_page_id)
        )
        return page_id, len(payload), digest(payload), *type_and_reference

    actual = warc_round_trip(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        compute_expected_row(page_id, html) for page_id, _, html in rows
    )


def test_writer_sets_standard_headers_and_skips_revisits_for_small_payloads(
    spark, tmp_path
):
    rows = [
        (i, "http://example.com/", html)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_warc(
        make_pages_df(spark, rows),
        str(tmp_path / "out"),
        datetime(2030, 1, 2, tzinfo=UTC),
        min_revisit_bytes=3,
    )
    records = sorted(
        read_warc(spark, str(tmp_path / "out")).collect(),
        key=lambda row: row.headers["warc-page-id"],
    )
    assert [row.payload for row in records] == [b"ab", b"ab", b"", b"abc"]
    assert [row.refers_to for row in records] == [
        None,
        None,
        records[3].record_id,
        None,
    ]
    assert len({row.record_id for row in records}) == 4
    assert records[2].headers["warc-payload-digest"] == f"sha1:{digest(b'abc')}"
    assert {(row.target_uri, row.headers["warc-date"]) for row in records} == {
        (rows[0][1], "2030-01-02T00:00:00Z")
    }


def test_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).isEmpty()
