import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tallystream.llm import queries
from tallystream.llm.warc.members import Archive
from tallystream.llm.warc.reader import read_warc
from tallystream.llm.warc.writer import write_warc
from tallystream.plans import get_reference_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)


def extract_warc_blocks(data: bytes, split_bytes: int) -> list[bytes | None]:
    members_by_split = (
        Archive(pa.BufferReader(data)).members(
            start, min(start + split_bytes, len(data))
        )
        for start in range(0, len(data), split_bytes)
    )
    return [
        member.records[0].block if member.records else None
        for members in members_by_split
        for member in members
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 97, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        b"WARC/1.0\r\n\r\n",
        b"last",
    ]
    assert (
        extract_warc_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [7001, 65_536, 150_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(split):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(2000)) for _ in range(100))
    blocks = [
        rng.randbytes(40_000),
        rng.randbytes(40_000),
        nested_archive,
        rng.randbytes(90_000),
        nested_archive,
    ]
    assert (
        extract_warc_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [1, 40, 10**6])
def test_corruption_is_reported_once_without_losing_valid_records(split):
    # Deliberately corrupted: leading garbage, an invalid checksum and a truncated final member.
    data = (
        b"junk"
        + make_gzip_member(b"a")
        + make_gzip_member(b"b")[:-8]
        + bytes(8)
        + make_gzip_member(b"c")
        + make_gzip_member(b"d")[:-3]
    )
    assert extract_warc_blocks(data, split) == [None, b"a", None, b"c", None]


def test_query_matches_reference_sql(spark, larger_tables):
    assert_matches_sql(
        queries.archived_pages(spark, larger_tables),
        larger_tables,
        get_reference_sql(queries.archived_pages),
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, output, as_if_large
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (page_id, "http://a/\r\nWARC-Type: x", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, small_html),
        (21, "", small_html),
        (99, None, large_html),
        (99, None, large_html),
    ]
    revisit_ids = [None, *range(30, 60)]
    write_warc(
        with_conflicting_columns(
            create_df(
                spark,
                rows + [(page_id, None, large_html) for page_id in revisit_ids],
                SCHEMA,
            )
        ),
        output,
    )

    records_df = read_warc(spark, output, split_bytes=300)
    result_df = records_df.selectExpr(
        "bigint(headers['warc-page-id'])",
        "record_type",
        "string(payload)",
        "headers['warc-refers-to-page-id']",
    )
    responses = [(page_id, "response", text or "", None) for page_id, _, text in rows]
    assert_rows(
        result_df,
        responses + [(page_id, "revisit", "", "99") for page_id in revisit_ids],
    )
    all_headers = [row.headers for row in records_df.collect()]
    assert {
        headers["warc-refers-to"]
        for headers in all_headers
        if "warc-refers-to" in headers
    } < {headers["warc-record-id"] for headers in all_headers}
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(output).iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, rows, SCHEMA), output)


def test_empty_input_produces_no_records(spark, output):
    assert write_warc(create_df(spark, [], SCHEMA), output).collect() == []
    assert read_warc(spark, output).collect() == []


def test_reads_records_from_third_party_writers(spark, tmp_path):
    (tmp_path / "a+b%20.warc.gz").write_bytes(make_gzip_member(b"text") + b"?")
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_type", "headers['x-note']", "string(payload)"
    )
    assert_rows(
        records_df, [("resource", "folded line", "text"), ("damaged", None, None)]
    )
