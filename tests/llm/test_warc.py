"""Tests for writing WARC archives and reading them through their index."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from haulcast.llm import warc
from haulcast.llm.queries import archived_pages, read_table
from haulcast.llm.sql import ARCHIVED_PAGES
from haulcast.llm.warc import RangePolicy, Span
from haulcast.llm.warc_records import decode_record
from tests.builders import create_df
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_table,
    override_spark_conf,
    collect_sorted_rows,
    run_sql,
)

RESULT_COLUMNS = ("page_id", "url", "record_type", "refers_to", "payload")


def pages(spark, rows):
    return create_df(spark, "page_id long, url string, html string", rows).coalesce(2)


def test_edge_case_pages_round_trip(spark, tmp_path):
    injection_payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é🚚"
    rows = [
        (None, "no id", injection_payload),
        (1, None, None),
        (2, "", ""),
        (3, "http://é.example/a b\r\nWARC-Type: revisit", injection_payload),
        (4, "twice", LONG_TEXT),
        (4, "twice", LONG_TEXT),
        (5, "copy", LONG_TEXT),
    ]
    path = f"{tmp_path}/an archive"
    index_df = warc.write_archive(
        with_conflicting_columns(pages(spark, rows), "payload", "original"), path
    )
    expected_metadata = [
        ("revisit", 3),
        ("response", None),
        ("revisit", 1),
        *[("response", None)] * 3,
        ("revisit", 4),
    ]
    assert collect_sorted_rows(warc.read_pages(path, index_df), *RESULT_COLUMNS) == [
        (page_id, url, *metadata, (html or "").encode())
        for (page_id, url, html), metadata in zip(rows, expected_metadata, strict=True)
    ]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, rows), path)


def test_index_points_to_valid_warc_records(spark, location):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>")]
    captured_at = datetime(2026, 4, 2, tzinfo=UTC)
    index_df = warc.write_archive(
        pages(spark, rows).coalesce(1), location.uri, captured_at=captured_at
    )
    (warc_file,) = Path(location.uri, "records").glob("*.warc.gz")
    response, revisit = (
        gzip.decompress(warc_file.read_bytes()[offset : offset + length]).decode()
        for _, offset, length in collect_sorted_rows(
            index_df, "page_id", "offset", "length"
        )
    )
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert response.endswith(
        f"Content-Length: {len(http_headers) + 9}\r\n\r\n{http_headers}<p>é</p>\r\n\r\n"
    )
    assert revisit.endswith(
        f"Content-Length: {len(http_headers)}\r\n\r\n{http_headers}\r\n\r\n"
    )
    assert (
        f"WARC-Refers-To: {collect_sorted_rows(index_df, 'page_id', 'record_id')[0][1]}\r\n"
        in revisit
    )
    for header in (
        f"WARC-Payload-Digest: sha1:{digest}",
        "WARC-Date: 2026-04-02T00:00:00Z",
    ):
        assert header in response and header in revisit
    assert gzip.decompress(warc_file.read_bytes()).count(b"WARC/1.1\r\n") == 3


def test_reads_only_selected_records(spark, location):
    rows = [(n, f"u{n}", generate_text(n % 30)) for n in range(40)]
    index_df = warc.write_archive(pages(spark, rows), location.uri, file_bytes=4000)
    assert index_df.select("file").distinct().count() > 3
    # Deliberately corrupt every record except those for pages 5, 12 and 35.
    for file_name, offset, length in collect_sorted_rows(
        index_df.where("page_id NOT IN (5, 12, 35)"), *Span._fields
    ):
        with Path(location.uri, "records", file_name).open("r+b") as file:
            file.seek(offset)
            file.write(b"x" * length)
    selected_df = warc.read_pages(location.uri, index_df.where("url IN ('u12', 'u35')"))
    assert collect_sorted_rows(selected_df, *RESULT_COLUMNS) == [
        (12, "u12", "response", None, generate_text(12).encode()),
        (35, "u35", "revisit", 5, generate_text(5).encode()),
    ]
    with pytest.raises(Exception, match="Not a gzipped file"):
        warc.read_pages(location.uri, index_df).collect()


def test_coalesces_nearby_ranges_up_to_max_request_size():
    spans = [Span("a", offset, 10) for offset in (0, 0, 15, 31, 41, 51, 61)] + [
        Span("b", 71, 99)
    ]
    groups = warc.coalesce_ranges(spans, RangePolicy(max_gap=5, max_request=30))
    assert [[span.offset for span in group] for group in groups] == [
        [0, 0, 15],
        [31, 41, 51],
        [61],
        [71],
    ]


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        decode_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")
        )


def test_deduplicates_payloads_unless_below_min_revisit_bytes(spark, location):
    rows = [(n, "u", "abc" if n % 2 else "ab") for n in range(400)]
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index_df = warc.write_archive(
            pages(spark, rows), location.uri, min_revisit_bytes=3
        )
        actual = collect_sorted_rows(
            warc.read_pages(location.uri, index_df)
            .groupBy("payload", "refers_to")
            .count()
        )
    assert actual == [(b"ab", None, 200), (b"abc", None, 1), (b"abc", 1, 199)]


def test_empty_input_produces_empty_archive(spark, location):
    index_df = warc.write_archive(pages(spark, []), location.uri)
    assert warc.read_pages(location.uri, index_df).isEmpty()


def test_query_matches_reference_sql(spark, tables, tmp_path):
    pages_df = read_table(spark, tables, "pages")
    duplicates_df = pages_df.where("page_id % 7 = 0").selectExpr(
        "-page_id - 1", "url", "html"
    )
    pages_df.union(duplicates_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_same_table(
        archived_pages(spark, str(tmp_path)), run_sql(str(tmp_path), ARCHIVED_PAGES)
    )
