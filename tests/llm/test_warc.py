"""Tests for WARC round trips, the file format and index lookups. All pages are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest

from flagfall.llm import queries
from flagfall.llm.urls import surt_key, target_uri
from flagfall.llm.warc import WebArchive, with_originals
from tests.builders import make_df, collect_sorted_tuples, values
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
ROWS = [
    *(
        (n, f"http://{'abc'[n % 3]}.example.org/{n % 50}", generate_text(n % 70))
        for n in range(150)
    ),
    *((n, "http://busy.example.com/", generate_text(n)) for n in range(150, 220)),
    *(
        (n, "http://odd.example.net/a b\r\nWARC-Type: é", text)
        for n, text in enumerate(EDGE_CASE_TEXTS, 300)
    ),
    (400, None, "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"),
]


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, ROWS).repartition(3), "digest", "payload", "key"
    )
    WebArchive(spark, path).write(pages_df, file_bytes=20_000, lines_per_block=8)
    return path


def test_payloads_round_trip_and_are_deduplicated(spark, folder):
    records_df = WebArchive(spark, folder).fetch(make_df(spark, PAGE_SCHEMA, ROWS))
    rows = sorted(with_originals(records_df, "page_id", "payload").collect())
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    first_ids = {payload: page_id for page_id, payload in reversed(payloads.items())}
    assert [(row.page_id, (row.original or row).payload) for row in rows] == list(
        payloads.items()
    )
    assert [(row.original or row).page_id for row in rows] == [
        first_ids[payload] for payload in payloads.values()
    ]
    assert {row.page_id for row in rows if row.record_type == "response"} == set(
        first_ids.values()
    )


def test_files_parse_sequentially_as_standard_warc(folder):
    files = list(folder.glob("*.warc.gz"))
    record_count = 0
    for path in files:
        content = gzip.decompress(path.read_bytes())
        while content:
            header, content = content.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and content[length : length + 4] == b"\r\n\r\n"
            )
            assert header.count(b"\r\nWARC-Type: ") == 1 and content.startswith(
                b"HTTP/1.1 200 OK\r\n"
            )
            content = content[length + 4 :]
            record_count = record_count + 1
    assert len(files) > 3 and record_count == len(ROWS)


def test_lookups_by_url_and_by_host(spark, folder):
    archive = WebArchive(spark, folder)
    urls_df = make_urls_df(
        spark,
        "HTTPS://www.B.example.org/1#top",
        "http://busy.example.com/",
        "http://absent.test/",
        "zzz",
    )
    assert sorted(values(archive.fetch(urls_df), "page_id")) == [1, *range(150, 220)]
    prefix_matches_df = archive.fetch_below(
        make_urls_df(spark, "http://c.example.org/", "http://c.example.org/2")
    )
    assert sorted(values(prefix_matches_df, "page_id")) == list(range(2, 150, 3))


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(make_df(spark, PAGE_SCHEMA, ROWS[:150]), lines_per_block=8)
    for path in tmp_path.glob("index/*.cdx.gz"):
        # The end of the index is deliberately corrupted.
        path.write_bytes(path.read_bytes()[:-200] + bytes(200))
    assert values(
        archive.fetch(make_urls_df(spark, "http://a.example.org/0")), "page_id"
    ) == [0]


def test_write_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, "u", "long enough"),
        *[(1, "u", "long enough")] * 2,
        (2, "u", "tiny"),
        (3, "u", "tiny"),
    ]
    archive = WebArchive(spark, tmp_path)
    archive.write(make_df(spark, PAGE_SCHEMA, rows), min_revisit_bytes=5)
    record_types = collect_sorted_tuples(
        archive.fetch(make_urls_df(spark, "u")), "page_id", "record_type"
    )
    assert record_types == [
        (None, "response"),
        (1, "revisit"),
        (1, "revisit"),
        (2, "response"),
        (3, "response"),
    ]
    with pytest.raises(FileExistsError):
        archive.write(make_df(spark, PAGE_SCHEMA, rows))


def test_surt_key_reverses_host(spark):
    urls_df = make_urls_df(
        spark, "https://www.Blog.Example.org/A b?x=1#top", "no-host", None
    )
    keys = values(urls_df, surt_key(target_uri(urls_df["url"])))
    assert keys == ["org,example,blog)/a%20b?x=1", "no-host", "about:invalid"]


def test_archived_pages_reports_record_metadata(spark, odd_corpus):
    expected, first_ids = [], {}
    for page_id, html in collect_sorted_tuples(
        queries.read_table(spark, odd_corpus, "pages"), "page_id", "html"
    ):
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", first_ids[payload])
            if payload in first_ids
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
        first_ids.setdefault(payload, page_id)
    assert collect_sorted_tuples(queries.archived_pages(spark, odd_corpus)) == expected
