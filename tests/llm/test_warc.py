"""Test WARC round trips, the on-disk record format and capture index lookups."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import octet_length

from gemtally.llm import queries
from gemtally.llm.capture_index import IndexPart, below_url, exact_url, whole_domain
from gemtally.llm.files import RangeReader
from gemtally.llm.tables import PAGES
from gemtally.llm.urls import url_key
from gemtally.llm.warc import find_captures, read_captures, write_archive
from gemtally.storage import SharedPath
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    stored,
    with_conflicting_columns,
)

HOSTS = ["example.org", "www.example.org", "examples.org", "example.com"]
CRAWLED_PAGES = [
    (
        page_id,
        (
            f"https://{HOSTS[page_id % 4]}/{page_id % 5}/{page_id}"
            if page_id % 3
            else "http://hot.test/"
        ),
        f"p{page_id % 50}",
    )
    for page_id in range(300)
]


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


def read_all_captures(archive_dir, pages_df):
    return read_captures(
        archive_dir, find_captures(archive_dir, pages_df, exact_url("url"))
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    archive_dir = SharedPath(spark, str(tmp_path_factory.mktemp("site") / "an archive"))
    write_archive(
        make_df(spark, PAGES.schema, CRAWLED_PAGES),
        archive_dir,
        file_bytes=5_000,
        block_lines=7,
    )
    return archive_dir


def test_query_round_trips_all_pages(spark, medium_dir):
    pages = [tuple(row.values()) for row in stored(PAGES, medium_dir)]
    assert collect_sorted_tuples(
        queries.web_archive(spark, medium_dir)
    ) == expected_records(pages)


@pytest.mark.parametrize("least_revisit_bytes", [0, 4])
def test_edge_case_rows_round_trip(spark, folder, least_revisit_bytes):
    # Synthetic test data, including a URL and a payload that mimic WARC headers.
    urls = [
        None,
        "",
        "no scheme",
        "http://a.test/x y\r\nWARC-Type: revisit",
        "x://ü.test/\u2028é",
        "http://a.test",
    ]
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", LONG_TEXT] * 2
    rows = [
        (page_id, urls[page_id % len(urls)], html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [rows[3], rows[-2]]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES.schema, [*rows, (None, None, "one")]),
        "payload",
        "first",
        "file",
    )
    write_archive(pages_df, folder, least_revisit_bytes=least_revisit_bytes)
    captures_df = read_all_captures(folder, pages_df).withColumn(
        "bytes", octet_length("payload")
    )
    null_id_row, *other_rows = collect_sorted_tuples(
        captures_df, "page_id", "bytes", "payload_digest", "record_type", "refers_to"
    )
    assert other_rows == expected_records(rows, least_revisit_bytes)
    assert null_id_row[3:] == ("response", None)


def test_archive_files_are_valid_warc(site):
    records = []
    for file in Path(site.uri, "archives").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(
                dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
            )
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    response_digests = {
        record["WARC-Record-ID"]: record["WARC-Payload-Digest"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(response_digests), len(revisits)) == (50, 250)
    assert all(
        response_digests[record["WARC-Refers-To"]] == record["WARC-Payload-Digest"]
        for record in revisits
    )


@pytest.mark.parametrize(
    ("search", "wanted", "fits"),
    [
        (exact_url, "https://HOT.test:443#top", lambda url: url == "http://hot.test/"),
        (
            exact_url,
            "https://www.example.org/1/1",
            lambda url: url == "https://www.example.org/1/1",
        ),
        (exact_url, "https://absent.test/", lambda url: False),
        (
            below_url,
            "http://example.org/2/",
            lambda url: url.startswith("https://example.org/2/"),
        ),
        (whole_domain, "example.org", lambda url: "example.org/" in url),
    ],
)
def test_index_lookup_matches_full_scan(spark, site, search, wanted, fits):
    captures_df = read_captures(
        site,
        find_captures(
            site, make_df(spark, "wanted string", [(wanted,)] * 2), search("wanted")
        ),
    )
    expected = [
        (page_id, url, html.encode())
        for page_id, url, html in CRAWLED_PAGES
        if fits(url)
    ]
    assert collect_sorted_tuples(captures_df, "page_id", "url", "payload") == expected


def test_index_lookup_reads_one_directory_and_at_most_two_blocks(spark, site):
    reads = []

    class CountingReader(RangeReader):
        def read(self, location):
            reads.append(location)
            return super().read(location)

    first_part = (
        spark.read.parquet((site / "index" / "parts").uri).orderBy("first_key").first()
    )
    index_part = IndexPart(
        CountingReader((site / "index" / "blocks").full_uri), first_part.asDict()
    )
    assert len(list(index_part.lines(b"com,example)/2/7 "))) == 1
    assert len(reads) <= 3


def test_url_key_reverses_host_labels(spark):
    urls_df = make_df(
        spark,
        "url string",
        [("HTTPS://me@WWW.Example.org:8080/A b?c=D#e",), ("http://a.b",), (None,)],
    )
    assert collect_sorted_tuples(urls_df.select(url_key("url").alias("key"))) == [
        (")/",),
        ("b,a)/",),
        ("org,example,www)/A%20b?c=D",),
    ]


def test_empty_archive_has_no_captures_and_cannot_be_overwritten(spark, folder):
    write_archive(make_df(spark, PAGES.schema, []), folder)
    assert (
        read_all_captures(folder, make_df(spark, PAGES.schema, CRAWLED_PAGES)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGES.schema, CRAWLED_PAGES), folder)


def test_revisit_resolves_correct_payload_with_duplicate_page_ids(spark, folder):
    pages = [
        (page_id, "http://a.org/", html)
        for page_id, html in [(1, "a"), (1, "b"), (2, "a"), (3, "b")]
    ]
    pages_df = make_df(spark, PAGES.schema, pages)
    write_archive(pages_df, folder)
    captures_df = read_captures(
        folder, find_captures(folder, pages_df, exact_url("url"))
    )
    expected = [(1, b"a", None), (1, b"b", None), (2, b"a", 1), (3, b"b", 1)]
    assert (
        collect_sorted_tuples(captures_df, "page_id", "payload", "refers_to")
        == expected
    )
