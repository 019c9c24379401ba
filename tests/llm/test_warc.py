import gzip
import hashlib
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tailback.llm import plans
from tailback.llm.capture_index import (
    build_capture_index,
    find_prefixes,
    find_urls,
    url_key,
)
from tailback.llm.warc import read_captures, write_archives
from tests.compare import assert_same_rows
from tests.llm.corpora import frame, sample

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 6, 12)

# All pages are synthetic; two of the values attempt WARC header or record injection.
FORGED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (-1, None, None),
    (1, "", ""),
    (2, "http://a.example.org/x\r\nWARC-Type: revisit", FORGED_WARC_RECORD),
    (3, "http://example.org/long", "long " * 500_000),
    (4, "http://example.org/small", "x" * 99),
    (5, "http://example.org/small", "x" * 99),
    (7, "http://example.org/é", "é" * 50),
    (6, "http://examples.org/", "é" * 50),
]
HOT_KEY_PAGES = [(n, "https://hot.example.com/", "same " * 40) for n in range(100, 200)]
SITE_PAGES = [
    (n, f"http://s{n % 7}.example.net/{n}", f"page {n}") for n in range(200, 400)
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    rows = [
        *EDGE_CASE_PAGES,
        *HOT_KEY_PAGES,
        *SITE_PAGES,
        EDGE_CASE_PAGES[2],
        (None, "http://example.org/", "x"),
    ]
    captures_df = write_archives(
        frame(spark, rows, PAGE_SCHEMA), f"{crawl_dir}/warc", NOON, archive_bytes=9000
    )
    build_capture_index(captures_df, f"{crawl_dir}/index", lines_per_block=5)
    return crawl_dir


def test_all_pages_round_trip_through_index(spark, crawl):
    pages = EDGE_CASE_PAGES + HOT_KEY_PAGES + SITE_PAGES
    result_df = read_captures(
        find_urls(frame(spark, pages, PAGE_SCHEMA), f"{crawl}/index"), f"{crawl}/warc"
    )
    original_ids = {7: 6} | dict.fromkeys(range(101, 200), 100)
    expected = [
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html in pages
    ]
    assert_same_rows(result_df.drop("url"), expected)


def test_archives_are_sequentially_readable_without_index(crawl):
    archives = list((crawl / "warc").glob("*.warc.gz"))
    types = []
    for archive in archives:
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2024-05-06T12:00:00Z" in header
            )
            types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            remaining = remaining[
                int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) + 4 :
            ]
    assert len(archives) > 5 and (
        types.count(b"response"),
        types.count(b"revisit"),
    ) == (208, 100)


def test_lookups_by_url_and_by_prefix(spark, crawl):
    urls = [
        "HTTPS://WWW.Example.org:443/small#top",
        "http://a/",
        "http://zz.zz/",
        "example.org/s",
    ]
    matches_df = find_urls(frame(spark, zip(urls), "url string"), f"{crawl}/index")
    assert_same_rows(matches_df.select("page_id"), [(4,), (5,)])
    prefixes_df = frame(
        spark, zip(["net,example,s3)", "org,example)", "x", None]), "prefix string"
    )
    expected = [3, 4, 5, 7, *(n for n in range(200, 400) if n % 7 == 3)]
    assert_same_rows(
        find_prefixes(prefixes_df, f"{crawl}/index").select("page_id"), zip(expected)
    )


def test_url_key_normalizes_url_and_reverses_host(spark):
    expected_keys = {
        "https://www.Example.com/A?y=2&x=1#top": "com,example)/A?x=1&y=2",
        "http://user@a.b.example.com:8080": "com,example,b,a:8080)/",
        "example.com:80?": "com,example)/",
        None: "about:blank)/",
    }
    urls_df = frame(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_rejects_revisit_with_payload_digest_mismatch(spark, crawl):
    revisit_df = find_urls(
        frame(spark, [EDGE_CASE_PAGES[6]], PAGE_SCHEMA), f"{crawl}/index"
    )
    corrupted_df = revisit_df.withColumns(
        {f"payload_{c}": col(c) for c in ("archive", "offset", "length")}
    )
    with pytest.raises(Exception, match="another digest"):
        read_captures(corrupted_df, f"{crawl}/warc").collect()


def test_handles_empty_input(spark, tmp_path):
    captures_df = write_archives(
        frame(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc", NOON
    )
    build_capture_index(captures_df, f"{tmp_path}/index")
    matches_df = find_urls(
        frame(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), f"{tmp_path}/index"
    )
    assert read_captures(matches_df, f"{tmp_path}/warc").isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    expected = [
        (page_id, len(html.encode()), hashlib.sha256(html.encode()).hexdigest(), url)
        for page_id, url, html in sample(sample_dir, "pages", "page_id", "url", "html")
    ]
    result_df = plans.archive_pages(spark, sample_dir)
    assert_same_rows(result_df.drop("record_type", "refers_to"), expected)


def test_hot_key_lookup_is_distributed_across_partitions(spark, tmp_path):
    captures_df = spark.range(4000).selectExpr(
        "'https://example.com/' AS url",
        "id AS page_id",
        *[f"'a' AS {prefix}archive" for prefix in ("", "payload_")],
        *[
            f"id AS {prefix}{name}"
            for prefix in ("", "payload_")
            for name in ("offset", "length")
        ],
    )
    build_capture_index(captures_df, str(tmp_path))
    prefixes_df = spark.range(1).selectExpr("'com,example' AS prefix")
    for matches_df in (
        find_urls(captures_df, str(tmp_path)),
        find_prefixes(prefixes_df, str(tmp_path)),
    ):
        partition_sizes = [
            row["count"]
            for row in matches_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000
