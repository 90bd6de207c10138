"""Archives of pages, read back and rebuilt, against a plain count over all pages."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from sensorlake.llm import warc

PAGES = "page_id bigint, url string, html string"


def expected(pages) -> Counter:
    holders = defaultdict(int)
    for page, _, html in pages:
        holders[html or ""] = max(holders[html or ""], page)
    rows = Counter()
    for page, _, html in pages:
        body = (html or "").encode()
        keeper = holders[html or ""]
        revisit = len(body) >= 1000 and keeper != page
        rows[page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", keeper if revisit else None] += 1
    return rows


def archived(spark, folder, pages) -> Counter:
    spark.createDataFrame(pages, PAGES).write.parquet(f"{folder}/pages.parquet")
    return Counter(tuple(r) for r in warc.archive_pages(spark, str(folder)).collect())


def test_odd_pages(spark, tmp_path):
    long, wide = "<p>x</p>" * 200, "é😀\r\n\r\nWARC/1.1\r\n" * 80  # a payload that looks like a record's start
    pages = [(1, "http://a", long), (2, None, long), (3, "http://b\r\nX: y", long), (3, "http://b\r\nX: y", long), (4, "", None), (5, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", wide), (9, "u", wide), (10, "u", "y" * 999), (11, "u", "y" * 999), (12, "u", "z" * 300_000)]
    assert archived(spark, tmp_path, pages) == expected(pages)


def test_no_pages(spark, tmp_path):
    assert archived(spark, tmp_path, []) == Counter()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_pages_of_a_table(spark, data_root, folder):
    location = str(data_root / folder)
    pages = [tuple(r) for r in spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url", "html").collect()]
    assert Counter(tuple(r) for r in warc.archive_pages(spark, location).collect()) == expected(pages)


def test_each_payload_is_stored_once(spark):
    from sensorlake.session import new_work_dir

    body = "<p>same</p>" * 100
    path = new_work_dir(spark, "test-store")
    warc.write_archive(warc.page_records(spark.createDataFrame([(n, "u", body if n < 50 else "short") for n in range(60)], PAGES)), path)
    headers, payloads = warc.store_archive(spark, path)
    assert headers.count() == 60 and sorted(bytes(r.bytes).decode() for r in payloads.collect()) == [body, "short"]
