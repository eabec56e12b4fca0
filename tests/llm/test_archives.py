"""Archives give every page back through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from rulebook.llm import archives, queries


def expected(rows):
    holder = {}
    for i, _, html in rows:
        if i is not None:
            holder[html or ""] = max(holder.get(html or "", i), i)
    out = Counter()
    for i, _, html in rows:
        if i is not None:
            data, last = (html or "").encode(), holder[html or ""]
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            out[i, len(data), digest, "response" if last == i else "revisit", None if last == i else last] += 1
    return out


def test_given_tables(spark, any_tables):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{any_tables}/pages.parquet").collect()]
    assert Counter(map(tuple, queries.archived_pages(spark, any_tables).collect())) == expected(rows)


def test_lookup_of_some_urls_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK", 3)
    rows = [(i, f"http://h{i % 3}.example.com/a?{i % 5}", f"<p>{i % 4}</p>\r\n\r\n") for i in range(40)]
    rows += [(50, None, None), (51, "no url\twith\nbreaks", ""), (52, "http://[bad", "é" * 1000), (None, "http://x", "x"), (53, "http://H1.example.com/a?1", "y")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, file int")
    captures = archives.write_archives(pages)
    index = archives.write_index(captures)
    found = archives.read_records(archives.look_up(index, pages.where("page_id in (1, 50, 51, 52)"))).collect()
    key = {archives.url_key(r[1]) for r in rows if r[0] in (1, 50, 51, 52)}
    assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows if r[0] is not None and archives.url_key(r[1]) in key)
    texts = {r[0]: r[2] or "" for r in rows}
    assert all(r.payload == texts[r.page_id] for r in found if r.record_type == "response")
    place = captures.first()
    data = Path(place.file.removeprefix("file:")).read_bytes()[place.offset : place.offset + place.length]
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")


def test_keys_and_no_pages(spark):
    assert archives.url_key("https://www.example.com:80/a/b?c=1#d") == "com,example,www)/a/b?c=1"
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = archives.write_index(archives.write_archives(pages))
    assert archives.look_up(index, pages).collect() == []


def test_addresses_with_separators(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK", 20)
    # Addresses made up for the test: tabs, line feeds and backslashes sort apart from their written form.
    urls = ["page{}", "page\t{}", "page%09{}", "page\\t{}", "page\n{}", "http://example.com/a\\{}"]
    rows = [(i, urls[i % len(urls)].format(i), f"<p>{i}</p>") for i in range(1_200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archives.look_up(archives.write_index(archives.write_archives(pages)), pages).collect()
    assert sorted(r.page_id for r in found) == list(range(1_200))
