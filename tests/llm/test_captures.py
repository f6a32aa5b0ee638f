"""Web archives: round trips, revisits, and lookups through the two-level index."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almanac.llm.captures import archived_pages, make_record, parse_record, read_captures, url_key, write_archive

PAGE = "page_id long, url string, html string"


def plain(rows):
    """What the archive must say about (id, html) rows, by comparing every payload."""
    first = {}
    for i, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    for i, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[html or ""] != i
        yield i, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pages_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{path}/pages.parquet").collect()
    found = [tuple(r) for r in archived_pages(spark, path).collect()]
    assert sorted(found, key=str) == sorted(plain([(p.page_id, p.html) for p in pages]), key=str)


def test_index_finds_every_url(spark, tmp_path):
    """Many small blocks and files, and one URL that fills several blocks of several files."""
    urls = ["https://a.example.com/same"] * 90 + [f"http://h{i % 5}.example.org/p/{i}?q=1" for i in range(150)]
    html = ["", "é\r\n\r\nb", "same"] * 80
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], f"{PAGE}, file string").repartition(4)
    archive = write_archive(pages, str(tmp_path), block_lines=7, file_bytes=5000)
    assert len(list(Path(archive, "records").iterdir())) > 8
    for asked in (["https://a.example.com/same", "HTTPS://A.example.com/same#top", "http://nowhere.example/"], [urls[100]], sorted(set(urls))):
        rows = read_captures(spark.createDataFrame([(u,) for u in asked], "url string"), archive).collect()
        want = [i for i, u in enumerate(urls) if u in asked]
        assert sorted(r.id for r in rows) == want
        for r in rows:
            assert r.url == urls[r.id] and r.payload == (html[r.id].encode() if r.id < 3 else None) and r.payload_bytes == len(html[r.id].encode())
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(archive, "records").glob("*.warc.gz"))
    assert text.count(b"WARC/1.1\r\n") == 240  # any reader of gzip members can read the files


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(["ab", "ab", "abc", "abc"])], PAGE)
    rows = read_captures(pages, write_archive(pages, str(tmp_path), least_bytes=3)).collect()
    assert sorted((r.id, r.record_type, r.refers_to) for r in rows) == [(0, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 2)]


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, None), (None, "http://x/\r\nWARC-Type: y", "a"), (4, "http://x/", "a"), (4, "http://x/", "a"), (7, "no url", "long " * 300_000)]
    pages = spark.createDataFrame(rows, PAGE)
    found = read_captures(pages, write_archive(pages, str(tmp_path))).collect()
    assert sorted(((r.id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=str) == sorted(
        [(0, "response", None, 0), (0, "revisit", 4, 1), (4, "response", None, 1), (4, "response", None, 1), (7, "response", None, 1_500_000)], key=str
    )
    empty = write_archive(pages.limit(0), str(tmp_path))
    assert read_captures(pages, empty).count() == 0


def test_keys_begin_with_the_reversed_host(spark):
    urls = ["https://user@Blog.Example.com:80/A?b#c", "//x.y/z", "/path#f", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["com,example,blog:80)/A?b", "y,x)/z", "/path", ""]


def test_damaged_records_are_refused():
    record = make_record(1, "http://x/", b"payload", None, "2020-01-01T00:00:00Z")
    assert parse_record(record)[1] == b"payload"
    with pytest.raises(ValueError):
        parse_record(gzip.compress(gzip.decompress(record).replace(b"payload", b"paYload")))
