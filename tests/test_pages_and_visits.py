"""Pages, terms and visits on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from almanac.api import archive
from almanac.operators import paging
from almanac.plans.categories import covered_terms
from almanac.plans.history import index_at
from almanac.plans.index import archive_index
from almanac.plans.pages import changed_pages, records_with_terms, static_pages
from almanac.plans.readership import record_asked_for, with_visits
from almanac.sources.posts import as_posts
from almanac.sources.tables import POST_CHANGES
from compare_rows import bag

RAW = "id long, post_type string, post_status string, post_date string, post_title string, post_name string"


def _posts(spark, ids, title="t"):
    return as_posts(spark.createDataFrame([(i, "book", "publish", f"2014-06-{1 + i // 20:02d} 10:00:{i % 20:02d}", title, f"slug-{i}") for i in ids], RAW))


def test_covered_terms_with_chains_circles_and_foreign_parents(spark):
    # 1 <- 2 <- ... <- 9 is a chain; 20, 21, 22 form a circle with 23 below; 30 hangs on a tag, 31 on nothing known.
    parents = {1: 0, **{i: i - 1 for i in range(2, 10)}, 20: 22, 21: 20, 22: 21, 23: 20, 30: 99, 31: 1000}
    rows = [(i, "category", p) for i, p in parents.items()] + [(99, "post_tag", 1)]
    found = {}
    for r in covered_terms(spark.createDataFrame(rows, "term_id long, taxonomy string, parent long")).collect():
        found.setdefault(r.term_id, []).append(r.covered)
    want = {i: list(range(i, 10)) for i in range(1, 10)} | {i: [20, 21, 22, 23] for i in (20, 21, 22)} | {23: [23], 30: [30], 31: [31]}
    assert {k: sorted(v) for k, v in found.items()} == want


def test_listings_take_the_callers_permalink(spark):
    posts = _posts(spark, [3, 4]).withColumn("own", F.when(F.col("id") == 4, F.concat(F.lit("https://books.example/"), "post_name")))
    rows = archive(posts, post_type="book", kind="postbypost", permalink="own").collect()
    assert [r.url for r in rows] == ["https://books.example/slug-4book/", "https://example.com/3/book/"]


def test_static_pages_name_their_neighbours(spark):
    pages = static_pages(_posts(spark, range(45)), F.concat(F.lit("https://x/"), "post_name", F.lit("/"))).where("grain = 'year'").orderBy("page").collect()
    base = "https://example.com/2014/book/"
    urls = [base, *(f"{base}page/{n}/" for n in range(2, 6))]
    assert [(p.newer_url, p.url, p.older_url) for p in pages] == list(zip([None, *urls], urls, [*urls[1:], None]))
    assert pages[0].html.startswith('<li><a href="https://x/slug-44/book/">t</a></li>') and pages[4].html.count("<li>") == 5


def test_changed_pages_follow_a_shift_by_one_record(spark):
    before, after = _posts(spark, range(30)), _posts(spark, [i for i in range(31) if i != 12])
    changed = spark.createDataFrame([(12,), (30,)], "id long")
    rows = {(r.grain, r.period_start.day, r.page): r.change for r in changed_pages(before, after, changed).collect()}
    # Record 30 comes first and 12 leaves, so of the year and month only the last page stays as it was.
    whole = {(grain, 1, page): "changed" for grain in ("year", "month") for page in (1, 2)}
    assert rows == whole | {("day", 1, 1): "changed", ("day", 1, 2): "changed", ("day", 2, 1): "changed", ("day", 2, 2): "new"}
    titled = _posts(spark, range(30), title=None)
    assert {r.change for r in changed_pages(before, titled, spark.range(30)).collect()} == {"changed"}
    assert changed_pages(before, before, spark.range(30)).count() == 0
    assert {r.change for r in changed_pages(before, before.limit(0), spark.range(30)).collect()} == {"gone"}


def test_archives_asked_for_are_ranked_without_a_table_of_their_days(spark, monkeypatch, capsys):
    place = paging.with_positions
    monkeypatch.setattr(paging, "with_positions", lambda df, *args, **kwargs: (df.explain(True), place(df, *args, **kwargs))[1])
    keys = [("book", "year", dt.date(2014, 1, 1)), ("book", "day", dt.date(2014, 6, 2)), ("post", "year", dt.date(2014, 1, 1))]
    only = spark.createDataFrame([*keys, keys[0]], "post_type string, grain string, period_start date")
    rows = paging.number_pages(_posts(spark, range(45)), only=only).collect()
    assert "explode" in (plan := capsys.readouterr().out) and "sequence" not in plan
    want = {("year", i, 45 - i, (44 - i) // 10 + 1) for i in range(45)} | {("day", i, 40 - i, (39 - i) // 10 + 1) for i in range(20, 40)}
    assert len(rows) == len(want) and {(r.grain, r.id, r.rank, r.page) for r in rows} == want


def test_terms_that_share_a_slug_give_a_record_once(spark):
    terms = spark.createDataFrame([(1, "category", "a"), (2, "category", "a"), (3, "post_tag", "a")], "term_id long, taxonomy string, slug string")
    links = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (7, 3), (8, 2), (9, 4)], "post_id long, term_id long")
    rows = records_with_terms(spark.range(10), links, terms).collect()
    assert sorted(tuple(r) for r in rows) == [(7, "category", "a"), (7, "post_tag", "a"), (8, "category", "a")]


def test_counts_of_a_past_moment(spark):
    def at(day):
        return dt.datetime(2026, 1, day)

    now = [(1, "book", "publish", "2014-06-01 00:00:00", "x", "x"), (2, "post", "publish", "0000-00-00 00:00:00", "x", "x")]
    # Made-up feed: 1 was a draft until the 3rd and of 2013 until the 5th; 3 was deleted on the 4th; 2 was inserted on the 6th.
    feed = [
        (1, at(3), "update", "old", 1, 0, "2013-01-01 00:00:00", "book", "draft", "x"),
        (1, at(3), "update", "new", 1, 0, "2013-01-01 00:00:00", "book", "publish", "x"),
        (3, at(5), "update", "old", 1, 0, "2013-01-01 00:00:00", "book", "publish", "x"),
        (3, at(5), "update", "new", 1, 0, "2014-06-01 00:00:00", "book", "publish", "x"),
        (2, at(4), "delete", "old", 3, 0, "2012-01-01 00:00:00", "book", "publish", "x"),
        (4, at(6), "insert", "new", 2, 0, "0000-00-00 00:00:00", "post", "publish", "x"),
    ]
    changes = spark.createDataFrame([*feed, feed[2]], POST_CHANGES)
    posts = spark.createDataFrame(now, RAW)
    rows = index_at(posts, changes, [at(2), at(4), at(5), at(9)]).where("grain = 'year'").collect()
    want = {(at(2), "book", 2012), (at(4), "book", 2013), (at(5), "book", 2014), (at(9), "book", 2014), (at(9), "post", None)}
    assert {(r.as_of, r.post_type, r.year) for r in rows} == want and {r.posts for r in rows} == {1}
    latest = index_at(posts, changes, [at(9)]).drop("as_of")
    assert bag(latest.collect()) == bag(archive_index(as_posts(posts)).select(*latest.columns).collect())


def test_visits_equal_a_walk_through_each_visitors_requests(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = [(i, f"c{min(9, int(rng.expovariate(0.5)))}", start + dt.timedelta(minutes=rng.choice([5, 60, 600]) * rng.randrange(40))) for i in range(600)]
    want, last, begun = set(), {}, {}
    for i, client, when in sorted(rows, key=lambda r: r[2]):
        if client not in last or when - last[client] > dt.timedelta(minutes=30):
            begun[client] = when
        last[client] = when
        want.add((i, begun[client]))
    df = spark.createDataFrame(rows, "request_id long, client_id string, requested_at timestamp_ntz")
    for hours in (1, 6, 10_000):
        found = with_visits(df, dt.timedelta(minutes=30), dt.timedelta(hours=hours))
        assert {(r.request_id, r.started_at) for r in found.collect()} == want


def test_requests_for_records(spark):
    cases = {"/12/": 12, "https://x.y/0012?a=b": 12, "/?p=5&p=7#x": 7, "?p=5": 5, "/?p=5x": None, "/12/13": None, "/a/?p=5": None, "/": None, "/99999999999999999999": None, "/12?p=5": 12}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r[0]: r[1] for r in df.select("url", record_asked_for(F.col("url"))).collect()} == cases
