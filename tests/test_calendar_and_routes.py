"""Week numbering, URL routing and title rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.functions.dates import week_number, week_start
from almanac.functions.markup import display_text, escape_html, period_url
from almanac.operators.routing import route, route_queries
from almanac.settings import Settings


def _days(spark, first: str, last: str):
    return spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS d")


def _expected_week(d: dt.date, s: int, k: int) -> int:
    jan1 = dt.date(d.year, 1, 1)
    off = (jan1.isoweekday() % 7 - s) % 7  # days from the week start to 1 January
    return (d.timetuple().tm_yday - 1 + off) // 7 + (1 if 7 - off >= k else 0)


@pytest.mark.parametrize("s,k", [(1, 4), (0, 7), (1, 7), (6, 1), (3, 4)])
def test_week_number_every_day(spark, s, k):
    settings = Settings(start_of_week=s, first_week_min_days=k)
    rows = _days(spark, "1995-01-01", "2025-12-31").select("d", week_number("d", settings).alias("w")).collect()
    for r in rows:
        assert r.w == _expected_week(r.d, s, k), r.d


def test_week_number_known_formats(spark):
    rows = _days(spark, "2000-01-01", "2030-12-31").select(
        "d",
        week_number("d", Settings(start_of_week=0, first_week_min_days=7)).alias("u"),
        week_number("d", Settings(start_of_week=1, first_week_min_days=7)).alias("w"),
        week_number("d", Settings()).alias("iso"),
    ).collect()
    for r in rows:
        assert r.u == int(r.d.strftime("%U"))
        assert r.w == int(r.d.strftime("%W"))
        y, wk, _ = r.d.isocalendar()
        if y == r.d.year:
            assert r.iso == wk
        else:
            assert r.iso == (0 if y < r.d.year else 53)


def test_week_start_crosses_new_year(spark):
    row = spark.sql("SELECT DATE'2015-01-01' AS d").select(week_start("d").alias("s")).first()
    assert row.s == dt.date(2014, 12, 29)


ROUTE_CASES = [
    ("2014/1/1/book", ("day", "201411", "book", 1, dt.date(2014, 1, 1))),
    ("2014//book", ("month", "2014", "book", 1, None)),
    ("https://example.com/2014/06/book/page/2/?utm=x#top", ("month_paged", "201406", "book", 2, dt.date(2014, 6, 1))),
    ("/2014/book/page/0/", ("year_paged", "2014", "book", 1, dt.date(2014, 1, 1))),
    ("/2014/book/page//", None),
    ("/2014/book/page/99999999999/", ("year_paged", "2014", "book", None, dt.date(2014, 1, 1))),
    ("/2014/02/30/book/", ("day", "20140230", "book", 1, None)),
    ("/14/book/", ("year", "14", "book", 1, None)),
    ("/2014/Book/", None),
    ("/blog/2014/book/", None),
    ("/?m=201406", None),
    ("/2014/06/", None),
    ("/", None),
]


def test_route_cases(spark):
    rows = [(i, u) for i, (u, _) in enumerate(ROUTE_CASES)]
    df = spark.createDataFrame(rows, "request_id long, url string")
    types = spark.createDataFrame([("book",), ("post",)], "post_type string")
    got = {r.request_id: r for r in route(df, types).collect()}
    for i, (url, want) in enumerate(ROUTE_CASES):
        r = got[i]
        if want is None:
            assert r.rule is None and r.post_type is None and r.period_start is None, url
        else:
            assert (r.rule, r.m, r.post_type, r.page, r.period_start) == want, url


def test_route_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "/2014/book/"), (1, "/2014/book/"), (2, "/nowhere")], "request_id long, url string")
    types = spark.createDataFrame([("book",)], "post_type string")
    assert route(df, types).count() == 3


def test_display_text_rules(spark):
    # Made-up titles covering blank, tag-only, unclosed-tag and entity cases.
    rows = [(1, None), (2, ""), (3, "0"), (4, "<i></i>"), (5, "a <b>bold</b> move"), (6, "x < y"), (7, "   "), (8, "Tom &amp; Jerry")]
    df = spark.createDataFrame(rows, "id long, post_title string")
    got = dict(df.select("id", display_text("post_title", "id").alias("t")).collect())
    assert got == {1: "1", 2: "2", 3: "3", 4: "", 5: "a bold move", 6: "x < y", 7: "   ", 8: "Tom &amp; Jerry"}


def test_escape_keeps_entities(spark):
    df = spark.createDataFrame([("a & b &amp; c &#8211; d &#x2013; <e> \"f\"",)], "v string")
    out = df.select(escape_html("v").alias("e")).first().e
    assert out == "a &amp; b &amp; c &#8211; d &#x2013; &lt;e&gt; &quot;f&quot;"


def test_long_rule_tables_keep_first_match_order(spark):
    """Rules past one CASE chain still apply in order, first match winning."""
    from almanac.operators.routing import RULES_PER_CHAIN, route_with_rules

    n = RULES_PER_CHAIN * 2 + 7
    # Made-up host rules: "r{i}" matches paths "x{i}"; the last rule catches everything.
    rules = [(f"r{i}", f"x{i}") for i in range(n)] + [("catch_all", ".*")]
    urls = spark.createDataFrame(
        [(1, "/x0/"), (2, f"/x{RULES_PER_CHAIN}"), (3, f"/x{n - 1}?q=1"), (4, "/other/"), (5, "/2014/post/")],
        "request_id long, url string",
    )
    types = spark.createDataFrame([("post",)], "post_type string")
    got = {r.request_id: r.served_by for r in route_with_rules(urls, types, rules).collect()}
    assert got == {1: "r0", 2: f"r{RULES_PER_CHAIN}", 3: f"r{n - 1}", 4: "catch_all", 5: "year"}


QUERY_CASES = [
    ("https://example.com/?m=2014&amp;w=23&post_type=book", ("week", "book", 1, dt.date(2014, 6, 2), dt.date(2014, 6, 9))),
    ("?m=2014&w=1", ("week", "post", 1, dt.date(2014, 1, 1), dt.date(2014, 1, 6))),
    ("/?m=2014&w=53", ("week", "post", 1, dt.date(2014, 12, 29), dt.date(2015, 1, 1))),
    ("/?m=2016&w=0", ("week", "post", 1, dt.date(2016, 1, 1), dt.date(2016, 1, 4))),
    ("/?m=2014&w=0", None),
    ("/?m=2014&w=54", None),
    ("/?m=201406&w=23", None),
    ("/?m=2014&w=", None),
    ("/?m=201406&paged=3#top", ("month", "post", 3, dt.date(2014, 6, 1), dt.date(2014, 7, 1))),
    ("/?m=20140604&m=2015&paged=0", ("year", "post", 1, dt.date(2015, 1, 1), dt.date(2016, 1, 1))),
    ("/?m=20140230", None),
    ("/?m=2014&post_type=Book", None),
    ("/?m=2014&post_type=", None),
    ("/?m=2014&paged=1234567890", None),
    ("/?xm=2014", None),
    ("/2014/?m=2014", None),
    ("/?p=5", None),
]


def test_query_links(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(QUERY_CASES)], "request_id long, url string")
    types = spark.createDataFrame([("book",), ("post",)], "post_type string")
    got = {r.request_id: tuple(r)[2:] for r in route_queries(df, types).collect()}
    assert got == {i: want for i, (_, want) in enumerate(QUERY_CASES) if want}


@pytest.mark.parametrize("first_day,least", [(1, 4), (0, 7), (0, 1), (6, 4), (3, 7)])
def test_every_weekly_link_leads_to_its_own_week(spark, first_day, least):
    settings = Settings(start_of_week=first_day, first_week_min_days=least)
    days = spark.sql("SELECT explode(sequence(DATE'2008-01-01', DATE'2028-12-31')) AS d")
    weeks = days.groupBy(F.year("d").alias("year"), week_number("d", settings).alias("week")).agg(F.min("d").alias("first"), F.max("d").alias("last"))
    links = weeks.withColumn("url", period_url("week", F.lit("book"), settings=settings))
    routed = route_queries(links, spark.createDataFrame([("book",)], "post_type string"), settings=settings)
    assert routed.where("grain = 'week' and period_start = first and period_end = date_add(last, 1)").count() == weeks.count()
