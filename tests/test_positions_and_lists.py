"""Positions, listings, weekly collapse and rendered lists on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from almanac.api import archive
from almanac.operators.buckets import collapse_repeated_weeks
from almanac.operators.links import render_list
from almanac.operators.listings import dated_listing
from almanac.operators.positions import with_positions


def test_with_positions_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, and many rows tie on the sort key.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") % 17).alias("k"),
        F.col("id"),
    )
    order = [F.col("k").desc(), F.col("id").asc()]
    got = with_positions(df, order, by=["g"], partitions=7).select("id", "pos")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("pos"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_with_positions_without_groups(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("id"))
    got = with_positions(df, [F.col("id").asc()], partitions=5).collect()
    assert sorted((r.id, r.pos) for r in got) == [(i, i + 1) for i in range(5000)]


def _posts(spark, rows):
    return spark.createDataFrame(
        rows, "id long, post_type string, post_status string, post_date timestamp_ntz, post_title string"
    )


def test_listing_cut_then_undated_removed(spark):
    t = dt.datetime
    posts = _posts(spark, [
        (1, "post", "publish", t(2020, 1, 1), "a"),
        (2, "post", "publish", None, "b"),
        (3, "post", "publish", t(2021, 1, 1), "c"),
    ])
    got = dated_listing(posts, "postbypost", 3).select("id", "pos").collect()
    assert [(r.id, r.pos) for r in sorted(got, key=lambda r: r.pos)] == [(3, 1), (1, 2)]
    got2 = dated_listing(posts, "postbypost", 2).collect()
    assert sorted(r.id for r in got2) == [1, 3]


def test_alpha_order_counts_markup_and_case(spark):
    d = dt.datetime(2020, 1, 1)
    titles = ["Éclair", "Zebra", "apple", "<b>Mango</b>", "0", ""]
    posts = _posts(spark, [(i + 1, "post", "publish", d, t) for i, t in enumerate(titles)])
    rows = archive(posts, kind="alpha").orderBy("pos").collect()
    assert [r.post_title for r in rows] == ["", "0", "<b>Mango</b>", "apple", "Zebra", "Éclair"]
    assert [r.text for r in rows][:3] == ["6", "5", "Mango"]


def test_weekly_collapse_drops_repeat_across_years(spark):
    rows = [(2014, 23, 5, 1), (2013, 23, 4, 2), (2013, 22, 1, 3), (None, None, 2, 4)]
    df = spark.createDataFrame(rows, "year int, week int, posts long, pos int")
    got = collapse_repeated_weeks(df).orderBy("pos").collect()
    assert [(r.year, r.week, r.pos) for r in got] == [(2014, 23, 1), (2013, 22, 2), (None, None, 3)]


def test_render_list_empty_and_ordered(spark):
    empty = spark.createDataFrame([], "pos int, link string")
    assert render_list(empty).first().html == ""
    df = spark.createDataFrame([(2, "<b>"), (1, "<a>"), (3, None)], "pos int, link string")
    assert render_list(df).first().html == "<a><b>"


def test_undated_bucket_sorts_oldest(spark):
    t = dt.datetime
    posts = _posts(spark, [
        (1, "book", "publish", t(2014, 6, 4), "x"),
        (2, "book", "publish", None, "y"),
        (3, "book", "Publish", t(2015, 1, 1), "z"),
        (4, "book ", "publish", t(2015, 1, 1), "w"),
    ])
    desc = archive(posts, post_type="book").orderBy("pos").collect()
    assert [(r.year, r.month, r.posts) for r in desc] == [(2014, 6, 1), (None, None, 1)]
    assert desc[0].url == "https://example.com/2014/06/book/" and desc[0].text == "June 2014"
    assert desc[1].link is None
    asc = archive(posts, post_type="book", order="asc").orderBy("pos").collect()
    assert [r.year for r in asc] == [None, 2014]


def test_all_types_lists_equal_each_widget_joined(spark, small):
    """Every (type, kind) string equals that type's own widget links joined in order."""
    from almanac.plans import widgets

    jobs = {
        "yearly": widgets.yearly_archive_links,
        "monthly": widgets.monthly_archive_links,
        "daily": widgets.daily_archive_links,
        "weekly": widgets.weekly_archive_links,
        "postbypost": widgets.postbypost_archive_links,
        "alpha": widgets.alpha_archive_links,
    }
    got = {(r.post_type, r.kind): r.html for r in widgets.archive_lists_all_types(spark, small).collect()}
    types = [r.post_type for r in spark.read.parquet(f"{small}/post_types.parquet").select("post_type").collect()]
    assert len(got) == len(types) * len(jobs)
    for t in types:
        for kind, job in jobs.items():
            rows = sorted(job(spark, small, post_type=t).select("pos", "link").collect())
            want = "".join(r.link for r in rows if r.link is not None)
            assert got[(t, kind)] == want, (t, kind)
