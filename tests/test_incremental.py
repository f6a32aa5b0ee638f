"""Incremental refresh and streaming jobs equal their batch results, also across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from almanac.operators.buckets import bucket_counts
from almanac.operators.filters import published
from almanac.plans.changes import before_changes
from almanac.plans.index import archive_index, refresh_index, write_index
from almanac.sources.posts import as_posts
from almanac.sources.tables import POST_CHANGES, read_table
from almanac.sources.storage import list_versions
from almanac.streaming.jobs import archive_visitor_rollup, run_stream_counts, stream_apply_post_changes, stream_index_refresh, stream_route_hits
from almanac.plans import traffic
from compare_rows import bag, duck_rows

T = dt.datetime


def _same(a, b):
    assert bag(a.collect()) == bag(b.select(*a.columns).collect())


def _raw_posts(spark, rows):
    return spark.createDataFrame(rows, "id long, post_type string, post_status string, post_date string, post_title string")


def test_refresh_equals_rebuild(spark):
    before = _raw_posts(spark, [
        (1, "book", "publish", "2014-06-04 10:00:00", "a"),
        (2, "book", "publish", "2015-01-01 00:00:00", "b"),
        (3, "post", "publish", "0000-00-00 00:00:00", "c"),
        (4, "post", "draft", "2016-02-02 00:00:00", "d"),
        (5, "movie", "publish", "2016-03-03 00:00:00", "e"),
    ])
    after = _raw_posts(spark, [
        (2, "book", "publish", "2015-01-01 00:00:00", "b"),
        (3, "post", "publish", "2017-05-05 00:00:00", "c"),
        (4, "post", "publish", "2016-02-02 00:00:00", "d"),
        (5, "movie", "publish", "2016-03-03 00:00:00", "e"),
        (6, "book", "publish", "2015-07-07 00:00:00", "f"),
    ])
    # Made-up change feed that turns `before` into `after`.
    changes = spark.createDataFrame([
        (1, T(2026, 1, 1), "delete", "old", 1, 0, "2014-06-04 10:00:00", "book", "publish", "a"),
        (2, T(2026, 1, 2), "update", "old", 3, 0, "0000-00-00 00:00:00", "post", "publish", "c"),
        (2, T(2026, 1, 2), "update", "new", 3, 0, "2017-05-05 00:00:00", "post", "publish", "c"),
        (3, T(2026, 1, 3), "update", "old", 4, 0, "2016-02-02 00:00:00", "post", "draft", "d"),
        (3, T(2026, 1, 3), "update", "new", 4, 0, "2016-02-02 00:00:00", "post", "publish", "d"),
        (4, T(2026, 1, 4), "insert", "new", 6, 0, "2015-07-07 00:00:00", "book", "publish", "f"),
    ], POST_CHANGES)
    previous = archive_index(as_posts(before))
    refreshed = refresh_index(previous, as_posts(after), changes)
    _same(refreshed, archive_index(as_posts(after)))
    assert refreshed.where((F.col("post_type") == "book") & (F.col("year") == 2014)).count() == 0


def _split_posts(src: str, dst: str, first_share: float = 0.6) -> None:
    table = pq.read_table(f"{src}/posts.parquet")
    n = int(table.num_rows * first_share)
    os.makedirs(dst, exist_ok=True)
    pq.write_table(table.slice(0, n), f"{dst}/posts.parquet")
    return table.slice(n)


def test_stream_counts_resume_without_loss_or_double_count(spark, small, scratch):
    folder = f"{scratch}/stream_posts"
    job = f"{scratch}/stream_posts_job"
    rest = _split_posts(small, folder)
    first = run_stream_counts(spark, folder, "monthly", job)
    partial = bucket_counts(published(as_posts(read_table(spark, folder, "posts")), None), "monthly", by=["post_type"])
    _same(first, partial)
    pq.write_table(rest, f"{folder}/posts-000002.parquet")
    second = run_stream_counts(spark, folder, "monthly", job)
    full = bucket_counts(published(as_posts(read_table(spark, small, "posts")), None), "monthly", by=["post_type"])
    _same(second, full)
    again = run_stream_counts(spark, folder, "monthly", job)
    _same(again, full)


def test_stream_weekly_counts_equal_batch(spark, small, scratch):
    got = run_stream_counts(spark, small, "weekly", f"{scratch}/weekly_job")
    want = bucket_counts(published(as_posts(read_table(spark, small, "posts")), None), "weekly", by=["post_type"])
    _same(got, want)


def test_stream_route_hits_counts_each_request_once(spark, small, scratch):
    from almanac.plans.traffic import archive_hits_by_period

    got = stream_route_hits(spark, small, f"{scratch}/hits_job")
    want = archive_hits_by_period(spark, small).select("post_type", "grain", "period_start", "hits")
    _same(got, want)


def _write_changes(rows, path: str) -> None:
    schema = pa.schema([
        ("change_id", pa.int64()), ("changed_at", pa.timestamp("us")), ("op", pa.string()), ("image", pa.string()),
        ("id", pa.int64()), ("post_author", pa.int64()), ("post_date", pa.string()), ("post_type", pa.string()),
        ("post_status", pa.string()), ("post_title", pa.string()),
    ])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)


def test_stream_changes_ignore_late_and_repeated_deliveries(spark, scratch):
    folder = f"{scratch}/changes"
    os.makedirs(folder, exist_ok=True)
    # Made-up change feed delivered in two files; the second repeats a change and
    # brings a late update that is older than the one already applied.
    first = [
        (1, T(2026, 1, 1), "insert", "new", 10, 0, "2020-01-01 00:00:00", "book", "draft", "v1"),
        (3, T(2026, 1, 3), "update", "old", 10, 0, "2020-01-01 00:00:00", "book", "draft", "v1"),
        (3, T(2026, 1, 3), "update", "new", 10, 0, "2020-01-01 00:00:00", "book", "publish", "v3"),
        (4, T(2026, 1, 1), "insert", "new", 11, 0, "2021-01-01 00:00:00", "post", "publish", "gone"),
        (5, T(2026, 1, 5), "delete", "old", 11, 0, "2021-01-01 00:00:00", "post", "publish", "gone"),
    ]
    second = [
        (2, T(2026, 1, 2), "update", "old", 10, 0, "2020-01-01 00:00:00", "book", "draft", "v1"),
        (2, T(2026, 1, 2), "update", "new", 10, 0, "2020-01-01 00:00:00", "book", "draft", "v2"),
        (3, T(2026, 1, 3), "update", "new", 10, 0, "2020-01-01 00:00:00", "book", "publish", "v3"),
    ]
    _write_changes(first, f"{folder}/post_changes.parquet")
    job = f"{scratch}/changes_job"
    stream_apply_post_changes(spark, folder, job)
    _write_changes(second, f"{folder}/post_changes-000002.parquet")
    rows = stream_apply_post_changes(spark, folder, job).collect()
    assert [(r.id, r.post_title, r.post_status) for r in rows] == [(10, "v3", "publish")]
    again = stream_apply_post_changes(spark, folder, job).collect()
    assert [(r.id, r.post_title) for r in again] == [(10, "v3")]


def test_applying_the_feed_to_current_posts_changes_nothing(spark, small, medium):
    """Posts already hold the state after all changes, so the upsert must be a no-op.

    (The odd tables null some posts columns independently of the feed, so the
    premise holds only for the regular tables.)
    """
    from almanac.plans.changes import apply_images, latest_images

    for folder in (small, medium):
        posts = read_table(spark, folder, "posts")
        merged = apply_images(posts, latest_images(read_table(spark, folder, "post_changes")))
        assert merged.columns == posts.columns
        assert merged.exceptAll(posts).count() == 0
        assert posts.exceptAll(merged).count() == 0


def test_an_updates_images_may_arrive_in_separate_batches(spark, scratch):
    # Made-up change feed: one update per id, its two images delivered apart.
    inserts = [(i, T(2026, 1, 1), "insert", "new", i, 0, "2020-01-01 00:00:00", "book", "draft", "v1") for i in range(20)]
    images = {
        image: [(100 + i, T(2026, 1, 2), "update", image, i, 0, "2020-01-01 00:00:00", "book", "publish", title) for i in range(20)]
        for image, title in (("old", "v1"), ("new", "v2"))
    }
    for order in (("old", "new"), ("new", "old")):
        folder, job = f"{scratch}/images_{order[0]}", f"{scratch}/images_{order[0]}_job"
        os.makedirs(folder)
        _write_changes(inserts, f"{folder}/post_changes.parquet")
        for k, image in enumerate(order):
            _write_changes(images[image], f"{folder}/post_changes-{k}.parquet")
            rows = stream_apply_post_changes(spark, folder, job).collect()
        assert len(rows) == 20 and {r.post_title for r in rows} == {"v2"}


def test_streams_read_tables_stored_as_folders(spark, small, scratch):
    folder = f"{scratch}/folders"
    for name in ("posts", "requests", "post_types", "post_changes"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = run_stream_counts(spark, folder, "daily", f"{scratch}/folders_daily")
    _same(got, bucket_counts(published(as_posts(read_table(spark, small, "posts")), None), "daily", by=["post_type"]))
    assert stream_route_hits(spark, folder, f"{scratch}/folders_hits").count() > 0
    assert stream_apply_post_changes(spark, folder, f"{scratch}/folders_changes").count() > 0


def test_late_and_repeated_log_lines_count_once(spark, small, scratch):
    folder, job = f"{scratch}/late", f"{scratch}/late_job"
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{small}/post_types.parquet"), f"{folder}/post_types.parquet")
    # Made-up log lines: (request, day it was logged).
    files = [[(1, 20), (2, 20), (2, 20)], [(3, 1), (4, 21)], [(1, 20), (3, 1), (5, 22)]]
    kind = pq.read_schema(f"{small}/requests.parquet")
    for k, lines in enumerate(files):
        rows = [
            {n: None for n in kind.names}
            | {"request_id": i, "url": "/2014/06/book/", "logged_at": T(2026, 3, day), "requested_at": T(2026, 3, day), "client_id": "c"}
            for i, day in lines
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema=kind), f"{folder}/requests{f'-{k}' if k else ''}.parquet")
        hits = stream_route_hits(spark, folder, job).collect()
    assert [r.hits for r in hits] == [5]


def _deliveries(table: pa.Table, folder: str, name: str, cuts: list[int]) -> list[pa.Table]:
    """The rows of ``table`` in several parts, some rows in two of them, the later ones first."""
    parts = [table.slice(max(0, a - 5), b - a + 5) for a, b in zip([0, *cuts], [*cuts, table.num_rows])]
    return parts[::-1]


def test_index_stream_equals_rebuild_after_late_repeated_batches_and_a_restart(spark, medium, scratch):
    folder, job = f"{scratch}/index_stream", f"{scratch}/index_stream_job"
    os.makedirs(folder)
    posts, feed = pq.read_table(f"{medium}/posts.parquet"), pq.read_table(f"{medium}/post_changes.parquet")
    pq.write_table(posts, f"{folder}/posts.parquet")
    raw = read_table(spark, medium, "posts")
    start = write_index(archive_index(as_posts(before_changes(raw, read_table(spark, medium, "post_changes")))), f"{scratch}/index_start")
    want = archive_index(as_posts(raw))
    assert bag(spark.read.parquet(start).select(*want.columns).collect()) != bag(want.collect())
    parts = _deliveries(feed, folder, "post_changes", [100, 250])
    for k, part in enumerate(parts[:2]):
        pq.write_table(part, f"{folder}/post_changes{f'-{k}' if k else ''}.parquet")
    stream_index_refresh(spark, folder, start, job, files_per_batch=1)
    assert len(list_versions(spark, f"{job}/index")) == 2  # one whole version per batch
    pq.write_table(parts[2], f"{folder}/post_changes-2.parquet")
    _same(stream_index_refresh(spark, folder, start, job), want)
    _same(stream_index_refresh(spark, folder, start, job), want)
    assert len(list_versions(spark, f"{job}/index")) == 3


def test_visitor_rollup_takes_in_deliveries_in_any_order(spark, medium, scratch):
    folder, job = f"{scratch}/visitors", f"{scratch}/visitors_job"
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{medium}/post_types.parquet"), f"{folder}/post_types.parquet")
    for k, part in enumerate(_deliveries(pq.read_table(f"{medium}/requests.parquet"), folder, "requests", [3000, 9000])):
        pq.write_table(part, f"{folder}/requests{f'-{k}' if k else ''}.parquet")
        rows = archive_visitor_rollup(spark, folder, job).collect()
    exact = duck_rows(medium, f"""
        WITH {traffic._DEDUPED}, {traffic._routed('dr')}, h AS (SELECT rtype, grain, period_start, requested_at, client_id FROM routed WHERE period_start IS NOT NULL)
        {' UNION ALL '.join(f"SELECT rtype, grain, period_start, '{s}', CAST(date_trunc('{s}', requested_at) AS DATE), count(DISTINCT client_id) FROM h GROUP BY ALL" for s in ("day", "month", "year"))}
    """)[1]
    found = {tuple(r)[:5]: r.visitors for r in rows}
    assert len(found) == len(rows) == len(exact)
    for *key, n in exact:
        assert abs(found[tuple(key)] - n) <= (1 if n < 10 else 0.1 * n), key
