"""The archive call: one function for every archive widget kind, with callbacks.

``archive(posts, ...)`` builds a lazy plan: an optional caller join, the published
filter (or the caller's replacement), one bucket count or record listing, the sort
and limit, and the link columns.  Callbacks take and return Columns or DataFrames,
so Catalyst optimizes through them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.markup import TitleHook
from almanac.operators.buckets import (
    GROUPED_KINDS,
    KIND_KEYS,
    bucket_counts,
    collapse_repeated_weeks,
    normalize_kind,
    normalize_limit,
    ordered_buckets,
)
from almanac.operators.filters import WhereHook, published
from almanac.operators.links import with_bucket_links, with_record_links
from almanac.operators.listings import dated_listing
from almanac.settings import DEFAULT, Settings

JoinHook = Callable[[DataFrame], DataFrame]


def archive(
    posts: DataFrame,
    post_type: str | None = "post",
    kind: str | None = "monthly",
    limit=None,
    order: str = "DESC",
    fmt: str = "html",
    before: str = "",
    after: str = "",
    show_count: bool = False,
    where: WhereHook | None = None,
    join: JoinHook | None = None,
    title: TitleHook | None = None,
    collapse_weeks: bool = False,
    pretty: bool | None = None,
    permalink: Column | str | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Archive rows of one kind with ``pos``, ``url``, ``text`` and ``link``.

    ``posts`` is in archive form (``as_posts``).  ``post_type=None`` builds the
    archive of every type at once, grouped by ``post_type``.

    Grouped kinds (yearly, monthly, daily, weekly) return their keys, ``first_date``
    for weekly, and ``posts``; the undated bucket comes last (first when ascending)
    with NULL link columns.  Listing kinds (postbypost, alpha) return the whole
    records, cut to ``limit`` and then stripped of undated ones; ``order`` does not
    apply to them.  ``join(posts)`` runs before filtering; ``where(default, options)``
    may replace the filter; ``title(title, id)`` rewrites listing titles before tags
    are stripped.  ``permalink`` is a column with the address of each listed record,
    which otherwise is made from its id.  ``collapse_weeks`` drops a weekly row repeating the previous
    row's week number, as the classic weekly widget does.
    """
    k = normalize_kind(kind)
    by = ["post_type"] if post_type is None else []
    type_col = F.col("post_type") if post_type is None else F.lit(post_type)
    source = join(posts) if join is not None else posts
    options = {"kind": k, "limit": limit, "order": order, "fmt": fmt}
    records = published(source, post_type, settings, where=where, options=options)

    if k in GROUPED_KINDS:
        buckets = bucket_counts(records, k, by=by, settings=settings)
        ordered = ordered_buckets(buckets, k, order, normalize_limit(limit), by=by)
        if k == "weekly" and collapse_weeks:
            ordered = collapse_repeated_weeks(ordered, by=by)
        linked = with_bucket_links(ordered, k, type_col, fmt, before, after, show_count, pretty, settings)
        extra = ["first_date"] if k == "weekly" else []
        cols = by + KIND_KEYS[k] + extra + ["posts", "pos", "url", "text", "link"]
        return linked.select(*cols)

    listed = dated_listing(records, k, limit, by=by)
    return with_record_links(listed, type_col, fmt, before, after, title, pretty, settings, permalink)
