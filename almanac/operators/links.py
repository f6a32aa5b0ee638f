"""Archive links: labels, URLs and markup for buckets and records, and rendered lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.dates import week_end, week_start
from almanac.functions.markup import (
    TitleHook,
    count_badge,
    day_label,
    display_text,
    link_markup,
    month_label,
    period_url,
    record_url,
)
from almanac.settings import DEFAULT, Settings

_GRAIN_OF_KIND = {"yearly": "year", "monthly": "month", "daily": "day", "weekly": "week"}

# Rows per first-level chunk when a list is concatenated in two steps.
RENDER_CHUNK = 4096


def bucket_url(kind: str, post_type: Column, pretty: bool | None = None, settings: Settings = DEFAULT) -> Column:
    """URL of each bucket of a grouped kind; NULL for the undated bucket."""
    return period_url(_GRAIN_OF_KIND[kind], post_type, pretty=pretty, settings=settings)


def bucket_text(kind: str, settings: Settings = DEFAULT) -> Column:
    """Link text of each bucket of a grouped kind; NULL for the undated bucket."""
    if kind == "yearly":
        return F.col("year").cast("string")
    if kind == "monthly":
        return month_label("year", "month", settings)
    if kind == "daily":
        return day_label("year", "month", "day", settings)
    if kind == "weekly":
        from almanac.functions.markup import week_label

        return week_label(week_start("first_date", settings), week_end("first_date", settings), settings)
    raise ValueError(f"{kind!r} is not a grouped kind")


def with_bucket_links(
    buckets: DataFrame,
    kind: str,
    post_type: Column,
    fmt: str = "html",
    before: str = "",
    after: str = "",
    show_count: bool = False,
    pretty: bool | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Add ``url``, ``text`` and ``link`` to buckets; the undated bucket gets NULLs."""
    tail = count_badge("posts", after) if show_count else F.lit(after)
    out = buckets.withColumn("url", bucket_url(kind, post_type, pretty, settings)).withColumn(
        "text", bucket_text(kind, settings)
    )
    return out.withColumn("link", link_markup("url", "text", fmt, before, tail))


def with_record_links(
    records: DataFrame,
    post_type: Column,
    fmt: str = "html",
    before: str = "",
    after: str = "",
    title_hook: TitleHook | None = None,
    pretty: bool | None = None,
    settings: Settings = DEFAULT,
    permalink: Column | str | None = None,
) -> DataFrame:
    """Add ``url``, ``text`` and ``link`` to listed records; ``permalink`` as in ``record_url``."""
    out = records.withColumn("url", record_url("id", post_type, pretty, settings, permalink)).withColumn(
        "text", display_text("post_title", "id", title_hook)
    )
    return out.withColumn("link", link_markup("url", "text", fmt, before, after))


def render_list(links: DataFrame, by: list[str] | None = None, link_col: str = "link", pos_col: str = "pos") -> DataFrame:
    """Concatenate links in ``pos`` order into one string per ``by`` group.

    NULL links (undated buckets) contribute nothing.  With no ``by`` and no rows the
    result is one row holding the empty string.  The concatenation runs in two
    steps: chunks of ``RENDER_CHUNK`` consecutive positions are joined in parallel,
    then the chunk strings are joined, so no task sorts a whole group's rows.
    """
    by = list(by or [])
    rows = links.where(F.col(link_col).isNotNull()).select(
        *by, F.col(pos_col).alias("__pos"), F.col(link_col).alias("__link")
    )
    chunked = rows.withColumn("__chunk", F.floor((F.col("__pos") - 1) / RENDER_CHUNK))
    first = chunked.groupBy(*by, "__chunk").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("__pos", "__link"))), lambda x: x["__link"]
            ),
            "",
        ).alias("__part")
    )
    joined = first.groupBy(*by).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("__chunk", "__part"))), lambda x: x["__part"]
            ),
            "",
        ).alias("html")
    )
    if by:
        return joined
    # A global aggregate always yields one row; coalesce the no-row case to "".
    return joined.select(F.coalesce(F.col("html"), F.lit("")).alias("html"))
