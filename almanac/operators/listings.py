"""Record listings: whole records newest first (``postbypost``) or by raw title (``alpha``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.buckets import normalize_limit
from almanac.operators.filters import drop_undated
from almanac.operators.positions import small_positions, with_positions


def by_date_order(date_col: str = "post_date", id_col: str = "id") -> list[Column]:
    """Newest first, undated last, ties by id descending."""
    return [F.col(date_col).desc_nulls_last(), F.col(id_col).desc()]


def by_title_order(title_col: str = "post_title", id_col: str = "id") -> list[Column]:
    """Raw title compared case-insensitively (lower-cased, then code point order).

    Markup and leading spaces count; NULL titles come first; ties by id ascending.
    """
    return [F.lower(F.col(title_col)).asc_nulls_first(), F.col(id_col).asc()]


def listing_order(kind: str) -> list[Column]:
    """Sort of a listing kind."""
    if kind == "postbypost":
        return by_date_order()
    if kind == "alpha":
        return by_title_order()
    raise ValueError(f"{kind!r} is not a listing kind")


def top_n(records: DataFrame, order: list[Column], n: int, by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows per group in ``order``, with ``pos``.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows inside every task
    before the shuffle, so even a hot group sends only ``n`` rows per task.
    """
    numbered = small_positions(records, order, by=by)
    return numbered.where(F.col("pos") <= n)


def ordered_listing(records: DataFrame, kind: str, limit=None, by: list[str] | None = None) -> DataFrame:
    """Whole records of a listing kind with ``pos``, cut to the first ``limit`` per group."""
    order = listing_order(kind)
    n = normalize_limit(limit)
    if n is not None:
        return top_n(records, order, n, by)
    return with_positions(records, order, by=by)


def dated_listing(records: DataFrame, kind: str, limit=None, by: list[str] | None = None) -> DataFrame:
    """A listing cut to ``limit`` and then stripped of undated records, renumbered.

    The cut comes first, so the list may come up short.  Without a limit the cut
    keeps everything, and dropping undated records first gives the same rows.
    """
    order = listing_order(kind)
    n = normalize_limit(limit)
    if n is None:
        return with_positions(drop_undated(records), order, by=by)
    kept = drop_undated(top_n(records, order, n, by)).drop("pos")
    return small_positions(kept, order, by=by)
