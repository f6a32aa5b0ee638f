"""Archive buckets: record counts per year, month, day or week.

Each count is one ``groupBy`` with a partial (map-side) count before the shuffle, so
a hot type or a burst of records on one day costs one combined row per task, not a
large group.  Undated records (NULL date) fall into a bucket whose keys are all
NULL; it sorts as the oldest bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import week_number
from almanac.operators.positions import small_positions
from almanac.settings import DEFAULT, Settings

# Bucket keys of each grouped archive kind.
KIND_KEYS = {
    "yearly": ["year"],
    "monthly": ["year", "month"],
    "daily": ["year", "month", "day"],
    "weekly": ["year", "week"],
}

GROUPED_KINDS = tuple(KIND_KEYS)
LISTING_KINDS = ("postbypost", "alpha")
ALL_KINDS = GROUPED_KINDS + LISTING_KINDS


def normalize_kind(kind: str | None) -> str:
    """Archive kind, ``monthly`` when empty; unknown kinds raise."""
    k = kind or "monthly"
    if k not in ALL_KINDS:
        raise ValueError(f"unknown archive kind {kind!r}; expected one of {', '.join(ALL_KINDS)}")
    return k


def normalize_order(order: str | None) -> str:
    """``ASC`` (any case) or ``DESC``; anything else counts as ``DESC``."""
    return "ASC" if (order or "").upper() == "ASC" else "DESC"


def normalize_limit(limit) -> int | None:
    """None or 0 mean no limit; negative values use their absolute value."""
    if limit is None or limit == "":
        return None
    if isinstance(limit, bool) or not isinstance(limit, int):
        try:
            limit = int(str(limit).strip())
        except ValueError as exc:
            raise ValueError(f"limit must be an integer, got {limit!r}") from exc
    limit = abs(limit)
    return limit or None


def key_columns(kind: str, date_col: str = "post_date", settings: Settings = DEFAULT) -> dict[str, Column]:
    """Bucket key expressions of a grouped kind, computed from the record date."""
    d = F.col(date_col)
    exprs = {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week": week_number(d, settings),
    }
    return {k: exprs[k] for k in KIND_KEYS[kind]}


def bucket_counts(
    records: DataFrame,
    kind: str,
    by: list[str] | None = None,
    date_col: str = "post_date",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Count records per bucket of ``kind``, within ``by`` groups.

    Output: ``by`` columns, the kind's keys, ``first_date`` for weekly buckets (the
    earliest member date), and ``posts``.  Empty periods give no row.
    """
    by = list(by or [])
    keys = key_columns(kind, date_col, settings)
    aggs = []
    if kind == "weekly":
        aggs.append(F.min(F.col(date_col).cast("date")).alias("first_date"))
    aggs.append(F.count(F.lit(1)).alias("posts"))
    grouped = records.groupBy(*[F.col(c) for c in by], *[e.alias(k) for k, e in keys.items()]).agg(*aggs)
    return grouped


def bucket_order(kind: str, order: str = "DESC") -> list[Column]:
    """Sort of a bucket list by time; the undated bucket counts as the oldest."""
    keys = KIND_KEYS[kind]
    if normalize_order(order) == "ASC":
        return [F.col(k).asc_nulls_first() for k in keys]
    return [F.col(k).desc_nulls_last() for k in keys]


def ordered_buckets(
    buckets: DataFrame,
    kind: str,
    order: str = "DESC",
    limit=None,
    by: list[str] | None = None,
) -> DataFrame:
    """Buckets in time order with ``pos`` from 1, cut to the first ``limit`` per group.

    A bucket list is bounded by the calendar (at most one row per day of the covered
    years per group), so numbering it with a window is cheap.
    """
    by = list(by or [])
    sort = bucket_order(kind, order)
    n = normalize_limit(limit)
    numbered = small_positions(buckets, sort, by=by)
    if n is not None:
        numbered = numbered.where(F.col("pos") <= n)
    return numbered


def collapse_repeated_weeks(weekly: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Drop each weekly bucket whose week number equals the previous row's, ignoring the year.

    ``weekly`` must carry ``pos`` in its final order (after any limit).  The first
    row stays, NULL weeks compare equal, dropped counts are lost, and ``pos`` is
    renumbered over the survivors.  This reproduces the classic weekly widget, which
    compares week numbers without the year.
    """
    by = list(by or [])
    w = Window.partitionBy(*by).orderBy("pos") if by else Window.orderBy("pos")
    prev = F.lag("week").over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    flagged = weekly.withColumn("__keep", first | ~F.col("week").eqNullSafe(prev))
    kept = flagged.where(F.col("__keep")).drop("__keep")
    return kept.withColumn("pos", F.row_number().over(w).cast("int"))
