"""Record filters: the published-records test behind every archive, and period ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.settings import DEFAULT, Settings

WhereHook = Callable[[Column, dict], Column]


def published_predicate(post_type: str | None, settings: Settings = DEFAULT) -> Column:
    """Status exactly the published status and, when given, type exactly ``post_type``.

    Both are literal equalities, so they reach the Parquet scan as pushed filters.
    ``post_type=None`` keeps every type.
    """
    cond = F.col("post_status") == F.lit(settings.published_status)
    if post_type is not None:
        cond = (F.col("post_type") == F.lit(post_type)) & cond
    return cond


def published(
    posts: DataFrame,
    post_type: str | None = "post",
    settings: Settings = DEFAULT,
    where: WhereHook | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Published records of one type (all types when ``post_type`` is None).

    ``where(default, options)`` may narrow or replace the default predicate, the
    status test included; it receives and returns a Column.
    """
    cond = published_predicate(post_type, settings)
    if where is not None:
        cond = where(cond, dict(options or {}, post_type=post_type))
    return posts.where(cond)


def drop_undated(df: DataFrame, date_col: str = "post_date") -> DataFrame:
    """Remove undated rows.  Applied after a limit, a listing may come up short."""
    return df.where(F.col(date_col).isNotNull())


def period_bounds(m: str) -> tuple[str, str, str] | None:
    """Grain and half-open date bounds of an archive ``m`` value (4, 6 or 8 digits).

    Returns None when ``m`` does not name a real year, month or day.
    """
    import datetime as dt

    if not m.isdigit() or len(m) not in (4, 6, 8):
        return None
    y = int(m[:4])
    try:
        if len(m) == 4:
            start, end, grain = dt.date(y, 1, 1), dt.date(y + 1, 1, 1), "year"
        elif len(m) == 6:
            mo = int(m[4:6])
            start = dt.date(y, mo, 1)
            end = dt.date(y + (mo == 12), mo % 12 + 1, 1)
            grain = "month"
        else:
            start = dt.date(y, int(m[4:6]), int(m[6:8]))
            end, grain = start + dt.timedelta(days=1), "day"
    except (ValueError, OverflowError):
        return None
    return grain, start.isoformat(), end.isoformat()


def period_dates(m: str) -> tuple[str, str] | None:
    """Half-open ``yyyy-MM-dd`` range of an archive ``m`` value, None when it names no real date."""
    bounds = period_bounds(m)
    return bounds and bounds[1:]


def in_period(posts: DataFrame, m: str, post_type: str, settings: Settings = DEFAULT) -> DataFrame:
    """Published records of one type dated inside the archive period named by ``m``.

    The period is a half-open timestamp range, which Parquet can push down when the
    date column is stored as a timestamp.  An ``m`` naming no real date gives no rows.
    """
    bounds = period_bounds(m)
    base = published(posts, post_type, settings)
    if bounds is None:
        return base.where(F.lit(False))
    _, start, end = bounds
    d = F.col("post_date")
    return base.where(
        (d >= F.lit(start).cast("timestamp_ntz")) & (d < F.lit(end).cast("timestamp_ntz"))
    )
