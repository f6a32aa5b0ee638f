"""Calendar expressions over record dates.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen.  Record dates are local wall-clock times without a zone
(``TIMESTAMP_NTZ``); nothing here shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.settings import DEFAULT, Settings

# Text form of a stored local date-time; anything else, including the zero date
# "0000-00-00 00:00:00", means the record is undated.
LOCAL_DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_datetime(text: Column | str) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; NULL when not a real date-time.

    The shape test rejects unpadded or partial forms that a plain cast would accept;
    ``try_cast`` then rejects impossible dates such as the zero date or 30 February
    without failing the job under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_DATETIME_SHAPE), t.try_cast("timestamp_ntz"))


def week_number(ts: Column | str, settings: Settings = DEFAULT) -> Column:
    """Archive week number of a date inside its own calendar year.

    Weeks start on ``settings.start_of_week``.  Days before the first week start
    belong to week 0, or to week 1 when at least ``first_week_min_days`` of that
    partial week fall in the new year.  With Monday starts and four days this is the
    ISO week wherever the ISO year equals the calendar year; it never returns ISO
    week 1 for late December, so a year's buckets never merge with the next year's.
    """
    d = _col(ts).cast("date")
    jan1 = F.trunc(d, "year")
    off = F.pmod(F.dayofweek(jan1) - 1 - F.lit(settings.start_of_week), F.lit(7))
    full_first = F.when(F.lit(7) - off >= F.lit(settings.first_week_min_days), 1).otherwise(0)
    return (F.floor((F.dayofyear(d) - 1 + off) / 7) + full_first).cast("int")


def week_bounds(year: Column | str, week: Column | str, settings: Settings = DEFAULT) -> tuple[Column, Column]:
    """First day of an archive week inside its year, and the day after its last.

    The reverse of ``week_number``; both are NULL if the year has no day in that week.
    """
    jan1 = F.try_make_timestamp_ntz(years=_col(year), months=F.lit(1), days=F.lit(1), hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)).cast("date")
    next_year = F.add_months(jan1, 12)
    off = F.pmod(F.dayofweek(jan1) - 1 - F.lit(settings.start_of_week), F.lit(7))
    full_first = F.when(F.lit(7) - off >= F.lit(settings.first_week_min_days), 1).otherwise(0)
    # Days since 1 January at which the week begins; the first one is cut off by New Year.
    begin = ((_col(week) - full_first) * 7 - off).cast("int")
    start, end = F.greatest(jan1, F.date_add(jan1, begin)), F.least(next_year, F.date_add(jan1, begin + 7))
    real = start < end
    return F.when(real, start), F.when(real, end)


def week_start(ts: Column | str, settings: Settings = DEFAULT) -> Column:
    """First day of the week holding the date, crossing New Year when it must."""
    d = _col(ts).cast("date")
    back = F.pmod(F.dayofweek(d) - 1 - F.lit(settings.start_of_week), F.lit(7))
    return F.date_sub(d, back)


def week_end(ts: Column | str, settings: Settings = DEFAULT) -> Column:
    """Last day of the week holding the date."""
    return F.date_add(week_start(ts, settings), 6)


def calendar_columns(ts: Column | str, settings: Settings = DEFAULT) -> dict[str, Column]:
    """Year, month, day, week number and ``yyyy-MM-dd`` text of a record date."""
    t = _col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": week_number(t, settings),
        "date_text": F.date_format(t, "yyyy-MM-dd"),
    }


def period_start(grain: Column | str, ts: Column | str) -> Column:
    """First day of the year, month or day (by ``grain``) holding the date."""
    g = _col(grain)
    d = _col(ts).cast("date")
    return (
        F.when(g == "year", F.trunc(d, "year"))
        .when(g == "month", F.trunc(d, "month"))
        .when(g == "day", d)
    )


def period_end(grain: Column | str, start: Column | str) -> Column:
    """First day of the next year, month or day after a period start."""
    g = _col(grain)
    s = _col(start)
    return (
        F.when(g == "year", F.add_months(s, 12))
        .when(g == "month", F.add_months(s, 1))
        .when(g == "day", F.date_add(s, 1))
    )
