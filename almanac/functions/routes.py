"""Column expressions that read archive URLs back into a period, a type and a page.

An archive link such as ``https://example.com/2014/06/book/page/2/`` names the
records of type ``book`` dated in June 2014, second page.  These expressions parse
such paths with built-in regular expressions only; the type segment is checked
against the type catalogue by a join (see ``almanac.operators.routing``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading "scheme://host" of a full URL.
ORIGIN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"
# Everything from the first "?" or "#".
QUERY_OR_FRAGMENT = r"(?s)[?#].*"
# Slashes at either end of the path.
OUTER_SLASHES = r"^/+|/+$"

# A dated archive path: Y, then optional M and D, then the type, then an optional
# "/page/P".  Y, M, D and P are runs of zero or more ASCII digits.  The digit
# groups keep their leading "/" so that an empty group can be told from an absent one.
ARCHIVE_PATH = r"^([0-9]*)(/[0-9]*)?(/[0-9]*)?/([^/]+)(/page/[0-9]*)?\z"

# The six archive routes, in the order they are tried.
ARCHIVE_RULES = ("year", "month", "day", "year_paged", "month_paged", "day_paged")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_path(url: Column | str) -> Column:
    """The path of a URL without origin, query string, fragment or outer slashes."""
    u = F.regexp_replace(_col(url), ORIGIN, "")
    u = F.regexp_replace(u, QUERY_OR_FRAGMENT, "")
    return F.regexp_replace(u, OUTER_SLASHES, "")


def query_text(url: Column | str) -> Column:
    """The query of a URL that has no path, with ``&amp;`` read as ``&``; NULL for other URLs."""
    u = F.regexp_replace(F.regexp_replace(_col(url), ORIGIN, ""), "(?s)#.*", "")
    return F.when(u.rlike(r"^/?\?"), F.replace(F.regexp_replace(u, r"^/?\?", ""), F.lit("&amp;"), F.lit("&")))


def query_value(query: Column, name: str) -> Column:
    """The undecoded value of ``name`` in a query, the last one if it is repeated; NULL if it is missing."""
    pattern = f"(?s).*&{name}=([^&]*)"
    q = F.concat(F.lit("&"), query)
    return F.when(q.rlike(f"&{name}="), F.regexp_extract(q, pattern, 1))


def archive_parts(path: Column | str) -> dict[str, Column]:
    """Raw pieces of a dated archive path; all NULL when the path has another shape.

    ``y`` is the year text; ``m_part`` and ``d_part`` are the month and day text or
    NULL when absent (empty text when present but empty); ``type_segment`` is the
    type text; ``page_part`` is the page text after ``/page/``, NULL when absent.
    """
    p = _col(path)
    hit = p.rlike(ARCHIVE_PATH)

    def grp(i: int) -> Column:
        return F.regexp_extract(p, ARCHIVE_PATH, i)

    def opt(i: int, lead: int) -> Column:
        g = grp(i)
        return F.when(hit & (g != ""), F.substring(g, lead + 1, 1 << 30))

    return {
        "y": F.when(hit, grp(1)),
        "m_part": opt(2, 1),
        "d_part": opt(3, 1),
        "type_segment": F.when(hit, grp(4)),
        "page_part": opt(5, len("/page/")),
    }


def rule_of(m_part: Column, d_part: Column, page_part: Column) -> Column:
    """Archive rule name from which optional pieces are present."""
    grain = F.when(d_part.isNotNull(), F.lit("day")).when(m_part.isNotNull(), F.lit("month")).otherwise(F.lit("year"))
    return F.when(page_part.isNotNull(), F.concat(grain, F.lit("_paged"))).otherwise(grain)


def page_number(page_part: Column) -> Column:
    """Page asked for: 1 when missing, empty or zero; NULL when it does not fit an INT."""
    n = page_part.try_cast("int")
    return (
        F.when(page_part.isNull() | (page_part == ""), F.lit(1))
        .when(n.isNull(), F.lit(None).cast("int"))
        .when(n == 0, F.lit(1))
        .otherwise(n)
    )


def period_start_of(grain: Column, y: Column, m_part: Column, d_part: Column) -> Column:
    """First day of the named period; NULL unless the year has four digits and the date is real."""
    four = y.rlike(r"^[0-9]{4}\z")
    year = y.try_cast("int")
    month = F.when(grain == "year", F.lit(1)).otherwise(m_part.try_cast("int"))
    day = F.when(grain == "day", d_part.try_cast("int")).otherwise(F.lit(1))
    start = F.try_make_timestamp_ntz(
        years=year, months=month, days=day, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    ).cast("date")
    return F.when(four, start)


def period_end_of(grain: Column, start: Column) -> Column:
    """First day of the next period after ``start``."""
    return (
        F.when(grain == "year", F.add_months(start, 12))
        .when(grain == "month", F.add_months(start, 1))
        .when(grain == "day", F.date_add(start, 1))
    )


def whole_match(pattern: str) -> str:
    """A host rule pattern anchored so that it must match the whole path."""
    return f"^(?:{pattern})\\z"
