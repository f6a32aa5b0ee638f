"""Link text, URLs and markup as column expressions.

Archive widgets turn each bucket or record into a labelled link.  Everything here
is a built-in expression over columns, so rendering a billion links is one
projection with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.settings import DEFAULT, Settings

# An ampersand that does not already start a character reference
# (named like "&amp;", decimal like "&#8211;" or hexadecimal like "&#x2013;").
BARE_AMPERSAND = r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)"

# A markup tag: "<" up to the next ">".  An unclosed "<" is left as written.
TAG = r"<[^>]*>"

# The four link formats of an archive widget.
LINK_FORMATS = ("html", "option", "link", "custom")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_html(value: Column | str) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"``, leaving existing character references alone."""
    v = F.regexp_replace(_col(value), BARE_AMPERSAND, "&amp;")
    v = F.replace(v, F.lit("<"), F.lit("&lt;"))
    v = F.replace(v, F.lit(">"), F.lit("&gt;"))
    return F.replace(v, F.lit('"'), F.lit("&quot;"))


def strip_tags(value: Column | str) -> Column:
    """Remove every span from ``<`` to the next ``>``."""
    return F.regexp_replace(_col(value), TAG, "")


def is_blank_title(title: Column | str) -> Column:
    """A title that falls back to the record id: NULL, empty or exactly ``0``."""
    t = _col(title)
    return t.isNull() | (t == "") | (t == "0")


TitleHook = Callable[[Column, Column], Column]


def display_text(title: Column | str, record_id: Column | str, title_hook: TitleHook | None = None) -> Column:
    """Display text of a record: its id when the title is blank, else the tag-free title.

    ``title_hook(title, id)`` runs after the blank test and before tag stripping, so a
    hook sees only non-blank titles.  It must return a Column; a ``pandas_udf`` fits.
    """
    t = _col(title)
    i = _col(record_id)
    shown = title_hook(t, i) if title_hook is not None else t
    return F.when(is_blank_title(t), i.cast("string")).otherwise(strip_tags(shown))


def type_suffix(post_type: Column | str, pretty: bool, settings: Settings = DEFAULT) -> Column:
    """Type part of an archive URL: empty for the default type, else ``T/`` or ``&post_type=T``."""
    t = _col(post_type)
    tail = F.concat(t, F.lit("/")) if pretty else F.concat(F.lit("&post_type="), t)
    return F.when(t == settings.default_type, F.lit("")).otherwise(tail)


def _two(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def _four(v: Column) -> Column:
    return F.lpad(v.cast("string"), 4, "0")


def period_url(
    grain: str,
    post_type: Column | str,
    year: Column | str = "year",
    month: Column | str = "month",
    day: Column | str = "day",
    week: Column | str = "week",
    pretty: bool | None = None,
    settings: Settings = DEFAULT,
) -> Column:
    """URL of a year, month, day or week archive of one type.

    Pretty year, month and day URLs are paths that the archive routes read back.
    Weekly URLs are query strings in both styles, so they always take the query-string
    type suffix.
    """
    pretty = settings.pretty_links if pretty is None else pretty
    y, m, d, w = _col(year), _col(month), _col(day), _col(week)
    base = F.lit(settings.base_url)
    if grain == "week":
        head = F.concat(base, F.lit("/?m="), _four(y), F.lit("&amp;w="), w.cast("string"))
        return F.concat(head, type_suffix(post_type, False, settings))
    if pretty:
        parts = {
            "year": [_four(y)],
            "month": [_four(y), _two(m)],
            "day": [_four(y), _two(m), _two(d)],
        }[grain]
        pieces = [base, F.lit("/")]
        for p in parts:
            pieces += [p, F.lit("/")]
        return F.concat(*pieces, type_suffix(post_type, True, settings))
    digits = {
        "year": [_four(y)],
        "month": [_four(y), _two(m)],
        "day": [_four(y), _two(m), _two(d)],
    }[grain]
    return F.concat(base, F.lit("/?m="), *digits, type_suffix(post_type, False, settings))


def record_url(
    record_id: Column | str,
    post_type: Column | str,
    pretty: bool | None = None,
    settings: Settings = DEFAULT,
    permalink: Column | str | None = None,
) -> Column:
    """Link URL of one record, with the type suffix appended as archive links do.

    ``permalink`` is the record's own address where the site has one; records whose
    permalink is NULL are addressed by id.
    """
    pretty = settings.pretty_links if pretty is None else pretty
    if permalink is not None:
        own = F.concat(_col(permalink), type_suffix(post_type, pretty, settings))
        return F.coalesce(own, record_url(record_id, post_type, pretty, settings))
    i = _col(record_id).cast("string")
    base = F.lit(settings.base_url)
    if pretty:
        return F.concat(base, F.lit("/"), i, F.lit("/"), type_suffix(post_type, True, settings))
    return F.concat(base, F.lit("/?p="), i, type_suffix(post_type, False, settings))


def month_label(year: Column | str, month: Column | str, settings: Settings = DEFAULT) -> Column:
    """Month link text: the month's name, a space and the year, as in ``June 2014``."""
    names = F.array(*[F.lit(n) for n in settings.month_names])
    return F.concat(F.element_at(names, _col(month)), F.lit(" "), _col(year).cast("string"))


def day_label(year: Column | str, month: Column | str, day: Column | str, settings: Settings = DEFAULT) -> Column:
    """Day link text in the site's date format."""
    return F.date_format(F.make_date(_col(year), _col(month), _col(day)), settings.date_format)


def week_label(start: Column | str, end: Column | str, settings: Settings = DEFAULT) -> Column:
    """Weekly link text: first and last day of the week around the separator."""
    return F.concat(
        F.date_format(_col(start), settings.date_format),
        F.lit(settings.week_separator),
        F.date_format(_col(end), settings.date_format),
    )


def count_badge(posts: Column | str, after: str = "") -> Column:
    """The show-count badge: the bucket's own count ahead of the after-markup."""
    return F.concat(F.lit("&nbsp;("), _col(posts).cast("string"), F.lit(")"), F.lit(after))


def link_markup(
    url: Column | str,
    text: Column | str,
    fmt: str = "html",
    before: Column | str = "",
    after: Column | str = "",
) -> Column:
    """One archive link in a widget format: ``html``, ``option``, ``link`` or a bare anchor.

    ``url`` and ``text`` are escaped; ``before`` and ``after`` are trusted markup.
    A NULL url or text gives a NULL link.
    """
    u = escape_html(url)
    t = escape_html(text)
    b = F.lit(before) if isinstance(before, str) else before
    a = F.lit(after) if isinstance(after, str) else after
    if fmt == "html":
        return F.concat(F.lit("<li>"), b, F.lit('<a href="'), u, F.lit('">'), t, F.lit("</a>"), a, F.lit("</li>"))
    if fmt == "option":
        return F.concat(F.lit('<option value="'), u, F.lit('">'), b, t, a, F.lit("</option>"))
    if fmt == "link":
        return F.concat(F.lit('<link rel="archives" title="'), t, F.lit('" href="'), u, F.lit('">'))
    return F.concat(b, F.lit('<a href="'), u, F.lit('">'), t, F.lit("</a>"), a)
