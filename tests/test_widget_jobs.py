"""Widget jobs with no SQL statement, checked against verified widgets and plain Python.

``monthly_archive_links``, ``weekly_archive_links`` and ``alpha_archive_links`` match
their SQL in ``test_jobs_match_sql``; the jobs here are rebuilt from those rows (or
from the raw tables) with Python, one rule at a time.
"""

from __future__ import annotations

import re

import pytest

from almanac.plans import widgets

FOLDERS = ["small", "odd"]


def _escape(s: str) -> str:
    s = re.sub(r"&(?!(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)", "&amp;", s)
    return s.replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_markup_formats(spark, request, folder):
    path = request.getfixturevalue(folder)
    months = {(r.year, r.month): r for r in widgets.monthly_archive_links(spark, path).collect() if r.year is not None}
    got = {(r.year, r.month, r.fmt): r.markup for r in widgets.link_markups(spark, path, before="[", after="]").collect()}
    assert len(got) == 4 * len(months)
    for (y, m), row in months.items():
        url, text = _escape(row.url), _escape(row.text)
        assert got[(y, m, "html")] == f'<li>[<a href="{url}">{text}</a>]</li>'
        assert got[(y, m, "option")] == f'<option value="{url}">[{text}]</option>'
        assert got[(y, m, "link")] == f'<link rel="archives" title="{text}" href="{url}">'
        assert got[(y, m, "custom")] == f'[<a href="{url}">{text}</a>]'


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_hook_upper_cases_before_stripping(spark, request, folder):
    path = request.getfixturevalue(folder)
    alpha = {r.id: r for r in widgets.alpha_archive_links(spark, path).collect()}
    got = widgets.title_hook(spark, path).collect()
    assert sorted(r.id for r in got) == sorted(alpha)
    for r in got:
        title = alpha[r.id].post_title
        assert r.pos == alpha[r.id].pos
        want = str(r.id) if title in (None, "", "0") else re.sub(r"<[^>]*>", "", title.upper())
        assert r.text == want, (r.id, title)


def _collapse(rows):
    kept, prev, first = [], None, True
    for r in rows:
        if first or r.week != prev:
            kept.append(r)
        prev, first = r.week, False
    return kept


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("order,limit", [("DESC", None), ("ASC", None), ("DESC", 7), ("ASC", 3)])
def test_weekly_collapse_walks_the_ordered_weeks(spark, request, folder, order, limit):
    path = request.getfixturevalue(folder)
    weeks = widgets.weekly_archive_links(spark, path).collect()
    undated = [r for r in weeks if r.year is None]
    dated = sorted((r for r in weeks if r.year is not None), key=lambda r: (r.year, r.week), reverse=order == "DESC")
    ordered = (dated + undated) if order == "DESC" else (undated + dated)
    if limit:
        ordered = ordered[:limit]
    want = [(r.year, r.week, r.posts, i + 1) for i, r in enumerate(_collapse(ordered))]
    got = widgets.weekly_archive_links_collapsed(spark, path, order=order, limit=limit).collect()
    assert sorted(((r.year, r.week, r.posts, r.pos) for r in got), key=lambda t: t[3]) == want


FRENCH = ("janvier", "février", "mars", "avril", "mai", "juin",
          "juillet", "août", "septembre", "octobre", "novembre", "décembre")


@pytest.mark.parametrize("folder", FOLDERS)
def test_localized_labels_use_site_names_and_format(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = widgets.localized_period_labels(spark, path).collect()
    months = {(r.year, r.month): r.posts for r in widgets.monthly_archive_links(spark, path).collect()}
    got_months = {(r.year, r.month): r.posts for r in rows if r.kind == "monthly"}
    assert got_months == months
    for r in rows:
        if r.year is None:
            assert r.text is None
        elif r.kind == "monthly":
            assert r.text == f"{FRENCH[r.month - 1]} {r.year}"
        elif r.kind == "daily":
            assert r.text == f"{r.day:02d}/{r.month:02d}/{r.year:04d}"
        else:
            assert re.fullmatch(r"\d{2}/\d{2}/\d{4}&#8211;\d{2}/\d{2}/\d{4}", r.text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_with_callbacks_applies_filter_join_and_title(spark, request, folder):
    path = request.getfixturevalue(folder)
    posts = {r.id: r for r in spark.read.parquet(f"{path}/posts.parquet").collect()}
    authors = {r.author_id: r.role for r in spark.read.parquet(f"{path}/authors.parquet").collect()}
    rows = widgets.archive_with_callbacks(spark, path).collect()
    assert len(rows) <= 50
    assert sorted(r.pos for r in rows) == list(range(1, len(rows) + 1))
    # The caller filter lets private records through; the join keeps existing accounts.
    eligible = [
        p for p in posts.values()
        if p.post_type == "book" and p.post_status in ("publish", "private") and p.post_author in authors
    ]
    for r in rows:
        p = posts[r.id]
        assert p in eligible
        assert r.role == authors[p.post_author]
        want = str(r.id) if p.post_title in (None, "", "0") else re.sub(r"<[^>]*>", "", p.post_title.upper())
        assert r.text == _escape(want) or r.text == want
        assert r.link.startswith("<option value=")


WIDGETS = [
    widgets.monthly_archive_links,
    widgets.monthly_archive_links_plain,
    widgets.yearly_archive_links,
    widgets.daily_archive_links,
    widgets.weekly_archive_links,
    widgets.weekly_archive_links_collapsed,
    widgets.postbypost_archive_links,
    widgets.alpha_archive_links,
    widgets.monthly_archive_dropdown,
]


@pytest.mark.parametrize("widget", WIDGETS, ids=lambda w: w.__name__)
def test_whole_list_joins_the_links_in_order(spark, small, widget):
    rows = widget(spark, small)
    links = [r[-1] for r in sorted(rows.select("pos", "option" if "option" in rows.columns else "link").collect())]
    (whole,) = widgets.widget_html(rows).collect()
    assert whole.html == "".join(link for link in links if link is not None)


def test_each_author_has_a_whole_list(spark, small):
    rows = widgets.author_archive_links(spark, small)
    lists = {r.author_id: r.html for r in widgets.widget_html(rows, ["author_id"]).collect()}
    expected = {}
    for r in sorted(rows.where("link IS NOT NULL").collect(), key=lambda r: (r.author_id, r.pos)):
        expected[r.author_id] = expected.get(r.author_id, "") + r.link
    assert lists == expected
