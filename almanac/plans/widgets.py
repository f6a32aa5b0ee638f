"""Archive widget jobs: link lists of every kind, read from a folder of site tables.

Each job reads ``posts`` with its declared schema, converts its dates, and returns
the link rows of one widget; ``widget_html`` gives the whole list as the single
string a page prints.  ``data_dir`` is any folder holding ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.api import archive
from almanac.functions.markup import LINK_FORMATS, count_badge, escape_html, link_markup, month_label, period_url
from almanac.operators.buckets import ALL_KINDS, bucket_counts, ordered_buckets
from almanac.operators.filters import published
from almanac.operators.links import render_list
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.storage import job_root, write_version
from almanac.sources.tables import read_table

from almanac.plans.sql import PARSED_POSTS, WEEK_OF_D

BUCKET_LINK_COLUMNS = ["posts", "pos", "url", "text", "link"]

# The posts columns a link widget reads.  Listing widgets rank their records
# through a checkpoint, which column pruning cannot see through, so the records
# are narrowed to these before ranking rather than carrying their content along.
WIDGET_COLUMNS = ["id", "post_type", "post_status", "post_date", "post_title"]


def widget_posts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The posts of ``data_dir`` in archive form, narrowed to the columns widgets read and ``more``."""
    return load_posts(spark, data_dir).select(*WIDGET_COLUMNS, *more)


def widget_rows(spark: SparkSession, data_dir: str, kind: str, post_type: str = "post", **options) -> DataFrame:
    """Link rows of one archive widget over the posts of ``data_dir``."""
    return archive(widget_posts(spark, data_dir), post_type=post_type, kind=kind, **options)


def widget_html(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The widget's whole list as one string, links (or menu options) joined in ``pos`` order.

    ``by`` names the columns that tell several lists apart, such as ``author_id``.
    """
    return render_list(rows, by, link_col="option" if "option" in rows.columns else "link")


def monthly_archive_links(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Default widget: published records of one type per month as links, newest first."""
    rows = widget_rows(spark, data_dir, "monthly", post_type, settings=settings)
    return rows.select("year", "month", *BUCKET_LINK_COLUMNS)


def monthly_archive_links_plain(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly widget for a site without pretty links: type and period go in the query string."""
    rows = widget_rows(spark, data_dir, "monthly", post_type, pretty=False, settings=settings)
    return rows.select("year", "month", *BUCKET_LINK_COLUMNS)


def yearly_archive_links(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Yearly widget: one link per year with published records of the type."""
    rows = widget_rows(spark, data_dir, "yearly", post_type, settings=settings)
    return rows.select("year", *BUCKET_LINK_COLUMNS)


def daily_archive_links(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Daily widget: one link per calendar day with published records of the type."""
    rows = widget_rows(spark, data_dir, "daily", post_type, settings=settings)
    return rows.select("year", "month", "day", *BUCKET_LINK_COLUMNS)


def weekly_archive_links(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Weekly widget: one link per (calendar year, week number), labelled by the week's dates."""
    rows = widget_rows(spark, data_dir, "weekly", post_type, settings=settings)
    return rows.select("year", "week", "first_date", *BUCKET_LINK_COLUMNS)


def weekly_archive_links_collapsed(
    spark: SparkSession,
    data_dir: str,
    post_type: str = "post",
    order: str = "DESC",
    limit=None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Weekly widget in its classic form: a row repeating the previous row's week number is dropped."""
    rows = widget_rows(
        spark, data_dir, "weekly", post_type, order=order, limit=limit, collapse_weeks=True, settings=settings
    )
    return rows.select("year", "week", "first_date", *BUCKET_LINK_COLUMNS)


def postbypost_archive_links(
    spark: SparkSession, data_dir: str, post_type: str = "post", limit=None, settings: Settings = DEFAULT
) -> DataFrame:
    """Recent-records widget: records newest first, each linked with its display title."""
    rows = widget_rows(spark, data_dir, "postbypost", post_type, limit=limit, settings=settings)
    return rows.select("id", "post_date", "pos", "url", "text", "link")


def alpha_archive_links(
    spark: SparkSession, data_dir: str, post_type: str = "post", limit=None, settings: Settings = DEFAULT
) -> DataFrame:
    """Alphabetical widget: records by raw title, each linked with its display title."""
    rows = widget_rows(spark, data_dir, "alpha", post_type, limit=limit, settings=settings)
    return rows.select("id", "post_title", "pos", "url", "text", "link")


def author_archive_links(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly widget of every author page: one author's records per month, linked to their own archive.

    Records are counted before they meet the authors, so an author with very many
    records is a few hundred rows in the join and in the numbering.
    """
    authors = read_table(spark, data_dir, "authors").select("author_id", "user_login").distinct()
    records = published(widget_posts(spark, data_dir, "post_author"), post_type, settings)
    counts = records.groupBy(
        F.col("post_author").alias("author_id"),
        F.year("post_date").cast("int").alias("year"),
        F.month("post_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    newest_first = Window.partitionBy("author_id").orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month"))
    path = period_url("month", F.lit(post_type), settings=replace(settings, base_url=""))
    rows = (
        counts.join(authors, "author_id")
        .withColumn("pos", F.row_number().over(newest_first))
        .withColumn("url", F.concat(F.lit(f"{settings.base_url}/author/"), "user_login", path))
        .withColumn("text", month_label("year", "month", settings))
        .withColumn("link", link_markup("url", "text"))
    )
    return rows.select("author_id", "year", "month", *BUCKET_LINK_COLUMNS)


def monthly_archive_dropdown(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly widget as a select menu: option elements carrying each month's count."""
    rows = widget_rows(spark, data_dir, "monthly", post_type, fmt="option", show_count=True, settings=settings)
    return rows.select("year", "month", "posts", "pos", "url", "text", F.col("link").alias("option"))


def title_hook(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Alphabetical listing text with a caller's title hook; here the hook upper-cases titles."""
    rows = widget_rows(spark, data_dir, "alpha", post_type, title=lambda t, _id: F.upper(t), settings=settings)
    return rows.select("id", "pos", "text")


def render_monthly_list(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """The monthly widget of one type as the single html string a page prints."""
    rows = widget_rows(spark, data_dir, "monthly", post_type, settings=settings)
    return render_list(rows).select(F.lit(post_type).alias("post_type"), "html")


def _monthly_buckets(spark: SparkSession, data_dir: str, post_type: str, settings: Settings) -> DataFrame:
    records = published(load_posts(spark, data_dir), post_type, settings)
    return bucket_counts(records, "monthly", settings=settings)


def count_badges(
    spark: SparkSession, data_dir: str, post_type: str = "post", after: str = "", settings: Settings = DEFAULT
) -> DataFrame:
    """Each monthly bucket's own count ahead of the after-markup, as the show-count option renders it."""
    buckets = _monthly_buckets(spark, data_dir, post_type, settings)
    return buckets.select("year", "month", "posts", count_badge("posts", after).alias("badge"))


def link_markups(
    spark: SparkSession,
    data_dir: str,
    post_type: str = "post",
    before: str = "",
    after: str = "",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Dated monthly buckets of one type rendered in each of the four link formats."""
    buckets = _monthly_buckets(spark, data_dir, post_type, settings).where(F.col("year").isNotNull())
    linked = buckets.select(
        "year",
        "month",
        period_url("month", F.lit(post_type), settings=settings).alias("url"),
        month_label("year", "month", settings).alias("text"),
    )
    formats = F.array(*[F.lit(f) for f in LINK_FORMATS])
    exploded = linked.select("year", "month", "url", "text", F.explode(formats).alias("fmt"))
    markup = F.when(F.col("fmt") == "html", link_markup("url", "text", "html", before, after))
    for fmt in LINK_FORMATS[1:]:
        markup = markup.when(F.col("fmt") == fmt, link_markup("url", "text", fmt, before, after))
    return exploded.select("year", "month", "fmt", markup.alias("markup"))


def bucket_order_ascending(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly buckets oldest first with positions; the undated bucket is the oldest."""
    buckets = _monthly_buckets(spark, data_dir, post_type, settings)
    return ordered_buckets(buckets, "monthly", "ASC").select("year", "month", "posts", "pos")


def latest_twelve_months(
    spark: SparkSession, data_dir: str, post_type: str = "book", limit: int = 12, settings: Settings = DEFAULT
) -> DataFrame:
    """Records of one type published in each of the latest twelve months that have any."""
    buckets = _monthly_buckets(spark, data_dir, post_type, settings)
    return ordered_buckets(buckets, "monthly", "DESC", limit).select("year", "month", "posts", "pos")


def weekly_collapse(
    spark: SparkSession,
    data_dir: str,
    post_type: str = "post",
    order: str = "DESC",
    limit=None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Weekly buckets after the repeated-week rule: a row whose week equals the previous row's is dropped."""
    rows = widget_rows(
        spark, data_dir, "weekly", post_type, order=order, limit=limit, collapse_weeks=True, settings=settings
    )
    return rows.select("year", "week", "posts", "pos")


def localized_period_labels(
    spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings | None = None
) -> DataFrame:
    """Monthly, daily and weekly link text in a site's own language and date format.

    The default is a French site: French month names and ``dd/MM/yyyy`` dates.
    """
    site = settings or Settings(
        month_names=(
            "janvier", "février", "mars", "avril", "mai", "juin",
            "juillet", "août", "septembre", "octobre", "novembre", "décembre",
        ),
        date_format="dd/MM/yyyy",
    )
    posts = load_posts(spark, data_dir)
    parts = []
    for kind in ("monthly", "daily", "weekly"):
        rows = archive(posts, post_type=post_type, kind=kind, settings=site)
        week = F.col("week") if kind == "weekly" else F.lit(None).cast("int")
        month = F.col("month") if kind in ("monthly", "daily") else F.lit(None).cast("int")
        day = F.col("day") if kind == "daily" else F.lit(None).cast("int")
        parts.append(
            rows.select(
                F.lit(kind).alias("kind"), "year", month.alias("month"), day.alias("day"), week.alias("week"),
                "posts", "pos", "text", "link",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_lists_all_types(
    spark: SparkSession, data_dir: str, out_root: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Every widget kind of every registered type rendered as one html string each.

    All types are computed together, grouped by type, so each kind scans posts once.
    Types without published records get the empty string.  The strings are written
    as a new version of the ``archive_lists`` table under ``out_root`` (default: the
    job folder under the cluster's shared root) and read back.
    """
    posts = widget_posts(spark, data_dir)
    types = read_table(spark, data_dir, "post_types").select("post_type").distinct()
    rendered = []
    for kind in ALL_KINDS:
        rows = archive(posts, post_type=None, kind=kind, settings=settings)
        html = render_list(rows, by=["post_type"])
        full = types.join(html, "post_type", "left").select(
            "post_type", F.lit(kind).alias("kind"), F.coalesce("html", F.lit("")).alias("html")
        )
        rendered.append(full)
    out = rendered[0]
    for r in rendered[1:]:
        out = out.unionByName(r)
    root = out_root or job_root(spark, "archive_lists")
    path = write_version(out, root)
    return spark.read.parquet(path).select("post_type", "kind", "html")


def archive_with_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full archive call with caller callbacks, as a theme would make it.

    Filter: published or private records of type ``book`` (the caller replaces the
    default test).  Join: authors, keeping records by existing accounts.  Title:
    upper-case titles before tags are stripped.  Kind ``alpha``, option format,
    first 50 records.
    """
    authors = read_table(spark, data_dir, "authors").select("author_id", "role")

    def join_authors(p: DataFrame) -> DataFrame:
        return p.join(authors, p["post_author"] == authors["author_id"], "inner")

    def where_public(default, options):
        return (F.col("post_type") == F.lit(options["post_type"])) & F.col("post_status").isin("publish", "private")

    rows = archive(
        load_posts(spark, data_dir),
        post_type="book",
        kind="alpha",
        limit=50,
        fmt="option",
        join=join_authors,
        where=where_public,
        title=lambda t, _id: F.upper(t),
    )
    return rows.select("id", "post_title", "role", "pos", "url", "text", "link")


# DuckDB SQL stating each widget's result over the raw tables, for the default type 'post'.
MONTHLY_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, month, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/' AS url,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b
"""

AUTHOR_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT post_author AS author_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT author_id, year, month, posts,
       CAST(row_number() OVER (PARTITION BY author_id ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/author/' || user_login || '/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/' AS url,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b JOIN (SELECT DISTINCT author_id, user_login FROM authors) USING (author_id)
"""

YEARLY_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/' || CAST(year AS VARCHAR) || '/' AS url,
       CAST(year AS VARCHAR) AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b
"""

DAILY_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, month, day, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/' || strftime(make_date(year, month, day), '%Y/%m/%d') || '/' AS url,
       strftime(make_date(year, month, day), '%Y/%m/%d') AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b
"""

WEEKLY_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, {WEEK_OF_D} AS week, min(CAST(d AS DATE)) AS first_date, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
),
r AS (
  SELECT *, CAST(first_date - (isodow(first_date) - 1) * INTERVAL 1 DAY AS DATE) AS ws FROM b
)
SELECT year, week, first_date, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, week DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/?m=' || CAST(year AS VARCHAR) || '&amp;w=' || CAST(week AS VARCHAR) AS url,
       strftime(ws, '%Y/%m/%d') || '&#8211;' || strftime(CAST(ws + INTERVAL 6 DAY AS DATE), '%Y/%m/%d') AS text,
       '<li><a href="' || replace(replace(url, '&', '&amp;'), '&amp;amp;', '&amp;') || '">' || replace(text, '&#8211;', '&#8211;') || '</a></li>' AS link
FROM r
"""

# Record listings use the same escaping rule as the library: a bare '&' becomes
# '&amp;', while '&name;', '&#123;' and '&#x1F;' stay as written.
_ESCAPE_TEXT = (
    "replace(replace(replace(regexp_replace(replace(txt, '&', '&amp;'),"
    " '&amp;((?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)', '&\\1', 'g'),"
    " '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"
)

POSTBYPOST_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
k AS (
  SELECT id, d AS post_date, post_title,
         CASE WHEN post_title IS NULL OR post_title = '' OR post_title = '0' THEN CAST(id AS VARCHAR)
              ELSE regexp_replace(post_title, '<[^>]*>', '', 'g') END AS txt
  FROM p WHERE post_status = 'publish' AND post_type = 'post' AND d IS NOT NULL
)
SELECT id, post_date,
       CAST(row_number() OVER (ORDER BY post_date DESC, id DESC) AS INT) AS pos,
       'https://example.com/' || CAST(id AS VARCHAR) || '/' AS url,
       txt AS text,
       '<li><a href="' || url || '">' || {_ESCAPE_TEXT} || '</a></li>' AS link
FROM k
"""

ALPHA_LINKS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
k AS (
  SELECT id, post_title,
         CASE WHEN post_title IS NULL OR post_title = '' OR post_title = '0' THEN CAST(id AS VARCHAR)
              ELSE regexp_replace(post_title, '<[^>]*>', '', 'g') END AS txt
  FROM p WHERE post_status = 'publish' AND post_type = 'post' AND d IS NOT NULL
)
SELECT id, post_title,
       CAST(row_number() OVER (ORDER BY lower(post_title) COLLATE "C" ASC NULLS FIRST, id ASC) AS INT) AS pos,
       'https://example.com/' || CAST(id AS VARCHAR) || '/' AS url,
       txt AS text,
       '<li><a href="' || url || '">' || {_ESCAPE_TEXT} || '</a></li>' AS link
FROM k
"""

BUCKET_ORDER_ASCENDING_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, month, posts,
       CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS INT) AS pos
FROM b
"""

LATEST_TWELVE_MONTHS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'book' GROUP BY ALL
),
o AS (
  SELECT *, CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos FROM b
)
SELECT year, month, posts, pos FROM o WHERE pos <= 12
"""

COUNT_BADGES_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts,
       '&nbsp;(' || CAST(count(*) AS VARCHAR) || ')' AS badge
FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
"""

MONTHLY_DROPDOWN_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, month, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/' AS url,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS text,
       '<option value="' || url || '">' || text || '&nbsp;(' || CAST(posts AS VARCHAR) || ')</option>' AS option
FROM b
"""

MONTHLY_LINKS_PLAIN_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_status = 'publish' AND post_type = 'post' GROUP BY ALL
)
SELECT year, month, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/?m=' || strftime(make_date(year, month, 1), '%Y%m') AS url,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b
"""

RENDER_LIST_SQL = f"""
WITH p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month
  FROM p WHERE post_status = 'publish' AND post_type = 'post' AND d IS NOT NULL GROUP BY ALL
)
SELECT 'post' AS post_type,
       coalesce(string_agg('<li><a href="https://example.com/' || strftime(make_date(year, month, 1), '%Y/%m')
                || '/">' || strftime(make_date(year, month, 1), '%B %Y') || '</a></li>', ''
                ORDER BY year DESC, month DESC), '') AS html
FROM b
"""
