"""Archive pages as a site serves them: pages of one term, static pages, and pages to refresh.

All three number the records of each archive once (``number_pages``) and then work page by
page; a page holds at most ``page_size`` records, so grouping by page never makes a large
group, whatever the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.markup import day_label, month_label
from almanac.operators.filters import published
from almanac.operators.links import with_record_links
from almanac.operators.paging import ARCHIVE, dated_periods, number_pages, period_counts, resolve, routed_archive_requests
from almanac.operators.routing import route
from almanac.plans.changes import before_changes
from almanac.plans.sql import PARSED_POSTS
from almanac.plans.traffic import ARCHIVE_PAGE_URLS_SQL, _routed, archive_page_url, type_names
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import as_posts, load_posts
from almanac.sources.storage import ensure_checkpoint_dir, job_root, write_version
from almanac.sources.tables import read_table

TERM = ("taxonomy", "term_slug")


def records_with_terms(records: DataFrame, post_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """``records`` once for every (taxonomy, term_slug) that a linked term has.

    Terms may share a slug and a record may be linked twice; both give one row.
    """
    named = terms.select("term_id", "taxonomy", F.col("slug").alias("term_slug"))
    tagged = post_terms.join(named, "term_id").select(F.col("post_id").alias("id"), *TERM).distinct()
    return records.join(tagged, "id")


def term_archive_pages(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The records that each dated archive request with a category or tag filter shows on its page.

    Only archives that some request asks for are ranked.
    """
    ensure_checkpoint_dir(spark)
    log = read_table(spark, data_dir, "filtered_requests").select("request_id", "url", *TERM).distinct()
    routed = routed_archive_requests(route(log, type_names(spark, data_dir)))
    # Read twice below: for the archives to rank and for the final join.
    routed = routed.select("request_id", "rule", *ARCHIVE, *TERM, "page").checkpoint(eager=True)
    wanted = routed.select(*ARCHIVE, *TERM).distinct()
    terms = read_table(spark, data_dir, "terms")
    asked = terms.join(wanted.select("taxonomy", F.col("term_slug").alias("slug")).distinct(), ["taxonomy", "slug"], "left_semi")
    records = published(load_posts(spark, data_dir), None, settings).select("id", "post_type", "post_date")
    pages = number_pages(records_with_terms(records, read_table(spark, data_dir, "post_terms"), asked), settings, only=wanted, by=TERM)
    return resolve(routed, pages, TERM).select("request_id", "id", "post_type", *TERM, "grain", "period_start", "page", "rank")


def changed_pages(before: DataFrame, after: DataFrame, changed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Archive pages whose ordered list of records and titles differs between two states of posts.

    ``before`` and ``after`` are in archive form; ``changed`` holds the ids (``id``) that may
    differ.  Only archives that hold such a record in one of the states are ranked.  Output:
    ``ARCHIVE``, ``page`` and ``change``: ``new`` if the page exists only after, ``gone`` if
    only before, else ``changed``.
    """
    columns = ["id", "post_type", "post_date", "post_title"]
    states = [published(df, None, settings).select(*columns, F.lit(now).alias("now")) for df, now in ((before, False), (after, True))]
    records = states[0].unionByName(states[1])
    moved = dated_periods(records.join(changed, "id", "left_semi")).select(*ARCHIVE).distinct()
    both = moved.withColumn("now", F.explode(F.array(F.lit(False), F.lit(True))))
    pages = number_pages(records, settings, only=both, by=("now",), keep=("post_title",))
    row = F.struct("rank", "id", "post_title")
    lists = [F.sort_array(F.collect_list(F.when(F.col("now") == now, row))).alias(name) for name, now in (("old", False), ("new", True))]
    found = pages.groupBy(*ARCHIVE, "page").agg(*lists)
    change = F.when(F.size("old") == 0, "new").when(F.size("new") == 0, "gone").when(F.col("old") != F.col("new"), "changed")
    return found.select(*ARCHIVE, "page", change.alias("change")).where("change is not null")


def changed_archive_pages(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Pages of registered types that the change feed altered, for a cache to drop."""
    posts, changes = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_changes")
    types = type_names(spark, data_dir)
    before, after = (as_posts(df).join(types, "post_type", "left_semi") for df in (before_changes(posts, changes), posts))
    found = changed_pages(before, after, changes.select("id").distinct(), settings)
    return found.select(*ARCHIVE, "page", archive_page_url(F.col("page"), settings).alias("url"), "change")


def dated_permalink(settings: Settings = DEFAULT) -> Column:
    """Address of a record by the month of its date and its slug: ``https://example.com/2014/06/a-slug/``."""
    return F.concat(F.lit(f"{settings.base_url}/"), F.date_format("post_date", "yyyy/MM/"), F.col("post_name"), F.lit("/"))


def static_pages(posts: DataFrame, permalink: Column | str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Every page of every dated archive of ``posts``, rendered.

    ``posts`` is in archive form; ``permalink`` is a column with the address of each record.
    Output: ``ARCHIVE``, ``page``, ``url``, ``heading``, ``html`` (the links of the page in
    order), ``newer_url`` and ``older_url`` (the neighbouring pages of the same period).
    """
    dated = published(posts, None, settings).where(F.col("post_date").isNotNull())
    linked = with_record_links(dated, F.col("post_type"), permalink=permalink, settings=settings)
    numbered = number_pages(linked, settings, keep=("link",))
    in_order = F.array_sort(F.collect_list(F.struct("rank", "link")))
    pages = numbered.groupBy(*ARCHIVE, "page").agg(F.array_join(F.transform(in_order, lambda x: x["link"]), "").alias("html"))
    pages = pages.join(period_counts(posts, settings).select(*ARCHIVE, "pages"), ARCHIVE)
    page, start = F.col("page"), F.col("period_start")
    heading = (
        F.when(F.col("grain") == "year", F.date_format(start, "yyyy"))
        .when(F.col("grain") == "month", month_label(F.year(start), F.month(start), settings))
        .otherwise(day_label(F.year(start), F.month(start), F.dayofmonth(start), settings))
    )
    return pages.select(
        *ARCHIVE,
        "page",
        archive_page_url(page, settings).alias("url"),
        heading.alias("heading"),
        "html",
        F.when(page > 1, archive_page_url(page - 1, settings)).alias("newer_url"),
        F.when(page < F.col("pages"), archive_page_url(page + 1, settings)).alias("older_url"),
    )


def static_archive_pages(
    spark: SparkSession, data_dir: str, out_root: str | None = None, permalink: Column | str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Renders the archives of every registered type, writes the pages by type and reads them back.

    Records are linked by ``permalink``, by default ``dated_permalink``.
    """
    posts = load_posts(spark, data_dir).select("id", "post_type", "post_status", "post_date", "post_title", "post_name")
    posts = posts.join(type_names(spark, data_dir), "post_type", "left_semi")
    pages = static_pages(posts, dated_permalink(settings) if permalink is None else permalink, settings)
    path = write_version(pages, out_root or job_root(spark, "static_pages", data_dir), partition_by=["post_type"])
    return spark.read.schema(pages.schema).parquet(path).select(*pages.columns)


# DuckDB SQL stating each job's result.
_PERIODS_OF_R = """
SELECT *, 'year' AS grain, CAST(date_trunc('year', d) AS DATE) AS period_start FROM r
UNION ALL SELECT *, 'month', CAST(date_trunc('month', d) AS DATE) FROM r
UNION ALL SELECT *, 'day', CAST(d AS DATE) FROM r"""

TERM_ARCHIVE_PAGES_SQL = f"""
WITH dr AS (SELECT DISTINCT * FROM filtered_requests), {_routed('dr')},
pp AS ({PARSED_POSTS}),
r AS (
  SELECT DISTINCT p.id, p.post_type, p.d, t.taxonomy, t.slug
  FROM pp p JOIN post_terms l ON l.post_id = p.id JOIN terms t USING (term_id) WHERE p.post_status = 'publish' AND p.d IS NOT NULL
),
e AS ({_PERIODS_OF_R}),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY post_type, grain, period_start, taxonomy, slug ORDER BY d DESC, id DESC) AS INT) AS rank FROM e
)
SELECT q.request_id, k.id, k.post_type, k.taxonomy, k.slug AS term_slug, k.grain, k.period_start, q.page, k.rank
FROM routed q JOIN k ON q.rtype = k.post_type AND q.grain = k.grain AND q.period_start = k.period_start
  AND q.taxonomy = k.taxonomy AND q.term_slug = k.slug
WHERE q.rule IS NOT NULL AND q.page IS NOT NULL AND (k.rank - 1) // 10 + 1 = q.page
"""

_URL_OF_PAGE = """'https://example.com/' || CASE grain WHEN 'year' THEN strftime(period_start, '%Y/') WHEN 'month' THEN strftime(period_start, '%Y/%m/')
         ELSE strftime(period_start, '%Y/%m/%d/') END || CASE WHEN post_type = 'post' THEN '' ELSE post_type || '/' END
       || CASE WHEN page > 1 THEN 'page/' || CAST(page AS VARCHAR) || '/' ELSE '' END"""

CHANGED_ARCHIVE_PAGES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM post_changes),
f AS (SELECT id, arg_min(c, (changed_at, change_id, image = 'new')) AS x FROM c GROUP BY id),
s AS (
  SELECT true AS now, id, post_type, post_status, post_date, post_title FROM posts
  UNION ALL SELECT false, id, post_type, post_status, post_date, post_title FROM posts WHERE id NOT IN (SELECT id FROM f)
  UNION ALL SELECT false, id, x.post_type, x.post_status, x.post_date, x.post_title FROM f WHERE x.image = 'old'
),
r AS (
  SELECT * FROM ({PARSED_POSTS.replace("FROM posts", "FROM s")})
  WHERE post_status = 'publish' AND d IS NOT NULL AND post_type IN (SELECT post_type FROM post_types)
),
e AS ({_PERIODS_OF_R}),
k AS (SELECT *, (row_number() OVER (PARTITION BY now, post_type, grain, period_start ORDER BY d DESC, id DESC) - 1) // 10 + 1 AS page FROM e),
g AS (
  SELECT now, post_type, grain, period_start, CAST(page AS INT) AS page,
         string_agg(id || ':' || coalesce('"' || post_title || '"', 'none'), ';' ORDER BY d DESC, id DESC) AS shown
  FROM k GROUP BY ALL
)
SELECT post_type, grain, period_start, page, {_URL_OF_PAGE} AS url,
       CASE WHEN o.shown IS NULL THEN 'new' WHEN n.shown IS NULL THEN 'gone' ELSE 'changed' END AS change
FROM (FROM g WHERE NOT now) o FULL JOIN (FROM g WHERE now) n USING (post_type, grain, period_start, page)
WHERE o.shown IS DISTINCT FROM n.shown
"""

def _escaped(text: str) -> str:
    """Markup characters of an SQL text written as references; those that begin a reference stay."""
    kept = f"regexp_replace({text}, '&(([A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);)', chr(1) || '\\1', 'g')"
    for mark, written in (("'&'", "'&amp;'"), ("chr(1)", "'&'"), ("'<'", "'&lt;'"), ("'>'", "'&gt;'"), ("'\"'", "'&quot;'")):
        kept = f"replace({kept}, {mark}, {written})"
    return kept


STATIC_ARCHIVE_PAGES_SQL = f"""
WITH u AS ({ARCHIVE_PAGE_URLS_SQL}),
pp AS ({PARSED_POSTS}),
l AS (
  SELECT id, post_type, d, 'https://example.com/' || strftime(d, '%Y/%m/') || post_name || '/' || CASE WHEN post_type = 'post' THEN '' ELSE post_type || '/' END AS url,
         CASE WHEN coalesce(post_title, '') IN ('', '0') THEN CAST(id AS VARCHAR) ELSE regexp_replace(post_title, '<[^>]*>', '', 'g') END AS txt
  FROM pp WHERE post_status = 'publish' AND d IS NOT NULL
),
r AS (
  SELECT id, post_type, d, '<li><a href="' || {_escaped('url')} || '">' || {_escaped('txt')} || '</a></li>' AS link
  FROM l
),
e AS ({_PERIODS_OF_R}),
k AS (SELECT *, (row_number() OVER (PARTITION BY post_type, grain, period_start ORDER BY d DESC, id DESC) - 1) // 10 + 1 AS page FROM e),
h AS (SELECT post_type, grain, period_start, page, string_agg(link, '' ORDER BY d DESC, id DESC) AS html FROM k GROUP BY ALL)
SELECT post_type, grain, period_start, page, u.url,
       CASE grain WHEN 'year' THEN strftime(period_start, '%Y') WHEN 'month' THEN strftime(period_start, '%B %Y')
                  ELSE strftime(period_start, '%Y/%m/%d') END AS heading, h.html,
       lag(u.url) OVER w AS newer_url, lead(u.url) OVER w AS older_url
FROM u JOIN h USING (post_type, grain, period_start, page) WINDOW w AS (PARTITION BY post_type, grain, period_start ORDER BY page)
"""
