"""What the site does for its visitors: the query behind each request, media archives, pages to keep warm."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.api import archive
from almanac.functions.routes import normalize_path, whole_match
from almanac.operators.positions import with_positions
from almanac.operators.routing import RULES_PER_CHAIN, route, route_with_rules
from almanac.operators.standing import with_standing
from almanac.plans.sql import PARSED_POSTS
from almanac.plans.traffic import ARCHIVE_PAGE_URLS_SQL, ROUTE_PATHS_SQL, archive_page_urls, dedupe_requests, type_names
from almanac.plans.widgets import BUCKET_LINK_COLUMNS, widget_posts
from almanac.settings import DEFAULT, Settings
from almanac.sources.tables import read_table

PAGE_KEYS = ["post_type", "grain", "period_start", "page"]


def filled_target(target: str, pattern: str, path: Column) -> Column:
    """``target`` with each ``{n}`` replaced by what group ``n`` of ``pattern`` matched in ``path``.

    ``{0}`` is the whole path.  A group that matched nothing, or that the pattern lacks, gives
    empty text.  Inserted text is not searched for further ``{n}``.
    """
    parts = []
    for i, piece in enumerate(re.split(r"\{([0-9]+)\}", target)):
        n = int(piece) if i % 2 else None
        if n is None:
            parts.append(F.lit(piece))
        elif n == 0:
            parts.append(path)
        elif n <= pattern.count("("):
            # Empty groups at the end stand in for those that the pattern lacks.
            parts.append(F.regexp_extract(path, whole_match(pattern) + "()" * n, n))
    return F.concat(*parts)


def request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that serves each logged request and the query that the site runs for it.

    Archive routes come first, then the host's rules in their order.  Requests that no rule
    serves have a NULL ``rule`` and ``query``.
    """
    requests = dedupe_requests(read_table(spark, data_dir, "requests"), ["url"])
    rules = read_table(spark, data_dir, "route_rules").select("rule_order", "name", "pattern", "target").orderBy("rule_order").collect()
    # Rules are told apart by their place, since names may repeat.
    served = route_with_rules(requests, type_names(spark, data_dir), [(str(i), r.pattern) for i, r in enumerate(rules)])
    served = served.withColumn("path", normalize_path("url"))
    path = F.col("path")
    page = F.when(F.endswith("rule", F.lit("_paged")), F.concat(F.lit("&paged="), F.regexp_extract(path, r"([0-9]*)\z", 1)))
    own = F.concat(F.lit("index.php?m="), "m", F.lit("&post_type="), "post_type", F.coalesce(page, F.lit("")))
    found = [F.when(F.col("rule").isNotNull(), F.struct(F.col("rule").alias("rule"), own.alias("query")))]
    for start in range(0, len(rules), RULES_PER_CHAIN):
        chain = F
        for i, r in enumerate(rules[start : start + RULES_PER_CHAIN], start):
            filled = F.struct(F.lit(r.name).alias("rule"), filled_target(r.target, r.pattern, path).alias("query"))
            chain = chain.when(F.col("served_by") == str(i), filled)
        found.append(chain)
    return served.select("request_id", F.coalesce(*found).alias("found")).select("request_id", "found.rule", "found.query")


def media_archive_links(spark: SparkSession, data_dir: str, post_type: str = "attachment", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly widget for media, which are as public as the record they are attached to.

    ``widgets.widget_html`` gives the whole list as one string.
    """
    records = widget_posts(spark, data_dir).where(F.col("post_type") == post_type)
    shown = with_standing(records, read_table(spark, data_dir, "posts"), settings)
    rows = archive(shown, post_type=post_type, kind="monthly", settings=settings)
    return rows.select("year", "month", *BUCKET_LINK_COLUMNS)


def archive_cache_warm_list(spark: SparkSession, data_dir: str, days: int = 7, settings: Settings = DEFAULT) -> DataFrame:
    """Every archive page in the order in which to warm a page cache: most requests in the last ``days`` first.

    The days end with the latest request of the log.  Pages without requests come last.
    """
    requests = read_table(spark, data_dir, "requests").select("request_id", "url", "requested_at")
    latest = requests.agg(F.max("requested_at").cast("string")).first()[0]
    since = F.lit(latest).cast("timestamp_ntz") - F.expr(f"interval {int(days)} days")
    recent = dedupe_requests(requests.where(F.col("requested_at") > since), ["url"])
    routed = route(recent, type_names(spark, data_dir)).where(F.col("period_start").isNotNull() & F.col("page").isNotNull())
    hits = routed.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("hits"))
    pages = archive_page_urls(spark, data_dir, settings).join(hits, PAGE_KEYS, "left")
    pages = pages.select(*PAGE_KEYS, "url", F.coalesce("hits", F.lit(0).cast("long")).alias("hits"))
    placed = with_positions(pages, [F.col("hits").desc(), *[F.col(k).asc() for k in PAGE_KEYS]])
    return placed.select(F.col("pos").cast("long").alias("pos"), *PAGE_KEYS, "url", "hits")


MEDIA_ARCHIVE_LINKS_SQL = f"""
WITH RECURSIVE up(id, source) AS (
  SELECT id, post_parent FROM posts WHERE post_status = 'inherit'
  UNION SELECT up.id, p.post_parent FROM up JOIN posts p ON p.id = up.source WHERE up.source <> 0 AND p.post_status = 'inherit'
),
seen AS (
  SELECT id FROM up WHERE source = 0 OR source IN (SELECT id FROM posts WHERE post_status = 'publish')
  UNION SELECT id FROM posts WHERE post_status = 'publish'
),
p AS ({PARSED_POSTS}),
b AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
  FROM p WHERE post_type = 'attachment' AND id IN (SELECT id FROM seen) GROUP BY ALL
)
SELECT year, month, posts,
       CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, month DESC NULLS LAST) AS INT) AS pos,
       'https://example.com/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/attachment/' AS url,
       strftime(make_date(year, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS text,
       '<li><a href="' || url || '">' || text || '</a></li>' AS link
FROM b
"""

ARCHIVE_CACHE_WARM_LIST_SQL = f"""
WITH pages AS ({ARCHIVE_PAGE_URLS_SQL}),
paths AS ({ROUTE_PATHS_SQL}),
recent AS (SELECT DISTINCT request_id FROM requests WHERE requested_at > (SELECT max(requested_at) FROM requests) - INTERVAL 7 DAY),
h AS (
  SELECT post_type, grain, period_start, page, count(DISTINCT request_id) AS hits
  FROM paths WHERE request_id IN (SELECT request_id FROM recent) GROUP BY ALL
),
a AS (SELECT pages.*, coalesce(hits, 0) AS hits FROM pages LEFT JOIN h USING (post_type, grain, period_start, page))
SELECT row_number() OVER (ORDER BY hits DESC, post_type, grain, period_start, page) AS pos, post_type, grain, period_start, page, url, hits FROM a
"""
