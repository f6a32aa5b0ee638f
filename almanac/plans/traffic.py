"""Access-log and paging jobs: routing, resolution, page counts and traffic reports.

The access log is the big, skewed input here: one crawler sends a large share of
the lines and a few archive URLs are hot.  Routing is a projection plus a join to
the small type catalogue, so it needs no shuffle of the log when the catalogue is
broadcast.  Repeated log lines are identical copies, so they are removed with a
hash ``distinct`` over just the columns a job needs (``request_id`` among them,
whose values spread evenly over tasks); this prunes the scan and avoids the sort
that keeping the first of each ``request_id`` would need.
Reports count with map-side combined aggregates, so a hot URL or client becomes a
few partial rows per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.markup import period_url
from almanac.operators.filters import period_dates, published
from almanac.operators.paging import (
    page_of_period,
    page_rows,
    paginate,
    period_counts,
    resolve,
    routed_archive_requests,
    with_page_totals,
)
from almanac.operators.positions import small_positions
from almanac.operators.routing import ROUTE_COLUMNS, route, route_queries, route_with_rules
from almanac.plans.sql import PARSED_POSTS
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.storage import ensure_checkpoint_dir, job_root, write_version
from almanac.sources.tables import read_table

# Every status a record may legitimately carry.
KNOWN_STATUSES = ("publish", "future", "draft", "pending", "private", "trash", "auto-draft", "inherit")

# The date text of a record that has no date.
ZERO_DATE = "0000-00-00 00:00:00"


def dedupe_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``request_id``, with ``columns`` (default: all) after ``request_id``.

    Rows equal in ``request_id`` are identical copies, so distinct rows over any
    column set holding ``request_id`` are one row per request.
    """
    if columns is not None:
        requests = requests.select("request_id", *[c for c in columns if c != "request_id"])
    return requests.distinct()


def by_day_ranges(log: DataFrame) -> DataFrame:
    """Cluster log rows by ``request_day`` for a day-partitioned write.

    Range partitioning on (day, request id) gives each task a contiguous run of
    days, so a day is written as few files, while a hot day is split over several
    tasks instead of landing whole in one.
    """
    return log.repartitionByRange("request_day", "request_id")


def type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered type names from the type catalogue."""
    return read_table(spark, data_dir, "post_types").select("post_type")


def routed_log(
    spark: SparkSession, data_dir: str, dedupe: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """The access log of ``data_dir`` with archive route columns, repeated lines removed.

    ``columns`` names the log columns to keep (``request_id`` and ``url`` always stay).
    """
    requests = read_table(spark, data_dir, "requests")
    if columns is not None:
        requests = requests.select("request_id", "url", *[c for c in columns if c not in ("request_id", "url")])
    if dedupe:
        requests = dedupe_requests(requests)
    return route(requests, type_names(spark, data_dir))


def route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged line, repeated ones included, with its archive route or NULLs."""
    return routed_log(spark, data_dir, dedupe=False).select("request_id", *ROUTE_COLUMNS)


def route_query_links(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Requests for archives in query form, the only form weekly links have, with type, period and page."""
    requests = dedupe_requests(read_table(spark, data_dir, "requests"), ["url"])
    found = route_queries(requests, type_names(spark, data_dir), settings=settings)
    return found.select("request_id", "grain", "post_type", "page", "period_start", "period_end")


def route_request_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The routed log, one row per request, written by request day and read back."""
    routed = routed_log(spark, data_dir, columns=["requested_at"]).select(
        "request_id", *ROUTE_COLUMNS, "requested_at", "url", F.to_date("requested_at").alias("request_day")
    )
    root = out_root or job_root(spark, "routed_requests")
    path = write_version(by_day_ranges(routed), root, partition_by=["request_day"])
    return spark.read.parquet(path).select("request_id", *ROUTE_COLUMNS, "requested_at", "url")


def route_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule serving each request: archive routes first, then host rules by ``rule_order``."""
    requests = dedupe_requests(read_table(spark, data_dir, "requests"), ["url"])
    rules = read_table(spark, data_dir, "route_rules")
    served = route_with_rules(requests, type_names(spark, data_dir), rules)
    return served.select("request_id", "url", F.col("served_by").alias("rule"))


def requests_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests served by each rule, with a NULL row for unmatched ones."""
    served = route_precedence(spark, data_dir)
    return served.groupBy("rule").agg(F.count(F.lit(1)).alias("hits"))


def type_catalog(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Registered types, whether any record has exactly that type, and its published count."""
    posts = read_table(spark, data_dir, "posts")
    per_type = posts.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("post_status") == settings.published_status, 1)).alias("published"),
    )
    types = read_table(spark, data_dir, "post_types").select("post_type")
    joined = types.join(per_type, "post_type", "left")
    return joined.select(
        "post_type",
        F.coalesce(F.col("records") > 0, F.lit(False)).alias("has_records"),
        F.coalesce("published", F.lit(0)).cast("long").alias("published"),
    )


def type_catalog_drift(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Types found in posts but not registered, with their record and published counts."""
    posts = read_table(spark, data_dir, "posts")
    per_type = posts.groupBy("post_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("post_status") == settings.published_status, 1)).alias("published"),
    )
    types = read_table(spark, data_dir, "post_types").select("post_type")
    return per_type.join(types, "post_type", "left_anti").select("post_type", "records", "published")


def paginate_periods(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rank and page of every dated published record in its yearly, monthly and daily archive."""
    pages = paginate(load_posts(spark, data_dir), settings)
    return pages.select("id", "grain", "post_type", "period_start", "rank", "page")


def archive_page(
    spark: SparkSession,
    data_dir: str,
    post_type: str = "book",
    m: str = "2023",
    page: int = 2,
    page_size: int = 10,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One page of the ``post_type`` archive of period ``m``."""
    return page_of_period(load_posts(spark, data_dir, period_dates(m)), post_type, m, page, page_size, settings)


def archive_page_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Records and pages of every type's yearly, monthly and daily archive period."""
    return period_counts(load_posts(spark, data_dir), settings).select(
        "post_type", "grain", "period_start", "records", "pages"
    )


def resolve_request_records(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The records each archive request's page shows, for the whole log.

    Only periods that some request names are paginated: the distinct requested
    (type, grain, period) keys, a table bounded by types times calendar periods,
    semi-join the records before ranking.
    """
    keys = ["request_id", "rule", "post_type", "grain", "period_start", "page"]
    ensure_checkpoint_dir(spark)
    # The routed requests feed both the requested-period list and the final join;
    # checkpointing their narrow key columns routes the log once, not twice.
    routed = routed_archive_requests(routed_log(spark, data_dir, columns=[])).select(*keys).checkpoint(eager=True)
    wanted = routed.select("post_type", "grain", "period_start").distinct()
    posts = load_posts(spark, data_dir)
    pages = paginate(posts, settings, only=wanted)
    found = resolve(routed, pages)
    return found.select("request_id", "id", "post_type", "grain", "period_start", "page", "rank")


def _routed_with_totals(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    routed = routed_log(spark, data_dir, columns=[])
    counts = period_counts(load_posts(spark, data_dir), settings)
    return with_page_totals(routed, counts)


def out_of_range_pages(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archive requests for a page past the last page of their period (page 1 of an empty one is fine)."""
    totals = _routed_with_totals(spark, data_dir, settings)
    bad = routed_archive_requests(totals).where(F.col("page") > F.greatest(F.lit(1), F.col("pages")))
    return bad.select("request_id", "url", "post_type", "grain", "period_start", "page", "pages")


def dead_archive_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archive-route requests that can show nothing: an impossible date or an empty period."""
    totals = _routed_with_totals(spark, data_dir, settings).where(F.col("rule").isNotNull())
    reason = F.when(F.col("period_start").isNull(), F.lit("invalid_period")).when(
        F.col("records") == 0, F.lit("empty_period")
    )
    flagged = totals.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("request_id", "url", "post_type", "grain", "m", "reason")


def _registered_periods(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    counts = period_counts(load_posts(spark, data_dir), settings)
    return counts.join(type_names(spark, data_dir), "post_type", "left_semi")


def _pretty_period_url(settings: Settings) -> F.Column:
    start = F.col("period_start")
    y, m, d = F.year(start), F.month(start), F.dayofmonth(start)
    t = F.col("post_type")
    return (
        F.when(F.col("grain") == "year", period_url("year", t, y, m, d, pretty=True, settings=settings))
        .when(F.col("grain") == "month", period_url("month", t, y, m, d, pretty=True, settings=settings))
        .when(F.col("grain") == "day", period_url("day", t, y, m, d, pretty=True, settings=settings))
    )


def archive_page_url(page: F.Column, settings: Settings = DEFAULT) -> F.Column:
    """URL of one page of the archive that ``post_type``, ``grain`` and ``period_start`` name."""
    tail = F.when(page > 1, F.concat(F.lit("page/"), page.cast("string"), F.lit("/"))).otherwise(F.lit(""))
    return F.concat(_pretty_period_url(settings), tail)


def url_roundtrip_check(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether each generated period URL of a registered type routes back to its own type and period."""
    periods = _registered_periods(spark, data_dir, settings).select(
        "post_type", "grain", "period_start", _pretty_period_url(settings).alias("url")
    )
    made = periods.select(
        F.col("post_type").alias("made_type"), F.col("grain").alias("made_grain"),
        F.col("period_start").alias("made_start"), "url",
    )
    routed = route(made, type_names(spark, data_dir))
    back = (
        F.col("grain").eqNullSafe(F.col("made_grain"))
        & F.col("post_type").eqNullSafe(F.col("made_type"))
        & F.col("period_start").eqNullSafe(F.col("made_start"))
    )
    return routed.select(
        F.col("made_type").alias("post_type"),
        F.col("made_grain").alias("grain"),
        F.col("made_start").alias("period_start"),
        "url",
        back.alias("routes_back"),
    )


def archive_page_urls(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every page URL of every registered type's dated archives, for sitemaps and cache warming."""
    periods = _registered_periods(spark, data_dir, settings)
    pages = page_rows(periods)
    return pages.select(
        "post_type", "grain", "period_start", F.col("page").cast("int").alias("page"),
        archive_page_url(F.col("page"), settings).alias("url"),
    )


def latest_posts_per_type(spark: SparkSession, data_dir: str, n: int = 5, settings: Settings = DEFAULT) -> DataFrame:
    """The ``n`` newest dated published records of every registered type.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per type in each task
    before the shuffle, so a type holding most records sends only ``n`` per task.
    """
    records = published(load_posts(spark, data_dir), None, settings).where(F.col("post_date").isNotNull())
    registered = records.join(type_names(spark, data_dir), "post_type", "left_semi")
    ranked = small_positions(
        registered.select("post_type", "id", "post_date"),
        [F.col("post_date").desc(), F.col("id").desc()],
        by=["post_type"],
        name="rank",
    )
    return ranked.where(F.col("rank") <= n).select("post_type", "rank", "id", "post_date")


def posts_issues(posts_raw: DataFrame, types: DataFrame, authors: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw posts with an ``issues`` array naming every check the row fails (empty when clean)."""
    from almanac.functions.dates import parse_local_datetime

    t = types.select(F.col("post_type").alias("__type")).distinct()
    a = authors.select(F.col("author_id").alias("__author")).distinct()
    joined = posts_raw.join(t, posts_raw["post_type"] == t["__type"], "left").join(
        a, posts_raw["post_author"] == a["__author"], "left"
    )
    date = F.col("post_date")
    checks = [
        (F.coalesce(date != ZERO_DATE, F.lit(True)) & parse_local_datetime(date).isNull(), "bad_date"),
        ((date == ZERO_DATE) & (F.col("post_status") == settings.published_status), "undated_published"),
        (~F.coalesce(F.col("post_status").isin(*KNOWN_STATUSES), F.lit(False)), "unknown_status"),
        (F.col("__type").isNull(), "unregistered_type"),
        (F.coalesce(F.col("post_author") != 0, F.lit(True)) & F.col("__author").isNull(), "missing_author"),
    ]
    flags = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in checks]), lambda x: x.isNotNull())
    return joined.select(*[posts_raw[c] for c in posts_raw.columns], flags.alias("issues"))


def posts_validation(spark: SparkSession, data_dir: str, out_root: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Flag raw posts rows before archive jobs use them; write clean and quarantined rows apart.

    Clean rows go to the ``clean`` table and flagged rows, with their issues, to the
    ``quarantine`` table, each as a new version under ``out_root``.  Returns one row
    per flagged row and issue.
    """
    posts = read_table(spark, data_dir, "posts")
    checked = posts_issues(posts, read_table(spark, data_dir, "post_types"), read_table(spark, data_dir, "authors"), settings)
    root = out_root or job_root(spark, "posts_validation")
    write_version(checked.where(F.size("issues") == 0).drop("issues"), f"{root}/clean")
    path = write_version(checked.where(F.size("issues") > 0), f"{root}/quarantine")
    flagged = spark.read.parquet(path)
    return flagged.select("id", F.explode("issues").alias("issue"))


def dedupe_request_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The access log without repeated lines, written by request day and read back.

    Each run writes a complete new version, so running again on the same input
    replaces the table rather than adding rows.
    """
    requests = dedupe_requests(read_table(spark, data_dir, "requests"))
    out = requests.withColumn("request_day", F.to_date("requested_at"))
    root = out_root or job_root(spark, "request_log")
    path = write_version(by_day_ranges(out), root, partition_by=["request_day"])
    return spark.read.parquet(path).select("request_id", "requested_at", "request_day", "client_id", "url", "status")


def _archive_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_log(spark, data_dir, columns=["client_id"])
    return routed.where(F.col("rule").isNotNull() & F.col("period_start").isNotNull())


def archive_hits_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visitors per requested type and period."""
    hits = _archive_hits(spark, data_dir)
    return hits.groupBy("post_type", "grain", "period_start").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("client_id").alias("visitors")
    )


def approx_archive_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per requested type and period, from mergeable sketches.

    A sketch has a bounded size, so a period with millions of visitors costs the same
    memory as a quiet one, and counts of a few visitors are exact.  Repeated lines cannot
    change a distinct count, so the log is not de-duplicated and never shuffled.
    """
    routed = routed_log(spark, data_dir, dedupe=False, columns=["client_id"])
    hits = routed.where(F.col("rule").isNotNull() & F.col("period_start").isNotNull())
    return hits.groupBy("post_type", "grain", "period_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", 12)).cast("double").alias("visitors")
    )


def top_requested_archives(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` archive pages with the most distinct requests."""
    hits = _archive_hits(spark, data_dir).where(F.col("page").isNotNull())
    keys = ["post_type", "grain", "period_start", "page"]
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))
    order = [F.col("hits").desc()] + [F.col(k).asc() for k in keys]
    top = counts.orderBy(*order).limit(n)
    return small_positions(top, order, name="rank").select("rank", *keys, "hits")


# DuckDB SQL stating each job's result.  ``_routed(src)`` routes the rows of CTE ``src`` exactly as
# ``route`` does: origin, query and outer slashes dropped, then the whole path
# matched against the dated archive shape and the type catalogue.
_ARCHIVE_PATH = "^([0-9]*)(/[0-9]*)?(/[0-9]*)?/([^/]+)(/page/[0-9]*)?$"


def _routed(src: str) -> str:
    p = _ARCHIVE_PATH
    return f"""
n AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''),
            '(?s)[?#].*', ''), '^/+|/+$', '', 'g') AS path FROM {src}
),
x AS (
  SELECT n.*, regexp_matches(path, '{p}') AS hit,
         regexp_extract(path, '{p}', 1) AS ry, regexp_extract(path, '{p}', 2) AS g2,
         regexp_extract(path, '{p}', 3) AS g3, regexp_extract(path, '{p}', 4) AS rt,
         regexp_extract(path, '{p}', 5) AS g5
  FROM n
),
z AS (
  SELECT x.*, hit AND rt IN (SELECT post_type FROM post_types) AS ok,
         CASE WHEN g2 <> '' THEN substr(g2, 2) END AS rmo,
         CASE WHEN g3 <> '' THEN substr(g3, 2) END AS rdd,
         CASE WHEN g5 <> '' THEN substr(g5, 7) END AS rpg
  FROM x
),
g AS (
  SELECT z.*,
         CASE WHEN rdd IS NOT NULL THEN 'day' WHEN rmo IS NOT NULL THEN 'month' ELSE 'year' END AS gr,
         CASE WHEN rdd IS NOT NULL OR rmo IS NOT NULL THEN try_cast(rmo AS INT) ELSE 1 END AS mi,
         CASE WHEN rdd IS NOT NULL THEN try_cast(rdd AS INT) ELSE 1 END AS di
  FROM z
),
s AS (
  SELECT g.*,
         CASE WHEN regexp_full_match(ry, '[0-9]{{4}}') AND mi IS NOT NULL AND di IS NOT NULL AND mi < 100 AND di < 100
              THEN try_cast(ry || '-' || lpad(CAST(mi AS VARCHAR), 2, '0') || '-' || lpad(CAST(di AS VARCHAR), 2, '0') AS DATE)
         END AS ps
  FROM g
),
routed AS (
  SELECT s.*,
         CASE WHEN ok THEN gr || CASE WHEN rpg IS NOT NULL THEN '_paged' ELSE '' END END AS rule,
         CASE WHEN ok THEN gr END AS grain,
         CASE WHEN ok THEN ry || coalesce(rmo, '') || coalesce(rdd, '') END AS m,
         CASE WHEN ok THEN rt END AS rtype,
         CASE WHEN ok THEN CASE WHEN rpg IS NULL OR rpg = '' THEN 1
                                WHEN try_cast(rpg AS INT) IS NULL THEN NULL
                                WHEN try_cast(rpg AS INT) = 0 THEN 1
                                ELSE try_cast(rpg AS INT) END END AS page,
         CASE WHEN ok THEN ps END AS period_start,
         CASE WHEN ok THEN CAST(CASE gr WHEN 'year' THEN ps + INTERVAL 1 YEAR WHEN 'month' THEN ps + INTERVAL 1 MONTH
                                     ELSE ps + INTERVAL 1 DAY END AS DATE) END AS period_end
  FROM s
)"""


_DEDUPED = "dr AS (SELECT DISTINCT * FROM requests)"

_PERIOD_COUNTS = f"""
pp AS ({PARSED_POSTS}),
pd AS (SELECT post_type, CAST(d AS DATE) AS day FROM pp WHERE post_status = 'publish' AND d IS NOT NULL),
pc AS (
  SELECT post_type, 'year' AS grain, CAST(date_trunc('year', day) AS DATE) AS period_start, count(*) AS records FROM pd GROUP BY ALL
  UNION ALL SELECT post_type, 'month', CAST(date_trunc('month', day) AS DATE), count(*) FROM pd GROUP BY ALL
  UNION ALL SELECT post_type, 'day', day, count(*) FROM pd GROUP BY ALL
)"""

ROUTE_PATHS_SQL = f"""
WITH {_routed('requests')}
SELECT request_id, rule, grain, m, rtype AS post_type, page, period_start, period_end FROM routed
"""

ROUTE_REQUEST_LOG_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')}
SELECT request_id, rule, grain, m, rtype AS post_type, page, period_start, period_end, requested_at, url FROM routed
"""

ROUTE_QUERY_LINKS_SQL = f"""
WITH {_DEDUPED},
u AS (SELECT request_id, regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''), '(?s)#.*', '') AS u FROM dr),
q AS (SELECT request_id, string_split(replace(regexp_replace(u, '^/?\\?', ''), '&amp;', '&'), '&') AS parts FROM u WHERE regexp_matches(u, '^/?\\?')),
v AS (
  SELECT request_id,
         list_filter(parts, lambda x: starts_with(x, 'm='))[-1][3:] AS m, list_filter(parts, lambda x: starts_with(x, 'w='))[-1][3:] AS w,
         list_filter(parts, lambda x: starts_with(x, 'paged='))[-1][7:] AS paged,
         coalesce(list_filter(parts, lambda x: starts_with(x, 'post_type='))[-1][11:], 'post') AS post_type
  FROM q
),
k AS (
  SELECT * FROM v WHERE regexp_full_match(m, '[0-9]{{4}}([0-9]{{2}}){{0,2}}') AND regexp_full_match(coalesce(paged, ''), '[0-9]{{0,9}}')
    AND (w IS NULL OR (length(m) = 4 AND regexp_full_match(w, '[0-9]{{1,2}}')))
),
days AS (
  SELECT post_date AS d, lpad(CAST(year(post_date) AS VARCHAR), 4, '0') AS y,
         CAST(floor((dayofyear(post_date) - 1 + isodow(date_trunc('year', post_date)) - 1) / 7)
              + CASE WHEN isodow(date_trunc('year', post_date)) <= 4 THEN 1 ELSE 0 END AS INT) AS week
  FROM (SELECT CAST(unnest(generate_series(DATE '1900-01-01', DATE '2199-12-31', INTERVAL 1 DAY)) AS DATE) AS post_date)
),
weeks AS (SELECT y, week, min(d) AS period_start, max(d) + 1 AS period_end FROM days GROUP BY ALL),
s AS (
  SELECT request_id, CASE WHEN w IS NOT NULL THEN 'week' WHEN length(m) = 4 THEN 'year' WHEN length(m) = 6 THEN 'month' ELSE 'day' END AS grain,
         post_type, greatest(1, coalesce(try_cast(paged AS INT), 1)) AS page,
         CASE WHEN w IS NULL THEN try_cast(m[1:4] || '-' || coalesce(nullif(m[5:6], ''), '01') || '-' || coalesce(nullif(m[7:8], ''), '01') AS DATE)
              ELSE period_start END AS period_start, period_end
  FROM k LEFT JOIN weeks ON k.w IS NOT NULL AND weeks.y = k.m AND weeks.week = try_cast(k.w AS INT)
)
SELECT request_id, grain, post_type, page, period_start,
       CAST(CASE grain WHEN 'week' THEN period_end WHEN 'year' THEN period_start + INTERVAL 1 YEAR WHEN 'month' THEN period_start + INTERVAL 1 MONTH
                       ELSE period_start + INTERVAL 1 DAY END AS DATE) AS period_end
FROM s WHERE period_start IS NOT NULL AND post_type IN (SELECT post_type FROM post_types)
"""

ARCHIVE_PAGE_COUNTS_SQL = f"""
WITH {_PERIOD_COUNTS}
SELECT post_type, grain, period_start, records, CAST(ceil(records / 10) AS INT) AS pages FROM pc
"""

PAGINATE_PERIODS_SQL = f"""
WITH pp AS ({PARSED_POSTS}),
r AS (SELECT id, post_type, d FROM pp WHERE post_status = 'publish' AND d IS NOT NULL),
e AS (
  SELECT id, 'year' AS grain, post_type, CAST(date_trunc('year', d) AS DATE) AS period_start, d FROM r
  UNION ALL SELECT id, 'month', post_type, CAST(date_trunc('month', d) AS DATE), d FROM r
  UNION ALL SELECT id, 'day', post_type, CAST(d AS DATE), d FROM r
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_type, grain, period_start ORDER BY d DESC, id DESC) AS INT) AS rank FROM e)
SELECT id, grain, post_type, period_start, rank, CAST((rank - 1) // 10 + 1 AS INT) AS page FROM k
"""

ARCHIVE_PAGE_SQL = f"""
WITH pp AS ({PARSED_POSTS}),
r AS (SELECT id, d AS post_date FROM pp WHERE post_status = 'publish' AND post_type = 'book'
      AND d >= TIMESTAMP '2023-01-01' AND d < TIMESTAMP '2024-01-01'),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY post_date DESC, id DESC) AS INT) AS rank FROM r)
SELECT id, post_date, rank FROM k WHERE rank BETWEEN 11 AND 20
"""

RESOLVE_REQUEST_RECORDS_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')},
pp AS ({PARSED_POSTS}),
r AS (SELECT id, post_type, d FROM pp WHERE post_status = 'publish' AND d IS NOT NULL),
e AS (
  SELECT id, 'year' AS grain, post_type, CAST(date_trunc('year', d) AS DATE) AS period_start, d FROM r
  UNION ALL SELECT id, 'month', post_type, CAST(date_trunc('month', d) AS DATE), d FROM r
  UNION ALL SELECT id, 'day', post_type, CAST(d AS DATE), d FROM r
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_type, grain, period_start ORDER BY d DESC, id DESC) AS INT) AS rank FROM e)
SELECT q.request_id, k.id, k.post_type, k.grain, k.period_start, q.page, k.rank
FROM routed q JOIN k ON q.rtype = k.post_type AND q.grain = k.grain AND q.period_start = k.period_start
WHERE q.rule IS NOT NULL AND q.page IS NOT NULL
  AND k.rank BETWEEN (CAST(q.page AS BIGINT) - 1) * 10 + 1 AND CAST(q.page AS BIGINT) * 10
"""

OUT_OF_RANGE_PAGES_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')}, {_PERIOD_COUNTS}
SELECT q.request_id, q.url, q.rtype AS post_type, q.grain, q.period_start, q.page,
       CAST(coalesce(ceil(pc.records / 10), 0) AS INT) AS pages
FROM routed q LEFT JOIN pc ON q.rtype = pc.post_type AND q.grain = pc.grain AND q.period_start = pc.period_start
WHERE q.rule IS NOT NULL AND q.period_start IS NOT NULL AND q.page IS NOT NULL
  AND q.page > greatest(1, coalesce(ceil(pc.records / 10), 0))
"""

DEAD_ARCHIVE_REQUESTS_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')}, {_PERIOD_COUNTS}
SELECT q.request_id, q.url, q.rtype AS post_type, q.grain, q.m,
       CASE WHEN q.period_start IS NULL THEN 'invalid_period' ELSE 'empty_period' END AS reason
FROM routed q LEFT JOIN pc ON q.rtype = pc.post_type AND q.grain = pc.grain AND q.period_start = pc.period_start
WHERE q.rule IS NOT NULL AND (q.period_start IS NULL OR pc.records IS NULL)
"""

ARCHIVE_HITS_BY_PERIOD_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')}
SELECT rtype AS post_type, grain, period_start, count(DISTINCT request_id) AS hits, count(DISTINCT client_id) AS visitors
FROM routed WHERE rule IS NOT NULL AND period_start IS NOT NULL GROUP BY ALL
"""

TOP_REQUESTED_ARCHIVES_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')},
c AS (
  SELECT rtype AS post_type, grain, period_start, page, count(DISTINCT request_id) AS hits
  FROM routed WHERE rule IS NOT NULL AND period_start IS NOT NULL AND page IS NOT NULL GROUP BY ALL
),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY hits DESC, post_type, grain, period_start, page) AS INT) AS rank FROM c)
SELECT rank, post_type, grain, period_start, page, hits FROM k WHERE rank <= 20
"""

ROUTE_PRECEDENCE_SQL = f"""
WITH {_DEDUPED}, {_routed('dr')},
hr AS (
  SELECT q.request_id, min_by(r.name, r.rule_order) AS host_rule
  FROM routed q JOIN route_rules r ON regexp_full_match(q.path, r.pattern) GROUP BY q.request_id
)
SELECT q.request_id, q.url, coalesce(q.rule, hr.host_rule) AS rule FROM routed q LEFT JOIN hr USING (request_id)
"""

REQUESTS_BY_RULE_SQL = f"""
WITH rp AS ({ROUTE_PRECEDENCE_SQL})
SELECT rule, count(*) AS hits FROM rp GROUP BY rule
"""

TYPE_CATALOG_SQL = """
SELECT t.post_type, count(p.id) > 0 AS has_records, count(CASE WHEN p.post_status = 'publish' THEN 1 END) AS published
FROM post_types t LEFT JOIN posts p ON p.post_type = t.post_type GROUP BY t.post_type
"""

TYPE_CATALOG_DRIFT_SQL = """
SELECT post_type, count(*) AS records, count(CASE WHEN post_status = 'publish' THEN 1 END) AS published
FROM posts WHERE post_type NOT IN (SELECT post_type FROM post_types) GROUP BY post_type
"""

URL_ROUNDTRIP_CHECK_SQL = f"""
WITH {_PERIOD_COUNTS},
made AS (
  SELECT pc.post_type AS made_type, pc.grain AS made_grain, pc.period_start AS made_start,
         'https://example.com/' || CASE pc.grain WHEN 'year' THEN strftime(pc.period_start, '%Y/')
                                   WHEN 'month' THEN strftime(pc.period_start, '%Y/%m/')
                                   ELSE strftime(pc.period_start, '%Y/%m/%d/') END
         || CASE WHEN pc.post_type = 'post' THEN '' ELSE pc.post_type || '/' END AS url
  FROM pc WHERE pc.post_type IN (SELECT post_type FROM post_types)
),
{_routed('made')}
SELECT made_type AS post_type, made_grain AS grain, made_start AS period_start, url,
       coalesce(grain = made_grain AND rtype = made_type AND period_start = made_start, false) AS routes_back
FROM routed
"""

ARCHIVE_PAGE_URLS_SQL = f"""
WITH {_PERIOD_COUNTS},
reg AS (SELECT * FROM pc WHERE post_type IN (SELECT post_type FROM post_types)),
pg AS (SELECT reg.*, CAST(unnest(range(1, CAST(ceil(records / 10) AS BIGINT) + 1)) AS INT) AS page FROM reg)
SELECT post_type, grain, period_start, page,
       'https://example.com/' || CASE grain WHEN 'year' THEN strftime(period_start, '%Y/')
                                 WHEN 'month' THEN strftime(period_start, '%Y/%m/')
                                 ELSE strftime(period_start, '%Y/%m/%d/') END
       || CASE WHEN post_type = 'post' THEN '' ELSE post_type || '/' END
       || CASE WHEN page > 1 THEN 'page/' || CAST(page AS VARCHAR) || '/' ELSE '' END AS url
FROM pg
"""

LATEST_POSTS_PER_TYPE_SQL = f"""
WITH pp AS ({PARSED_POSTS}),
r AS (SELECT post_type, id, d AS post_date FROM pp WHERE post_status = 'publish' AND d IS NOT NULL
      AND post_type IN (SELECT post_type FROM post_types)),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_type ORDER BY post_date DESC, id DESC) AS INT) AS rank FROM r)
SELECT post_type, rank, id, post_date FROM k WHERE rank <= 5
"""

POSTS_VALIDATION_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_cast(post_date AS TIMESTAMP) END AS d FROM posts
)
SELECT id, 'bad_date' AS issue FROM p WHERE post_date <> '0000-00-00 00:00:00' AND d IS NULL
UNION ALL SELECT id, 'undated_published' FROM p WHERE post_date = '0000-00-00 00:00:00' AND post_status = 'publish'
UNION ALL SELECT id, 'unknown_status' FROM p
  WHERE post_status NOT IN ('publish', 'future', 'draft', 'pending', 'private', 'trash', 'auto-draft', 'inherit')
UNION ALL SELECT id, 'unregistered_type' FROM p WHERE post_type NOT IN (SELECT post_type FROM post_types)
UNION ALL SELECT id, 'missing_author' FROM p WHERE post_author <> 0 AND post_author NOT IN (SELECT author_id FROM authors)
"""

DEDUPE_REQUEST_LOG_SQL = """
SELECT DISTINCT request_id, requested_at, CAST(requested_at AS DATE) AS request_day, client_id, url, status FROM requests
"""
