"""Record and bucket jobs: scans, filters, counts, calendar keys, labels and URLs.

Each job reads the site tables of ``data_dir`` with their declared schemas and
returns a DataFrame; nothing is collected.  Counts are one ``groupBy`` with a
map-side partial count, so a hot author, type or import day costs one combined
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import calendar_columns, parse_local_datetime, week_end, week_start
from almanac.functions.markup import day_label, display_text, month_label, period_url, record_url, week_label
from almanac.operators.buckets import KIND_KEYS, bucket_counts
from almanac.operators.filters import in_period, period_dates, published
from almanac.operators.listings import dated_listing, ordered_listing
from almanac.plans.sql import PARSED_POSTS, WEEK_OF_D
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.tables import read_table

GRAINS = ("year", "month", "day")


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posts row in archive form: text dates as timestamps, bad or zero dates NULL."""
    raw = read_table(spark, data_dir, "posts")
    return raw.select(
        "id",
        "post_type",
        "post_status",
        parse_local_datetime("post_date").alias("post_date"),
        parse_local_datetime("post_date_gmt").alias("post_date_gmt"),
        "post_title",
        "post_author",
    )


def published_of_type(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Published records of one type, undated ones included."""
    return published(load_posts(spark, data_dir), post_type, settings).select("id", "post_date", "post_title")


def custom_where(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly counts under a replacement filter: published or private records with comments."""

    def commented(default, options):
        return (
            (F.col("post_type") == F.lit(options["post_type"]))
            & F.col("post_status").isin("publish", "private")
            & (F.col("comment_count") > 0)
        )

    records = published(load_posts(spark, data_dir), post_type, settings, where=commented)
    return bucket_counts(records, "monthly", settings=settings).select("year", "month", "posts")


def drop_undated(
    spark: SparkSession, data_dir: str, post_type: str = "post", limit: int = 10, settings: Settings = DEFAULT
) -> DataFrame:
    """The newest ``limit`` records, then undated ones removed: the list may come up short."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    return dated_listing(records, "postbypost", limit).select("id", "post_date", "pos")


def period_posts(
    spark: SparkSession, data_dir: str, post_type: str = "book", m: str = "2023", settings: Settings = DEFAULT
) -> DataFrame:
    """Published records of one type in the year, month or day archive named by ``m``."""
    return in_period(load_posts(spark, data_dir, period_dates(m)), m, post_type, settings).select("id", "post_date", "post_title")


def archive_counts(
    spark: SparkSession, data_dir: str, kind: str, post_type: str = "post", settings: Settings = DEFAULT
) -> DataFrame:
    """Published records of one type per bucket of ``kind``; undated ones in a NULL-key bucket."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    extra = ["first_date"] if kind == "weekly" else []
    return bucket_counts(records, kind, settings=settings).select(*KIND_KEYS[kind], *extra, "posts")


def archive_monthly(spark: SparkSession, data_dir: str, post_type: str = "post") -> DataFrame:
    """Published records of one type per calendar month."""
    return archive_counts(spark, data_dir, "monthly", post_type)


def archive_yearly(spark: SparkSession, data_dir: str, post_type: str = "post") -> DataFrame:
    """Published records of one type per calendar year."""
    return archive_counts(spark, data_dir, "yearly", post_type)


def archive_daily(spark: SparkSession, data_dir: str, post_type: str = "post") -> DataFrame:
    """Published records of one type per calendar day."""
    return archive_counts(spark, data_dir, "daily", post_type)


def archive_weekly(spark: SparkSession, data_dir: str, post_type: str = "post") -> DataFrame:
    """Published records of one type per calendar year and week number, with the earliest date."""
    return archive_counts(spark, data_dir, "weekly", post_type)


def calendar_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Year, month, day, archive week number and date text of every record; NULL when undated."""
    posts = load_posts(spark, data_dir)
    keys = calendar_columns("post_date", settings)
    return posts.select("id", *[e.alias(k) for k, e in keys.items()])


def week_ranges(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The week holding each record's date, and its range label; NULL when undated."""
    posts = load_posts(spark, data_dir)
    start = week_start("post_date", settings)
    end = week_end("post_date", settings)
    return posts.select(
        "id",
        start.alias("week_start"),
        end.alias("week_end"),
        week_label(start, end, settings).alias("label"),
    )


def period_labels(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Display text of the yearly, monthly and daily buckets of one type.

    The day buckets are counted once; month and year buckets are rolled up from them.
    """
    records = published(load_posts(spark, data_dir), post_type, settings)
    days = bucket_counts(records, "daily", settings=settings)
    null_int = F.lit(None).cast("int")
    parts = [
        days.select(F.lit("day").alias("grain"), "year", "month", "day", day_label("year", "month", "day", settings).alias("label")),
        days.select("year", "month").distinct().select(
            F.lit("month").alias("grain"), "year", "month", null_int.alias("day"),
            month_label("year", "month", settings).alias("label"),
        ),
        days.select("year").distinct().select(
            F.lit("year").alias("grain"), "year", null_int.alias("month"), null_int.alias("day"),
            F.col("year").cast("string").alias("label"),
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def period_urls(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Pretty and plain URL of every dated year, month, day and week bucket of one type."""
    records = published(load_posts(spark, data_dir), post_type, settings).where(F.col("post_date").isNotNull())
    t = F.lit(post_type)
    null_int = F.lit(None).cast("int")
    dated = records.select(
        F.year("post_date").cast("int").alias("year"),
        F.month("post_date").cast("int").alias("month"),
        F.dayofmonth("post_date").cast("int").alias("day"),
        calendar_columns("post_date", settings)["week"].alias("week"),
    ).distinct()
    keys = {
        "year": ["year"],
        "month": ["year", "month"],
        "day": ["year", "month", "day"],
        "week": ["year", "week"],
    }
    parts = []
    for grain, cols in keys.items():
        buckets = dated.select(*cols).distinct()
        for style, pretty in (("pretty", True), ("plain", False)):
            parts.append(
                buckets.select(
                    F.lit(style).alias("style"),
                    F.lit(grain).alias("grain"),
                    *[(F.col(c) if c in cols else null_int).alias(c) for c in ("year", "month", "day", "week")],
                    period_url(grain, t, pretty=pretty, settings=settings).alias("url"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_urls(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Pretty and plain link URL of every published record of one type."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    styles = F.explode(F.array(F.lit("pretty"), F.lit("plain"))).alias("style")
    t = F.lit(post_type)
    with_style = records.select("id", styles)
    url = F.when(F.col("style") == "pretty", record_url("id", t, True, settings)).otherwise(
        record_url("id", t, False, settings)
    )
    return with_style.select("id", "style", url.alias("url"))


def display_titles(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Display text of every published record of one type."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    return records.select("id", display_text("post_title", "id").alias("text"))


def list_by_date(
    spark: SparkSession, data_dir: str, post_type: str = "post", limit=None, settings: Settings = DEFAULT
) -> DataFrame:
    """Whole published records of one type, newest first, undated last, with positions."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    columns = ["id", "post_date", "post_title", "post_author"]
    return ordered_listing(records.select(*columns), "postbypost", limit).select("pos", *columns)


def list_by_title(
    spark: SparkSession, data_dir: str, post_type: str = "post", limit=None, settings: Settings = DEFAULT
) -> DataFrame:
    """Whole published records of one type by raw title, case-insensitively, with positions."""
    records = published(load_posts(spark, data_dir), post_type, settings)
    columns = ["id", "post_title", "post_date"]
    return ordered_listing(records.select(*columns), "alpha", limit).select("pos", *columns)


def custom_join_authors(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly counts of records by existing accounts whose role is not ``subscriber``.

    The author table is reduced to the qualifying ids and semi-joined, so an
    author's many records never multiply and the count stays a plain count.
    """
    authors = read_table(spark, data_dir, "authors")
    writers = authors.where(F.col("role") != "subscriber").select(F.col("author_id").alias("post_author"))
    records = published(load_posts(spark, data_dir), post_type, settings)
    kept = records.join(writers, "post_author", "left_semi")
    return bucket_counts(kept, "monthly", settings=settings).select("year", "month", "posts")


def custom_join_terms(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly counts after an inner join to the term links: one count per joined row.

    Links are first counted per record (map-side combined), so the join meets one
    row per linked record and the hot default term never forms one large group.
    """
    links = read_table(spark, data_dir, "post_terms").groupBy(F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("links")
    )
    records = published(load_posts(spark, data_dir), post_type, settings).select("id", "post_date")
    joined = records.join(links, "id", "inner")
    keys = {"year": F.year("post_date").cast("int"), "month": F.month("post_date").cast("int")}
    return joined.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(F.sum("links").alias("posts"))


def term_monthly_counts(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Distinct published records of one type per term and month, with the term's names."""
    terms = read_table(spark, data_dir, "terms").select("term_id", "taxonomy", "name")
    links = read_table(spark, data_dir, "post_terms").select(F.col("post_id").alias("id"), "term_id").distinct()
    records = published(load_posts(spark, data_dir), post_type, settings).select("id", "post_date")
    members = records.join(links, "id", "inner")
    counts = members.groupBy(
        "term_id",
        F.year("post_date").cast("int").alias("year"),
        F.month("post_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(terms, "term_id", "inner").select("term_id", "taxonomy", "name", "year", "month", "posts")


def monthly_by_author(spark: SparkSession, data_dir: str, post_type: str = "post", settings: Settings = DEFAULT) -> DataFrame:
    """Monthly counts of one type per author, with the author's display name when the account exists.

    Counts are formed before the author join, so the join meets one row per
    (author, month) and the site account's large share never reaches it as raw rows.
    """
    authors = read_table(spark, data_dir, "authors").select(F.col("author_id").alias("post_author"), "display_name")
    records = published(load_posts(spark, data_dir), post_type, settings)
    counts = records.groupBy(
        "post_author",
        F.year("post_date").cast("int").alias("year"),
        F.month("post_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(authors, "post_author", "left").select("post_author", "display_name", "year", "month", "posts")


# DuckDB SQL stating the result of each job above over the raw tables, with the jobs' defaults.
_PUB = "post_status = 'publish' AND post_type = 'post'"
_Y, _M, _D = "CAST(year(d) AS INT)", "CAST(month(d) AS INT)", "CAST(day(d) AS INT)"

SCAN_POSTS_SQL = """
SELECT id, post_type, post_status,
       CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(post_date AS TIMESTAMP) END AS post_date,
       CASE WHEN regexp_full_match(post_date_gmt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(post_date_gmt AS TIMESTAMP) END AS post_date_gmt,
       post_title, post_author
FROM posts
"""

PUBLISHED_OF_TYPE_SQL = f"WITH p AS ({PARSED_POSTS}) SELECT id, d AS post_date, post_title FROM p WHERE {_PUB}"

CUSTOM_WHERE_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT {_Y} AS year, {_M} AS month, count(*) AS posts FROM p
WHERE post_type = 'post' AND post_status IN ('publish', 'private') AND comment_count > 0 GROUP BY ALL
"""

DROP_UNDATED_SQL = f"""
WITH p AS ({PARSED_POSTS}),
o AS (SELECT id, d AS post_date, row_number() OVER (ORDER BY d DESC NULLS LAST, id DESC) AS n FROM p WHERE {_PUB})
SELECT id, post_date, CAST(row_number() OVER (ORDER BY n) AS INT) AS pos FROM o WHERE n <= 10 AND post_date IS NOT NULL
"""

PERIOD_POSTS_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT id, d AS post_date, post_title FROM p
WHERE post_status = 'publish' AND post_type = 'book' AND d >= TIMESTAMP '2023-01-01' AND d < TIMESTAMP '2024-01-01'
"""

ARCHIVE_MONTHLY_SQL = f"WITH p AS ({PARSED_POSTS}) SELECT {_Y} AS year, {_M} AS month, count(*) AS posts FROM p WHERE {_PUB} GROUP BY ALL"
ARCHIVE_YEARLY_SQL = f"WITH p AS ({PARSED_POSTS}) SELECT {_Y} AS year, count(*) AS posts FROM p WHERE {_PUB} GROUP BY ALL"
ARCHIVE_DAILY_SQL = f"WITH p AS ({PARSED_POSTS}) SELECT {_Y} AS year, {_M} AS month, {_D} AS day, count(*) AS posts FROM p WHERE {_PUB} GROUP BY ALL"
ARCHIVE_WEEKLY_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT {_Y} AS year, {WEEK_OF_D} AS week, min(CAST(d AS DATE)) AS first_date, count(*) AS posts
FROM p WHERE {_PUB} GROUP BY ALL
"""

CALENDAR_KEYS_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT id, {_Y} AS year, {_M} AS month, {_D} AS day, {WEEK_OF_D} AS week, strftime(d, '%Y-%m-%d') AS date_text FROM p
"""

WEEK_RANGES_SQL = f"""
WITH p AS ({PARSED_POSTS}),
w AS (SELECT id, CAST(CAST(d AS DATE) - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start FROM p)
SELECT id, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       strftime(week_start, '%Y/%m/%d') || '&#8211;' || strftime(week_start + INTERVAL 6 DAY, '%Y/%m/%d') AS label
FROM w
"""

PERIOD_LABELS_SQL = f"""
WITH p AS ({PARSED_POSTS}), r AS (SELECT d FROM p WHERE {_PUB})
SELECT DISTINCT 'year' AS grain, {_Y} AS year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS day,
       CAST({_Y} AS VARCHAR) AS label FROM r
UNION ALL
SELECT DISTINCT 'month', {_Y}, {_M}, CAST(NULL AS INT), strftime(d, '%B %Y') FROM r
UNION ALL
SELECT DISTINCT 'day', {_Y}, {_M}, {_D}, strftime(d, '%Y/%m/%d') FROM r
"""

PERIOD_URLS_SQL = f"""
WITH p AS ({PARSED_POSTS}), r AS (SELECT d FROM p WHERE {_PUB} AND d IS NOT NULL)
SELECT DISTINCT 'pretty' AS style, 'year' AS grain, {_Y} AS year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS day,
       CAST(NULL AS INT) AS week, 'https://example.com/' || strftime(d, '%Y') || '/' AS url FROM r
UNION ALL SELECT DISTINCT 'pretty', 'month', {_Y}, {_M}, NULL, NULL, 'https://example.com/' || strftime(d, '%Y/%m') || '/' FROM r
UNION ALL SELECT DISTINCT 'pretty', 'day', {_Y}, {_M}, {_D}, NULL, 'https://example.com/' || strftime(d, '%Y/%m/%d') || '/' FROM r
UNION ALL SELECT DISTINCT 'pretty', 'week', {_Y}, NULL, NULL, {WEEK_OF_D},
       'https://example.com/?m=' || strftime(d, '%Y') || '&amp;w=' || CAST({WEEK_OF_D} AS VARCHAR) FROM r
UNION ALL SELECT DISTINCT 'plain', 'year', {_Y}, NULL, NULL, NULL, 'https://example.com/?m=' || strftime(d, '%Y') FROM r
UNION ALL SELECT DISTINCT 'plain', 'month', {_Y}, {_M}, NULL, NULL, 'https://example.com/?m=' || strftime(d, '%Y%m') FROM r
UNION ALL SELECT DISTINCT 'plain', 'day', {_Y}, {_M}, {_D}, NULL, 'https://example.com/?m=' || strftime(d, '%Y%m%d') FROM r
UNION ALL SELECT DISTINCT 'plain', 'week', {_Y}, NULL, NULL, {WEEK_OF_D},
       'https://example.com/?m=' || strftime(d, '%Y') || '&amp;w=' || CAST({WEEK_OF_D} AS VARCHAR) FROM r
"""

RECORD_URLS_SQL = f"""
SELECT id, 'pretty' AS style, 'https://example.com/' || CAST(id AS VARCHAR) || '/' AS url FROM posts WHERE {_PUB}
UNION ALL
SELECT id, 'plain', 'https://example.com/?p=' || CAST(id AS VARCHAR) FROM posts WHERE {_PUB}
"""

DISPLAY_TITLES_SQL = f"""
SELECT id, CASE WHEN post_title IS NULL OR post_title = '' OR post_title = '0' THEN CAST(id AS VARCHAR)
                ELSE regexp_replace(post_title, '<[^>]*>', '', 'g') END AS text
FROM posts WHERE {_PUB}
"""

LIST_BY_DATE_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, id DESC) AS INT) AS pos, id, d AS post_date, post_title, post_author
FROM p WHERE {_PUB}
"""

LIST_BY_TITLE_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT CAST(row_number() OVER (ORDER BY lower(post_title) ASC NULLS FIRST, id ASC) AS INT) AS pos, id, post_title, d AS post_date
FROM p WHERE {_PUB}
"""

CUSTOM_JOIN_AUTHORS_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT {_Y} AS year, {_M} AS month, count(*) AS posts
FROM p JOIN authors a ON p.post_author = a.author_id
WHERE p.post_status = 'publish' AND p.post_type = 'post' AND a.role <> 'subscriber' GROUP BY ALL
"""

CUSTOM_JOIN_TERMS_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT {_Y} AS year, {_M} AS month, count(*) AS posts
FROM p JOIN post_terms t ON p.id = t.post_id WHERE {_PUB} GROUP BY ALL
"""

TERM_MONTHLY_COUNTS_SQL = f"""
WITH p AS ({PARSED_POSTS}),
m AS (SELECT DISTINCT t.term_id, p.id, p.d FROM p JOIN post_terms t ON p.id = t.post_id WHERE {_PUB})
SELECT m.term_id, terms.taxonomy, terms.name, {_Y} AS year, {_M} AS month, count(*) AS posts
FROM m JOIN terms USING (term_id) GROUP BY ALL
"""

MONTHLY_BY_AUTHOR_SQL = f"""
WITH p AS ({PARSED_POSTS})
SELECT p.post_author, a.display_name, {_Y} AS year, {_M} AS month, count(*) AS posts
FROM p LEFT JOIN authors a ON p.post_author = a.author_id WHERE {_PUB} GROUP BY ALL
"""
