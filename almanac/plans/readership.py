"""Who reads the records of an archive: record requests, visits and stored visitor summaries.

The access log is skewed: one crawler sends a tenth of the lines and a few records are read
far more than others.  Requests are therefore counted per (record, visitor) before they meet
the posts, and a visitor's requests are cut into stretches of some hours before they are put
in order, so that no task has to sort all requests of one visitor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.dates import period_start
from almanac.functions.routes import ORIGIN, normalize_path, query_value
from almanac.operators.filters import published
from almanac.plans.sql import PARSED_POSTS
from almanac.operators.paging import ARCHIVE, GRAINS
from almanac.operators.routing import route
from almanac.plans.traffic import _routed, type_names
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.tables import read_table


def record_asked_for(url: F.Column) -> F.Column:
    """Id of the record that a URL shows, ``/123/`` or ``/?p=123``; NULL for other URLs."""
    path = normalize_path(url)
    query = F.regexp_extract(F.regexp_replace(F.regexp_replace(url, ORIGIN, ""), "(?s)#.*", ""), r"(?s)^[^?]*\?(.*)", 1)
    digits = F.when(path == "", query_value(query, "p")).otherwise(path)
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def archive_readership(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How much the records of each archive month are still read, by type; unread months have zeros."""
    requests = read_table(spark, data_dir, "requests").select("request_id", "client_id", record_asked_for(F.col("url")).alias("id"))
    read = requests.where(F.col("id").isNotNull()).distinct().groupBy("id", "client_id").agg(F.count(F.lit(1)).alias("reads"))
    posts = published(load_posts(spark, data_dir), None, settings).where(F.col("post_date").isNotNull())
    records = posts.select("id", "post_type", F.year("post_date").cast("int").alias("year"), F.month("post_date").cast("int").alias("month"))
    records = records.join(type_names(spark, data_dir), "post_type", "left_semi")
    keys = ["post_type", "year", "month"]
    found = read.join(records, "id").groupBy(*keys).agg(
        F.countDistinct("id").alias("read_records"), F.sum("reads").alias("reads"), F.countDistinct("client_id").alias("readers")
    )
    joined = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("records")).join(found, keys, "left")
    return joined.select(*keys, "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("read_records", "reads", "readers")])


def with_visits(requests: DataFrame, gap: dt.timedelta, stretch: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """``requests`` with ``started_at``: the first ``requested_at`` of the visit that each belongs to.

    A visit is a longest run of one ``client_id``'s requests, each at most ``gap`` after the one
    before.  Requests are put in order within stretches of the clock; what a stretch needs to
    know of earlier ones, its visitor's last request and last beginning of a visit, comes from a
    table with one row per visitor and stretch.
    """
    at, begun = F.col("requested_at"), F.col("__begun")
    seconds = F.unix_seconds(at.cast("timestamp"))
    cut = requests.withColumn("__part", F.floor(seconds / int(stretch.total_seconds())))
    parts = cut.groupBy("client_id", "__part").agg(F.max("requested_at").alias("__last"))
    in_order = Window.partitionBy("client_id").orderBy("__part")
    parts = parts.select("client_id", "__part", F.lag("__last").over(in_order).alias("__before"))
    inside = Window.partitionBy("client_id", "__part").orderBy("requested_at")
    previous = F.coalesce(F.lag("requested_at").over(inside), F.col("__before"))
    starts = previous.isNull() | (at - previous > F.lit(gap))
    marked = cut.join(parts, ["client_id", "__part"]).withColumn("__begun", F.when(starts, at))
    marked = marked.withColumn("__begun", F.max(begun).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # Requests before the first beginning in their stretch go on with a visit of an earlier one.
    last = marked.groupBy("client_id", "__part").agg(F.max("__begun").alias("__from"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("client_id", "__part", F.max("__from").over(earlier).alias("__from"))
    joined = marked.join(last, ["client_id", "__part"])
    return joined.select(*requests.columns, F.coalesce(begun, F.col("__from")).alias("started_at"))


def archive_visits(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30), settings: Settings = DEFAULT) -> DataFrame:
    """Visits that open dated archives: when, how many requests and archives, and records read from them.

    A read counts if an archive that holds the record was opened earlier in the same visit.
    """
    log = read_table(spark, data_dir, "requests").select("request_id", "client_id", "requested_at", "url").distinct()
    routed = route(log, type_names(spark, data_dir)).select("request_id", "client_id", "requested_at", *ARCHIVE, record_asked_for(F.col("url")).alias("record"))
    visits = with_visits(routed, gap)
    visit = ["client_id", "started_at"]
    opened = F.when(F.col("period_start").isNotNull(), F.struct(*ARCHIVE))
    found = visits.groupBy(*visit).agg(F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"), F.countDistinct(opened).alias("archives"))
    found = found.where("archives > 0")

    first_opened = visits.where(F.col("period_start").isNotNull()).groupBy(*visit, *ARCHIVE).agg(F.min("requested_at").alias("opened_at"))
    posts = published(load_posts(spark, data_dir), None, settings).where(F.col("post_date").isNotNull())
    records = posts.select(F.col("id").alias("record"), F.col("post_type"), "post_date")
    asked = visits.where(F.col("record").isNotNull()).select(*visit, "request_id", "requested_at", "record").join(records, "record")
    held = asked.withColumn("grain", F.explode(F.array(*map(F.lit, GRAINS)))).withColumn("period_start", period_start("grain", "post_date"))
    read = held.join(first_opened, [*visit, *ARCHIVE]).where("opened_at < requested_at").select(*visit, "request_id").distinct()
    reads = read.groupBy(*visit).agg(F.count(F.lit(1)).alias("reads"))
    joined = found.join(reads, visit, "left")
    return joined.select(*visit, "ended_at", "requests", "archives", F.coalesce("reads", F.lit(0)).alias("reads"))


# DuckDB SQL stating each job's result.
_RECORD_REQUESTS = """
dr AS (SELECT DISTINCT * FROM requests),
ru AS (SELECT *, regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''), '(?s)#.*', '') AS u FROM dr),
rp AS (
  SELECT *, trim(split_part(u, '?', 1), '/') AS path,
         list_filter(string_split(CASE WHEN contains(u, '?') THEN substr(u, strpos(u, '?') + 1) ELSE '' END, '&'), lambda x: starts_with(x, 'p='))[-1][3:] AS p
  FROM ru
),
rr AS (
  SELECT *, CASE WHEN regexp_full_match(path, '[0-9]+') THEN try_cast(path AS BIGINT)
                 WHEN path = '' AND regexp_full_match(p, '[0-9]+') THEN try_cast(p AS BIGINT) END AS record
  FROM rp
)"""

ARCHIVE_READERSHIP_SQL = f"""
WITH {_RECORD_REQUESTS}, pp AS ({PARSED_POSTS}),
k AS (
  SELECT id, post_type, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month FROM pp
  WHERE post_status = 'publish' AND d IS NOT NULL AND post_type IN (SELECT post_type FROM post_types)
)
SELECT post_type, year, month, count(DISTINCT id) AS records, count(DISTINCT CASE WHEN request_id IS NOT NULL THEN id END) AS read_records,
       count(DISTINCT request_id) AS reads, count(DISTINCT client_id) AS readers
FROM k LEFT JOIN rr ON rr.record = k.id GROUP BY ALL
"""

ARCHIVE_VISITS_SQL = f"""
WITH {_RECORD_REQUESTS}, {_routed('rr')}, pp AS ({PARSED_POSTS}),
vg AS (
  SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL OR requested_at - lag(requested_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM routed WINDOW w AS (PARTITION BY client_id ORDER BY requested_at, request_id)
),
v AS (SELECT *, sum(new) OVER (PARTITION BY client_id ORDER BY requested_at, request_id) AS visit FROM vg),
reads AS (
  SELECT v.client_id, v.visit, count(DISTINCT v.request_id) AS n
  FROM v JOIN pp ON pp.id = v.record JOIN v o ON o.client_id = v.client_id AND o.visit = v.visit AND o.requested_at < v.requested_at
    AND o.period_start IS NOT NULL AND o.rtype = pp.post_type AND pp.d >= o.period_start AND pp.d < o.period_end
  WHERE pp.post_status = 'publish' GROUP BY ALL
)
SELECT client_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(DISTINCT request_id) AS requests,
       count(DISTINCT CASE WHEN period_start IS NOT NULL THEN (rtype, grain, period_start) END) AS archives, coalesce(any_value(n), 0) AS reads
FROM v LEFT JOIN reads USING (client_id, visit) GROUP BY client_id, visit HAVING archives > 0
"""
