"""Archive counts as they stood at past moments, so that earlier reports can be made again.

Posts only hold the latest state, and the change feed says what changed since.  Counting
every past state in full would scan the posts once per moment.  Instead the current posts are
counted once per type and day, and each moment gets a correction: records that changed later
leave with their current image and come back with the one they had.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import parse_local_datetime
from almanac.operators.filters import published_predicate
from almanac.plans.index import INDEX_COLUMNS
from almanac.settings import DEFAULT, Settings
from almanac.sources.tables import read_table

#: The first day of each month from January to July 2026.
MOMENTS = tuple(dt.datetime(2026, month, 1) for month in range(1, 8))


def index_at(posts: DataFrame, changes: DataFrame, moments: Sequence[dt.datetime], settings: Settings = DEFAULT) -> DataFrame:
    """The yearly, monthly and daily archive counts of every type at each of ``moments``.

    ``posts`` (raw) is the state after all ``changes``.  At a moment, a record is what the old
    image of its first later change says (least ``changed_at``, then ``change_id``), or absent
    if that change has none; without later changes it is its row in ``posts``.  Output:
    ``as_of`` and the columns of ``archive_index``.
    """
    asked = F.array(*[F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m in sorted(set(moments))])
    listed = published_predicate(None, settings)
    day = parse_local_datetime("post_date").cast("date").alias("date")

    later = changes.withColumn("as_of", F.explode(F.filter(asked, lambda m: m < F.col("changed_at"))))
    order = F.struct("changed_at", "change_id", (F.col("image") == "new").alias("is_new"))
    first = later.groupBy("as_of", "id").agg(F.min_by(F.struct("image", "post_type", "post_status", "post_date"), order).alias("was"))
    came_back = first.where("was.image = 'old'").select("as_of", "was.*").where(listed).select("as_of", "post_type", day, F.lit(1).alias("n"))

    current = posts.where(listed)
    left = current.select("id", "post_type", day).join(first.select("as_of", "id"), "id").select("as_of", "post_type", "date", F.lit(-1).alias("n"))
    now = current.groupBy("post_type", day).agg(F.count(F.lit(1)).alias("n")).select(F.explode(asked).alias("as_of"), "post_type", "date", "n")
    days = now.unionByName(came_back).unionByName(left).groupBy("as_of", "post_type", "date").agg(F.sum("n").alias("n")).where("n <> 0")

    none = F.lit(None).cast("int")
    year, month, of_month = (f("date").cast("int") for f in (F.year, F.month, F.dayofmonth))
    # The days are few (types times calendar days), so each grain can be summed from them.
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), year.alias("year"), m.alias("month"), d.alias("day")) for g, m, d in (("year", none, none), ("month", month, none), ("day", month, of_month))])
    rows = days.select("as_of", "post_type", "n", F.inline(grains))
    return rows.groupBy("as_of", *INDEX_COLUMNS[:-1]).agg(F.sum("n").alias("posts"))


def archive_history(spark: SparkSession, data_dir: str, moments: Sequence[dt.datetime] = MOMENTS, settings: Settings = DEFAULT) -> DataFrame:
    """Archive counts of every type at past moments, by default the first of each month of early 2026."""
    return index_at(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_changes"), moments, settings)


# DuckDB SQL stating the result: every moment's records are rebuilt and counted in full.
ARCHIVE_HISTORY_SQL = """
WITH m AS (SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS as_of),
c AS (SELECT DISTINCT * FROM post_changes),
f AS (SELECT as_of, id, arg_min(c, (changed_at, change_id, image = 'new')) AS x FROM c JOIN m ON changed_at > as_of GROUP BY ALL),
s AS (
  SELECT as_of, post_type, post_status, post_date FROM posts CROSS JOIN m WHERE NOT EXISTS (FROM f WHERE f.as_of = m.as_of AND f.id = posts.id)
  UNION ALL SELECT as_of, x.post_type, x.post_status, x.post_date FROM f WHERE x.image = 'old'
),
r AS (
  SELECT as_of, post_type, CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(post_date AS TIMESTAMP) END AS d
  FROM s WHERE post_status = 'publish'
)
SELECT as_of, post_type, 'year' AS grain, CAST(year(d) AS INT) AS year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS day, count(*) AS posts FROM r GROUP BY ALL
UNION ALL SELECT as_of, post_type, 'month', CAST(year(d) AS INT), CAST(month(d) AS INT), NULL, count(*) FROM r GROUP BY ALL
UNION ALL SELECT as_of, post_type, 'day', CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(day(d) AS INT), count(*) FROM r GROUP BY ALL
"""
