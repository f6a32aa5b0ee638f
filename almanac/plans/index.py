"""The archive count index: counts of every type at every grain, kept current cheaply.

``index_counts`` counts published records once per (type, day) with a map-side
combined aggregate; months, years and weeks are rolled up from that day table,
which holds at most one row per type and calendar day however many records there
are.  So one scan and one shuffle of the raw posts serve every grain.

The index is written partitioned by ``post_type`` and ``year`` so that a widget
reads only its own slice.  ``refresh_index`` recomputes just the (type, year)
slices a batch of changes can touch and copies the rest, and every write goes to a
new version directory, so readers never see a half-written index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import parse_local_datetime, week_number
from almanac.operators.filters import published
from almanac.plans.sql import PARSED_POSTS, WEEK_OF_D
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.storage import job_root, read_latest, write_version
from almanac.sources.tables import read_table

INDEX_COLUMNS = ["post_type", "grain", "year", "month", "day", "posts"]
GRAINS = ("year", "month", "day")
ALL_GRAINS = GRAINS + ("week",)


def day_counts(records: DataFrame) -> DataFrame:
    """Records per (post_type, calendar date); undated records under a NULL date."""
    return records.groupBy("post_type", F.col("post_date").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def index_counts(records: DataFrame, grains=GRAINS, settings: Settings = DEFAULT) -> DataFrame:
    """Archive counts per (post_type, grain, period) of already filtered records.

    Output: ``post_type``, ``grain``, ``year``, ``month``, ``day``, ``posts`` and, when
    ``week`` is among the grains, ``week``.  Keys a grain does not use are NULL; the
    undated bucket of each type and grain has NULL keys too, told apart by ``grain``.
    """
    days = day_counts(records)
    null_int = F.lit(None).cast("int")
    d = F.col("date")
    keys = {
        "year": {"year": F.year(d), "month": null_int, "day": null_int, "week": null_int},
        "month": {"year": F.year(d), "month": F.month(d), "day": null_int, "week": null_int},
        "day": {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "week": null_int},
        "week": {"year": F.year(d), "month": null_int, "day": null_int, "week": week_number(d, settings)},
    }
    with_week = "week" in grains
    parts = []
    for grain in grains:
        k = keys[grain]
        cols = ["year", "month", "day"] + (["week"] if with_week else [])
        rolled = days.groupBy(
            "post_type", *[k[c].cast("int").alias(c) for c in cols]
        ).agg(F.sum("posts").alias("posts"))
        parts.append(rolled.select("post_type", F.lit(grain).alias("grain"), *cols, "posts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = INDEX_COLUMNS + (["week"] if with_week else [])
    return out.select(*order)


def archive_index(posts: DataFrame, grains=GRAINS, settings: Settings = DEFAULT) -> DataFrame:
    """Yearly, monthly and daily counts of published records of every type."""
    return index_counts(published(posts, None, settings), grains, settings)


def archive_index_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Yearly, monthly and daily archive counts of every type in the posts of ``data_dir``."""
    return archive_index(load_posts(spark, data_dir), GRAINS, settings)


def write_index(index: DataFrame, root: str) -> str:
    """Write an index as a new version partitioned by ``post_type`` and ``year``; returns its path.

    Rows are clustered by the partition columns first, so each task writes few
    files and each (type, year) folder is not scattered over every task.
    """
    clustered = index.repartition("post_type", "year")
    return write_version(clustered, root, partition_by=["post_type", "year"])


def build_archive_index(
    spark: SparkSession, data_dir: str, out_root: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Materialize the index of every type at every grain, weekly included, and read it back.

    The index goes to a new version under ``out_root`` (default: the job folder
    under the cluster's shared root); the previous version stays readable.
    """
    index = archive_index(load_posts(spark, data_dir), ALL_GRAINS, settings)
    root = out_root or job_root(spark, "archive_index")
    path = write_index(index, root)
    return spark.read.parquet(path).select(*INDEX_COLUMNS, "week")


def touched_slices(changes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (post_type, year) slices named by published old or new images of a change batch."""
    images = changes.where(F.col("post_status") == F.lit(settings.published_status))
    return images.select(
        "post_type", F.year(parse_local_datetime("post_date")).cast("int").alias("year")
    ).distinct()


def touched_index_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (type, year) slices of the archive index that the change feed of ``data_dir`` can alter."""
    return touched_slices(read_table(spark, data_dir, "post_changes"))


def _slice_year(df: DataFrame) -> DataFrame:
    return df.withColumn("__slice_year", F.year("post_date").cast("int"))


def refresh_index(
    previous: DataFrame, posts: DataFrame, changes: DataFrame, grains=GRAINS, settings: Settings = DEFAULT
) -> DataFrame:
    """The index after ``changes``: untouched slices copied, touched slices recomputed.

    ``previous`` is the index before the changes; ``posts`` (archive form) is the
    state after them; ``changes`` holds old and new images.  Slice keys compare
    null-safely, since undated records form a slice with a NULL year.  Only the
    posts of touched slices are counted again.
    """
    touched = touched_slices(changes, settings)
    t = touched.select(F.col("post_type").alias("__t"), F.col("year").alias("__y"))
    kept = previous.join(
        t, (previous["post_type"] == t["__t"]) & previous["year"].eqNullSafe(t["__y"]), "left_anti"
    )
    records = _slice_year(published(posts, None, settings))
    redo = records.join(
        t, (records["post_type"] == t["__t"]) & records["__slice_year"].eqNullSafe(t["__y"]), "left_semi"
    ).drop("__slice_year")
    fresh = index_counts(redo, grains, settings)
    return kept.select(*fresh.columns).unionByName(fresh)


def refresh_archive_index(
    spark: SparkSession,
    previous_path: str,
    data_dir: str,
    out_root: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Refresh the index stored at ``previous_path`` with the changes of ``data_dir``.

    The result is written as a new version under ``out_root`` and read back; the
    previous index stays where it was.
    """
    previous = spark.read.parquet(previous_path).select(*INDEX_COLUMNS)
    posts = load_posts(spark, data_dir)
    changes = read_table(spark, data_dir, "post_changes")
    refreshed = refresh_index(previous, posts, changes, GRAINS, settings)
    path = write_index(refreshed, out_root)
    return spark.read.parquet(path).select(*INDEX_COLUMNS)


# DuckDB SQL stating each job's result over the raw tables.
ARCHIVE_INDEX_SQL = f"""
WITH p AS ({PARSED_POSTS}), r AS (SELECT post_type, d FROM p WHERE post_status = 'publish')
SELECT post_type, 'year' AS grain, CAST(year(d) AS INT) AS year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS day,
       count(*) AS posts FROM r GROUP BY ALL
UNION ALL
SELECT post_type, 'month', CAST(year(d) AS INT), CAST(month(d) AS INT), NULL, count(*) FROM r GROUP BY ALL
UNION ALL
SELECT post_type, 'day', CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(day(d) AS INT), count(*) FROM r GROUP BY ALL
"""

BUILD_ARCHIVE_INDEX_SQL = f"""
WITH p AS ({PARSED_POSTS}), r AS (SELECT post_type, d FROM p WHERE post_status = 'publish')
SELECT post_type, 'year' AS grain, CAST(year(d) AS INT) AS year, CAST(NULL AS INT) AS month, CAST(NULL AS INT) AS day,
       count(*) AS posts, CAST(NULL AS INT) AS week FROM r GROUP BY ALL
UNION ALL
SELECT post_type, 'month', CAST(year(d) AS INT), CAST(month(d) AS INT), NULL, count(*), NULL FROM r GROUP BY ALL
UNION ALL
SELECT post_type, 'day', CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(day(d) AS INT), count(*), NULL FROM r GROUP BY ALL
UNION ALL
SELECT post_type, 'week', CAST(year(d) AS INT), NULL, NULL, count(*), {WEEK_OF_D} FROM r GROUP BY ALL
"""

TOUCHED_INDEX_SLICES_SQL = """
SELECT DISTINCT post_type,
       CAST(year(CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_cast(post_date AS TIMESTAMP) END) AS INT) AS year
FROM post_changes WHERE post_status = 'publish'
"""

# A refreshed index equals a full rebuild over the current posts.
REFRESH_ARCHIVE_INDEX_SQL = ARCHIVE_INDEX_SQL
