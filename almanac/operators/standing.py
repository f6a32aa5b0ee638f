"""The standing of records that take it from the record they are attached to.

Media and revisions are stored with the status ``inherit``.  Whether visitors may see them
follows from their parent, which may inherit in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.settings import DEFAULT, Settings
from almanac.sources.storage import ensure_checkpoint_dir

INHERIT = "inherit"


def inherited_standings(posts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``id`` and ``standing`` of every record whose status is ``inherit``.

    A record without a parent (0) counts as published.  If a parent is missing, or the way up
    runs in a circle, the standing is NULL.  Every turn doubles the steps that each record looks
    up, so chains of ``n`` parents take about log2(n) joins.  A turn that settles no record
    leaves only circles, since below the top of any other chain one record would have settled.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    records = posts.select("id", "post_status", F.col("post_parent").alias("source"))
    ways = records.where(F.col("post_status") == INHERIT).select("id", "source").checkpoint(eager=True)
    unsettled = None
    while True:
        further = ways.where("id <> 0").select(F.col("id").alias("source"), F.col("source").alias("next"))
        n = ways.join(further, "source", "left_semi").count()
        if n in (0, unsettled):
            break
        unsettled = n
        ways = ways.join(further, "source", "left").select("id", F.coalesce("next", "source").alias("source")).checkpoint(eager=True)
    tops = records.where(F.col("post_status") != INHERIT).select(F.col("id").alias("source"), F.col("post_status").alias("standing"))
    standing = F.when(F.col("source") == 0, settings.published_status).otherwise(F.col("standing"))
    return ways.join(tops, "source", "left").select("id", standing.alias("standing"))


def with_standing(records: DataFrame, posts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``records`` with ``post_status`` replaced by their standing; ``posts`` holds all possible parents."""
    joined = records.join(inherited_standings(posts, settings), "id", "left")
    status = F.when(F.col("post_status") == INHERIT, F.col("standing")).otherwise(F.col("post_status"))
    return joined.withColumn("post_status", status).select(*records.columns)
