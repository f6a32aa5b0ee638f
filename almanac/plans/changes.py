"""The posts change feed: latest record images, and merging them into a posts table.

A change feed delivers old and new images of inserts, updates and deletes; some
changes arrive twice and some arrive late.  The current state of a record is the
image of its latest change, chosen by ``(changed_at, change_id)``, which makes the
reduction independent of arrival order and of repeated deliveries: taking a
maximum twice gives the same maximum.  The reduction is one ``groupBy(id)`` with
``max_by``, combined map-side, so an id changed many times never forms a large
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.storage import job_root, write_version
from almanac.sources.tables import read_table

IMAGE_COLUMNS = ["post_author", "post_date", "post_type", "post_status", "post_title"]
IMAGE_OUTPUT = ["id", "deleted", "changed_at", *IMAGE_COLUMNS]
# Latest images as a merge state: the change id breaks ties in ``changed_at``, and an
# update's new image outranks its old one, which may arrive in another batch.
STATE_COLUMNS = [*IMAGE_OUTPUT, "change_id", "is_new"]


def latest_images(changes: DataFrame) -> DataFrame:
    """One row per id: the image of its latest change, with ``deleted`` marked.

    The latest change has the greatest ``changed_at``, ties broken by the greater
    ``change_id``.  Of an update's two rows the new image wins.  A delete leaves
    NULL record columns.
    """
    rank = F.struct(
        F.col("changed_at"), F.col("change_id"), (F.col("image") == "new").alias("is_new")
    )
    row = F.struct("op", "changed_at", "change_id", (F.col("image") == "new").alias("is_new"), *IMAGE_COLUMNS)
    latest = changes.groupBy("id").agg(F.max_by(row, rank).alias("__latest"))
    deleted = F.col("__latest.op") == "delete"
    return latest.select(
        "id",
        deleted.alias("deleted"),
        F.col("__latest.changed_at").alias("changed_at"),
        *[F.when(~deleted, F.col(f"__latest.{c}")).alias(c) for c in IMAGE_COLUMNS],
        F.col("__latest.change_id").alias("change_id"),
        F.col("__latest.is_new").alias("is_new"),
    )


def reduce_latest(images: DataFrame) -> DataFrame:
    """One row per id of a table of latest images (``STATE_COLUMNS``): the later one wins.

    Repeated rows and any order of arrival give the same result.
    """
    rank = F.struct("changed_at", "change_id", "is_new")
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "id"])
    merged = images.groupBy("id").agg(F.max_by(row, rank).alias("__m"))
    return merged.select("id", *[F.col(f"__m.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])


def apply_images(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Posts with surviving images upserted and deleted ids removed.

    Image columns replace the stored ones; other columns of an existing record stay,
    and a new record gets NULL there.  Applying the same images again gives the same
    table.  ``posts`` holds raw rows (text dates).

    The change images are the small side of every join: unchanged rows are a
    left-anti join of posts against the changed ids, and the stored rows of changed
    ids a left-semi join, so Spark can broadcast the images and never shuffle the
    posts table; the upserts then join only those few stored rows.
    """
    ids = images.select(F.col("id").alias("__id"))
    unchanged = posts.join(ids, posts["id"] == ids["__id"], "left_anti")
    stored = posts.join(ids, posts["id"] == ids["__id"], "left_semi")
    kept = stored.select(*[F.col(c).alias(f"__old_{c}") for c in posts.columns])
    alive = images.where(~F.col("deleted"))
    joined = alive.join(kept, alive["id"] == kept["__old_id"], "left")
    cols = []
    for c in posts.columns:
        if c == "id" or c in IMAGE_COLUMNS:
            cols.append(F.col(c).alias(c))
        else:
            cols.append(F.col(f"__old_{c}").alias(c))
    return unchanged.unionByName(joined.select(*cols))


def before_changes(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Posts (``id`` and the image columns) as they were before ``changes``.

    ``posts`` holds raw rows after the changes.  Each changed id takes the old image of its
    earliest change (least ``changed_at``, then ``change_id``), or is absent if that change
    has none.  Repeated rows and any order of arrival give the same result.
    """
    when = F.struct("changed_at", "change_id", (F.col("image") == "new").alias("is_new"))
    first = changes.groupBy("id").agg(F.min_by(F.struct("image", *IMAGE_COLUMNS), when).alias("__first"))
    old = first.where(F.col("__first.image") == "old").select("id", *[F.col(f"__first.{c}").alias(c) for c in IMAGE_COLUMNS])
    untouched = posts.select("id", *IMAGE_COLUMNS).join(changes.select("id"), "id", "left_anti")
    return untouched.unionByName(old)


def latest_post_images(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Latest image of every changed record, merged into a new version of the posts table.

    The merged posts table is written under ``out_root`` (default: the job folder
    under the cluster's shared root); the images themselves are returned.
    """
    changes = read_table(spark, data_dir, "post_changes")
    images = latest_images(changes)
    posts = read_table(spark, data_dir, "posts")
    root = out_root or job_root(spark, "posts_merged")
    write_version(apply_images(posts, images), root)
    return images.select(*IMAGE_OUTPUT)


LATEST_POST_IMAGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM post_changes),
l AS (
  SELECT id, arg_max(c, (changed_at, change_id, image = 'new')) AS r FROM c GROUP BY id
)
SELECT id, r.op = 'delete' AS deleted, r.changed_at,
       CASE WHEN r.op <> 'delete' THEN r.post_author END AS post_author,
       CASE WHEN r.op <> 'delete' THEN r.post_date END AS post_date,
       CASE WHEN r.op <> 'delete' THEN r.post_type END AS post_type,
       CASE WHEN r.op <> 'delete' THEN r.post_status END AS post_status,
       CASE WHEN r.op <> 'delete' THEN r.post_title END AS post_title
FROM l
"""
