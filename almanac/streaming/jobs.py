"""Structured Streaming jobs that keep archive counts and the posts table current.

Each job reads a table of a folder as an append-only file stream with its declared
schema, keeps its progress and state in a checkpoint under the cluster's shared
root, and publishes its result after every batch: count jobs as a new version of
their (calendar-bounded) count table, the change-feed job as the rows that batch
changed.  A stopped job resumes from its checkpoint: files already read are not
read again, and state restored from the checkpoint keeps counts whole.

Archive counts use calendar keys, not time windows, so a backdated record that
arrives late adds to its own old bucket.  The state is one counter per type and
calendar period, bounded by the calendar, so no watermark is needed to keep it
small; results are emitted in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.buckets import KIND_KEYS, key_columns
from almanac.operators.filters import published
from almanac.operators.routing import route
from almanac.plans.changes import latest_images, reduce_latest
from almanac.plans.index import GRAINS, INDEX_COLUMNS, refresh_index, touched_slices, write_index
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import as_posts, load_posts
from almanac.sources.storage import job_root, path_exists, read_latest, write_version
from almanac.sources.tables import SCHEMAS, read_table, stream_table


def _publish_each_batch(table_root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table_root)

    return publish


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_counts(stream: DataFrame, kind: str, settings: Settings = DEFAULT) -> DataFrame:
    """Streaming counts of published records of every type per bucket of ``kind``.

    ``stream`` holds raw posts rows.  Output: ``post_type``, the kind's keys,
    ``first_date`` for weekly, and ``posts``.
    """
    records = published(as_posts(stream), None, settings)
    keys = key_columns(kind, settings=settings)
    aggs = []
    if kind == "weekly":
        aggs.append(F.min(F.col("post_date").cast("date")).alias("first_date"))
    aggs.append(F.count(F.lit(1)).alias("posts"))
    return records.groupBy("post_type", *[e.alias(k) for k, e in keys.items()]).agg(*aggs)


def run_stream_counts(
    spark: SparkSession, data_dir: str, kind: str, job_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Run (or resume) the count stream of ``kind`` over the posts files of ``data_dir``.

    Progress and state live in ``job_dir/checkpoint``; each batch publishes the full
    counts as a new version of ``job_dir/counts``, which is returned.
    """
    counts = stream_counts(stream_table(spark, data_dir, "posts"), kind, settings)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(f"{job_dir}/counts"))
    _run(writer, f"{job_dir}/checkpoint")
    extra = ["first_date"] if kind == "weekly" else []
    cols = ["post_type", *KIND_KEYS[kind], *extra, "posts"]
    result = read_latest(spark, f"{job_dir}/counts")
    if result is None:
        return stream_counts(read_table(spark, data_dir, "posts"), kind, settings).select(*cols).limit(0)
    return result.select(*cols)


def stream_archive_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Monthly counts of every type kept current over the posts stream."""
    return run_stream_counts(spark, data_dir, "monthly", job_dir or job_root(spark, "stream_monthly_counts", data_dir))


def stream_weekly_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Weekly counts of every type kept current over the posts stream."""
    return run_stream_counts(spark, data_dir, "weekly", job_dir or job_root(spark, "stream_weekly_counts", data_dir))


def stream_daily_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Daily counts of every type kept current over the posts stream."""
    return run_stream_counts(spark, data_dir, "daily", job_dir or job_root(spark, "stream_daily_counts", data_dir))


def _count_new_hits(types: DataFrame, job: str):
    """Batch step that stores the archive hits of requests not counted before.

    Copies of a line share its ``logged_at``, so a request only has to be looked up among
    those of its own logging day, however late it arrives.  Each batch writes under its
    own id, and a batch replayed after a restart ignores and replaces what it had written.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("request_id", "url", F.to_date("logged_at").alias("logged_day")).dropDuplicates(["request_id"])
        hits = route(lines, types).where(F.col("rule").isNotNull() & F.col("period_start").isNotNull())
        hits = hits.select("request_id", "post_type", "grain", "period_start", "logged_day")
        if path_exists(spark, f"{job}/requests"):
            counted = spark.read.parquet(f"{job}/requests").where(F.col("batch") != batch_id)
            hits = hits.join(counted.select("logged_day", "request_id"), ["logged_day", "request_id"], "left_anti")
        stored = f"{job}/requests/batch={batch_id}"
        hits.repartition("logged_day", F.pmod("request_id", F.lit(8))).write.mode("overwrite").partitionBy("logged_day").parquet(stored)
        schema = "request_id long, post_type string, grain string, period_start date, logged_day date"
        fresh = spark.read.schema(schema).parquet(stored)
        sums = fresh.groupBy("post_type", "grain", "period_start").agg(F.count(F.lit(1)).alias("hits"))
        sums.write.mode("overwrite").parquet(f"{job}/hits/batch={batch_id}")

    return count


def stream_route_hits(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Archive hits per type and period kept current over the access-log stream.

    Every request counts once, also when its line is logged late or shipped again later.
    """
    job = job_dir or job_root(spark, "stream_route_hits", data_dir)
    types = read_table(spark, data_dir, "post_types").select("post_type")
    _run(stream_table(spark, data_dir, "requests").writeStream.foreachBatch(_count_new_hits(types, job)), f"{job}/checkpoint")
    if not path_exists(spark, f"{job}/hits"):
        return spark.createDataFrame([], "post_type string, grain string, period_start date, hits bigint")
    return spark.read.parquet(f"{job}/hits").groupBy("post_type", "grain", "period_start").agg(F.sum("hits").alias("hits"))


def _append_batch(updates_root: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a batch replayed after a restart rewrites its own
        # folder instead of adding a second copy.
        batch.write.mode("overwrite").parquet(f"{updates_root}/batch={batch_id}")

    return append


def stream_apply_post_changes(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Keep a table of current record images up to date from the change-feed stream.

    The stream is a keyed aggregation: the latest change per id (greatest
    ``changed_at``, then ``change_id``) lives in the stream's state store, so a late
    or repeated delivery never displaces a later change.  In update mode each batch
    emits only the ids it changed, and those rows are written under the batch's id,
    so a batch costs what it changed, not the size of the table, and a batch replayed
    after a restart rewrites its own folder.  At the end of a run, the new batches are
    merged into the table by the same latest-per-id reduction.  Deletions are kept as markers in the
    state; the returned table leaves them out.
    """
    job = job_dir or job_root(spark, "stream_post_changes", data_dir)
    updates_root = f"{job}/updates"
    latest = latest_images(stream_table(spark, data_dir, "post_changes"))
    writer = latest.writeStream.outputMode("update").foreachBatch(_append_batch(updates_root))
    _run(writer, f"{job}/checkpoint")
    cols = ["id", "changed_at", "post_author", "post_date", "post_type", "post_status", "post_title"]
    if not path_exists(spark, updates_root):
        return spark.createDataFrame([], SCHEMAS["post_changes"]).select(*cols)
    # Batches since the last compaction are merged into a new version of the table.
    updates, table = spark.read.parquet(updates_root), read_latest(spark, f"{job}/table")
    merged_to = -1 if table is None else table.agg(F.max("merged_to")).first()[0]
    last = updates.agg(F.max("batch")).first()[0]
    if last is not None and (merged_to is None or last > merged_to):
        rows = updates.where(F.col("batch") > F.lit(-1 if merged_to is None else merged_to)).drop("batch")
        rows = rows if table is None else rows.unionByName(table.drop("merged_to"))
        write_version(reduce_latest(rows).withColumn("merged_to", F.lit(last).cast("long")), f"{job}/table")
        table = read_latest(spark, f"{job}/table")
    if table is None:
        return spark.createDataFrame([], SCHEMAS["post_changes"]).select(*cols)
    return table.where(~F.col("deleted")).select(*cols)


def _refresh_each_batch(spark: SparkSession, data_dir: str, start: str, index_root: str, settings: Settings):
    """Batch step that publishes the index after the changes of the batch.

    The slices that a batch touches are few, at most types times calendar years, so they are
    fetched to narrow the scan of the posts to their types and years.  A batch replayed after
    a restart counts the same slices again and gives the same index.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("post_type", "post_status", "post_date").distinct()
        slices = touched_slices(changes, settings).collect()
        years = sorted({r.year for r in slices if r.year is not None})
        undated = len(years) < len({r.year for r in slices})
        dated = (f"{years[0]:04d}", f"{years[-1] + 1:04d}") if years and not undated else None
        posts = load_posts(spark, data_dir, dated).where(F.col("post_type").isin(sorted({r.post_type for r in slices})))
        previous = read_latest(spark, index_root)
        previous = (spark.read.parquet(start) if previous is None else previous).select(*INDEX_COLUMNS)
        write_index(refresh_index(previous, posts, changes, GRAINS, settings), index_root)

    return refresh


def stream_index_refresh(
    spark: SparkSession, data_dir: str, start: str, job_dir: str | None = None, files_per_batch: int | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Keep the archive count index current from the change feed read as a stream.

    ``start`` is the path of the index before the feed.  Every batch recomputes the
    (type, year) slices that its changes touch from the current posts and publishes a whole
    new version of the index; earlier versions stay readable.  ``files_per_batch`` bounds the
    files of the feed that one batch takes in.  Late and repeated changes touch a slice again,
    which alters nothing.
    """
    job = job_dir or job_root(spark, "stream_index_refresh", data_dir)
    feed = stream_table(spark, data_dir, "post_changes", files_per_batch)
    _run(feed.writeStream.foreachBatch(_refresh_each_batch(spark, data_dir, start, f"{job}/index", settings)), f"{job}/checkpoint")
    newest = read_latest(spark, f"{job}/index")
    return (spark.read.parquet(start) if newest is None else newest).select(*INDEX_COLUMNS)


#: Size of the visitor summaries: 2^12 registers, which keeps estimates within some 2%.
SKETCH_BITS = 12


def _store_visitors(types: DataFrame, store: str):
    """Batch step that keeps one visitor summary per archive and day; a replayed batch replaces its own."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        hits = route(batch.select("url", "client_id", "requested_at"), types).where(F.col("period_start").isNotNull())
        days = hits.groupBy("post_type", "grain", "period_start", F.to_date("requested_at").alias("day"))
        days.agg(F.hll_sketch_agg("client_id", SKETCH_BITS).alias("seen")).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    return keep


def archive_visitor_rollup(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Estimated visitors of every dated archive per day, month and year of the log.

    The access log is read as a stream, so each run takes in only new files.  What it keeps is
    one summary (HyperLogLog) per archive and day; summaries merge, so a visitor who comes on
    several days counts once in the month, and repeated or late lines alter nothing.
    """
    job = job_dir or job_root(spark, "archive_visitor_rollup", data_dir)
    types = read_table(spark, data_dir, "post_types").select("post_type")
    _run(stream_table(spark, data_dir, "requests").writeStream.foreachBatch(_store_visitors(types, f"{job}/days")), f"{job}/checkpoint")
    schema = "post_type string, grain string, period_start date, day date, seen binary"
    stored = spark.read.schema(schema).parquet(f"{job}/days") if path_exists(spark, f"{job}/days") else spark.createDataFrame([], schema)
    keys = ["post_type", "grain", "period_start"]
    days = stored.groupBy(*keys, "day").agg(F.hll_union_agg("seen").alias("seen"))
    spans = F.array(*[F.struct(F.lit(s).alias("span"), F.trunc("day", s).alias("span_start")) for s in ("month", "year")], F.struct(F.lit("day").alias("span"), F.col("day").alias("span_start")))
    merged = days.select(*keys, "seen", F.inline(spans)).groupBy(*keys, "span", "span_start").agg(F.hll_union_agg("seen").alias("seen"))
    return merged.select(*keys, "span", "span_start", F.hll_sketch_estimate("seen").cast("double").alias("visitors"))
