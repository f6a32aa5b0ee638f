"""Archive pages: ranks within periods, single pages, page counts and request resolution.

A dated archive shows a type's records of one year, month or day, newest first,
``page_size`` at a time.  ``paginate`` numbers every dated published record in its
yearly, monthly and daily period at once.  A period may be huge (one import day can
hold a large share of all records), so each type is put in order once with
``with_positions``, which spreads it over many tasks, and a period's ranks follow from
the place of its first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.dates import period_start
from almanac.operators.filters import period_bounds, published
from almanac.operators.listings import by_date_order
from almanac.operators.positions import broadcast_if_small, with_positions
from almanac.settings import DEFAULT, Settings

GRAINS = ("year", "month", "day")

# Columns that name a dated archive.
ARCHIVE = ["post_type", "grain", "period_start"]

# Pages per row in the first step of the page explosion in ``page_rows``.
PAGE_CHUNK = 4096


def dated_periods(records: DataFrame, grains=GRAINS) -> DataFrame:
    """One row per dated record and grain, with ``grain`` and ``period_start``."""
    g = F.explode(F.array(*[F.lit(x) for x in grains])).alias("grain")
    dated = records.where(F.col("post_date").isNotNull())
    exploded = dated.select("*", g)
    return exploded.withColumn("period_start", period_start(F.col("grain"), F.col("post_date")))


def number_pages(
    records: DataFrame,
    settings: Settings = DEFAULT,
    grains=GRAINS,
    only: DataFrame | None = None,
    by: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rank and page of every dated record in its type's period of each grain.

    Output: ``id``, ``grain``, ``post_type``, ``period_start``, ``post_date``, the columns
    ``by`` and ``keep``, ``rank`` and ``page``; ranks run newest first, ties by id descending.
    ``by`` names columns that split each period into archives of their own, such as a term.
    ``only``, a table of archive keys (``ARCHIVE`` and ``by``), restricts the work to those
    archives; the restriction comes before ranking, so others are never sorted.
    """
    keys = [*ARCHIVE, *by]
    dated = records.where(F.col("post_date").isNotNull()).select("id", "post_type", "post_date", *by, *keep)
    if only is not None:
        # Archives are matched by their keys; a table of all days that they cover would be hundreds of times larger.
        asked = broadcast_if_small(only.select(*keys).distinct())
        periods = dated_periods(dated, grains).join(asked, keys, "left_semi")
        ranked = with_positions(periods, by_date_order(), by=keys, name="rank")
    else:
        # One order serves all grains: a period's records follow each other in the order of their type.
        periods = dated_periods(with_positions(dated, by_date_order(), by=["post_type", *by], name="__place"), grains)
        first = periods.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg((F.min("__place") - 1).alias("__before"))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        ranked = periods.join(broadcast_if_small(first), same).withColumn("rank", (F.col("__place") - F.col("__before")).cast("int"))
    page = (F.floor((F.col("rank") - 1) / settings.page_size) + 1).cast("int").alias("page")
    return ranked.select("id", "grain", "post_type", "period_start", "post_date", *by, *keep, "rank", page)


def paginate(posts: DataFrame, settings: Settings = DEFAULT, grains=GRAINS, only: DataFrame | None = None) -> DataFrame:
    """Rank and page of every dated published record in its type's period of each grain.

    See ``number_pages``; ``only`` holds (post_type, grain, period_start) keys.
    """
    return number_pages(published(posts, None, settings), settings, grains, only)


def page_of_period(
    posts: DataFrame,
    post_type: str,
    m: str,
    page: int = 1,
    page_size: int | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """One page of the archive of ``post_type`` for the period ``m`` (4, 6 or 8 digits).

    Records are counted per day first, at most 366 rows, which tells the days that hold
    the page; only their records are ranked.  Output: ``id``, ``post_date``, ``rank``.
    """
    size = page_size or settings.page_size
    if page < 1 or size < 1:
        raise ValueError("page and page size must be positive")
    bounds = period_bounds(m)
    records = published(posts, post_type, settings)
    if bounds is None:
        return records.where(F.lit(False)).select("id", "post_date", F.lit(None).cast("int").alias("rank"))
    _, start, end = bounds
    d = F.col("post_date")
    in_range = records.where(
        (d >= F.lit(start).cast("timestamp_ntz")) & (d < F.lit(end).cast("timestamp_ntz"))
    ).select("id", "post_date")
    first, last = (page - 1) * size + 1, page * size
    before, held, days = 0, 0, []
    counts = in_range.groupBy(F.to_date("post_date").alias("day")).count()
    for row in sorted(counts.collect(), key=lambda r: r["day"], reverse=True):
        if held + row["count"] < first:
            before = held + row["count"]
        elif held < last:
            days.append(row["day"])
        held += row["count"]
    if not days:
        return in_range.where(F.lit(False)).select("*", F.lit(None).cast("int").alias("rank"))
    on_days = in_range.where(F.to_date("post_date").between(days[-1], days[0]))
    ranked = with_positions(on_days, by_date_order(), name="rank").withColumn("rank", (F.col("rank") + before).cast("int"))
    return ranked.where(F.col("rank").between(first, last)).select("id", "post_date", "rank")


def period_counts(posts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Dated published records and pages per (post_type, grain, period_start).

    Records are counted once per day (one shuffle with map-side combining); months
    and years are summed from the small day table, whose shuffle Spark reuses.
    """
    records = published(posts, None, settings).where(F.col("post_date").isNotNull())
    days = records.groupBy("post_type", F.col("post_date").cast("date").alias("period_start")).agg(
        F.count(F.lit(1)).alias("records")
    )
    parts = [days.select("post_type", F.lit("day").alias("grain"), "period_start", "records")]
    for grain in ("month", "year"):
        rolled = days.groupBy("post_type", F.trunc("period_start", grain).alias("period_start")).agg(
            F.sum("records").alias("records")
        )
        parts.append(rolled.select("post_type", F.lit(grain).alias("grain"), "period_start", "records"))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return counts.withColumn("pages", F.ceil(F.col("records") / settings.page_size).cast("int"))


def page_rows(counts: DataFrame) -> DataFrame:
    """One row per page 1..pages of every period in ``counts``.

    Pages are exploded in two steps, chunks and then pages within a chunk, so no
    single row ever holds the page list of a whole huge period.
    """
    chunks = counts.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("pages") - 1) / PAGE_CHUNK).cast("int"))).alias("__chunk"),
    )
    spread = chunks.repartition("post_type", "grain", "period_start", "__chunk")
    lo = F.col("__chunk") * PAGE_CHUNK + 1
    hi = F.least(F.col("pages"), F.col("__chunk") * PAGE_CHUNK + PAGE_CHUNK)
    pages = spread.select("*", F.explode(F.sequence(lo, hi)).alias("page"))
    return pages.drop("__chunk")


def routed_archive_requests(routed: DataFrame) -> DataFrame:
    """Routed rows that name a real period and a page."""
    return routed.where(
        F.col("rule").isNotNull() & F.col("period_start").isNotNull() & F.col("page").isNotNull()
    )


def resolve(routed: DataFrame, pages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Records shown by each routed request: an equi-join on (type, grain, period, page) and ``by``.

    ``pages`` is the output of ``paginate`` (or of ``number_pages`` with the same ``by``).  Each request meets at most one page,
    so the join yields at most ``page_size`` rows per request.  A hot archive URL
    makes a skewed key on the request side; adaptive skew-join splitting handles it.
    """
    req = routed_archive_requests(routed)
    keys = [*ARCHIVE, *by, "page"]
    return req.join(pages.select(*keys, "id", "rank"), keys, "inner")


def with_page_totals(routed: DataFrame, counts: DataFrame) -> DataFrame:
    """Routed requests with their period's record and page totals (0 for empty periods)."""
    keys = ["post_type", "grain", "period_start"]
    joined = routed.join(counts.select(*keys, "records", "pages"), keys, "left")
    return joined.withColumn("records", F.coalesce("records", F.lit(0))).withColumn(
        "pages", F.coalesce("pages", F.lit(0))
    )
