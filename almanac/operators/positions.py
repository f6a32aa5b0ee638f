"""Positions in a sorted result, computed without funnelling rows through one task.

An archive list numbers its rows from 1.  For bucket lists the row count is bounded
by the calendar (at most one row per day of the covered years), so a plain window
over the buckets is cheap.  Record listings have no such bound: a type may hold
billions of records.  ``with_positions`` numbers them the way a sort-based
``zipWithIndex`` does, but with DataFrame operators only:

1. range-partition on the group and sort keys and sort inside each partition
   (the keys end in a unique column, so even a hot date is split across tasks);
2. checkpoint the sorted rows to the shared checkpoint folder, so that partition
   ids and in-partition order are fixed for the next two steps;
3. count rows per (partition, group) with a map-side combined aggregate, giving a
   table no larger than groups + partitions; a running sum over it gives each
   (partition, group) its offset;
4. join the offsets back and add the row's index inside its partition.

Nothing is collected to the driver and no task sees more than one range partition.  The
offsets are broadcast once their number has been checked, so the rows are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.sources.storage import ensure_checkpoint_dir

_PID = "__pos_partition"
_LOCAL = "__pos_local"
#: Rows up to which a table of one column of keys is broadcast (some tens of megabytes).
BROADCAST_ROWS = 500_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def broadcast_if_small(df: DataFrame, values: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once and marked for broadcast if it has at most ``values`` values, rows times columns.

    For aggregated tables whose size Spark cannot know before it runs them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() * len(stored.columns) <= values else stored


def small_positions(df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "pos") -> DataFrame:
    """1-based positions by ``order`` within ``by`` groups, for results of bounded size.

    Use on aggregated buckets or on a limited top-k, never on a raw listing.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def with_positions(
    df: DataFrame,
    order: list[Column],
    by: list[str] | None = None,
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """1-based positions by ``order`` within ``by`` groups, for results of any size.

    ``order`` must be a total order (end it in a unique column) so that positions are
    deterministic.  See the module docstring for the plan.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    by = list(by or [])
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = ranged.withColumn("__pos_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn(_PID, F.shiftright("__pos_mid", _ROW_BITS)).withColumn(
        _LOCAL, F.col("__pos_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ).drop("__pos_mid")
    stable = numbered.checkpoint(eager=True)

    grp = [F.col(c) for c in by]
    counts = stable.groupBy(_PID, *by).agg(
        F.count(F.lit(1)).alias("__pos_n"), F.min(_LOCAL).alias("__pos_first")
    )
    running = Window.partitionBy(*grp).orderBy(_PID) if by else Window.orderBy(_PID)
    offsets = counts.select(
        *[F.col(k).alias(f"__pos_key_{i}") for i, k in enumerate([_PID] + by)],
        (F.sum("__pos_n").over(running) - F.col("__pos_n")).alias("__pos_before"),
        "__pos_first",
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__pos_key_{i}")) for i, k in enumerate([_PID] + by)]
    joined = stable.join(broadcast_if_small(offsets), cond, "inner")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__pos_before") + F.col(_LOCAL) - F.col("__pos_first") + 1).cast("int").alias(name),
    )
    return result
