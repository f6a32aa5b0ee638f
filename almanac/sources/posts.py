"""The posts table in archive form.

Raw posts store their dates as local text, with ``0000-00-00 00:00:00`` for records
that have no date.  ``as_posts`` converts those columns once, at the scan, so every
later operator works on ``TIMESTAMP_NTZ`` values and NULL for undated records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.functions.dates import parse_local_datetime
from almanac.sources.tables import read_table

DATE_COLUMNS = ("post_date", "post_date_gmt")


def as_posts(raw: DataFrame, date_columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Raw posts with their text dates as timestamps; bad or zero dates become NULL.

    All rows are kept and every other column passes through unchanged, in place.
    Only string date columns are converted, so an already converted frame is left as it is.
    """
    types = dict(raw.dtypes)
    out = raw
    for name in date_columns:
        if name in types and types[name] == "string":
            out = out.withColumn(name, parse_local_datetime(name))
    return out


def load_posts(spark: SparkSession, folder: str, dated: tuple[str, str] | None = None) -> DataFrame:
    """Read the posts table of ``folder`` with its declared schema, dates converted.

    ``dated`` (``yyyy-MM-dd`` start and end) keeps only records dated in that half-open
    range.  Stored dates sort as text, so the range is applied before the conversion and
    reaches the scan.
    """
    raw = read_table(spark, folder, "posts")
    if dated is not None:
        raw = raw.where((raw["post_date"] >= dated[0]) & (raw["post_date"] < dated[1]))
    return as_posts(raw)
