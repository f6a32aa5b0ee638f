"""Declared schemas of the raw site tables, and readers that apply them.

Reading with a declared schema keeps a job's input stable: a file written with an
extra or reordered column still yields the columns the job was built for, and a
streaming file source needs the schema up front.  Each table lives in a folder as
``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTS = _schema(
    ("id", LongType()),
    ("post_author", LongType()),
    ("post_date", StringType()),
    ("post_date_gmt", StringType()),
    ("post_title", StringType()),
    ("post_status", StringType()),
    ("post_type", StringType()),
    ("post_name", StringType()),
    ("post_content", StringType()),
    ("post_excerpt", StringType()),
    ("post_parent", LongType()),
    ("menu_order", IntegerType()),
    ("comment_count", LongType()),
    ("post_modified", TimestampNTZType()),
    ("guid", StringType()),
)

POST_TYPES = _schema(
    ("post_type", StringType()),
    ("label", StringType()),
    ("public", BooleanType()),
    ("has_archive", BooleanType()),
    ("rewrite_slug", StringType()),
)

ROUTE_RULES = _schema(
    ("rule_order", IntegerType()),
    ("name", StringType()),
    ("pattern", StringType()),
    ("target", StringType()),
)

REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
    ("client_id", StringType()),
    ("method", StringType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("bytes_sent", LongType()),
    ("referrer", StringType()),
    ("user_agent", StringType()),
)

POST_CHANGES = _schema(
    ("change_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("op", StringType()),
    ("image", StringType()),
    ("id", LongType()),
    ("post_author", LongType()),
    ("post_date", StringType()),
    ("post_type", StringType()),
    ("post_status", StringType()),
    ("post_title", StringType()),
)

AUTHORS = _schema(
    ("author_id", LongType()),
    ("user_login", StringType()),
    ("display_name", StringType()),
    ("user_email", StringType()),
    ("user_registered", TimestampNTZType()),
    ("role", StringType()),
)

TERMS = _schema(
    ("term_id", LongType()),
    ("taxonomy", StringType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("parent", LongType()),
)

POST_TERMS = _schema(
    ("post_id", LongType()),
    ("term_id", LongType()),
    ("term_order", IntegerType()),
)

FILTERED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("url", StringType()),
    ("taxonomy", StringType()),
    ("term_slug", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "posts": POSTS,
    "post_types": POST_TYPES,
    "route_rules": ROUTE_RULES,
    "requests": REQUESTS,
    "post_changes": POST_CHANGES,
    "authors": AUTHORS,
    "terms": TERMS,
    "post_terms": POST_TERMS,
    "filtered_requests": FILTERED_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as an append-only file stream.

    The table may be one file, a folder of part files, or both with files added later
    under a name that begins with the table's (such as ``posts-000002.parquet``).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
