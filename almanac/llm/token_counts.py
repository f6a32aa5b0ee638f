"""Token counts of documents, kept in a cache keyed by content and tokenizer digests.

Each text is reduced to the SHA-256 of its content (null counts as empty), and each
tokenizer file to the SHA-256 of its bytes.  Counts stored under both digests are
joined; only distinct texts without a stored count are encoded, and their counts are
appended to the cache.  A new tokenizer file has a new digest and so starts afresh.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tokens import encoder
from almanac.sources.storage import job_root, path_exists, write_version
from almanac.sources.tables import table_path

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer file: counts are only shared between equal files."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``cache`` is a shared folder that the job creates or appends to.  Null texts count
    as empty (0 bytes, 0 tokens), repeated rows and null keys each keep their own row,
    an empty table gives an empty result, and other columns of ``docs`` are ignored.
    The work table next to the cache holds digests only, never texts.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), content.alias("body"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("body", 256)))
    # Written once: the digests are read for the misses and again for the result.
    digests = spark.read.parquet(
        write_version(rows.select("key", "digest", F.octet_length("body").cast("long").alias("n_bytes")), f"{cache}/digests")
    )

    stored = _stored(spark, cache, version)
    misses = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("key"))
        .join(stored, "digest", "left_anti")
        .select(F.col("digest").alias("miss"), F.col("key").alias("from_key"))
    )
    # One row of each missing text: only here do texts move, once.
    same = (F.col("digest") == F.col("miss")) & F.col("key").eqNullSafe(F.col("from_key"))
    texts = rows.join(misses, same, "left_semi").select("digest", "body")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            n = [len(enc.encode(body)) // 4 for body in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(n, pa.int64())], ["digest", "n_tokens"])

    fresh = texts.mapInArrow(encode, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
    fresh.write.mode("append").partitionBy("tokenizer").parquet(f"{cache}/counts")

    counts = _stored(spark, cache, version)
    return digests.join(counts, "digest", "left").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer, one row for each digest even if two jobs stored it."""
    if not path_exists(spark, f"{cache}/counts"):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    kept = spark.read.schema(CACHE_SCHEMA).parquet(f"{cache}/counts").where(F.col("tokenizer") == version)
    return kept.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte and token counts of every document, and whether it exceeds 512 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(docs, path, job_root(spark, "token-counts", folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
