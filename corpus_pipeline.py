"""Cleans a document corpus and packs it into training sequences, stage by stage.

Each stage works on all documents that the one before kept.  ``run`` writes the result of
every stage as Parquet under the shared folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from almanac.llm.near_copies import drop_near_copies
from almanac.llm.packing import pack_documents
from almanac.llm.personal_data import redact_documents
from almanac.llm.repeats import remove_repeats
from almanac.llm.toxicity import score_documents, train
from almanac.sources.storage import job_root, write_version
from almanac.sources.tables import table_path

#: Words from which on a repeated passage is cut out, even if it is shorter than the strings that always go.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = train(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = score_documents(docs.withColumnRenamed("toxicity", "toxicity_in") if "toxicity" in docs.columns else docs, model)
    kept = scored.where("toxicity < 0.5").drop("toxicity")
    return kept.withColumnRenamed("toxicity_in", "toxicity")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every class of near copies."""
    return drop_near_copies(docs, job_root(spark, "pipeline-near-copies", folder))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long strings and passages that occur more than once."""
    return remove_repeats(docs, job_root(spark, "pipeline-repeats", folder), words=PASSAGE_WORDS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, job_root(spark, "pipeline-packing", folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        root = job_root(spark, f"pipeline/{name.replace(' ', '-')}", folder)
        docs = spark.read.parquet(write_version(stage(spark, docs, folder), root))
    return docs
