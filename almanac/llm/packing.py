"""Packing of token sequences into fixed-size training sequences by vector best-fit.

An item has three sizes: its tokens, one document, and its attention cost (tokens
squared).  A training sequence has a capacity for each.  Items go longest first into
the open sequence that fits under every constraint and whose weighted residual norm
after placement is smallest; a new sequence is opened only when none fits.

Items of equal length are placed together.  Placing an item lowers the residual norm of
its sequence, which therefore stays the best choice until it is full, so filling the
sequences in order of their norm gives the same packing as one item at a time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tokens import encoder
from almanac.sources.storage import job_root, write_version
from almanac.sources.tables import table_path

#: Pieces packed together by one task.  The last open sequences of a group stay partly
#: empty, which at this size is less than one sequence in a thousand.
GROUP_PIECES = 60_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one training sequence holds, and how much each constraint weighs in the norm."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, cap: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item, given the items' lengths.

    Equal lengths are served in input order.  Items of length 0 take no space but count
    as documents.  An item that exceeds a capacity on its own raises ``ValueError``.
    """
    lengths = np.asarray(lengths, np.int64)
    n = len(lengths)
    if n and (lengths.max() > cap.tokens or lengths.max() ** 2 > cap.attention or cap.documents < 1):
        raise ValueError("an item exceeds the capacity of an empty sequence")
    order = np.argsort(-lengths, kind="stable")
    seq, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    full = np.array([cap.tokens, cap.documents, cap.attention], np.int64)
    scale = np.array(cap.weights) / np.maximum(full, 1) ** 2
    left = np.empty((0, 3), np.int64)  # what remains in the open sequences
    ids = np.empty(0, np.int64)
    opened = at = 0
    while at < n:
        length = lengths[order[at]]
        end = at + int(np.searchsorted(-lengths[order[at:]], -length, side="right"))
        size = np.array([length, 1, length * length], np.int64)
        items = order[at:end]
        at = end
        room = np.min(left // np.maximum(size, 1) + (size == 0) * n, axis=1) if len(left) else np.empty(0, np.int64)
        fits = np.flatnonzero(room > 0)
        norm = (((left[fits] - size) ** 2) * scale).sum(axis=1)
        best = fits[np.argsort(norm, kind="stable")]
        before = np.cumsum(room[best]) - room[best]
        best, before = best[before < len(items)], before[before < len(items)]
        take = np.minimum(room[best], len(items) - before)
        placed = int(take.sum())
        rest = len(items) - placed
        if rest:
            each = int(np.min(full // np.maximum(size, 1) + (size == 0) * n))
            more = -(-rest // each)
            fresh = np.arange(len(left), len(left) + more)
            left = np.vstack([left, np.tile(full, (more, 1))])
            ids = np.concatenate([ids, np.arange(opened, opened + more)])
            opened += more
            best = np.concatenate([best, fresh])
            take = np.concatenate([take, np.full(more, each, np.int64)])
            take[-1] -= each * more - rest
        bins = np.repeat(best, take)
        nth = np.arange(len(items)) - np.repeat(np.cumsum(take) - take, take)
        seq[items] = ids[bins]
        offset[items] = cap.tokens - left[bins, 0] + nth * length
        left[best] -= take[:, None] * size
        keep = (left[:, 1] > 0) & (left[:, 0] > 0)
        if end < n:
            keep &= left[:, 0] >= lengths[order[-1]]
        left, ids = left[keep], ids[keep]
    return seq, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of at most ``size`` tokens of each document: its ids, then ``end_id``.

    Only documents longer than ``size`` are cut; their first piece takes the remainder,
    so all others are full.  Null texts are empty and give one piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(tokenizer_path), int(end_id).to_bytes(4, "little")
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = enc.encode(text or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                stop = (total - 1) % size + 1
                while start < total:
                    out.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            cols = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, cap: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Rows are dealt by hash into groups of about ``group_pieces`` and each group is packed
    by itself, so no task grows with the input and a lost task packs the same way again.
    ``pieces`` is read twice (a count comes first), so pass a stored table.  An empty
    table stays empty; repeated rows are packed one by one.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    schema = f"{PIECES}, sequence_id long, offset long"

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="pack_group").sort_values(["doc_id", "piece", "start"], kind="stable")
        seq, offset = best_fit(rows["length"].to_numpy(), cap)
        return rows.assign(sequence_id=seq + (int(key[0]) << 32), offset=offset)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, work: str) -> DataFrame:
    """Tokenizes and packs every row of ``docs``; ``work`` is a shared folder for the pieces."""
    path = write_version(token_pieces(docs, tokenizer_path), f"{work}/pieces")
    return pack(docs.sparkSession.read.parquet(path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, job_root(spark, "packing", folder))
