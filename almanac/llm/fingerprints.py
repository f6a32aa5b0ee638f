"""Similarity digests of documents from their most improbable byte windows.

Every window of 64 bytes has an entropy.  Over a whole corpus some entropies are common
(ordinary prose) and some rare; windows with rare ones say most about a document.  In
each stretch of a text the rarest window wins, and windows that win often enough are the
text's features.  Features are inserted into a chain of Bloom filters, and two chains are
compared by the bits that they share beyond what chance explains.

The entropy is the collision entropy: it depends on how many pairs of equal bytes a
window has, which shifted comparisons of the whole text count at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.rolling import ByteHashes, mix, window_minima
from almanac.sources.storage import write_version

WINDOW = 64
#: Equal pairs of bytes that a window can have.
MOST_PAIRS = WINDOW * (WINDOW - 1) // 2
#: Texts below ``SHORT`` bytes have few windows, so they also give features of this many bytes.
NARROW, SHORT = 16, 512
#: Short texts are joined up to this size for counting.
BLOCK_BYTES = 200_000
#: Neighbouring windows among which the rarest wins, and wins that make a feature.
STRETCH, WINS = 64, 16
FILTER_BITS, FEATURES_PER_FILTER, BITS_PER_FEATURE = 2048, 160, 5
#: Share of the possible overlap beyond chance below which two filters count as unrelated.
LEAST_OVERLAP = 0.3


def equal_pairs(data: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Number of pairs of equal bytes in every full window; the fewer, the higher its entropy."""
    if len(data) < width:
        return np.empty(0, np.int64)
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, width):
        same = (data[d:] == data[:-d]).view(np.uint8)
        after[:-d] += same
        before[d:] += same
    change = before[width:].astype(np.int64) - after[: len(data) - width]
    return np.cumsum(np.r_[before[:width].sum(dtype=np.int64), change])


def pairs_of_each(raws: list[bytes]) -> Iterator[np.ndarray]:
    """``equal_pairs`` of every text, counted over many joined texts at a time."""
    at = 0
    while at < len(raws):
        end, size = at, 0
        while end < len(raws) and (end == at or size + len(raws[end]) <= BLOCK_BYTES):
            size += len(raws[end])
            end += 1
        pairs = equal_pairs(np.frombuffer(b"".join(raws[at:end]), np.uint8))
        start = 0
        for raw in raws[at:end]:
            yield pairs[start : start + max(0, len(raw) - WINDOW + 1)]
            start += len(raw)
        at = end


def rarity_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every possible pair count by how rarely it occurs in ``docs``; 0 is the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(MOST_PAIRS + 1, np.int64)
        for batch in batches:
            for pairs in pairs_of_each(batch.column("body").cast(pa.binary()).to_pylist()):
                total += np.bincount(pairs, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pairs", "n"])

    bodies = docs.select(F.coalesce(text, F.lit("")).alias("body"))
    totals = np.zeros(MOST_PAIRS + 1, np.int64)
    for r in bodies.mapInArrow(count, "pairs long, n long").groupBy("pairs").agg(F.sum("n").alias("n")).collect():
        totals[r.pairs] = r.n
    ranks = np.empty(len(totals), np.uint64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(len(totals), dtype=np.uint64)
    return ranks


def features(raw: bytes, pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of a text's features in text order, given its ``equal_pairs``; an empty text has none.

    A short text adds its narrow windows of the highest entropy, and one below their size
    is a single feature.
    """
    if not raw:
        return np.empty(0, np.uint64)
    data = np.frombuffer(raw.ljust(NARROW, b"\0"), np.uint8)
    hashes = ByteHashes(data)
    found = []
    if len(data) >= WINDOW:
        wide = hashes.every(WINDOW)
        rarity = (ranks[pairs] << np.uint64(53)) | (wide >> np.uint64(11))
        at, wins = np.unique(window_minima(rarity, min(STRETCH, len(rarity))), return_counts=True)
        found.append(wide[at[wins >= min(WINS, wins.max())]])
    if len(data) < SHORT:
        narrow = hashes.every(NARROW)
        rarity = (equal_pairs(data, NARROW).astype(np.uint64) << np.uint64(56)) | (narrow >> np.uint64(8))
        found.append(narrow[np.unique(window_minima(rarity, min(NARROW, len(rarity))))])
    return np.concatenate(found)


def fingerprints(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """Fingerprint of every text; equal texts have equal ones, and null counts as empty."""
    raws = [(t or "").encode() for t in texts]
    return [_chain(features(raw, pairs, ranks)) for raw, pairs in zip(raws, pairs_of_each(raws))]


def _chain(found: np.ndarray) -> bytes:
    """Chain of Bloom filters that hold the features in order."""
    chain = np.zeros((-(-len(found) // FEATURES_PER_FILTER), FILTER_BITS), np.uint8)
    number = np.arange(len(found)) // FEATURES_PER_FILTER
    for k in range(BITS_PER_FEATURE):
        chain[number, (mix(found + np.uint64(k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
    return np.packbits(chain).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Likeness of two fingerprints from 0 to 1; of two empty ones 1, of an empty and another 0.

    Each filter of the shorter chain is held against the best of the other, and filters
    with more bits weigh more.
    """
    if not a or not b:
        return float(a == b)
    a, b = sorted((a, b), key=lambda x: (len(x), x))
    x, y = (np.unpackbits(np.frombuffer(c, np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for c in (a, b))
    n, m = x.sum(axis=1)[:, None], y.sum(axis=1)[None]
    chance, most = n * m / FILTER_BITS, np.minimum(n, m)
    floor = chance + LEAST_OVERLAP * (most - chance)
    score = np.clip((x @ y.T - floor) / np.maximum(most - floor, 1e-6), 0, 1).max(axis=1)
    return float((score * n[:, 0]).sum() / n.sum())


def add_fingerprints(docs: DataFrame, columns: dict[str, str], ranks: np.ndarray) -> DataFrame:
    """``docs`` with a binary fingerprint for each text column: ``columns`` maps text to new column."""

    names = [*docs.columns, *columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(fingerprints(batch.column(c).to_pylist(), ranks), pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, *(f"`{c}` binary" for c in columns.values())]))


def add_likeness(pairs: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """``pairs`` with the likeness of two fingerprint columns for each new column; null if one is null."""

    names = [*pairs.columns, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for a, b in columns.values():
                both = zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())
                made.append(pa.array([None if x is None or y is None else likeness(x, y) for x, y in both], pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema.fields]
    return pairs.mapInArrow(run, ", ".join([*fields, *(f"`{c}` double" for c in columns)]))


def compare_versions(versions: DataFrame, ranks: np.ndarray, work: str) -> DataFrame:
    """Fingerprints of documents and of an edited version of each, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited``, and the keys ``row_key`` of each row and
    ``next_key`` of the one it is also compared with.  Rows with equal keys have equal texts.
    Repeated and null ids keep their own rows.  ``work`` is a shared folder for a table.
    """
    made = add_fingerprints(versions, {"text": "print", "edited": "edited_print"}, ranks)
    sizes = {"n_chars": F.char_length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)}
    made = made.withColumns(sizes).select("doc_id", "row_key", "next_key", *sizes, "print", "edited_print")
    made = versions.sparkSession.read.parquet(write_version(made, work))
    following = made.select(F.col("row_key").alias("next_key"), F.col("print").alias("next_print")).dropDuplicates(["next_key"])
    both = add_likeness(made.join(following, "next_key"), {"near_edited": ("print", "edited_print"), "near_next": ("print", "next_print")})
    prints = [F.hex("print").alias("fingerprint"), F.hex("edited_print").alias("edited_fingerprint")]
    return both.select("doc_id", "n_chars", "edited_sha256", *prints, "near_edited", "near_next")
