"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere else goes.
Comparing the strings at every position would move many times the corpus, so the job
works on a prefix-free parse of it:

1. Triggers, the minima of a rolling hash in a sliding window, cut each text into
   phrases.  A trigger depends only on the bytes of its window, so equal strings have
   equal triggers, and all starts that share a trigger form one phrase.
2. The dictionary holds each distinct phrase together with the text that follows it in
   the parse, up to ``LENGTH`` bytes from its last start.  If such an entry occurs twice,
   every string that starts in it is repeated, and no single position is looked at.
3. Entries that occur once can only share strings with entries around an equal trigger,
   that is at the edges of repeated passages.  Only there are the strings at every start
   of one copy of each entry grouped by the digest of their ``LENGTH`` bytes; those that
   meet are repeated.

The same is done for passages of a number of words, with words in place of bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.rolling import ByteHashes, WordHashes, window_minima
from almanac.sources.storage import ScratchTables, job_root
from almanac.sources.tables import table_path

LENGTH = 400
#: Bytes, or words, that a trigger's hash covers.  Half a string's length is the window whose smallest hash is the trigger.
GRAM, WORD_GRAM = 12, 3
#: Texts are hashed together in blocks of about this many bytes.
BLOCK_BYTES = 2_000_000


#: White space of more than one byte in UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def word_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one row of bytes with a line break after each, and start and end of every word in it."""
    plain = [t if t.isascii() else _WIDE_SPACE.sub(lambda m: b" " * len(m[0]), t) for t in texts]
    data = np.frombuffer(b"\n".join([*plain, b""]), np.uint8)
    inside = np.r_[False, data > 32, False]
    return data, np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])


def _hashes(texts: list[bytes], words: bool) -> tuple[ByteHashes, np.ndarray]:
    """Hashes over the bytes or words of all texts, and how many each text has."""
    if not words:
        return ByteHashes(np.frombuffer(b"".join(texts), np.uint8)), np.array([len(t) for t in texts], np.int64)
    data, start, end = word_bounds(texts)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    return WordHashes(ByteHashes(data).of(start, end)), np.bincount(text, minlength=len(texts))


def phrases(texts: list[bytes], length: int = LENGTH, words: bool = False) -> tuple[np.ndarray, ...]:
    """Phrases of each text: text number, first and last start, trigger digest, entry digest."""
    hashes, sizes = _hashes(texts, words)
    ends, window = np.cumsum(sizes), length // 2
    empty = np.empty(0, np.int64)
    if not len(ends) or ends[-1] < length:
        return (empty,) * 5
    trigger = window_minima(hashes.every(WORD_GRAM if words else GRAM), window)[: ends[-1] - length + 1]
    starts = np.arange(len(trigger))
    text = np.searchsorted(ends, starts, side="right")
    whole = starts + length <= ends[text]  # strings never cross texts
    starts, trigger, text = starts[whole], trigger[whole], text[whole]
    if not len(starts):
        return (empty,) * 5
    first = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(starts)] - 1
    lo, hi, at = starts[first], starts[last], trigger[first]
    around = hashes.of(at, at + length - window + 1).view(np.int64)
    entry = hashes.of(lo, hi + length) + (at - lo).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    begin = (ends - sizes)[text[first]]
    return text[first], lo - begin, hi - begin, around, entry.view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut where their texts reach the block size."""
    for batch in batches:
        texts = batch.column("body").cast(pa.binary()).to_pylist()
        size = at = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                yield batch.slice(at, i + 1 - at), texts[at : i + 1]
                size, at = 0, i + 1


def repeated_spans(docs: DataFrame, work: str, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``row_key`` and sorted ``spans`` (start, end) to remove, for rows of ``docs`` that have any.

    ``length`` and the spans count bytes, or words if ``words`` is set.

    ``docs`` has ``row_key`` and ``body`` (text, not null).  ``work`` is a shared folder for
    tables of phrases.
    """
    tables = ScratchTables(docs.sparkSession, work)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _blocks(batches):
            text, lo, hi, around, entry = phrases(texts, length, words)
            keys = batch.column("row_key").take(pa.array(text))
            cols = [keys, pa.array(lo, pa.int32()), pa.array(hi, pa.int32()), pa.array(around), pa.array(entry)]
            yield pa.RecordBatch.from_arrays(cols, ["row_key", "lo", "hi", "trigger", "entry"])

    parsed = docs.mapInArrow(parse, "row_key long, lo int, hi int, trigger long, entry long")
    parsed = tables.store(parsed)

    # Triggers whose surroundings occur once cannot lie in a repeated string.
    known = parsed.groupBy("trigger").agg(F.count("*").alias("n"), (F.min("entry") != F.max("entry")).alias("mixed"))
    # Stored, so that Spark can split the phrases of a very frequent trigger in the join.
    known = tables.store(known.where("n > 1").select("trigger", "mixed"))
    shared = tables.store(parsed.join(known, "trigger"))
    mixed = shared.where("mixed")
    entries = mixed.groupBy("trigger", "entry").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "lo", "hi")).alias("copy")
    )
    entries = tables.store(entries)
    whole = shared.where("not mixed").select("row_key", "lo", "hi").unionByName(
        mixed.join(entries.where("n > 1").select("trigger", "entry"), ["trigger", "entry"], "left_semi").select("row_key", "lo", "hi")
    )

    edges = entries.select("copy.*", "trigger", (F.col("n") == 1).alias("open"))
    wanted = edges.groupBy("row_key").agg(F.collect_list(F.struct("lo", "hi", "trigger", "open")).alias("edges"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body, found in zip(*(batch.column(c).to_pylist() for c in ("row_key", "body", "edges"))):
                hashes, _ = _hashes([body.encode()], words)
                starts = np.concatenate([np.arange(e["lo"], e["hi"] + 1) for e in found])
                sizes = [e["hi"] - e["lo"] + 1 for e in found]
                near = np.repeat([e["trigger"] for e in found], sizes)
                is_open = np.repeat([e["open"] for e in found], sizes)
                digest = hashes.of(starts, starts + length).view(np.int64) ^ (near >> 1)
                cols = [pa.array(np.full(len(starts), key)), pa.array(starts, pa.int32()), pa.array(is_open), pa.array(digest)]
                yield pa.RecordBatch.from_arrays(cols, ["row_key", "start", "open", "digest"])

    strings = docs.join(wanted, "row_key").mapInArrow(suffixes, "row_key long, start int, open boolean, digest long")
    strings = tables.store(strings)
    twice = strings.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    single = strings.where("open").join(twice, "digest", "left_semi").select("row_key", F.col("start").alias("lo"), F.col("start").alias("hi"))

    every = whole.unionByName(single).groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("lo", "hi"))).alias("starts"))
    joined = F.aggregate(
        "starts",
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["lo"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["hi"] + length).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(s["lo"].alias("start"), (s["hi"] + length).alias("end"))))),
    )
    spans = tables.store(every.select("row_key", joined.alias("spans")))
    tables.drop(keep=1)
    return spans


def without_spans(text: str, spans: list[dict] | None) -> bytes:
    """The UTF-8 bytes of ``text`` outside the spans."""
    data, at, kept = text.encode(), 0, []
    for span in spans or ():
        kept.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def in_bytes(text: str, spans: list[dict]) -> list[dict]:
    """Spans of words as spans of bytes, each with the white space that follows it."""
    data, start, _ = word_bounds([text.encode()])
    start = [*start.tolist(), len(data) - 1]
    return [{"start": start[s["start"]], "end": start[s["end"]]} for s in spans]


def joined_spans(*lists: list[dict]) -> list[dict]:
    """All spans in order, overlapping ones as one."""
    out: list[dict] = []
    for span in sorted((s for spans in lists for s in spans), key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def _with_spans(docs: DataFrame, work: str, length: int, words: int | None = None) -> DataFrame:
    """``docs`` with ``_body`` (the text, not null) and ``_spans`` to remove, null where there are none.

    With ``words``, ``_word_spans`` has the repeated passages of so many words.

    Rows are told apart by a digest of id and text, so repeated ids and null ids do no harm.
    """
    keyed = docs.withColumns({"_row_key": F.xxhash64("doc_id", "text"), "_body": F.coalesce("text", F.lit(""))})
    rows = keyed.select(F.col("_row_key").alias("row_key"), F.col("_body").alias("body"))
    spans = repeated_spans(rows, work, length).select(F.col("row_key").alias("_row_key"), F.col("spans").alias("_spans"))
    if words:
        passages = repeated_spans(rows, work, words, words=True)
        spans = spans.join(passages.select(F.col("row_key").alias("_row_key"), F.col("spans").alias("_word_spans")), "_row_key", "full")
    return keyed.join(spans, "_row_key", "left")


def remove_repeats(docs: DataFrame, work: str, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; other columns and all rows stay.

    Strings of ``length`` bytes go and, with ``words``, also passages of so many words,
    however short these are.  Null texts stay null.  A character of which only some bytes
    are repeated is dropped whole.
    """
    found = _with_spans(docs, work, length, words)
    names, kinds = docs.columns, ["_spans", "_word_spans"] if words else ["_spans"]

    def clean(text: str | None, spans: list[dict] | None, passages: list[dict] | None = None) -> str | None:
        if passages:
            spans = joined_spans(spans or [], in_bytes(text, passages))
        return without_spans(text, spans).decode("utf-8", "ignore") if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [clean(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", *kinds)))]
            cols = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(cols, names)

    return found.select(*names, *kinds).mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and the digest of the rest."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = _with_spans(docs, job_root(spark, "repeats", folder), LENGTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without_spans(t, s) for t, s in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist())]
            digests = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
            sizes = pa.array([len(k) for k in kept], pa.int64())
            cols = [batch.column(c) for c in ("doc_id", "n_bytes", "n_spans")]
            yield pa.RecordBatch.from_arrays([*cols, sizes, digests], ["doc_id", "n_bytes", "n_spans", "n_kept", "kept_sha256"])

    sizes = {"n_bytes": F.octet_length("_body").cast("long"), "n_spans": F.coalesce(F.size("_spans"), F.lit(0)).cast("long")}
    rows = found.withColumns(sizes).select("doc_id", "n_bytes", "n_spans", F.col("_body").alias("body"), F.col("_spans").alias("spans"))
    done = rows.mapInArrow(run, "doc_id long, n_bytes long, n_spans long, n_kept long, kept_sha256 string")
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.col("n_kept")).alias("n_removed"), "n_spans", "kept_sha256")
