"""Periodic runs of words: stretches in which every word equals the one a period before.

Looping text (a model that repeats itself, a page that pastes its own lines) shows up as a
run of words with some period.  The search goes through the words once and follows
diagonals: the diagonal of lag ``k`` counts how many words in a row equal the word ``k``
before.  A diagonal that ends after enough matches is a run, and is put out at once.

Three rules keep the diagonals few without losing a run:

- A run repeats at least half of the least length, so diagonals are looked up by strings of
  that many words, not by single words.  Most texts repeat none.
- A diagonal opens only where it begins: at an earlier occurrence after another word.
- Inside a run of period ``p``, lags that are multiples of ``p`` show the same run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least; it also has at least two periods.
LEAST_WORDS = 12
#: Texts (and at most about so many bytes of them) that leave a task together.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def string_numbers(words: list[bytes], length: int) -> np.ndarray:
    """A number for every string of ``length`` words by its start; equal strings share theirs."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    have = 1
    while have < length and len(ids):
        step = min(have, length - have)
        ids = np.unique(ids[:-step] * (ids.max() + 1) + ids[step:], return_inverse=True)[1]
        have += step
    return ids


def periodic_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    A run has at least ``least`` words and two periods, its period is the smallest it has,
    and neither neighbouring word continues it.
    """
    if len(words) < max(least, 2):
        return []
    span = max(1, (least + 1) // 2)
    numbers = string_numbers(words, span)
    repeated = np.flatnonzero(np.bincount(numbers)[numbers] > 1).tolist()
    ids = numbers.tolist()
    seen: dict[int, dict[int, list[int]]] = {}  # string -> string one word earlier -> starts
    active: dict[int, int] = {}  # lag -> first word that equals the one so far before
    found: dict[tuple[int, int], int] = {}
    last = -1

    def close(lag: int) -> None:
        begin, end = active.pop(lag), last + span
        if end - begin >= max(lag, least - lag):
            stretch = (begin - lag, end)
            found[stretch] = min(lag, found.get(stretch, lag))

    for i in repeated:
        for lag in [k for k in active if i > last + 1 or ids[i - k] != ids[i]]:
            close(lag)
        last = i
        before = ids[i - 1] if i else -1
        places = seen.setdefault(ids[i], {})
        for other, starts in places.items():
            if other == before:
                continue
            for j in reversed(starts):
                lag = i - j
                if lag > len(words) - i:  # the text ends before such a lag has repeated
                    break
                if not any(lag % p == 0 and begin - p <= j for p, begin in active.items()):
                    active[lag] = i
        places.setdefault(before, []).append(i)
    for lag in list(active):
        close(lag)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def _run(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                runs, counts, texts, size = [], [], [], 0
                begin = at
                while at < batch.num_rows and at - begin < BLOCK_TEXTS and size < BLOCK_BYTES:
                    # Splits at ASCII white space only.
                    words = (batch.column("body")[at].as_py() or "").encode().split()
                    runs.append(periodic_runs(words, least))
                    counts.append(len(words))
                    texts.append(b" ".join(collapse(words, runs[-1]) if runs[-1] else words))
                    size += len(texts[-1])
                    at += 1
                made = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], pa.list_(RUN))
                columns = [batch.column("doc_id").slice(begin, at - begin), pa.array(counts, pa.int64()), made, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return run


def word_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are separated by ASCII white space.  ``runs`` lists start, length and period, in
    words; ``collapsed`` is the text with one period of every run, joined by single spaces.
    Null texts count as empty and have no runs; repeated rows and null ids keep their own
    row, an empty table gives an empty result, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("body"))
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_run(least), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all its runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period; documents
    without runs have nulls there.
    """
    found = word_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    )
    return found.select(
        "doc_id",
        "n_runs",
        "longest.start",
        (-F.col("longest.less")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
