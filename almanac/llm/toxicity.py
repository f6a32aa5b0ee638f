"""Toxicity scores from a classifier that is regularised with counterfactual texts.

The classifier is a logistic regression over the words of a text and the character runs
inside them.  A model trained on labelled texts alone learns that names of groups go
with insults.  Training therefore also swaps identity terms in the labelled texts
("women" for "men", ...) and penalises every change that the swap makes to the score,
so that neutral mentions of a group do not count against a text.

Which features count is decided from all sampled texts by a distributed count; only the
chosen features and the sampled rows reduced to them reach the process that fits the model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from almanac.llm.samples import fixed_sample
from almanac.sources.tables import table_path

#: Identity terms that are swapped for each other, group by group.
IDENTITY_GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "transgender"),
    ("immigrants", "refugees", "citizens"),
    ("disabled", "blind", "deaf"),
)
#: Most labelled texts a model is fitted on; above it, a fixed pseudo-random choice is taken.
SAMPLE_ROWS = 20_000
#: Most features a model has, by the strength of their link with the label.
FEATURES = 6_000
#: Features found in fewer sampled texts are left out.
LEAST_TEXTS = 5
#: Lengths of the character runs, with marks for the beginning and end of the word.
RUNS = (4, 5)
#: Words whose features a worker keeps while it scores a partition (about 200 bytes each).
KEPT_WORDS = 300_000

_WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word itself and its character runs; the word is marked off from equal runs."""
    marked = f"^{word}$"
    return [f"={word}", *(marked[i : i + n] for n in RUNS for i in range(len(marked) - n + 1))]


def swapped(word: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS) -> str | None:
    """The next identity term of the word's group, or None if it is not one."""
    for group in groups:
        if word in group:
            return group[(group.index(word) + 1) % len(group)]
    return None


@dataclass
class ToxicityModel:
    """Weights by feature; words keep theirs once looked up."""

    weights: dict[str, float]
    bias: float
    groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS
    words: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.names = {f: f for f in self.weights}  # one string for each feature, which all words share

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def hits(self, word: str) -> tuple[str, ...]:
        """The word's features that the model knows."""
        found = self.words.get(word)
        if found is None:
            found = tuple(self.names[f] for f in word_features(word) if f in self.names)
            if len(self.words) < KEPT_WORDS:
                self.words[word] = found
        return found

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; each feature counts once."""
        found = {f for word in set(_WORD.findall((text or "").lower())) for f in self.hits(word)}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -50, 50))))


def fit(
    rows: list[tuple[int, bytes, bytes | None]],
    names: list[str],
    counterfactual: float = 1.0,
    ridge: float = 1e-3,
    steps: int = 400,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fits the weights of ``names`` to rows of (label, features, features after the swap).

    Features are 32-bit numbers into ``names``; those after the swap are None if equal.

    Minimises log loss + ``counterfactual`` x mean squared change of the logit under the
    swap + ``ridge`` x squared weights.  Without rows of both labels, the model has no
    weights and calls everything not toxic.
    """
    labels = np.array([r[0] for r in rows], float)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel({}, -50.0, groups)
    at = np.repeat(np.arange(len(rows)), [len(r[1]) // 4 for r in rows])
    cols = np.frombuffer(b"".join(r[1] for r in rows), np.int32)
    pairs = [[np.frombuffer(x, np.int32) for x in r[1:]] for r in rows if r[2] is not None]
    swaps = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in pairs]
    if swaps:
        s_at = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps])
        s_cols = np.concatenate([x for swap in swaps for x in swap])
        s_sign = np.concatenate([np.full(len(x), sign) for swap in swaps for x, sign in zip(swap, (1.0, -1.0))])

    w, m, v = (np.zeros(len(names) + 1) for _ in range(3))  # the last one is the bias
    for step in range(1, steps + 1):
        logit = np.bincount(at, w[cols], len(rows)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) / len(rows)
        grad = np.append(np.bincount(cols, error[at], len(names)) + 2 * ridge * w[:-1], error.sum())
        if swaps:
            change = np.bincount(s_at, w[s_cols] * s_sign, len(swaps)) * 2 * counterfactual / len(swaps)
            grad[:-1] += np.bincount(s_cols, change[s_at] * s_sign, len(names))
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(dict(zip(names, w[:-1].tolist())), float(w[-1]), groups)


def train(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample_rows: int = SAMPLE_ROWS, **options) -> ToxicityModel:
    """Fits a model to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    ``allowed`` limits which labels may be learned from.  At most ``sample_rows`` labelled
    texts are used; null labels are skipped and null texts count as empty.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable if allowed is None else usable.where(allowed)
    # At most sample_rows rows of two numbers, so this side is small at any input size.
    chosen = F.broadcast(fixed_sample(usable.select("doc_id", F.col("toxic").cast("long").alias("label")), "doc_id", sample_rows))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", F.coalesce("text", F.lit("")).alias("body"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = (Counter(), Counter())
        for batch in batches:
            for label, body in zip(batch.column("label").to_pylist(), batch.column("body").to_pylist()):
                tally[label].update({f for word in set(_WORD.findall(body.lower())) for f in word_features(word)})
        names = sorted(tally[0].keys() | tally[1].keys())
        for i in range(0, len(names), 50_000):
            part = names[i : i + 50_000]
            counts = [pa.array([tally[label][f] for f in part], pa.int64()) for label in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *counts], ["feature", "n0", "n1"])

    totals = chosen.groupBy().agg(F.count(F.when(F.col("label") == 0, 1)), F.count(F.when(F.col("label") == 1, 1)))
    t0, t1 = totals.first()
    counts = texts.mapInArrow(count, "feature string, n0 long, n1 long").groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    a, b = (F.col("n0") + 0.5) / (t0 + 1.0), (F.col("n1") + 0.5) / (t1 + 1.0)
    strength = F.abs(F.log(b / a)) * F.sqrt("n")
    names = [
        r.feature
        for r in counts.withColumn("n", F.col("n0") + F.col("n1"))
        .where(F.col("n") >= LEAST_TEXTS)
        .orderBy(strength.desc(), "feature")
        .limit(FEATURES)
        .collect()
    ]
    groups = options.get("groups", IDENTITY_GROUPS)
    number = {f: i for i, f in enumerate(names)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(dict.fromkeys(names, 0.0), 0.0)
        for batch in batches:
            sets = []
            for body in batch.column("body").to_pylist():
                words = set(_WORD.findall(body.lower()))
                other = {swapped(w, groups) or w for w in words}
                found, after = (np.array(sorted({number[f] for w in ws for f in known.hits(w)}), np.int32).tobytes() for ws in (words, other))
                sets.append((found, None if after == found else after))
            cols = [batch.column("label"), *(pa.array([s[k] for s in sets], pa.binary()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(cols, ["label", "found", "after_swap"])

    sample = texts.mapInArrow(reduce, "label long, found binary, after_swap binary").collect()
    return fit(sorted(((r.label, bytes(r.found), r.after_swap) for r in sample), key=lambda r: r[:2]), names, **options)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``; null texts are scored as empty ones."""
    names = [c for c in docs.columns if c != "toxicity"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "toxicity"])
        shared.value.words.clear()  # the worker lives on for other tasks

    kept = docs.select(*names)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def held_out() -> Column:
    """Whether a document's label is kept from training: one in five, by its id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out labels."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = train(docs, spark.read.parquet(table_path(folder, "labels")), ~held_out())
    return score_documents(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
