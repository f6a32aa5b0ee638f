"""Near copies of documents by BagMinHash signatures over word shingles.

A document is the bag of its runs of five words.  Two documents are near copies if the
overlap of their bags (weighted Jaccard: shared occurrences over all occurrences) is at
least 0.8, and near copies of near copies fall into one class.

1. Each bag gets a signature whose components agree between two bags with a chance equal
   to their overlap.  The components are first points of Poisson processes over the
   bag's discretised weights, so repeated shingles count as often as they occur.
2. Components are joined into bands, and documents that share a band meet in a bucket.
   They are compared with leaders of their buckets, never pair by pair: in each round, a
   document meets the one leader of another class with which it shares the most buckets.
3. Signatures rule out most pairs; the bags themselves decide the rest.
4. Verified links are contracted into classes.  Buckets that still hold several classes
   are compared again with other leaders until a round finds hardly any new link.
5. All links that leaders missed are found by their shingles.  Put in one order, rare ones
   first, two near copies share one of the first fifth of their bags.  Documents of
   different classes that do, and whose other first shingles do not rule it out, are
   compared by their bags, each pair once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.rolling import ByteHashes, mix
from almanac.operators.positions import BROADCAST_ROWS
from almanac.sources.storage import ScratchTables, job_root
from almanac.sources.tables import table_path

SHINGLE_WORDS = 5
OVERLAP = 0.8
#: 26 bands of 5: of pairs that overlap by 0.8, one in 30,000 shares no band.
BANDS, BAND_ROWS = 26, 5
COMPONENTS = BANDS * BAND_ROWS
#: Pairs whose signatures agree this much are verified; at an overlap of 0.8 this is 5 standard deviations below.
LEAST_AGREEMENT = 0.62
#: Documents of a bucket that others of it may be compared with in one round.
LEADERS = 12
#: Rounds go on while they find a link for one in so many documents; the last step finds the rest.
FEW_LINKS = 40
#: Shingles before a common one that are looked through for an earlier common one.
BEFORE = 8
#: Shingles that so many bags of a batch hold may be common; so many of the most common ones are put last.
COMMON_BAGS, COMMON_SHINGLES = 8, 50_000
PAIR = ["a", "b", "root_a", "root_b"]
#: Documents, and about so many bytes of them, that are worked on together.
BLOCK_DOCS, BLOCK_BYTES = 1000, 1_500_000
#: Documents whose rows one file of a work table holds, unless that leaves cores idle.
FILE_DOCS = 20_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _salt(n: int) -> np.uint64:
    """The ``n``-th multiple of the step, modulo 2^64."""
    return np.uint64(n * int(_STEP) % 2**64)


def shingle_bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of every shingle, sorted by text and hash.

    Words are separated by white space and compared in lower case.  A text of one to four
    words is one shingle; texts without words have none.
    """
    encoded = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    ends_of_text = np.cumsum([len(t) + 1 for t in encoded]) - 1
    inside = np.r_[False, data > 32, False]
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    end = np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    words = ByteHashes(data).of(start, end)
    text = np.searchsorted(ends_of_text, start)
    n = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n) - n
    size = np.minimum(n, SHINGLE_WORDS)[text]
    place = np.arange(len(words)) - first[text]
    begins = place <= n[text] - size
    total = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rest = len(words) - k
        part = mix(words[k:] + _salt(k + 1))
        total[:rest] += np.where(size[:rest] > k, part, np.uint64(0))
    text, total = text[begins], mix(total[begins])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (total[1:] != total[:-1])])
    return text[new], total[new], np.diff(np.r_[new, len(text)])


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``COMPONENTS`` point times per text.

    The weights 0 to ``count`` of a shingle are split into the levels [0, 1), [1, 2), [2, 4),
    [4, 8), ...  Each level has its own Poisson process with a rate equal to its length,
    so a count of a thousand needs ten levels.  Points come in order of time, each with a
    component and a weight; it counts if its weight is below ``count``.  A level stops as
    soon as its next point comes later than every component of the text already has.
    """
    sig = np.full((n_texts, COMPONENTS), np.inf)
    rows = np.arange(len(text))
    parts = []
    level, low, high = 0, 0, 1
    while len(rows):
        parts.append((rows, np.full(len(rows), level), np.full(len(rows), low), np.full(len(rows), high)))
        level, low, high = level + 1, high, 2 * high
        rows = rows[count[rows] > low]
    if not parts:
        return sig
    rows, level, low, high = (np.concatenate(p) for p in zip(*parts))
    seed = mix(shingle[rows] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    doc, limit, width = text[rows], count[rows], high - low
    time = np.zeros(len(rows))
    step = 0
    while len(seed):
        step += 1
        draw = mix(seed + _salt(step))
        other = mix(draw + _STEP)
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / (COMPONENTS * width)
        component = ((other >> np.uint64(40)) % np.uint64(COMPONENTS)).astype(np.int64)
        weight = low + width * ((other & np.uint64(2**40 - 1)) * 2.0**-40)
        hit = weight < limit
        np.minimum.at(sig, (doc[hit], component[hit]), time[hit])
        texts = np.unique(doc)
        latest = np.zeros(n_texts)
        latest[texts] = sig[texts].max(axis=1)
        go = time < latest[doc]
        seed, doc, limit, width, low, time = (x[go] for x in (seed, doc, limit, width, low, time))
    return sig


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of ``BLOCK_DOCS`` rows or ``BLOCK_BYTES`` bytes of ``column``, at least one row each."""
    for whole in batches:
        sizes = np.cumsum(pc.binary_length(whole.column(column)).to_numpy(zero_copy_only=False))
        at = 0
        while at < whole.num_rows:
            full = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES))
            end = min(max(at + 1, full), at + BLOCK_DOCS, whole.num_rows)
            yield whole.slice(at, end - at)
            at = end


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys, one byte per signature component, and the bag: sorted 32-bit shingle hashes, repeated as often as they occur.

    Texts without words have no bands.
    """
    for batch in _blocks(batches, "body"):
        n = batch.num_rows
        text, shingle, count = shingle_bags(batch.column("body").to_pylist())
        bits = signatures(text, shingle, count, n)
        used = np.isfinite(bits[:, 0])
        bits = mix(bits.view(np.uint64) + np.arange(COMPONENTS, dtype=np.uint64) * _STEP)
        bands = mix(bits.reshape(n, BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64))[used].view(np.int64)
        ends = np.r_[0, np.cumsum(used * BANDS)]
        sketch = [row.tobytes() for row in (bits & np.uint64(255)).astype(np.uint8)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))
        each = np.split(np.repeat(shingle >> np.uint64(32), count).astype(np.uint32), np.cumsum(np.bincount(text, count, n)).astype(int)[:-1])
        bags = pa.array([b.tobytes() for b in each], pa.binary())
        cols = [*(batch.column(c) for c in ("id", "key", "node", "digest")), lists, pa.array(sketch, pa.binary()), bags]
        yield pa.RecordBatch.from_arrays(cols, ["id", "key", "node", "digest", "bands", "sketch", "bag"])


def overlap(a: bytes | pa.Buffer, b: bytes | pa.Buffer) -> float:
    """Shared over all shingle occurrences of two bags; 1 for two empty ones."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    (u, n), (v, m) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(x) + len(y) - shared) if len(x) + len(y) else 1.0


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that many bags of a batch hold, and how many do."""
    for batch in batches:
        each = [np.unique(np.frombuffer(b, np.uint32)) for b in batch.column("bag").to_pylist()]
        shingle, n = np.unique(np.concatenate([np.empty(0, np.uint32), *each]), return_counts=True)
        many = n >= COMMON_BAGS
        yield pa.RecordBatch.from_arrays([pa.array(shingle[many].astype(np.int64)), pa.array(n[many].astype(np.int64))], ["shingle", "n"])


def least_shared(size: int, share: float) -> int:
    """The smallest whole number that is at least ``share`` of ``size``, whatever the rounding of ``share``."""
    return math.ceil(size * share - 1e-6)


def _rarest(common: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the first shingles of each bag, one of which every near copy shares.

    Any fixed order gives all near copies; with the ``common`` shingles last, few others
    meet.  ``place`` counts the shingles of the bag that come before.  An ``element`` is a
    shingle with the number of its repeat; two that get the same number by chance only
    make more documents meet.
    """
    keys = np.array(sorted(common), np.uint32)
    counts = np.array([common[k] for k in keys.tolist()] + [0], np.int64)
    keys = np.append(keys, np.uint32(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, "bag"):
            found, sizes = [np.empty(0, np.uint32)], []
            for raw in batch.column("bag").to_pylist():
                bag = np.frombuffer(raw, np.uint32)
                again = (np.arange(len(bag)) - np.searchsorted(bag, bag)).astype(np.uint32)
                element = bag + again * np.uint32(0x9E3779B9)
                place = np.searchsorted(keys[:-1], bag)
                order = np.lexsort((element, np.where(keys[place] == bag, counts[place], 0)))
                found.append(element[order[: len(bag) - least_shared(len(bag), OVERLAP) + 1]])
                sizes.append(len(bag))
            each = [len(f) for f in found[1:]]
            cols = [
                batch.column("node").take(pa.array(np.repeat(np.arange(len(each)), each))),
                pa.array(np.concatenate(found).view(np.int32)),
                pa.array(np.repeat(np.array(sizes, np.int32), each)),
                pa.array(np.concatenate([np.empty(0, np.int32), *(np.arange(n, dtype=np.int32) for n in each)])),
            ]
            yield pa.RecordBatch.from_arrays(cols, ["node", "element", "size", "place"])

    return run


def _missed_pairs(bags: DataFrame, classes: DataFrame, tables: ScratchTables, files: int) -> DataFrame:
    """All pairs (``PAIR``) of different classes whose bags can overlap by ``OVERLAP``.

    Two bags share nothing before the first shingle that they have in common, and after it
    no shingle that is in no other class.  So they share at most what each has left: all
    that comes after its first shingles, and those of the first that other classes have,
    from the common one on.  That rules out documents that only have a passage in common.
    """
    counts = bags.select("bag").mapInArrow(_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = {r.shingle: r.n for r in counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()}
    share = OVERLAP / (1 + OVERLAP)
    same = Window.partitionBy("element")
    every = bags.mapInArrow(_rarest(common), "node long, element int, size int, place int")
    # Most shingles are in one document only.  They are left out before anything is joined or stored.
    met = every.withColumn("n", F.count("*").over(same)).where("n > 1").drop("n").join(classes, "node")
    met = met.withColumn("open", F.min("root").over(same) < F.max("root").over(same)).where("open").drop("open")
    later = Window.partitionBy("node").orderBy(F.desc("place"))
    rest = F.expr(f"ceil(size * {OVERLAP} - 1e-6) - 1") + F.row_number().over(later)
    met = met.select("node", "element", "size", "root", rest.alias("rest"), F.collect_list("element").over(later.rowsBetween(1, BEFORE)).alias("before"))
    # Of two near copies, the smaller bag has so many shingles left.
    early = F.expr(f"rest >= {2 * share} * size - 1e-6")
    first = tables.store(met.withColumn("early", early).withColumn("any", F.max("early").over(same)).where("any").drop("any"), files)
    small, large = first.where("early").alias("x"), first.alias("y")
    fits = F.expr(
        "x.root <> y.root and (x.size < y.size or (x.size = y.size and x.node < y.node))"
        f" and least(x.rest, y.rest) >= {share} * (x.size + y.size) - 1e-6"
        " and not arrays_overlap(x.before, y.before)"  # else they meet at an earlier shingle, too
    )
    pairs = small.join(large, (F.col("x.element") == F.col("y.element")) & fits)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b")).distinct()


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree well enough to be verified."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COMPONENTS) for c in ("sketch", "sketch_b"))
        yield batch.select(PAIR).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose bags overlap by ``OVERLAP``."""
    for batch in batches:
        # Bags are read in place: a batch repeats them for every pair.
        pairs = zip(batch.column("bag"), batch.column("bag_b"))
        yield batch.select(PAIR).filter(pa.array([overlap(a.as_buffer(), b.as_buffer()) >= OVERLAP for a, b in pairs], pa.bool_()))


def connect(links: DataFrame, tables: ScratchTables, files: int | None = None) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b): equal roots mean connected.

    Each turn, every node joins the neighbour with the smallest rank if that is below its
    own, and links between joined nodes are redrawn between their targets.  Ranks are
    pseudo-random and change by turn, so long chains shrink by a constant factor each time.
    ``files`` bounds the files of each work table.
    """
    links = tables.store(links.select("a", "b").distinct(), files)
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        # By id first: most links lead to a bucket's smallest id, and those are settled at once.
        rank = (lambda end: F.col(end)) if turn == 1 else (lambda end: F.xxhash64(end, F.lit(turn)))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("best"))
        joins = tables.store(best.where(F.col("best.rank") < rank("a")).select(F.col("a").alias("old"), F.col("best.b").alias("new")), files)
        roots = follow(roots, joins)
        for end in ("a", "b"):
            links = links.join(joins, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("new", end)).select("a", "b")
        links = tables.store(links.where("a <> b").distinct(), files)
    return tables.store(roots, files)


def follow(roots: DataFrame, joins: DataFrame) -> DataFrame:
    """``roots`` (node, root) after each root in ``joins`` (old, new) has joined another."""
    return roots.join(joins, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))


def _row_key() -> Column:
    """A digest of id and text: never null, and equal only for rows that agree in both."""
    return F.xxhash64("doc_id", "text")


def _classes(docs: DataFrame, work: str) -> DataFrame:
    """``node`` (row key) and ``first`` of every different row: id and row key of the one that stands for its class.

    That is the row with the smallest id; a null id only stands for a class without others.
    """
    spark = docs.sparkSession
    tables = ScratchTables(spark, work)
    body = F.coalesce("text", F.lit(""))
    # Rows are numbered, and the numbers stored at once, so that repeated rows stay apart.
    number = F.monotonically_increasing_id().alias("node")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), _row_key().alias("key"), number, F.unhex(F.md5(body)).alias("digest"), body.alias("body"))

    made = tables.store(rows.mapInArrow(_sketch, "id long, key long, node long, digest binary, bands array<long>, sketch binary, bag binary"))
    files = max(2 * spark.sparkContext.defaultParallelism, made.count() // FILE_DOCS)
    # One document stands for all with the same text.
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", F.col("key").alias("node"))).alias("first")
    chosen = tables.store(made.groupBy("digest").agg(F.min("node").alias("node"), first), files)
    members = made.select("node", "bands").join(chosen.select("node"), "node", "left_semi")
    buckets = members.select("node", F.explode("bands").alias("band"))
    # Keys are stored before they are joined, so that Spark can split very large buckets.
    shared = tables.store(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), files)
    buckets = tables.store(buckets.join(shared, "band", "left_semi"), files)
    met = buckets.select("node").distinct()
    sketches = tables.store(made.select("node", "sketch").join(met, "node", "left_semi"), files)
    bags = made.select("node", "bag")

    other = {"sketch": sketches, "bag": bags}

    def beside(pairs: DataFrame, c: str) -> DataFrame:
        rows = other[c]
        if c == "bag":
            # Bags are large, so only those of the pairs are moved; most documents have no near copy.
            ends = tables.store(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), files)
            rows = rows.join(F.broadcast(ends) if ends.count() <= BROADCAST_ROWS else ends, "node", "left_semi")
        left = rows.select(F.col("node").alias("a"), c)
        right = rows.select(F.col("node").alias("b"), F.col(c).alias(f"{c}_b"))
        return pairs.join(left, "a").coalesce(files).join(right, "b").coalesce(files)

    def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
        both = connect(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), tables, files)
        return tables.store(follow(classes, both.select(F.col("node").alias("old"), F.col("root").alias("new"))), files)

    columns = ", ".join(f"{c} long" for c in PAIR)
    classes = tables.store(met.withColumn("root", F.col("node")), files)
    turn, found, least = 0, 1, met.count() / FEW_LINKS
    while found > (least if turn else 0):
        # Buckets whose documents are all in one class have nothing left to compare.
        # In the first round every document is a class of its own.
        now = buckets.join(classes, "node").coalesce(files) if turn else buckets.withColumn("root", F.col("node"))
        ranks = [F.col("node") if turn + k == 0 else F.xxhash64("node", F.lit(turn * LEADERS + k)) for k in range(LEADERS)]
        leaders = now.groupBy("band").agg(
            F.array(*[F.min(F.struct(rank.alias("rank"), F.col("node").alias("b"), F.col("root").alias("root_b"))) for rank in ranks]).alias("leaders"),
            (F.min("root") != F.max("root")).alias("open"),
        )
        leaders = tables.store(leaders.where("open").select("band", F.explode("leaders").alias("leader")).select("band", "leader.b", "leader.root_b"), files)
        pairs = now.join(leaders, "band").where("root <> root_b").coalesce(files)
        pairs = pairs.groupBy(F.col("node").alias("a"), "b", F.col("root").alias("root_a"), "root_b").agg(F.count("*").alias("n"))
        nearest = F.max(F.struct("n", (-F.col("b")).alias("b"), "root_b")).alias("leader")
        pairs = pairs.groupBy("a", "root_a").agg(nearest).select("a", (-F.col("leader.b")).alias("b"), "root_a", "leader.root_b").coalesce(files)
        close = tables.store(beside(pairs, "sketch").mapInArrow(_agreeing, columns), files)
        fresh = tables.store(beside(close, "bag").mapInArrow(_verified, columns), files)
        found = fresh.count()
        if found:
            classes = joined(classes, fresh)
        turn += 1

    classes = tables.store(chosen.select("node").join(classes, "node", "left").select("node", F.coalesce("root", "node").alias("root")), files)
    missed = tables.store(_missed_pairs(bags, classes, tables, files))
    classes = joined(classes, tables.store(beside(missed, "bag").mapInArrow(_verified, columns), files))

    known = chosen.join(classes, "node").select("digest", "first", "root")
    names = known.groupBy("root").agg(F.min("first").alias("first"))
    # The text's digest is read from the signatures, so the result does not hash texts again.
    found = made.select("key", "digest").join(known.select("digest", "root").join(names, "root").select("digest", "first"), "digest")
    found = tables.store(found.groupBy(F.col("key").alias("node")).agg(F.min("first").alias("first")), files)
    tables.drop(keep=1)
    return found


def near_copy_classes(docs: DataFrame, work: str) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id in its class) of every row of ``docs``.

    Equal texts, null and empty ones included, are one class.  Null ids keep their row and
    never name a class that has other ids; a class without any is named by a row key.
    ``work`` is a shared folder for tables.
    """
    classes = _classes(docs, work).select("node", F.coalesce("first.id", "first.node").alias("class_id"))
    return docs.select("doc_id", _row_key().alias("node")).join(classes, "node").select("doc_id", "class_id")


def drop_near_copies(docs: DataFrame, work: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id.

    Null ids take part; one of them is kept if its class has no other.  Of equal rows one is kept.
    """
    firsts = _classes(docs, work).where("node = first.node").select(F.col("node").alias("_row_key"))
    kept = docs.withColumn("_row_key", _row_key()).join(firsts, "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, and whether the document stands for its class."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    classes = near_copy_classes(docs, job_root(spark, "near-copies", folder))
    return classes.withColumn("is_first", F.col("doc_id") == F.col("class_id"))
