"""Nearest neighbours of many query vectors through an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with its own codebook of K
centroids, which gives K x K cells from two small codebooks.  A query visits cells in
order of the summed distances of their two centroids, found with a heap that never
scores all pairs, until the cells hold a given share of all vectors.  The entries of
those cells are ranked by exact distance.

The share is measured, not guessed: on a bounded sample, it is the smallest that finds
the wanted part of the true neighbours.  Clustered vectors need a few percent; vectors
without any structure need about half.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.storage import job_root, write_version
from almanac.sources.tables import table_path

#: Most vectors that codebooks and share are fitted on.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 200
CENTROIDS = 32
#: Part of the true neighbours that the share must find on the sample.
RECALL = 0.95
#: Index entries compared in one task; larger inverted lists are dealt over several.
CHUNK = 8192


def kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centroids of ``points``."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = quantise(points, centres)
        size = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(nearest, col, len(centres)) for col in points.T], axis=1)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def quantise(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of every point."""
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def visit(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Non-empty cells in order of ``a[i] + b[j]`` until they hold ``wanted`` vectors."""
    rows, cols = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    heap, cells, held = [(a[rows[0]] + b[cols[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = (int(rows[i]), int(cols[j]))
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        # Each pair enters once: along its row, or from the start of the row before.
        if j + 1 < len(cols):
            heapq.heappush(heap, (a[rows[i]] + b[cols[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (a[rows[i + 1]] + b[cols[0]], i + 1, 0))
    return cells


def _to_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None] - centres) ** 2).sum(axis=2)


def needed_share(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float = RECALL) -> float:
    """Share of the vectors to visit so that ``recall`` of the ``k`` nearest are among them."""
    half = points.shape[1] // 2
    queries = points[:: max(1, len(points) // SAMPLE_QUERIES)]
    codes = quantise(points[:, :half], books[0]), quantise(points[:, half:], books[1])
    cell = codes[0] * len(books[1]) + codes[1]
    sizes = np.bincount(cell, minlength=len(books[0]) * len(books[1]))
    shares = []
    for q in queries:
        near = np.argsort(((points - q) ** 2).sum(axis=1), kind="stable")[1 : k + 1]
        far = (_to_centres(q[None, :half], books[0])[0][:, None] + _to_centres(q[None, half:], books[1])[0]).ravel()
        order = np.argsort(far, kind="stable")
        held = np.empty(len(order))
        held[order] = np.cumsum(sizes[order]) / len(points)
        shares += held[cell[near]].tolist()
    return float(np.quantile(shares, recall)) if shares else 1.0


def nearest(vectors: DataFrame, queries: DataFrame, work: str, k: int = 10, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean) of each query's nearest vectors.

    A query is never its own neighbour; of equal distances the smaller id comes first.
    Vectors that are null, zero, of another length than most or hold null or non-finite
    components take no part, as neither query nor neighbour.  A repeated query row counts once.  Equal vectors are one index
    entry with their ``k + 1`` smallest ids, which is all a result can need of them.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(sound & F.col("id").isNotNull())

    usable = clean(vectors)
    result = "query_id long, rank int, vec_id long, score double"
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], result)
    width = common.n
    usable, asked = usable.where(F.size("v") == width), clean(queries).where(F.size("v") == width).distinct()

    sample = np.array([r.v for r in usable.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()])
    half = width // 2
    books = kmeans(sample[:, :half], CENTROIDS), kmeans(sample[:, half:], CENTROIDS)
    share = needed_share(np.unique(sample, axis=0), books, k)

    def fewest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of a vector that many rows share, a batch passes on only the ids that can matter.
        for batch in batches:
            df = batch.to_pandas()
            df["v"] = [np.asarray(v, np.float64).tobytes() for v in df["v"]]
            yield pa.RecordBatch.from_pandas(df.sort_values("id").groupby("v").head(k + 1), preserve_index=False)

    entries = usable.mapInArrow(fewest, "id long, v binary").groupBy("v").agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("v").to_pylist()), np.float64).reshape(-1, width)
            cols = [pa.array(quantise(part, book), pa.int32()) for part, book in zip((x[:, :half], x[:, half:]), books)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cols], ["v", "ids", "i", "j"])

    index = entries.mapInArrow(codes, "v binary, ids array<long>, i int, j int")
    index = spark.read.parquet(write_version(index, f"{work}/index"))
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("i", "j").count().collect():  # at most CENTROIDS x CENTROIDS rows
        sizes[r.i, r.j] = r["count"]
    chunks = np.maximum(1, -(-sizes.sum(axis=1) // CHUNK))
    wanted = max(share * sizes.sum(), k + 1)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist()):
                x = np.array(v)
                lists: dict[int, list[int]] = {}
                for i, j in visit(_to_centres(x[None, :half], books[0])[0], _to_centres(x[None, half:], books[1])[0], sizes, wanted):
                    lists.setdefault(i, []).append(j)
                rows += [(id_, x.tobytes(), i, js, c) for i, js in lists.items() for c in range(chunks[i])]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["id", "v", "i", "js", "chunk"]), visits, preserve_index=False)

    visits = pa.schema([("id", pa.int64()), ("v", pa.binary()), ("i", pa.int32()), ("js", pa.list_(pa.int32())), ("chunk", pa.int32())])
    plans = asked.mapInArrow(plan, "id long, v binary, i int, js array<int>, chunk int")
    deal = F.array(*[F.lit(int(c)) for c in chunks])
    dealt = index.withColumn("chunk", F.pmod(F.xxhash64("v"), F.get(deal, F.col("i"))).cast("int"))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            x = np.frombuffer(b"".join(held["v"]), np.float64).reshape(-1, width)
            square, cell, ids = (x**2).sum(axis=1), held["j"].to_numpy(), held["ids"].to_numpy()
            for id_, v, js in zip(asked["id"], asked["v"], asked["js"]):
                q = np.frombuffer(v, np.float64)
                at = np.flatnonzero(np.isin(cell, js))
                rough = square[at] - 2 * (x[at] @ q)
                if len(at) > k + 1:
                    at = at[rough <= np.partition(rough, k)[k] + 1e-9 * (1 + np.abs(rough).max())]
                score = np.sqrt(((x[at] - q) ** 2).sum(axis=1))
                near = sorted((s, n) for s, a in zip(score.tolist(), at) for n in ids[a] if n != id_)[:k]
                out += [(id_, n, s) for s, n in near]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = plans.groupBy("i", "chunk").cogroup(dealt.groupBy("i", "chunk")).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = F.array_sort(F.collect_list(F.struct("score", "vec_id")))
    top = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    return top.select("query_id", F.posexplode("best").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all rows."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), job_root(spark, "neighbours", folder))
