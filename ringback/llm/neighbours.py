"""Approximate nearest neighbours by inner product, with multi-probe p-stable hashing.

Vectors are first put on a sphere (scaled by the largest norm, with one more component
for what is missing), where the largest inner product is the shortest distance.  Each of
several tables hashes a vector to a bucket by a few Gaussian projections cut into
intervals.  A query visits buckets by how likely a neighbour fell into them, its own
bucket and slightly shifted ones first, until the chance of having met it is high enough
over all tables.  The candidates of all tables are merged and ranked by their exact
inner products.

Every vector is indexed, and hashed once.  Vectors travel with their buckets in blocks of
some thousand, and blocks of queries meet blocks of vectors, so no task holds more than
one of each, and a crowded bucket is spread like any other.  How likely a bucket must be
to be visited is fixed for each query beforehand, so blocks need not know of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 4
RECALL = 0.95
QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
SAMPLE_QUERIES = 64
SAMPLE_VECTORS = 4096
SAMPLE_NEIGHBOURS = 512
FAR = 8  # intervals on either side that a neighbour can lie away
ERF_STEPS = np.linspace(-6, 6, 4097)


def _normal(x: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, by interpolation in a fixed table."""
    density = np.exp(-(ERF_STEPS**2) / 2)
    sums = np.r_[0, np.cumsum((density[1:] + density[:-1]) / 2)]
    return np.interp(x, ERF_STEPS, sums / sums[-1])


def _blocks(size: int, dimension: int, describe: Callable[[np.ndarray], np.ndarray]):
    """Pack rows (id, vector) into rows of up to ``size`` vectors, with what ``describe`` says about them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), size):
                part = batch.slice(a, size)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(-1, dimension)
                packed = [pa.array([x.tobytes()]) for x in (ids, vectors, describe(vectors))]
                yield pa.RecordBatch.from_arrays(packed, ["ids", "vectors", "hashes"])

    return run


class Tables:
    """The hash functions of all tables, for vectors on the unit sphere and a neighbour's usual distance."""

    def __init__(self, dimension: int, functions: int, reach: float, tables: int = TABLES, recall: float = RECALL):
        rng = np.random.default_rng(23)
        self.functions, self.reach, self.width = functions, reach, 0.9 * reach
        self.directions = rng.normal(size=(dimension, tables * functions))
        self.offsets = rng.uniform(0, 1, tables * functions)
        self.neighbours = np.clip(rng.normal(size=(functions, SAMPLE_NEIGHBOURS)) * reach / self.width, 1 - FAR, FAR - 1)
        self.each = 1 - (1 - recall) ** (1 / tables)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies along the functions of all tables, in intervals; its buckets are these rounded down."""
        return vectors @ self.directions / self.width + self.offsets

    def _log_chances(self, at: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """For queries at ``at``, the logarithm of the chance that a neighbour lies between two successive ``edges``."""
        return np.log(np.maximum(np.diff(_normal((edges - at[..., None]) * self.width / self.reach)), 1e-30))

    def limits(self, at: np.ndarray) -> np.ndarray:
        """How likely (as a logarithm) a bucket must be for each query, a row, to visit it in each table, a column.

        A query would visit all buckets, empty ones too, from the likeliest on, until their chances add up to the
        target.  So it visits buckets as likely as those that the target's share of neighbours, drawn at random, fall into.
        """
        found = []
        for own in np.split(at, at.shape[1] // self.functions, axis=1):
            within = own % 1
            chances = self._log_chances(within, np.arange(-FAR, FAR + 2))
            cells = np.floor(within[..., None] + self.neighbours).astype(int) + FAR
            drawn = np.take_along_axis(chances, cells, axis=2).sum(axis=1)
            found.append(np.quantile(drawn, 1 - self.each, axis=1, method="lower") - 1e-4)
        return np.stack(found, axis=1)

    def candidates(self, at: np.ndarray, limits: np.ndarray, buckets: np.ndarray, few: int = 0) -> np.ndarray:
        """Whether each query, at ``at``, meets each vector, given by its ``buckets``, in some table.

        A query that meets fewer than ``few`` vectors goes on to the next likeliest buckets until it has that many.
        """
        margins = np.full((len(at), len(buckets)), -np.inf, np.float32)
        for t in range(limits.shape[1]):
            own = slice(t * self.functions, (t + 1) * self.functions)
            low = buckets[:, own].min(axis=0)
            inside = (buckets[:, own] - low)[..., None]
            chances = self._log_chances(at[:, own], low[:, None] + np.arange(inside.max() + 2))
            # The chances of a vector's intervals add up in a product with a matrix that marks these intervals.
            marks = np.zeros((len(buckets), *chances.shape[1:]), np.float32)
            np.put_along_axis(marks, inside, 1, axis=2)
            likely = chances.reshape(len(at), -1).astype(np.float32) @ marks.reshape(len(buckets), -1).T
            np.maximum(margins, likely - limits[:, t : t + 1].astype(np.float32), out=margins)
        met = margins >= 0
        few = min(few, len(buckets))
        for i in np.flatnonzero(met.sum(axis=1) < few):
            met[i, np.argpartition(-margins[i], few - 1)[:few]] = True
        return met

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Places and limits of queries, side by side."""
        at = self.places(np.c_[queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        return np.c_[at, np.concatenate([self.limits(at[i : i + 64]) for i in range(0, len(at), 64)])]

    def of_vectors(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Buckets of vectors in all tables."""
        return np.floor(self.places(_on_sphere(vectors, radius))).astype("<i4")


def _on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]


def _search(tables: Tables, dimension: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                queries = np.frombuffer(row["queries"], "<f8").reshape(-1, dimension)
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, dimension)
                probes = np.frombuffer(row["probes"], "<f8").reshape(len(queries), -1)
                buckets = np.frombuffer(row["hashes"], "<i4").reshape(len(vectors), -1)
                met = tables.candidates(probes[:, : buckets.shape[1]], probes[:, buckets.shape[1] :], buckets, k + 1)
                for i, query in enumerate(query_ids):
                    found = np.flatnonzero(met[i] & (ids != query))
                    scores = vectors[found] @ queries[i]
                    best = np.lexsort((ids[found], -scores))[:k] if len(found) <= 4 * k else None
                    if best is None:
                        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
                        near = np.flatnonzero(scores >= bound)
                        best = near[np.lexsort((ids[found[near]], -scores[near]))[:k]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query)), pa.array(ids[found[best]]), pa.array(scores[best])], ["query_id", "vec_id", "score"]
                    )

    return run


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not all zero, and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def _reach(vectors: DataFrame, radius: float, n: int, k: int) -> float:
    """A neighbour's usual distance on the sphere, from a bounded sample of queries and vectors."""
    share = min(1.0, SAMPLE_VECTORS / n)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).limit(2 * SAMPLE_VECTORS).toPandas()
    sample = np.stack(rows["embedding"]).astype(float) if len(rows) else np.ones((1, 1))
    queries = sample[:SAMPLE_QUERIES] / np.linalg.norm(sample[:SAMPLE_QUERIES], axis=1, keepdims=True)
    scores = np.sort(queries @ sample.T / radius, axis=1)[:, ::-1]
    nth = min(scores.shape[1] - 1, max(1, round(k * len(sample) / n)))
    return float(np.sqrt(np.maximum(2 - 2 * np.median(scores[:, nth]), 0.01)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found nearest to each of ``queries``.

    Both tables have ``vec_id`` and ``embedding``.  The score is the exact inner product of the original
    vectors in double precision; equal scores go by smaller id.  A query is no neighbour of its own id.
    Null, zero and non-finite vectors take no part, nor do vectors of other than the most common length.
    Repeated rows of one id count as one neighbour, the nearest.
    """
    spark = vectors.sparkSession
    vectors, queries = (usable(t).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) for t in (vectors, queries))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    sizes = vectors.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("radius"))
    common = sizes.orderBy(F.desc("n"), "d").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    d, n, radius = common
    vectors, queries = (t.where(F.size("embedding") == d) for t in (vectors, queries))
    tables = Tables(d + 1, max(4, round(np.log2(n) / 1.5)), _reach(vectors, radius, n, k))
    packed = "ids binary, vectors binary, hashes binary"
    tasks = 2 * spark.sparkContext.defaultParallelism
    left = queries.mapInArrow(_blocks(QUERY_BLOCK, d, tables.of_queries), packed).toDF("query_ids", "queries", "probes")
    right = vectors.mapInArrow(_blocks(VECTOR_BLOCK, d, partial(tables.of_vectors, radius=radius)), packed).repartition(tasks)
    pairs = left.crossJoin(right)  # blocks of a stated query set against blocks of all vectors
    found = pairs.mapInArrow(_search(tables, d, k), "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
