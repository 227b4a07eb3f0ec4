"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into balanced parts with few edges
between them.  A small classifier learns, from where a vector's neighbours lie, in
which parts to look.  All vectors are indexed by their most probable part;
queries go to several, and what they find is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import grouped, read_table, written
from fleetlens.llm.vectors import bounded_sample, usable_vectors

#: Vectors whose neighbour graph is cut and learned from.
TRAINING_VECTORS = 20_000
#: Most parts of the graph, a power of two, and fewest vectors of the sample in one.
PARTS, PART_VECTORS = 32, 64
#: Share of the true neighbours that lie in the parts that a query is sent to.
RECALL = 0.96
#: Vectors, and queries, that one task holds at most, about.
TASK_VECTORS = 8192


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of largest inner product with each row, itself left out."""
    found = []
    for start in range(0, len(vectors), 128):
        near = vectors[start : start + 128] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for every vertex: halves along the widest direction to begin
    with, then vertices move to where most of their neighbours are, as long as no
    part outgrows the mean by a tenth."""
    part = np.zeros(len(vectors), dtype=np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 1 << level
    size, most = np.bincount(part, minlength=parts), 1.1 * len(vectors) / parts
    rows = np.arange(len(vectors))
    for _ in range(rounds):
        votes = neighbour_parts(graph, part, parts)
        best = votes.argmax(axis=1)
        gain = votes[rows, best] - votes[rows, part]
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)].tolist():
            if size[best[i]] < most:
                size[best[i]] += 1
                size[part[i]] -= 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def neighbour_parts(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours of each vertex lie in each part; edges count from both ends."""
    votes = np.zeros((len(graph), parts))
    rows = np.repeat(np.arange(len(graph)), graph.shape[1])
    np.add.at(votes, (rows, part[graph.ravel()]), 1)
    np.add.at(votes, (graph.ravel(), part[rows]), 1)
    return votes


class Router:
    """One hidden layer that tells in which parts a vector's neighbours are likely."""

    def __init__(self, vectors: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 25):
        rng = np.random.default_rng(0)
        self.mean, self.scale = vectors.mean(axis=0), vectors.std() + 1e-12
        x = (vectors - self.mean) / self.scale
        sizes = (x.shape[1], hidden, shares.shape[1])
        self.weights = [rng.normal(size=s) * np.sqrt(2 / s[0]) for s in zip(sizes[:-1], sizes[1:], strict=True)]
        self.weights += [np.zeros(hidden), np.zeros(shares.shape[1])]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 256)):
                inner, chance = self.forward(x[rows])
                wrong = (chance - shares[rows]) / len(rows)
                back = (wrong @ self.weights[1].T) * (inner > 0)
                slopes = [x[rows].T @ back, inner.T @ wrong, back.sum(axis=0), wrong.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * 0.9**epoch * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(x @ self.weights[0] + self.weights[2], 0)
        raw = inner @ self.weights[1] + self.weights[3]
        chance = np.exp(raw - raw.max(axis=1, keepdims=True))
        return inner, chance / chance.sum(axis=1, keepdims=True)

    def route(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` most probable parts of each vector, most probable first."""
        return np.argsort(-self.forward((vectors - self.mean) / self.scale)[1], axis=1, kind="stable")[:, :probes]


def learn_router(sample: np.ndarray, parts: int, recall: float, neighbours: int = 20) -> tuple[Router, int]:
    """Cut the sample's neighbour graph into ``parts`` and learn to route.

    Also gives the number of parts to search: so many that, for a tenth of the
    sample kept from learning, they hold the share ``recall`` of all neighbours."""
    graph = neighbour_graph(sample, min(neighbours, len(sample) - 1))
    votes = neighbour_parts(graph, balanced_parts(sample, graph, parts), parts)
    shares = votes / votes.sum(axis=1, keepdims=True)
    asked = np.arange(len(sample)) % 10 == 0
    router = Router(sample[~asked], shares[~asked])
    home = router.route(sample, 1)[:, 0]
    place = np.argsort(router.route(sample[asked], parts), axis=1)  # of each part in a query's order
    needed = np.sort(np.take_along_axis(place, home[graph[asked]], axis=1), axis=None)
    return router, parts if recall >= 1 else int(needed[int(recall * len(needed))]) + 1


def nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of largest inner product with ``query``, ties to smaller
    ids.  ``rough`` are the products as a matrix product gave them; what is near the
    last place is computed anew, alike for equal vectors."""
    if len(rough) > k:
        limit = np.partition(rough, -k)[-k]
        rows = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, abs(limit)))
    else:
        rows = np.arange(len(rough))
    exact = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -exact))[:k]
    return ids[rows[order]], exact[order]


def search_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = PARTS, recall: float = RECALL
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``queries`` the
    ``k`` rows of ``vectors`` of largest inner product among those searched.

    A row is never its own neighbour.  Null vectors, zero vectors and those
    that hold null or non-finite components take no part.  The table is cut into
    ``parts`` or, where it is small, into fewer, so that each can be learned; at
    ``recall`` 1 all of them are searched.  All vectors must have one length.
    """
    spark = vectors.sparkSession
    vectors, queries = (usable_vectors(t.select("vec_id", "embedding")) for t in (vectors, queries))
    rows = bounded_sample(vectors, TRAINING_VECTORS).select("embedding").toLocalIterator()
    sample = np.array([r["embedding"] for r in rows], dtype=np.float64)
    while parts > 1 and len(sample) < parts * PART_VECTORS:
        parts //= 2
    router, probes = learn_router(sample, parts, recall) if parts > 1 else (None, 1)
    del sample

    def routed(table: DataFrame, most: int) -> DataFrame:
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if router and len(batch):
                    found = router.route(np.stack(batch["embedding"]).astype(np.float64), most)
                else:
                    found = np.zeros((len(batch), 1), dtype=int)
                yield batch.assign(part=list(found))

        found = table.mapInPandas(route, "vec_id long, embedding array<double>, part array<int>")
        return written(found.withColumn("part", F.explode("part")), "routed")

    indexed = routed(vectors.withColumn("embedding", F.col("embedding").cast("array<double>")), 1)
    asked = routed(queries.withColumn("embedding", F.col("embedding").cast("array<double>")), probes)
    # one row for each part
    blocks = (
        indexed.groupBy("part").agg(F.ceil(F.count("*") / TASK_VECTORS).cast("int").alias("of_vectors"))
        .join(asked.groupBy("part").agg(F.ceil(F.count("*") / TASK_VECTORS).cast("int").alias("of_queries")), "part")
    )
    blocks = F.broadcast(
        spark.createDataFrame(blocks.collect(), "part int, of_vectors int, of_queries int")
    )

    def dealt(table: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        pair = (F.col("mine"), F.col("each")) if query else (F.col("each"), F.col("mine"))
        return (
            table.join(blocks, "part")
            .select("vec_id", "embedding", "part", mine.alias("mine"), each.alias("each"))
            .select("vec_id", "embedding", F.xxhash64("part", *pair).alias("task"), F.lit(query).alias("query"))
        )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in grouped(batches, "task"):
            asks = task["query"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, values = task["vec_id"].to_numpy(), np.stack(task["embedding"])
            there, those = values[~asks], ids[~asks]
            for start in range(0, int(asks.sum()), 256):
                some = np.flatnonzero(asks)[start : start + 256]
                rough = values[some] @ there.T
                rough[ids[some][:, None] == those] = -np.inf
                for i, row in zip(some.tolist(), rough, strict=True):
                    found, scores = nearest(values[i], there, those, row, k + 1)
                    other = found != ids[i]
                    yield pd.DataFrame({"query_id": ids[i], "vec_id": found[other][:k], "score": scores[other][:k]})

    both = dealt(indexed, "of_vectors", "of_queries", False).union(dealt(asked, "of_queries", "of_vectors", True))
    found = both.repartition("task").sortWithinPartitions("task").mapInPandas(
        search, "query_id long, vec_id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings", "vec_id", "embedding")
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"))
