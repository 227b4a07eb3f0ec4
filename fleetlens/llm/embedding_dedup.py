"""Near-duplicate embeddings through learned binary codes.

A rotation learned by iterative quantisation turns vectors into binary codes of
balanced bits.  Codes are cut into short keys, each of which is a hash table:
vectors that share a key of any table are compared by their original values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import Links, block_pairs, connected_components, grouped, read_table, written
from fleetlens.llm.vectors import bounded_sample, usable_vectors

#: Vectors that rotations are learned from.
TRAINING_VECTORS = 20_000
#: Bits of one table's key at most.
KEY_BITS = 16
#: Hash tables at least, and at most before keys get shorter.  At a cosine of 0.98 one
#: bit in sixteen differs if vectors point everywhere, and twenty tables are enough.
TABLES, MOST_TABLES = 20, 40
#: Share of the pairs at the wanted cosine that may share no key.
MISSED = 0.0005
#: Vectors that one task compares at most, about.
TASK_VECTORS = 4096


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Projection to binary codes: principal directions, then a rotation that
    brings the projected vectors near the corners of a cube, where each bit
    is set for about half of them.  Vectors are scaled to length 1 first."""
    centred = sample - sample.mean(axis=0)
    _, _, directions = np.linalg.svd(centred, full_matrices=False)
    flat = centred @ directions.T
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.sign(flat @ turn)
        left, _, right = np.linalg.svd(corners.T @ flat)
        turn = (left @ right).T
    return directions.T @ turn


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length 1 without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table_sizes(sample: np.ndarray, cosine: float) -> tuple[int, int]:
    """How many hash tables, and bits of a key, find pairs at ``cosine``.

    Vectors that share a direction lie near their mean, and seen from there the
    angle of a pair is wider, so more bits differ.  It is taken for all but the
    hundredth of the vectors nearest the mean.  Without bits all are compared."""
    radius = np.quantile(np.linalg.norm(sample - sample.mean(axis=0), axis=1), 0.01)
    half = np.sqrt(max(0.0, (1 - cosine) / 2))  # of the distance between the two
    same = 1 - 2 * np.arcsin(min(1.0, half / max(radius, 1e-12))) / np.pi
    for bits in range(KEY_BITS, 0, -1):
        missed = 1 - same**bits
        tables = max(TABLES, int(np.ceil(np.log(MISSED) / np.log(missed)))) if 0 < missed < 1 else TABLES
        if missed**tables <= MISSED and tables <= MOST_TABLES:
            return tables, bits
    return 1, 0


def table_keys(vectors: np.ndarray, projection: np.ndarray, mean: np.ndarray, tables: int) -> np.ndarray:
    """One key for each vector and hash table."""
    bits = ((vectors - mean) @ projection > 0).reshape(len(vectors), tables, projection.shape[1] // tables)
    return bits @ (1 << np.arange(bits.shape[2]))


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of
    ``vectors(vec_id, embedding, label)``.

    Vectors of the same label link at a cosine of ``cosine`` or more.  Null
    labels and vectors that are null, zero or not finite link with nothing.
    Equal vectors are compared as one and counted as many.  Vectors of
    different lengths are never compared.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = usable_vectors(vectors).where("label IS NOT NULL")
    # equal vectors stand together for one
    points = written(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")),
        "points",
    )
    ids = usable.join(points, ["label", "embedding"]).select("vec_id", "point", "copies")
    models = {}
    for width in [r[0] for r in points.select(F.size("embedding")).distinct().collect()]:
        rows = bounded_sample(
            points.where(F.size("embedding") == width).withColumnRenamed("point", "vec_id"), TRAINING_VECTORS
        )
        sample = unit(np.array([r["embedding"] for r in rows.select("embedding").toLocalIterator()]))
        tables, bits = table_sizes(sample, cosine)
        turns = max(1, -(-tables * bits // min(width, len(sample))))
        projection = np.hstack([learn_rotation(sample, seed) for seed in range(turns)])
        models[width] = projection[:, : tables * bits], sample.mean(axis=0), tables

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                found = table_keys(unit(np.stack(part["embedding"])), *models[width])
                yield part[["point", "label"]].assign(width=width, keys=list(found))

    keyed = points.select("point", "label", "embedding").mapInPandas(
        keys, "point long, label long, width int, keys array<long>"
    )
    cells = keyed.select("point", "label", "width", F.posexplode("keys").alias("number", "key")).select(
        "point", "number", F.xxhash64("label", "width", "number", "key").alias("cell"), F.lit(1).alias("one")
    )
    cells = written(cells, "cells")
    shared = cells.groupBy("cell").count().where("count > 1").select("cell")
    tasks = block_pairs(cells.join(shared, "cell"), "cell", "point", "one", TASK_VECTORS)
    members = tasks.select("task", "side", "home", "number", "point").join(points, "point")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in grouped(batches, "task"):
            task = task.sort_values("side")
            points, copies, side = (task[c].to_numpy() for c in ("point", "copies", "side"))
            vectors = unit(np.stack(task["embedding"]))
            number, home = task["number"].iloc[0], task["home"].iloc[0]
            codes = table_keys(vectors, *models[vectors.shape[1]])[:, :number]
            known, links = Links(len(task)), np.zeros(len(task), dtype=np.int64)
            edges = []
            for start in range(0, len(task), 512):
                near = vectors[start : start + 512] @ vectors.T >= cosine
                i, j = np.nonzero(near)
                i += start
                fits = (i != j) if home else (side[i] != side[j])
                i, j = i[fits], j[fits]
                # a pair counts in the first table where it meets
                first = ~(codes[i] == codes[j]).any(axis=1)
                np.add.at(links, i[first], copies[j[first]])
                for a, b in zip(i[first].tolist(), j[first].tolist(), strict=True):
                    if a < b and known.root(a) != known.root(b):
                        known.join(a, b)
                        edges.append((points[a], points[b], 0))
            counted = [(p, p, n) for p, n in zip(points.tolist(), links.tolist(), strict=True) if n]
            if counted:
                yield pd.DataFrame(edges + counted, columns=["a", "b", "n"])

    sorted_tasks = members.repartition("task").sortWithinPartitions("task")
    found = written(sorted_tasks.mapInPandas(compare, "a long, b long, n long"), "vector-links")
    links = found.where("n > 0").groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n = 0").select("a", "b")).select(
        F.col("node").alias("point"), F.col("component")
    )
    placed = (
        ids.join(links, "point", "left")
        .join(groups, "point", "left")
        .select(
            "vec_id",
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "point").alias("component_id"),
        )
    )
    return vectors.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of equal label linked at a cosine of 0.98 or more."""
    return linked_vectors(read_table(spark, root, "embeddings", "vec_id", "embedding", "label"))
