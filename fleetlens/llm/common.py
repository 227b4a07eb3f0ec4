"""Helpers the text and embedding operators share: inputs, written tables,
connected components and splitting of large groups."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_root


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared folder for written tables."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later jobs read the files, so a lost executor costs no earlier work."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back to the system what earlier tasks of a reused Python worker have freed.

    The C library keeps freed memory for later use, which adds up over the
    stages of a pipeline; where it cannot be told to let go, nothing happens."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; ``component``
    is the smallest node that links reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each node
    keeps one edge to its smallest neighbour in the end, so no list of a
    group's members is ever built and the number of steps grows with the
    logarithm of the longest path.
    """
    edges = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("x"), "m").where("x <> m")
        edges = written(small.select(F.col("x").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def block_pairs(members: DataFrame, group: str, member: str, weight: str, capacity: int) -> DataFrame:
    """Tasks that together bring every two members of a group into one place.

    A group whose weights sum to at most ``capacity`` is one task.  A heavier
    one is dealt by the member's hash into blocks of about half that size, and
    every two blocks make a task, so that a task's memory is bounded however
    large the group.  Adds ``task`` (long), ``side`` (the member's block) and
    ``home``: where it is true, all rows of the task are of one block and are
    compared with each other; elsewhere only rows of different sides are.
    """
    heavy = (
        members.groupBy(group)
        .agg(F.sum(weight).alias("_sum"))
        .where(F.col("_sum") > capacity)
        .select(group, F.ceil(2 * F.col("_sum") / capacity).cast("int").alias("_blocks"))
    )
    out = members.join(heavy, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    out = out.withColumn("_mine", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    out = out.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    task = F.xxhash64(F.col(group), F.least("_mine", "_other"), F.greatest("_mine", "_other"))
    return (
        out.withColumn("task", task)
        .withColumn("side", F.col("_mine"))
        .withColumn("home", F.col("_mine") == F.col("_other"))
        .drop("_blocks", "_other", "_mine")
    )


def grouped(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of batches that are sorted by ``key``, each whole."""
    begun: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        if begun and begun[0][key].iloc[0] != keys[0]:
            yield pd.concat(begun)
            begun = []
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            part = batch.iloc[start:end]
            yield pd.concat([*begun, part]) if begun else part
            begun = []
        begun.append(batch.iloc[cuts[-2] :])
    if begun:
        yield pd.concat(begun)


class Links:
    """Union-find over the members of one task."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.above[max(i, j)] = min(i, j)
