"""Helpers for embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector has only finite components, not all zero;
    of rows that repeat an id, one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & some, F.lit(False))).dropDuplicates(["vec_id"])


def bounded_sample(vectors: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` vectors, the same ones in every run: those whose ids hash lowest."""
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows)
