"""Row numbers and pages of large tables.

A window without partitions numbers all rows in one task.  Here the rows are
sorted into ranges, every range numbers its own, and the ranges' sizes, one row
for each task, say where each of them begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import scratch_root

#: ``monotonically_increasing_id`` keeps the task in the bits above these.
_TASK_BITS = 33


def numbered_rows(rows: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``rows`` with their place in ``order``, from 1, as the long column ``name``.

    The sorted rows are written once to the session's shared folder, so that
    their numbers stay the same however often the result is read and whichever
    executors are lost.  Rows equal in ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    path = f"{scratch_root(spark)}/numbered-{uuid.uuid4().hex}"
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path).withColumn("_task", F.shiftright("_at", _TASK_BITS))
    # one row for each write task
    sizes = stored.groupBy("_task").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND((1 << _TASK_BITS) - 1)
    return (
        stored.join(F.broadcast(starts), "_task")
        .withColumn(name, F.col("_start") + within + 1)
        .drop("_task", "_at", "_start")
    )


def page_of(rows: DataFrame, order: list[str | Column], page: int, page_size: int) -> DataFrame:
    """Page ``page`` (from 1) of ``rows`` in ``order``, with ``row_number``.

    A page costs the same wherever it lies; only its own rows come together."""
    last = page * page_size
    here = F.col("row_number").between(last - page_size + 1, last)
    return numbered_rows(rows, order).where(here).orderBy("row_number")
