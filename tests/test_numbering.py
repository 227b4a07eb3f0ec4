"""Row numbers over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators.numbering import numbered_rows, page_of


def test_rows_are_numbered_in_order_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("row_number_of"))
    got = numbered_rows(rows.repartition(7), ["v"]).collect()
    assert sorted((r.row_number, r.v) for r in got) == [(i + 1, i) for i in range(5000)]


def test_repeated_rows_and_nulls_get_numbers_of_their_own(spark):
    rows = spark.createDataFrame([(None,), (2,), (2,), (1,)], "v int")
    got = sorted((r.row_number, r.v) for r in numbered_rows(rows, [F.col("v").asc_nulls_last()]).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (4, None)]


def test_pages(spark):
    rows = spark.range(250).select("id")
    assert [r.id for r in page_of(rows, ["id"], 3, 100).orderBy("id").collect()] == list(range(200, 250))
    assert page_of(rows, ["id"], 4, 100).isEmpty()
    assert numbered_rows(rows.limit(0), ["id"]).isEmpty()
