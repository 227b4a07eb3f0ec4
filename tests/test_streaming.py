"""The inventory ingestion stream drops exact repeats, does not depend on
arrival order and resumes from its checkpoint without loss or repeats.  All
rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import uuid

from fleetlens.streaming.inventory_stream import merge_batch, read_curated, start_inventory_ingest

SCHEMA = (
    "accountid string, region string, dbinstanceidentifier string, collection_date string, engine string, "
    "payer_id string, year string, month string, day string"
)


def _row(instance, when, engine="mysql"):
    return ("000000000001", "us-east-1", instance, when, engine, "009", when[:4], when[5:7], when[8:10])


def test_stream_dedups_and_resumes(spark, scratch_dir):
    base = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")
    landing, table, checkpoint = (os.path.join(base, n) for n in ("landing", "table", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema

    def land(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    land([_row("i1", "2024-09-01 10:00:00"), _row("i1", "2024-09-01 10:00:00"), _row("i2", "2024-09-01 10:00:00")])
    land([_row("i1", "2024-09-02 10:00:00")])
    start_inventory_ingest(spark, landing, table, checkpoint, schema, max_files_per_trigger=1).awaitTermination()
    first = read_curated(spark, table, schema).count()
    land([_row("i1", "2024-09-01 10:00:00"), _row("i3", "2024-09-03 10:00:00")])
    start_inventory_ingest(spark, landing, table, checkpoint, schema).awaitTermination()
    start_inventory_ingest(spark, landing, table, checkpoint, schema).awaitTermination()
    rows = read_curated(spark, table, schema).collect()
    assert first == 3
    assert sorted((r.dbinstanceidentifier, r.collection_date, r.month) for r in rows) == [
        ("i1", "2024-09-01 10:00:00", "09"),
        ("i1", "2024-09-02 10:00:00", "09"),
        ("i2", "2024-09-01 10:00:00", "09"),
        ("i3", "2024-09-03 10:00:00", "09"),
    ]


def test_a_batch_adds_one_file_to_each_day(spark, scratch_dir):
    table = os.path.join(scratch_dir, f"table-{uuid.uuid4().hex}")
    rows = [_row(f"i{i}", f"2024-09-0{1 + i % 3} 10:00:00") for i in range(300)]
    with_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(with_setting)
    spark.conf.set(with_setting, "false")  # as with more rows, several tasks have rows of each day
    try:
        for _ in range(2):
            merge_batch(spark.createDataFrame(rows, SCHEMA), table)
    finally:
        spark.conf.set(with_setting, before)
    assert len(glob.glob(f"{table}/*/*/*/*.parquet")) == 3
    assert spark.read.parquet(table).count() == 300
