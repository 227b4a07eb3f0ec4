"""Continuous ingestion of inventory files into a curated instance-run table.

Files landing in a folder are read as a stream.  Each micro-batch drops exact
repeats within itself and then anti-joins against the curated table, limited
to the collection days the batch touches, before appending.  Because the
merge is keyed on the row identity (account, region, instance, collection
time), replaying a batch after a crash appends nothing twice, the order of
arrival does not matter, and no unbounded streaming state is kept: the table
itself is the deduplication state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

#: Identity of an instance-run row: rows equal in these are copies.
RUN_KEY = ["accountid", "region", "dbinstanceidentifier", "collection_date"]

#: Folder levels of the curated table.
TABLE_PARTITIONS = ["year", "month", "day"]


def _existing(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(batch: DataFrame, table_path: str) -> None:
    """Append the rows of ``batch`` whose identity is not yet in the table."""
    fresh = batch.dropDuplicates(RUN_KEY)
    existing = _existing(batch.sparkSession, table_path, batch.schema)
    if existing is not None:
        # calendar days are few; as plain values they keep the scan to their folders
        day = F.concat_ws("-", *TABLE_PARTITIONS)
        dated = F.concat(*TABLE_PARTITIONS).isNotNull()
        days = [r.day for r in batch.where(dated).select(day.alias("day")).distinct().collect()]
        known = existing.where(dated & day.isin(days)).select(*RUN_KEY)
        fresh = fresh.join(known, RUN_KEY, "left_anti")
    # a day's rows together: else every task adds a small file to every day, which all later batches read
    fresh.hint("rebalance", *TABLE_PARTITIONS).write.mode("append").partitionBy(*TABLE_PARTITIONS).parquet(table_path)


def start_inventory_ingest(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    schema: T.StructType,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it processes what
    has landed and stops.  Restarting with the same checkpoint resumes after
    the last committed batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_path)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: merge_batch(batch, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_curated(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The curated table read with the stream's schema (partition values stay
    text), columns in schema order."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())
