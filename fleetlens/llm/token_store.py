"""Token-id files in patched frame-of-reference blocks.

Ids are stored in blocks of 128.  A block keeps its smallest id and the others'
distances from it in as many bits as nine tenths of them need; the few longer
distances are patched in from a list.  Block starts are indexed, so a reader
can open any block alone.  Segments of blocks are rows of a Parquet table, whose
committed writes survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, scratch_path
from fleetlens.llm.token_ids import library_encoder, shared_tokenizer

BLOCK = 128
#: Position in a block's sorted widths that sets the width of its packed part.
WIDTH_AT = int(BLOCK * 0.9)
#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 18

SEGMENT_SCHEMA = "shard int, segment int, start long, doc_ids array<long>, lengths array<long>, blocks binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as one segment: sizes, block minima, widths, block starts, exceptions, packed bits."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return np.zeros(3, dtype="<u4").tobytes()
    # the last block is filled up with its own last id, which costs no bits
    filled = np.pad(ids.astype("<u4"), (0, count * BLOCK - len(ids)), mode="edge").reshape(count, BLOCK)
    least = filled.min(axis=1)
    apart = filled - least[:, None]
    bits = np.frexp(apart.astype(np.float32 if apart.max() < 1 << 24 else np.float64))[1].astype(np.uint8)
    widths = np.partition(bits, WIDTH_AT, axis=1)[:, WIDTH_AT].astype(np.int64)
    patched = np.flatnonzero((bits > widths[:, None]).ravel())
    starts = np.append(0, np.cumsum(widths * (BLOCK // 8)))
    packed = np.zeros(starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        each = apart[rows].view(np.uint8).reshape(len(rows), BLOCK, 4)
        ones = np.unpackbits(each, axis=2, count=int(width), bitorder="little")
        coded = np.packbits(ones.reshape(len(rows), -1), axis=1, bitorder="little")
        packed[starts[rows][:, None] + np.arange(coded.shape[1])] = coded
    return b"".join((
        np.array([len(ids), count, len(patched)], dtype="<u4").tobytes(),
        least.astype("<u4").tobytes(),
        widths.astype(np.uint8).tobytes(),
        starts[:-1].astype("<u4").tobytes(),
        patched.astype("<u4").tobytes(),
        apart.ravel()[patched].astype("<u4").tobytes(),
        packed.tobytes(),
    ))


def unpack_ids(segment: bytes) -> np.ndarray:
    """The ids of a segment that :func:`pack_ids` wrote."""
    size, count, patches = np.frombuffer(segment, "<u4", 3).tolist()
    if not count:
        return np.empty(0, dtype="<u4")
    at = 12
    least = np.frombuffer(segment, "<u4", count, at).astype(np.int64)
    widths = np.frombuffer(segment, np.uint8, count, at := at + 4 * count)
    starts = np.frombuffer(segment, "<u4", count, at := at + count).astype(np.int64)
    patched = np.frombuffer(segment, "<u4", patches, at := at + 4 * count)
    apart_there = np.frombuffer(segment, "<u4", patches, at := at + 4 * patches)
    packed = np.frombuffer(segment, np.uint8, -1, at + 4 * patches)
    apart = np.zeros((count, BLOCK), dtype=np.int64)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        coded = packed[starts[rows][:, None] + np.arange(width * BLOCK // 8)]
        ones = np.unpackbits(coded, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        each = np.zeros((len(rows), BLOCK, 4), dtype=np.uint8)
        each[:, :, : -(-width // 8)] = np.packbits(ones, axis=2, bitorder="little")
        apart[rows] = each.view("<u4")[:, :, 0]
    apart.ravel()[patched] = apart_there
    return (apart + least[:, None]).ravel()[:size].astype("<u4")


def write_token_ids(docs: DataFrame, path: str, end_id: int, folder: str | None = None) -> None:
    """Encode every whole text, append ``end_id`` to each document and write
    the ids in ascending ``doc_id`` order as segments under ``path``.

    A null or empty text is the end id alone.  Rows without a doc_id have no
    place in the order and are left out; repeated ones stand side by side.
    """
    shared = shared_tokenizer(docs.sparkSession, folder)
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = library_encoder(shared.value), TaskContext.get().partitionId()
        doc_ids: list[int] = []
        held: list[bytes] = []
        number = start = size = 0

        def close() -> pd.DataFrame:
            nonlocal number, start, size
            row = {
                "shard": shard,
                "segment": number,
                "start": start,
                "doc_ids": list(doc_ids),
                "lengths": [len(x) // 4 for x in held],
                "blocks": pack_ids(np.frombuffer(b"".join(held), "<u4")),
            }
            number, start, size = number + 1, start + size, 0
            doc_ids.clear()
            held.clear()
            return pd.DataFrame([row])

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                for doc_id, ids in zip(part["doc_id"].tolist(), encoder.encode(part["text"].tolist()), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield close()
        if held:
            yield close()

    ordered = docs.where("doc_id IS NOT NULL").select("doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` read from segment files: the ids of every
    document and how many ids all documents before it have."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.lengths)
                ids = np.split(unpack_ids(row.blocks), ends[:-1])
                yield pd.DataFrame({
                    "doc_id": row.doc_ids,
                    "start": row.start + ends - row.lengths,
                    "ids": [x.tobytes() for x in ids],
                })

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # one row for each shard, of which there are as many as write tasks: small enough to send everywhere
    sizes = stored.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    placed = stored.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("shard_start"))
    return placed.select("start", "doc_ids", "lengths", "blocks").mapInPandas(
        documents, "doc_id long, start long, ids binary"
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document, read back from the written files: the place of its first
    id, its number of ids with the end id, and their checksum."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(read_table(spark, root, "documents", "doc_id", "text"), path, end_id=2)
    return read_token_ids(spark, path).selectExpr(
        "doc_id", "start", "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens", "crc32(ids) AS ids_crc32"
    )
