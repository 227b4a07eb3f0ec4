"""Packing of documents into training sequences of a fixed number of tokens.

The plan is made on how many pieces there are of each length, which is a table
of at most ``capacity`` rows however many documents there are.  Large lengths are
put into groups of equal cardinality and rounded up to their group's largest; a
linear program over sequence configurations of these few sizes says how many
sequences to fill in which way.  Actual pieces then take the rounded ones'
places, and what is left, the small pieces above all, goes where it fits best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, release_memory, written
from fleetlens.llm.token_ids import library_encoder, shared_tokenizer

SEQUENCE_TOKENS = 2048
#: Rows of one length that one task numbers at most, about.
NUMBERED_TOGETHER = 50_000
#: Tenths of the planned sequences that are filled as planned.  The program counts
#: pieces longer than they are, so it opens too many; the last ones are filled best-fit.
PLANNED_TENTHS = 9


class Placement(NamedTuple):
    """``count`` pieces of ``length`` from rank ``first_rank`` on, ``each`` of
    them side by side in every sequence from ``first_sequence`` on, at ``offset``."""

    length: int
    first_rank: int
    count: int
    each: int
    first_sequence: int
    offset: int


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How many sequences to fill in which way: ``(pieces of each size, sequences)``.

    Solves the linear program that covers ``demand`` with the fewest sequences,
    adding the configuration that the current prices favour until none pays,
    and rounds its answer down.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * n):
        inverse = np.linalg.inv(basis)
        amounts, prices = inverse @ demand, inverse.sum(axis=0)
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for i in np.flatnonzero(prices > 1e-9):
            for _ in range(capacity // sizes[i]):
                more = worth[: -sizes[i]] + prices[i]
                better = more > worth[sizes[i] :] + 1e-12
                if not better.any():
                    break
                worth[sizes[i] :][better] = more[better]
                last[sizes[i] :][better] = i
        if worth[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while last[room] >= 0:
            column[last[room]] += 1
            room -= sizes[last[room]]
        change = inverse @ column
        ratio = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        basis[:, np.argmin(ratio)] = column
    amounts = np.floor(np.linalg.inv(basis) @ demand + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(amounts[i])) for i in range(n) if amounts[i] > 0]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 96, small: int | None = None) -> list[Placement]:
    """Places for ``counts[length]`` pieces of each length up to ``capacity``.

    The number of placements depends on the lengths that occur and on
    ``groups``, not on the number of pieces.  Lengths up to ``small`` (a
    sixteenth of the capacity) are left for the gaps.
    """
    small = capacity // 16 if small is None else small
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
    used = dict.fromkeys(left, 0)
    placements: list[Placement] = []
    sequences = 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, sequences)

    def put(length: int, count: int, each: int, first: int, offset: int) -> None:
        placements.append(Placement(length, used[length], count, each, first, offset))
        used[length] += count
        left[length] -= count

    def longest(room: int) -> int | None:
        return next((length for length in left if length <= room and left[length]), None)

    def of_group(g: int) -> int | None:
        return next((length for length in members[g] if left[length]), None)

    large = np.array([length for length in left if length > small])
    if len(large):
        many = np.array([left[length] for length in large])
        middle = np.cumsum(many) - many / 2
        group = np.unique((middle * groups / many.sum()).astype(int), return_inverse=True)[1]
        sizes = np.array([large[group == g].max() for g in range(group.max() + 1)])
        demand = np.bincount(group, weights=many)
        members = [large[group == g].tolist() for g in range(len(sizes))]
        for pattern, planned in configurations(sizes, demand, capacity):
            copies = planned * PLANNED_TENTHS // 10
            if not copies:
                continue
            runs = [(sequences, copies, 0)]
            sequences += copies
            slots = np.repeat(np.arange(len(sizes)), pattern).tolist()
            for i, g in enumerate(slots):
                filled = []
                for first, n, full in runs:
                    while n:
                        # the last place goes to the longest piece that its sequence has room for
                        length = longest(capacity - full) if i == len(slots) - 1 else of_group(g)
                        if length is None:
                            filled.append((first, n, full))
                            break
                        k = min(n, left[length])
                        put(length, k, 1, first, full)
                        filled.append((first, k, full + length))
                        first, n = first + k, n - k
                runs = filled
            for first, n, full in runs:
                gaps[capacity - full].append((first, n))
    for length in left:
        while left[length]:
            room = min((r for r, runs in gaps.items() if r >= length and runs), default=None)
            if room is None:
                n = -(-left[length] // (capacity // length))
                gaps[capacity].append((sequences, n))
                sequences += n
                room = capacity
            first, n = gaps[room].pop()
            each = min(room // length, left[length])
            k = min(n, left[length] // each)
            if k < n:
                gaps[room].append((first + k, n - k))
            put(length, k * each, each, first, capacity - room)
            gaps[room - each * length].append((first, k))
    return placements


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``.

    Every piece of at most ``capacity`` tokens gets a place of its own; a
    sequence is filled without gaps from 0.  ``pieces`` is read more than once
    and should be a stored table.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    # one row for each placement: a few for each length, never more for more documents
    places = F.broadcast(
        spark.createDataFrame(
            plan, "p_length long, first_rank long, count long, each long, first_sequence long, place long"
        )
    )
    buckets = sum(counts.values()) // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dealt.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    number = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_number", number).join(earlier, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_number"))
    here = (F.col("length") == F.col("p_length")) & F.expr("_rank >= first_rank AND _rank < first_rank + count")
    placed = ranked.join(places, here)
    return placed.select(
        *pieces.columns,
        F.expr("first_sequence + (_rank - first_rank) DIV each").alias("sequence_id"),
        F.expr("place + (_rank - first_rank) % each * length").alias("offset"),
    )


def cut_pieces(docs: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the ids of every whole text and
    ``end_id``, cut into pieces of ``capacity`` tokens, the last maybe shorter.

    A null or empty text is the end id alone; rows without a doc_id are left out.
    """
    shared = shared_tokenizer(docs.sparkSession, folder)
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    schema = "doc_id long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = library_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                # only these texts are held as Python strings
                doc_ids, texts = (column.slice(at, 500).to_pylist() for column in batch.columns)
                rows = [
                    (doc_id, start // step, start // 4, (len(piece := ids[start : start + step])) // 4, piece)
                    for doc_id, text_ids in zip(doc_ids, encoder.encode(texts), strict=True)
                    for ids in (text_ids + end,)
                    for start in range(0, len(ids), step)
                ]
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies: ``(doc_id, piece, start,
    length, ids_crc32, sequence_id, offset)``; see :func:`cut_pieces` and
    :func:`pack_pieces`."""
    pieces = cut_pieces(docs, end_id, folder=folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(written(pieces, "pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences as possible."""
    return pack_documents(read_table(spark, root, "documents", "doc_id", "text"))
