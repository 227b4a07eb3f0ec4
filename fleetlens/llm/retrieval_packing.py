"""Packing of related documents into the same training sequence.

Documents are dealt into shards so that those with like words are mostly in the
same one, and every shard gets an inverted index.  The first document of a
sequence looks up its nearest unused neighbours there by BM25, which fill the
rest of the sequence.  The last one is cut where the sequence is full and its
rest begins the next, so that sequences have no gaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, written
from fleetlens.llm.token_ids import byte_letters, tokenizer_text

SEQUENCE_TOKENS = 1024
#: A shard is closed once it holds this many tokens, or as many documents as 16 bits number.
SHARD_TOKENS = 1 << 21
SHARD_DOCUMENTS = 1 << 16
#: Tokens that a document is looked up by: the rarest in the whole corpus.
QUERY_TOKENS = 32
#: The usual BM25 parameters: how soon repeats stop counting, and how much long texts are held back.
K1, B = 1.2, 0.75

#: Words as the vocabulary's tokenizer cuts them.
_WORDS = r"'(?:[smtd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Odd factors permute the 16-bit token ids; the least one of a text is a sample of its words.
_SAMPLES = (40503, 30011, 52967)

Piece = tuple[int, int, int, int, int]


def byte_encoder(tokenizer: str) -> tiktoken.Encoding:
    """The encoder that a byte-level tokenizer file describes; its ids must fit 16 bits."""
    spec = json.loads(tokenizer)
    letters = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {b"".join(map(letters.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def encoded_documents(docs: DataFrame, end_id: int, folder: str | None = None) -> DataFrame:
    """``(doc_id, likeness, length, ids)``: the ids of every whole text and
    ``end_id`` as little-endian unsigned 16-bit integers, and a number that is
    often equal for texts with like words."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(folder, "byte_bpe_50k.json"))
    every = np.arange(1 << 16)
    samples = [(every * factor & 0xFFFF).astype("<u2") for factor in _SAMPLES]
    for sample in samples:
        sample[end_id] = 0xFFFF  # every text has it

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = byte_encoder(shared.value), np.array([end_id])
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [
                    np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end).astype("<u2")
                    for text in part["text"].tolist()
                ]
                lengths = np.array([len(x) for x in ids])
                starts, together = np.cumsum(lengths) - lengths, np.concatenate(ids)
                likeness = np.zeros(len(ids), dtype=np.int64)
                for sample in samples:
                    likeness = likeness << 16 | np.minimum.reduceat(sample[together], starts)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "likeness": likeness,
                    "length": lengths,
                    "ids": [x.tobytes() for x in ids],
                })

    return (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", "text")
        .mapInPandas(encode, "doc_id long, likeness long, length long, ids binary")
    )


def _postings(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token of each document once, ordered by token: the token in the
    upper and the document in the lower 16 bits, and how often it stands there."""
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
    pairs = np.sort(ids.astype(np.uint32) << 16 | owner)
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[starts], np.diff(np.append(starts, len(pairs)))


def rarity(encoded: DataFrame) -> tuple[np.ndarray, float]:
    """How much each token id tells about a document, by the number of
    documents in the whole corpus that have it, and their mean length."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            ids = [np.frombuffer(x, "<u2") for x in batch["ids"]]
            if ids:
                tokens = _postings(np.concatenate(ids), np.array([len(x) for x in ids]))[0] >> 16
                found += np.bincount(tokens, minlength=1 << 16)
        token = np.flatnonzero(found)
        yield pd.DataFrame({"token": token, "n": found[token]})

    total, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # as many rows as the vocabulary has tokens, however large the corpus
    counts = encoded.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    having = np.zeros(1 << 16)
    for row in counts.toLocalIterator():
        having[row.token] = row.n
    return np.log1p((total - having + 0.5) / (having + 0.5)).astype(np.float32), tokens / max(total, 1)


class Index:
    """Inverted index of one shard's documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, rare: np.ndarray, mean: float):
        pairs, times = _postings(ids, lengths)
        self.ids, self.ends, self.rare = ids, np.cumsum(lengths), rare
        token, self.documents = pairs >> 16, (pairs & 0xFFFF).astype(np.int64)
        held_back = K1 * (1 - B + B * lengths / mean)
        self.weights = rare[token] * times * (K1 + 1) / (times + held_back[self.documents])
        self.starts = np.append(0, np.cumsum(np.bincount(token, minlength=1 << 16)))

    def scores(self, document: int) -> np.ndarray:
        """The likeness of every document of the shard to one of them."""
        begin = self.ends[document - 1] if document else 0
        tokens = np.unique(self.ids[begin : self.ends[document]])
        # a token that no other document has finds nothing
        tokens = tokens[self.starts[tokens.astype(np.int64) + 1] - self.starts[tokens] > 1]
        if len(tokens) > QUERY_TOKENS:
            tokens = tokens[np.argpartition(-self.rare[tokens], QUERY_TOKENS)[:QUERY_TOKENS]]
        found = np.zeros(len(self.ends))
        for token in tokens.tolist():
            a, b = self.starts[token], self.starts[token + 1]
            found[self.documents[a:b]] += self.weights[a:b]
        return found


def fill_sequences(index: Index, lengths: np.ndarray, capacity: int) -> list[Piece]:
    """``(document, start, length, sequence, offset)`` for all documents of a shard.

    All sequences are full but the last; its tokens are laid into sequences
    whose lengths are powers of two, which need no padding either."""
    pieces: list[Piece] = []
    unused = np.ones(len(lengths), dtype=bool)
    sizes = lengths.tolist()
    first = sequence = begun = room = 0
    document = None
    near = np.empty(0)
    while True:
        if document is None:
            best = int(near.argmax()) if room else 0
            if not room or near[best] <= 0:
                while first < len(sizes) and not unused[first]:
                    first += 1
                if first == len(sizes):
                    break
                best = first
            document, begun, unused[best] = best, 0, False
            if room:
                near[best] = 0
        if not room:
            room, leader = capacity, document
        taken = min(room, sizes[document] - begun)
        pieces.append((document, begun, taken, sequence, capacity - room))
        begun, room = begun + taken, room - taken
        if room and document == leader:
            near = index.scores(leader) * unused
        if not room:
            sequence += 1
        if begun == sizes[document]:
            document = None
    if not room:
        return pieces
    last = [p for p in pieces if p[3] == sequence]
    return pieces[: -len(last)] + _without_padding(last, capacity - room)


def _without_padding(pieces: list[Piece], length: int) -> list[Piece]:
    """The pieces of one sequence, cut into sequences as long as the powers of two in ``length``."""
    laid = []
    sequence, room = pieces[0][3], 1 << length.bit_length() - 1
    size = room
    for document, start, left, _, _ in pieces:
        while left:
            taken = min(left, room)
            laid.append((document, start, taken, sequence, size - room))
            start, left, room = start + taken, left - taken, room - taken
            if not room:
                length -= size
                sequence, size = sequence + 1, 1 << max(length.bit_length() - 1, 0)
                room = size
    return laid


def pack_related(
    docs: DataFrame, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, folder: str | None = None
) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: where
    each piece of each document of ``docs(doc_id, text)`` lies.

    ``ids`` are the piece's tokens as little-endian unsigned 32-bit integers,
    ``start`` its place in the document and ``doc_tokens`` the document's
    length with ``end_id``.  A null or empty text is the end id alone; rows
    without a doc_id are left out and repeated ones packed each for itself.
    Copies of any number are spread over as many shards as they need.
    """
    encoded = written(encoded_documents(docs, end_id, folder), "encoded")
    rare, mean = rarity(encoded)
    shared = docs.sparkSession.sparkContext.broadcast(rare)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        doc_ids: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def close() -> pd.DataFrame:
            nonlocal number, size
            lengths, ids = np.array([len(x) for x in held]), np.concatenate(held)
            pieces = fill_sequences(Index(ids, lengths, shared.value, mean), lengths, capacity)
            document, start, length, sequence, offset = np.array(pieces).T
            begin = (np.cumsum(lengths) - lengths)[document] + start
            wide = ids.astype("<u4").tobytes()
            packed = pd.DataFrame({
                "doc_id": np.array(doc_ids)[document],
                "start": start,
                "length": length,
                "ids": [wide[a:b] for a, b in zip((4 * begin).tolist(), (4 * (begin + length)).tolist(), strict=True)],
                "doc_tokens": lengths[document],
                "sequence_id": number + sequence,
                "offset": offset,
            })
            number, size = number + int(sequence.max()) + 1, 0
            doc_ids.clear()
            held.clear()
            return packed

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), batch["ids"].tolist(), strict=True):
                doc_ids.append(doc_id)
                held.append(np.frombuffer(ids, "<u2"))
                size += len(held[-1])
                if size >= SHARD_TOKENS or len(held) == SHARD_DOCUMENTS:
                    yield close()
        if held:
            yield close()

    near = encoded.select("likeness", "doc_id", "ids").repartitionByRange("likeness", "doc_id")
    return near.sortWithinPartitions("likeness", "doc_id", "ids").mapInPandas(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def related_documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed with their neighbours, each piece with the checksum of its ids."""
    packed = pack_related(read_table(spark, root, "documents", "doc_id", "text"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
