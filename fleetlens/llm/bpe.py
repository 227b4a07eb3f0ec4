"""Byte-pair encoding and decoding with segment trees over pair ranks.

Each word keeps a segment tree whose leaves hold the merge rank of every
adjacent pair of symbols, ties going to the left.  The root names the next
merge; a merge changes three leaves, and each change climbs the tree once.
Words of like length are worked on together, one numpy row per word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import read_table
from fleetlens.llm.token_ids import TextEncoder, _encoders, byte_letters, shared_tokenizer

_NONE = np.iinfo(np.int64).max


class SegmentTreeBpe:
    """Word-level byte-pair encoder read from a tokenizer file."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.width = max(self.tokens) + 1
        self.inner, self.final = np.full((2, 0x200), -1, dtype=np.int64)
        for letter in byte_letters():
            self.inner[ord(letter)], self.final[ord(letter)] = vocab[letter], vocab[letter + suffix]
        left, right, joined = (
            np.array(x, dtype=np.int64)
            for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]), strict=True)
        )
        pairs = left * self.width + right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.joined = pairs[order], order, joined

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or the largest integer for pairs that do not merge."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, given in the vocabulary's letters."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        levels = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for level in np.unique(levels):
            rows = np.flatnonzero(levels == level)
            step = max(1, (1 << 21) >> level)
            for part in np.array_split(rows, -(-len(rows) // step)):
                ids = self._merge([words[i] for i in part], sizes[part], int(level))
                for i, found in zip(part, ids, strict=True):
                    out[i] = found
        return out

    def _merge(self, words: list[str], sizes: np.ndarray, level: int) -> list[bytes]:
        n, leaves = len(words), 1 << level
        place = np.arange(leaves)
        # one spare column at the end is the neighbour of the last symbol, and of the first from the left
        symbols = np.full((n, leaves + 1), -1, dtype=np.int64)
        inside = place < sizes[:, None]
        symbols[:, :leaves][inside] = self.inner[np.frombuffer("".join(words).encode("utf-16-le"), dtype="<u2")]
        last = np.array([ord(w[-1]) for w in words])
        symbols[np.arange(n), sizes - 1] = self.final[last]
        after = np.tile(np.append(place + 1, leaves), (n, 1))
        before = np.tile(np.append(place - 1, leaves), (n, 1))
        before[:, 0] = leaves
        tree = np.full((n, 2 * leaves), _NONE, dtype=np.int64)
        rank = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, leaves:] = np.where(rank < _NONE, (rank << level) | place, _NONE)
        for node in range(level - 1, -1, -1):
            a, b = 1 << node, 2 << node
            tree[:, a:b] = np.minimum(tree[:, 2 * a : 2 * b : 2], tree[:, 2 * a + 1 : 2 * b : 2])

        def put(row: np.ndarray, at: np.ndarray) -> None:
            """Set the leaf of the pair that begins at ``at`` and climb to the root."""
            real = at < leaves
            row, at = row[real], at[real]
            rank = self.rank(symbols[row, at], symbols[row, after[row, at]])
            node = at + leaves
            tree[row, node] = np.where(rank < _NONE, (rank << level) | at, _NONE)
            for _ in range(level):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            best = tree[row, 1]
            at = best & (leaves - 1)
            gone = after[row, at]
            symbols[row, at] = self.joined[best >> level]
            symbols[row, gone] = -1
            beyond = after[row, gone]
            after[row, at] = beyond
            before[row, beyond] = at
            before[row, leaves] = leaves
            put(row, gone)
            put(row, at)
            put(row, before[row, at])
            row = row[tree[row, 1] < _NONE]
        kept = symbols[:, :leaves] >= 0
        ids = symbols[:, :leaves][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def segment_tree_encoder(tokenizer: str) -> tuple[TextEncoder, SegmentTreeBpe]:
    """The worker's encoder whose words are merged here, and its merger."""
    key = ("segment tree", hash(tokenizer))
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer, SegmentTreeBpe(tokenizer).merge_words)
    return _encoders[key], _encoders[key].encode_words.__self__


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: the ids of every whole text as little-endian
    unsigned 32-bit integers, and the text that they decode to.

    Null and empty texts give no ids and an empty text.  Rows are independent:
    repeated rows give repeated results, other columns are ignored.
    """
    shared = shared_tokenizer(docs.sparkSession, folder)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, bpe = segment_tree_encoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = encoder.encode(part["text"].tolist())
                decoded = [bpe.decode(np.frombuffer(x, dtype="<u4")) for x in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": decoded})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of token ids and digests of the ids and of the decoded text."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return encode_texts(docs).selectExpr(
        "doc_id",
        "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256",
    )
