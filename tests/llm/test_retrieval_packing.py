"""Packing by likeness against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import retrieval_packing
from fleetlens.llm.retrieval_packing import Index, fill_sequences, pack_related

ODD = [None, "", " \n\t  x", "Ünï©ode\xa0 ΑΣ'S <|endoftext|> 12,5  \n\n end ", "\x1cab\x1d c\x85d", "a" * 3000, "don't we'll 's"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    return ODD + [" ".join(rng.choices("amber brook cedar delta ember frost".split(), k=rng.randint(1, 400))) for _ in range(60)] * 2


@pytest.mark.parametrize("shard_tokens", [1 << 21, 4000])
def test_every_token_lies_in_one_piece_and_none_is_padding(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", shard_tokens)
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())] + [(None, "no id", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in pack_related(docs, capacity=256).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append(r)
    assert len(pieces) == len(texts())
    for doc_id, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [i for r in found for i in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) // 4 for r in found)
    for laid in filled.values():
        end = 0
        for r in sorted(laid, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256 and end & (end - 1) == 0


def test_sequences_hold_the_nearest_neighbours():
    # tokens 1-9 and 11-19 belong to two subjects, which take turns
    rng = np.random.default_rng(1)
    lengths = np.full(40, 10)
    ids = np.concatenate([rng.integers(1, 10, 10) + 10 * (i % 2) for i in range(40)]).astype("<u2")
    index = Index(ids, lengths, np.ones(1 << 16, dtype=np.float32), 10.0)
    mixed = sum(
        len({document % 2 for document, *_, sequence, _ in pieces if sequence == s}) > 1
        for pieces in [fill_sequences(index, lengths, 50)]
        for s in range(8)
    )
    assert mixed == 0


def test_likeness_is_bm25():
    ids, lengths = np.array([1, 1, 2, 3, 1, 4, 5, 5], dtype="<u2"), np.array([4, 2, 2])
    rare = np.zeros(1 << 16, dtype=np.float32)
    rare[1], mean = 0.5, 8 / 3
    # only token 1 is in two documents: once in the second, which has two tokens
    expected = 0.5 * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / mean))
    scores = Index(ids, lengths, rare, mean).scores(0)
    assert scores[1] == pytest.approx(expected, rel=1e-6) and scores[2] == 0


def test_no_documents_give_no_pieces(spark):
    assert pack_related(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
