"""Which of near-duplicate rows stays, and how tightly sequences are filled, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from fleetlens.llm.ngram_join import distinct_documents, segment_keys
from fleetlens.llm.packing import plan_sequences

WORDS = "amber brook cedar delta ember frost grove haven inlet jade knoll larch".split()


def text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=60))


def test_one_row_of_each_class_stays(spark):
    rows = [
        (1, text(1)), (1, text(1)),  # the same row twice
        (2, text(2)), (3, text(2) + " end"), (None, text(2)),  # near copies, one without id
        (None, text(3)), (None, text(3)), (None, text(4)),  # no ids at all
        (5, None), (6, ""), (7, "Two words"), (8, text(5)),
    ]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, component_id string")
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, text(1)), (2, text(2)), (None, text(3)), (None, text(4)), (5, None), (6, ""), (7, "Two words"), (8, text(5))]
    )


def test_sets_at_the_very_limit_share_keys():
    rng = np.random.default_rng(6)
    for n in (40, 99, 100, 101, 240, 305, 700, 1500):
        for own in (0, n // 9):  # a subset and its superset, then sets of equal size
            shared = []
            for _ in range(40):
                members = rng.permutation(np.unique(rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)))
                a = np.sort(members[:n])
                b = np.sort(members[own : n + own] if own else members[: n * 5 // 4])
                shared.append(len(np.intersect1d(segment_keys(a, 80), segment_keys(b, 80))))
            assert min(shared) >= 1 and np.mean(shared) >= 12


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Number of sequences when each piece, longest first, goes where least room is left."""
    rooms = Counter()
    for length in sorted(lengths, reverse=True):
        room = min((r for r, n in rooms.items() if n and r >= length), default=capacity)
        rooms[room] -= room < capacity
        rooms[room - length] += 1
    return sum(rooms.values())


def test_sequences_are_as_few_as_best_fit_decreasing_needs():
    rng = random.Random(4)
    lengths = [min(512, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(6000)]
    plan = plan_sequences(Counter(lengths), 512)
    used = max(p.first_sequence - (-p.count // p.each) for p in plan)
    assert used <= 1.001 * best_fit_decreasing(lengths, 512)
