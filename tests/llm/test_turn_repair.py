"""Repair of conversations against a search of all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import turn_repair
from fleetlens.llm.turn_repair import Repair, Turn, cheapest_edits, repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def all_ways(turns: list[Turn]) -> tuple[int, str]:
    """The best of all edits, found turn by turn."""

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                put(best, FOLLOWS[state], cost + 5, edits + "I")
        return best

    def put(best, state, cost, edits):
        best[state] = min(best.get(state, (cost, edits)), (cost, edits))

    best = with_inserts({"": (0, "")})
    for turn in turns:
        after = {}
        extra = 5 if turn.fault == "truncated" else 0
        for state, (cost, edits) in best.items():
            put(after, state, cost + 2, edits + "D")
            if turn.fault in ("", "truncated"):
                put(after, FOLLOWS[state], cost + 1 + extra, edits + "R")
                if turn.role[:1] == FOLLOWS[state] or (state, turn.role[:1]) == ("", "s"):
                    put(after, turn.role[0], cost + extra, edits + "K")
        best = with_inserts(after)
    return min(best[s] for s in ("", "a") if s in best)


def random_turns(rng: random.Random, most: int) -> list[Turn]:
    roles, faults = ["user", "assistant", "system", "tool", ""], ["", "", "", "blank", "duplicate", "truncated"]
    return [Turn(rng.choice(roles), "x", rng.choice(faults)) for _ in range(rng.randint(0, most))]


def test_cheapest_edits_equal_a_search_of_all():
    rng = random.Random(5)
    for _ in range(1500):
        turns = random_turns(rng, 9)
        assert cheapest_edits(turns, "", ("", "a")) == all_ways(turns)


@pytest.mark.parametrize("block", [1, 3])
def test_long_conversations_are_repaired_in_blocks(monkeypatch, block):
    rng = random.Random(6)
    for _ in range(400):
        turns = random_turns(rng, 14)
        results = []
        for size in (block, 100):
            monkeypatch.setattr(turn_repair, "BLOCK_TURNS", size)
            repair = Repair()
            for number, turn in enumerate(turns):
                repair.add(number, turn)
            results.append(repair.result())
        assert results[0] == results[1]
        assert results[0][5:7] == all_ways(turns)


def test_conversations_with_every_fault(spark):
    messages = [
        (1, 0, "system", "Be brief.", "whole"),
        (1, 1, "user", "Hi!", "whole"),
        (1, 2, "assistant", "Hello. \n", "whole"),
        (2, 0, "user", "One?", "repeated, blank and missing turns"),
        (2, 0, "user", "One?", ""),
        (2, 1, "assistant", " \t", ""),
        (2, 5, "assistant", "Yes.", ""),
        (3, None, None, None, "nulls only"),
        (4, 0, "user", "First.", "wrong role and no closing mark"),
        (4, 1, "user", "Second.", ""),
        (4, 2, "user", "cut of", ""),
        (None, 7, "user", "Lost.", "no conversation"),
    ]
    df = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, cost string")
    gone = spark.createDataFrame([(5, 0, "user", "Dropped.", "", True)], "conv_id long, turn long, role string, text string, cost string, gone boolean")
    rows = df.withColumn("gone", F.lit(False)).union(gone)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(rows).collect()}

    def lines(*texts: str) -> str:
        return hashlib.sha256("\n".join(texts).encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", lines("system:Be brief.", "user:Hi!", "assistant:Hello. \n")),
        2: (3, 1, 1, 0, 2, 4, "KDDK", lines("user:One?", "assistant:Yes.")),
        3: (0, 1, 0, 0, 0, 2, "D", lines()),
        4: (0, 0, 0, 1, 2, 3, "KRD", lines("user:First.", "assistant:Second.")),
        5: (0, 0, 0, 0, 0, 0, "", lines()),
        None: (0, 0, 0, 0, 0, 2, "D", lines()),
    }


def test_no_messages_give_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(df).isEmpty()
