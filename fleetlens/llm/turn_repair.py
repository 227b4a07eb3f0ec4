"""Repair of damaged conversations at least cost.

A repaired conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing.  Turns can be kept, given the other role,
deleted or inserted, each at a cost.  The ways through a conversation form a
lattice of (turns consumed, last role), in which one search goes forward from
the start and one backward from the end until they meet.

Spark brings every conversation's turns together in order and finds repeated
ones; a task takes them in blocks, so that a conversation of any length needs
memory for one block and its edits only.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns searched together.
BLOCK_TURNS = 256
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Last role so far: none, system, user or assistant.  A retyped or inserted turn
#: can only take the role that comes next.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
#: States in which a conversation can end.
_COMPLETE = ("", "a")

_SPACES = " \t\n\x0b\f\r"

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # "", "blank", "duplicate" or "truncated"

    @property
    def initial(self) -> str:
        return self.role[:1] or "-"


Node = tuple[int, str]
Labels = dict[Node, tuple[int, str]]


def _fits(state: str, initial: str) -> bool:
    """Whether a turn of that role may stand as it is after ``state``."""
    return initial == _NEXT[state] or initial == "s" and not state


def _onward(turns: list[Turn], node: Node, closing: bool) -> Iterator[tuple[Node, str, int]]:
    """The edits possible at ``node``: where they lead, their initial, their cost."""
    at, state = node
    if at < len(turns):
        turn = turns[at]
        yield (at + 1, state), "D", DELETE
        if turn.fault not in ("blank", "duplicate"):
            extra = TRUNCATED if turn.fault else 0
            yield (at + 1, _NEXT[state]), "R", RETYPE + extra
            if _fits(state, turn.initial):
                yield (at + 1, turn.initial), "K", extra
    if at < len(turns) or closing:
        yield (at, _NEXT[state]), "I", INSERT


def _backward(turns: list[Turn], node: Node, closing: bool) -> Iterator[tuple[Node, str, int]]:
    """The edits that lead to ``node``: where they come from, their initial, their cost."""
    at, state = node
    before = [s for s in _NEXT if _NEXT[s] == state]
    if at:
        turn = turns[at - 1]
        yield (at - 1, state), "D", DELETE
        if turn.fault not in ("blank", "duplicate"):
            extra = TRUNCATED if turn.fault else 0
            for s in before:
                yield (at - 1, s), "R", RETYPE + extra
            if turn.initial == state:
                for s in before or [""]:
                    yield (at - 1, s), "K", extra
    if at < len(turns) or closing:
        for s in before:
            yield (at, s), "I", INSERT


def cheapest_edits(turns: list[Turn], begin: str, ends: tuple[str, ...], closing: bool = True) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from the state
    ``begin`` through all turns to one of ``ends``; of equally cheap ones the
    least in ASCII order.  Turns are inserted after the last one only if
    ``closing``.  ``None`` if there is no way.
    """
    last = len(turns)
    # a node's label is final when it leaves its heap: free edits only lead to nodes with more turns done
    ahead: Labels = {(0, begin): (0, "")}
    back: Labels = {(last, end): (0, "") for end in ends}
    fronts = [[(0, 0, begin)], [(0, 0, end) for end in ends]]
    settled: list[set[Node]] = [set(), set()]
    best = None
    while all(fronts):
        if best is not None and fronts[0][0][0] + fronts[1][0][0] > best:
            break
        side = 0 if fronts[0][0] <= fronts[1][0] else 1
        labels, others = (ahead, back) if side == 0 else (back, ahead)
        cost, done, state = heapq.heappop(fronts[side])
        node = (done if side == 0 else last - done, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        edits = labels[node][1]
        for to, edit, more in (_backward if side else _onward)(turns, node, closing):
            label = (cost + more, edit + edits if side else edits + edit)
            if to not in labels or label < labels[to]:
                if to not in labels or label[0] < labels[to][0]:
                    heapq.heappush(fronts[side], (label[0], last - to[0] if side else to[0], to[1]))
                labels[to] = label
            if to in others and (best is None or label[0] + others[to][0] < best):
                best = label[0] + others[to][0]
        if node in others and (best is None or cost + others[node][0] < best):
            best = cost + others[node][0]
    # every cheapest way crosses a node that both searches have labelled
    crossings = ahead.keys() & back.keys()
    return min(((ahead[n][0] + back[n][0], ahead[n][1] + back[n][1]) for n in crossings), default=None)


class Draft:
    """A conversation repaired so far, in one of the states it can be in."""

    def __init__(self) -> None:
        self.cost, self.rank, self.edits, self.digest, self.empty = 0, 0, (), hashlib.sha256(), True

    def extended(self, turns: list[Turn], begin: str, cost: int, edits: str) -> Draft:
        """This draft with more turns, edited as ``edits`` says."""
        new = Draft()
        # earlier edits are shared between drafts
        new.cost, new.edits = self.cost + cost, (self.edits, edits)
        new.digest, new.empty = self.digest.copy(), self.empty
        state, rest = begin, iter(turns)
        for edit in edits:
            turn = next(rest) if edit != "I" else Turn("", "", "")
            if edit == "D":
                continue
            role = turn.role if edit == "K" else _NAMES[_NEXT[state]]
            state = role[0]
            line = f"{role}:{turn.text}" if new.empty else f"\n{role}:{turn.text}"
            new.digest.update(line.encode())
            new.empty = False
        return new

    def audit(self) -> str:
        parts, rest = [], self.edits
        while rest:
            rest, part = rest
            parts.append(part)
        return "".join(reversed(parts))


class Repair:
    """Takes one conversation's turns in order and repairs it."""

    def __init__(self) -> None:
        self.drafts = {"": Draft()}
        self.held: list[Turn] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.before: str | None = None
        self.first: int | None = None
        self.last: int | None = None

    def add(self, number: int | None, turn: Turn) -> None:
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.turns += 1
        if turn.fault:
            self.faults[turn.fault] += 1
        self.illegal += self.before is not None and self.before + turn.initial not in _LEGAL
        self.before = turn.initial
        if len(self.held) == BLOCK_TURNS:
            self.drafts = self._continued(tuple((s,) for s in _NEXT), closing=False)
            self.held = []
        self.held.append(turn)

    def _continued(self, ends: tuple[tuple[str, ...], ...], closing: bool) -> dict[str, Draft]:
        """The best draft for each of ``ends`` after the turns held."""
        chosen = []
        for end in ends:
            ways = [
                (draft.cost + way[0], draft.rank, way[1], begin)
                for begin, draft in self.drafts.items()
                if (way := cheapest_edits(self.held, begin, end, closing))
            ]
            if ways:
                chosen.append((min(ways), end[0]))
        # drafts are ranked by their edits as text; none begins with another, as each ends with the same turn
        chosen.sort(key=lambda c: c[0][1:3])
        drafts = {}
        for rank, ((cost, _, edits, begin), end) in enumerate(chosen):
            before = self.drafts[begin]
            drafts[end] = before.extended(self.held, begin, cost - before.cost, edits)
            drafts[end].rank = rank
        return drafts

    def result(self) -> tuple:
        (done,) = self._continued((_COMPLETE,), closing=True).values()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, done.cost, done.audit(), done.digest.hexdigest()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    current, repair, rows = None, None, []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        rows.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for part in batches:
        for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if repair is None or conv_id != current:
                if repair is not None:
                    rows.append((current, *repair.result()))
                current, repair = conv_id, Repair()
            if fault is not None:
                repair.add(turn, Turn(role, text, fault))
        if len(rows) >= 1000:
            yield batch()
    if repair is not None:
        rows.append((current, *repair.result()))
    yield batch()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``messages(conv_id, turn, role,
    text)``, and the cheapest edits that mend it.

    Turns are taken by ``turn``, null first, then by role and text.  ``gaps``
    counts missing turn numbers and ``illegal`` neighbours whose roles may not
    follow each other.  A turn counts once, as ``blank``, ``duplicate`` (role
    and text were seen earlier) or ``truncated`` (no closing mark).  ``audit``
    has the initials of the edits: keep, delete, insert or retype.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``
    lines.  A null role or text counts as one space.  A row with ``gone`` true,
    if there is such a column, only says that its conversation exists; without
    other rows it has nothing wrong and no edits.  Rows without conv_id form one
    conversation.
    """
    gone = F.coalesce("gone", F.lit(False)) if "gone" in messages.columns else F.lit(False)
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"), gone.alias("gone"))
    # one shuffle: rows that lie together by conversation also do by conversation and text
    dealt = rows.repartition("conv_id").withColumn("said", F.md5(F.concat_ws(":", "role", "text")))
    same = Window.partitionBy("conv_id", "gone", "role", "said").orderBy("turn")
    dealt = dealt.withColumn("time", F.row_number().over(same))
    end = F.right(F.rtrim(F.col("text"), F.lit(_SPACES)), F.lit(1))
    fault = (
        F.when(F.col("gone"), F.lit(None))
        .when(end == "", "blank")
        .when(F.col("time") > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    ordered = dealt.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "time")
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repaired, RESULT)
