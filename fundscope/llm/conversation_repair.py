"""Repairing the structure of conversations with the fewest edits, at any length.

A well-formed conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Turns are kept, given another role or deleted, and empty
turns are inserted, so that the edits cost least.

The search is a Viterbi pass over a conversation's turns. Its states are what the repaired
conversation ends with so far, and each state keeps one survivor: its cheapest edits. The
survivors' edits form a tree of backpointers in which a node counts its children. Branches that no
survivor uses are dropped, and once all survivors descend from one node, the edits up to it are
final and leave memory. So a conversation streams through, and only its unresolved end is held.

Equally cheap edits are told apart by their letters, the least in ASCII order first. That compares
the tied survivors' whole unresolved edits. All of them end with an edit of the same turn, so none
is the beginning of another, and their order stays as it is whatever follows: it is kept as a rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn, by the state before it and the turn's initial.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
ORDERLY_PAIRS = {"su", "ua", "au"}

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# From any state, what another can still do costs at most this much more: one turn deleted, one inserted.
MOST_APART = DELETE + INSERT

SPACE = " \t\n\v\f\r"
OUT_ROWS, OUT_CHARS = 5000, 4 << 20  # rows and characters of one batch of edits, about


def _following(state: int) -> int:
    """The state after the one turn, of a user or an assistant, that may come next."""
    return ASSISTANT if state == USER else USER


def _with_inserts(state: int) -> list[tuple[str, int]]:
    """Up to two inserted turns, and the state that they lead to."""
    once = _following(state)
    return [("", state), ("I", once), ("II", _following(once))]


@lru_cache(maxsize=None)
def _step(survivors: tuple, initial: str, fault: str | None) -> tuple[tuple, int, tuple]:
    """The survivors after one more turn.

    ``survivors`` are ``(state, cost, rank)``, with costs relative to the least. Returns the new
    ones, what is added to all costs, and for each new one the survivor it comes from with the
    letters of its edits. There are few different arguments, so results are remembered.
    """
    best: dict[int, tuple] = {}
    for number, (state, cost, rank) in enumerate(survivors):
        for inserted, at in _with_inserts(state):
            spent = cost + INSERT * len(inserted)
            ways = [(spent + DELETE, "D", at)]
            if fault not in ("blank", "duplicate"):
                spent += TRUNCATED * (fault == "truncated")
                ways.append((spent + REROLE, "R", _following(at)))
                if (at, initial) in NEXT:
                    ways.append((spent, "K", NEXT[at, initial]))
            for total, edit, to in ways:
                way = (total, rank, inserted + edit, number)
                best[to] = min(best.get(to, way), way)
    least = min(way[0] for way in best.values())
    kept = {to: way for to, way in sorted(best.items()) if way[0] - least <= MOST_APART}
    order = sorted(way[1:3] for way in kept.values())
    new = tuple((to, way[0] - least, order.index(way[1:3])) for to, way in kept.items())
    return new, least, tuple((way[3], way[2]) for way in kept.values())


class _Node:
    """The edits of one turn, after those of its parent."""

    __slots__ = ("parent", "children", "edits", "turn")

    def __init__(self, parent: _Node | None = None, edits: str = "", turn: tuple | None = None):
        self.parent, self.children, self.edits, self.turn = parent, [], edits, turn
        if parent is not None:
            parent.children.append(self)


class Repair:
    """The repair of one conversation, turn by turn.

    ``add`` takes the next turn as a tuple whose second field is the role, and yields the edits that
    have become final; ``finish`` yields the rest. An edit is ``(letter, turn, role)``: kept (K),
    given another role (R), deleted (D, role None) or inserted (I, turn None).
    """

    def __init__(self):
        self.survivors = ((START, 0, 0),)
        self.root = _Node()
        self.leaves = [self.root]
        self.state = START  # after the final edits

    def add(self, turn: tuple, fault: str | None) -> Iterator[tuple[str, tuple | None, str | None]]:
        self.survivors, _, ways = _step(self.survivors, turn[1][:1], fault)
        leaves = [_Node(self.leaves[number], edits, turn) for number, edits in ways]
        for leaf in self.leaves:
            while not leaf.children and leaf.parent is not None:
                leaf.parent.children.remove(leaf)
                leaf = leaf.parent
        self.leaves = leaves
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield from self._final(self.root.edits, self.root.turn)

    def finish(self) -> Iterator[tuple[str, tuple | None, str | None]]:
        ends = [
            (cost + INSERT * len(inserted), rank, inserted, number)
            for number, (state, cost, rank) in enumerate(self.survivors)
            for inserted, at in _with_inserts(state)
            if at in COMPLETE
        ]
        *_, inserted, number = min(ends)
        node, path = self.leaves[number], []
        while node is not self.root:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield from self._final(node.edits, node.turn)
        yield from self._final(inserted, None)

    def _final(self, edits: str, turn: tuple | None) -> Iterator[tuple[str, tuple | None, str | None]]:
        for edit in edits:
            if edit == "D":
                yield edit, turn, None
            elif edit == "K":
                self.state = NEXT[self.state, turn[1][:1]]
                yield edit, turn, turn[1]
            else:
                self.state = _following(self.state)
                yield edit, None if edit == "I" else turn, ROLES[self.state]


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate (repeats an earlier one) or truncated."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


EDIT_COLUMNS = "turn bigint, was string, role string, text string, fault string, edit string, cost bigint"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``).

    One row for each turn and each inserted one, in order within the conversation: ``conv_id``,
    ``turn`` (null if inserted), ``was`` (its role before), ``role`` (afterwards; null if deleted),
    ``text``, ``fault``, ``edit`` (K, R, D or I) and ``cost``. The rows of a conversation follow each
    other in one partition.

    Turns are taken by number, nulls first, then by role and text. A null role or text counts as one
    space; a null ``conv_id`` is a conversation like any other. Repeated rows are duplicates, and
    other columns are left out.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    # One shuffle: the window already brings a conversation together, and spills what memory can't hold.
    said = Window.partitionBy("conv_id").orderBy("role", "text", F.asc_nulls_first("turn"))
    repeated = (F.lag("role").over(said) == F.col("role")) & (F.lag("text").over(said) == F.col("text"))
    rows = rows.withColumn("repeated", F.coalesce(repeated, F.lit(False)))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(EDIT_COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars, repair, current = [], 0, None, None

        def note(edits) -> None:
            nonlocal chars
            for letter, turn, role in edits:
                number, was, text, fault = turn or (None, None, "", None)
                cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
                cost += TRUNCATED * (fault == "truncated" and letter != "D")
                out.append((current, number, was, role, text, fault, letter, cost))
                chars += len(text)

        for rows in batches:
            for conversation, number, role, text, again in zip(*(c.to_pylist() for c in rows.columns)):
                if repair is None or conversation != current:
                    if repair is not None:
                        note(repair.finish())
                    repair, current = Repair(), conversation
                fault = fault_of(text, again)
                note(repair.add((number, role, text, fault), fault))
                if len(out) >= OUT_ROWS or chars >= OUT_CHARS:
                    yield _batch(out, arrow)
                    out, chars = [], 0
        if repair is not None:
            note(repair.finish())
        yield _batch(out, arrow)

    return rows.mapInArrow(edit, schema)


REPORT_COLUMNS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


class _Tally:
    """What is reported of one conversation, added up edit by edit."""

    def __init__(self):
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before: str | None = None
        self.audit: list[str] = []
        self.text, self.between = hashlib.sha256(), ""

    def add(self, turn, was, role, text, fault, edit, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if self.before is not None and self.before[:1] + was[:1] not in ORDERLY_PAIRS:
                self.illegal += 1
            self.before = was
        if edit != "D":
            self.text.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose rows it reads in their order.

    ``gaps`` is how many turn numbers are missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count the faults; ``illegal`` counts neighbours whose roles don't
    follow each other; ``cost`` sums up the edits and ``audit`` has their letters. ``repaired_sha256``
    is the digest of the repaired turns as lines ``role:text``.
    """
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(REPORT_COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, current = None, None
        for rows in batches:
            done = []
            for conversation, *edit in zip(*(c.to_pylist() for c in rows.columns)):
                if tally is None or conversation != current:
                    if tally is not None:
                        done.append((current, *tally.row()))
                    tally, current = _Tally(), conversation
                tally.add(*edit)
            yield _batch(done, arrow)
        if tally is not None:
            yield _batch([(current, *tally.row())], arrow)

    return edits.mapInArrow(report, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
