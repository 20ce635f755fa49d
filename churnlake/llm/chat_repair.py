"""Repair the structure of conversations and keep an audit of every edit.

A sound conversation is empty or has an optional system turn followed by pairs
of a user and an assistant turn.  The turns are aligned to each such string of
roles that could be the nearest, with the Wagner-Fischer table of edit costs.
The cheapest alignment so far bounds the next: only lengths, and only a band of
each table, that could still be as cheap are computed (Ukkonen's cut-off).
Among equally cheap alignments the audits, traced back through the tables, decide.

Long conversations are aligned in blocks.  After a block one alignment stays for
each role that the next turn may need; edits on which these agree are final
and leave the task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that decides between equal costs
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# The last role of an alignment tells what may follow: "" (nothing yet), s, u or
# a.  From any of these the others are at most one deletion and one insertion away.
COMPLETE, APART = ("", "a"), DELETE_COST + INSERT_COST
BLOCK = 16
SPACE = " \t\n\v\f\r"
EDITS_PER_BATCH = 2_000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None

    @property
    def removed(self) -> bool:
        """Whether the turn must be deleted."""
        return self.fault in ("blank", "duplicate")


def targets(last: str, size: int) -> list[str]:
    """The strings of ``size`` roles that may follow the role ``last``."""
    pairs = "ua" * (size // 2 + 1)
    if last == "u":
        return [pairs[1:size + 1]]
    return [pairs[:size], "s" + pairs[:size - 1]] if last == "" and size else [pairs[:size]]


def drift(places: int) -> int:
    """The least cost of a target that is so much longer than the turns."""
    return INSERT_COST * places if places > 0 else -DELETE_COST * places


def align(turns: list[Turn], target: str, bound: float) -> tuple[float, str]:
    """The least cost of turning the turns into the target roles and the first
    in order of the audits that reach it; (inf, "") if it exceeds the bound."""
    removed = sum(t.removed for t in turns)
    size, free = len(target), len(turns) - removed
    spare = min(bound, DELETE_COST * free + INSERT_COST * size + DELETE_COST * removed) \
        - DELETE_COST * removed - drift(size - free)
    if spare < 0:
        return inf, ""
    # Each step off the band between both diagonals costs one edit to leave and one to return.
    wide = int(spare // (DELETE_COST + INSERT_COST))
    low, high = min(0, size - free) - wide, max(0, size - free) + wide
    costs: list[dict[int, tuple[float, str]]] = [{} for _ in range(len(turns) + 1)]
    costs[-1][size] = 0, ""
    for i in range(len(turns), -1, -1):
        here, below = costs[i], costs[i + 1] if i < len(turns) else {}
        for j in range(min(size, free + high), max(0, free + low) - 1, -1):
            best = here.get(j, (inf, ""))
            if j in below:
                best = min(best, (below[j][0] + DELETE_COST, DELETE))
            if j < size and target[j] in ROLES and j + 1 in here:
                best = min(best, (here[j + 1][0] + INSERT_COST, INSERT))
            if j + 1 in below and not turns[i].removed:
                cost = below[j + 1][0] + TRUNCATED_COST * (turns[i].fault == "truncated")
                if turns[i].role[:1] == target[j]:
                    best = min(best, (cost, KEEP))
                elif target[j] in ROLES:
                    best = min(best, (cost + REROLE_COST, REROLE))
            if best[0] < inf:
                here[j] = best
        if i:
            free -= not turns[i - 1].removed
    if 0 not in costs[0] or costs[0][0][0] > bound:
        return inf, ""
    audit, i, j = [], 0, 0
    while i < len(turns) or j < size:
        edit = costs[i][j][1]
        audit.append(edit)
        i, j = i + (edit != INSERT), j + (edit != DELETE)
    return costs[0][0][0], "".join(audit)


def extend(paths: dict[str, tuple[float, str]], turns: list[Turn], complete: bool) -> dict[str, tuple[float, str]]:
    """Align more turns behind each path, a cost and an audit by last role.

    The best path to each last role is kept while it can still win; if the
    conversation is complete, only roles that may end it count."""
    best: dict[str, tuple[float, str]] = {}
    removed = sum(t.removed for t in turns)
    free, apart = len(turns) - removed, 0 if complete else APART
    start = min(cost for cost, _ in paths.values()) + DELETE_COST * removed
    for step in count():
        bound = min((cost for cost, _ in best.values()), default=inf) + apart
        if start + min(drift(step), drift(-step)) > bound:
            return {last: path for last, path in best.items() if path[0] <= bound}
        for size in sorted({free + step, max(0, free - step)}):
            for last, (cost, audit) in paths.items():
                for target in targets(last, size):
                    end = (last + target)[-1:]
                    if complete and end not in COMPLETE:
                        continue
                    incumbent = best.get(end, (inf, ""))
                    bound = min((c for c, _ in best.values()), default=inf) + apart
                    more, edits = align(turns, target, min(bound, incumbent[0]) - cost)
                    if more < inf:
                        best[end] = min(incumbent, (cost + more, audit + edits))


class Repair:
    """Edits of one conversation whose turns arrive in order."""

    def __init__(self, conversation: int | None):
        self.conversation, self.place, self.last = conversation, 0, ""
        self.paths: dict[str, tuple[float, str]] = {"": (0, "")}
        self.open: list[Turn] = []     # turns whose edits are not final
        self.waiting: list[Turn] = []  # turns that are not aligned yet

    def add(self, turn: Turn) -> Iterator[tuple]:
        if len(self.waiting) == BLOCK:
            yield from self._align(complete=False)
        self.waiting.append(turn)

    def finish(self) -> Iterator[tuple]:
        yield from self._align(complete=True)

    def _align(self, complete: bool) -> Iterator[tuple]:
        self.paths = extend(self.paths, self.waiting, complete)
        self.open.extend(self.waiting)
        self.waiting = []
        if complete:
            self.paths = dict([min(self.paths.items(), key=lambda path: path[1])])
        audits = [audit for _, audit in self.paths.values()]
        first, final = min(audits), max(audits)
        agreed = next((i for i, (a, b) in enumerate(zip(first, final)) if a != b), len(first))
        self.paths = {last: (cost, audit[agreed:]) for last, (cost, audit) in self.paths.items()}
        used = 0
        for edit in first[:agreed]:
            yield self._edited(edit, None if edit == INSERT else self.open[used])
            used += edit != INSERT
        del self.open[:used]

    def _edited(self, edit: str, turn: Turn | None) -> tuple:
        """One row of the result."""
        cost = {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        role, text = (turn.role, turn.text) if turn else ("", "")
        if edit in (INSERT, REROLE):
            role = ROLES["a" if self.last == "u" else "u"]
        if edit != DELETE:
            self.last = role[:1]
            cost += TRUNCATED_COST * (turn is not None and turn.fault == "truncated")
        self.place += 1
        return (self.conversation, self.place - 1, edit, cost, role, text,
                turn and turn.turn, turn and turn.role, turn and turn.fault)


EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                   ("role", pa.string()), ("text", pa.string()), ("turn", pa.int64()),
                   ("old_role", pa.string()), ("fault", pa.string())])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == EDITS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation sound roles.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  One
    row per edit: conv_id, place (from 0), edit (D, I, K, R: delete, insert, keep,
    change the role), its cost, the role and text after it, and the turn, old_role
    and fault of the row that was there.  A conversation's rows follow each other
    in one partition, in order.

    Faults, the first that holds: ``blank``, ``duplicate`` (role and text came
    before), ``truncated`` (no full stop, exclamation or question mark at the end).
    The first two are always deleted.  Turns are ordered by number, nulls first,
    equal ones by role and text.  Null role and text count as empty; rows with a
    null conv_id are one conversation.  An empty table gives no rows."""
    order = ["turn", "role", "text"]
    # Dealt by conversation once: equal turns are then found without a shuffle of their own.
    dealt = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]) \
        .repartition("conv_id") \
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    judged = dealt.withColumn("fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
                              .when(~end.isin(".", "!", "?"), "truncated")) \
        .drop("copy").sortWithinPartitions("conv_id", *order)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for conversation, *turn in zip(*[batch.column(c).to_pylist() for c in
                                             ("conv_id", "turn", "role", "text", "fault")]):
                if current is None or conversation != current.conversation:
                    if current:
                        yield from current.finish()
                    current = Repair(conversation)
                yield from current.add(Turn(*turn))
        if current:
            yield from current.finish()

    return judged.mapInArrow(
        lambda batches: in_batches(edits(batches), EDITS),
        "conv_id long, place long, edit string, cost long, role string, text string, "
        "turn long, old_role string, fault string")


SUMMARY = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Summary:
    """Faults, costs and digest of one conversation whose edits arrive in order."""

    def __init__(self, conversation: int | None):
        self.conversation, self.cost, self.illegal = conversation, 0, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.numbers, self.first, self.latest = 0, None, None
        self.role: str | None = None
        self.audit: list[str] = []
        self.repaired, self.joint = hashlib.sha256(), b""

    def add(self, edit: str, cost: int, role: str, text: str, turn: int | None, old_role: str | None,
            fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != DELETE:
            self.repaired.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role + old_role[:1] not in ("su", "ua", "au")
        self.role = old_role[:1]
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.numbers, self.latest = self.numbers + 1, turn

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.repaired.hexdigest())


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edit cost, audit and a digest of the repaired text for each conv_id
    of ``conversations``; one without any turns has zeros and an empty audit.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other."""
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for conversation, *edit in zip(*[batch.column(c).to_pylist() for c in (
                    "conv_id", "edit", "cost", "role", "text", "turn", "old_role", "fault")]):
                if current is None or conversation != current.conversation:
                    if current:
                        yield current.row()
                    current = Summary(conversation)
                current.add(*edit)
        if current:
            yield current.row()

    found = repair_conversations(turns).mapInArrow(
        lambda batches: in_batches(summaries(batches), SUMMARY),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")
    listed = conversations.select(F.col("conv_id").cast("long").alias("_listed")).distinct()
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in
               ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return listed.join(found, F.col("_listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_listed").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
