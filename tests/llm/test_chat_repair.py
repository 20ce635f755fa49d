"""Conversation repair against an exhaustive search.  All chat turns are made up."""

from __future__ import annotations

import heapq
import random
import re

import pytest
from churnlake.llm.chat_repair import BLOCK, Repair, Turn, repair_conversations, repair_summary

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
BIG = (1 << 60) + 1
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Least cost and first audit by searching all edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        following = ALLOWED[last][-1]
        heapq.heappush(heap, (cost + 2, audit + "I", i, following))
        if i == len(turns):
            continue
        turn = turns[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
        if not turn.removed:
            kept, extra = turn.role[:1], turn.fault == "truncated"
            if kept and kept in ALLOWED[last]:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, kept))
            if kept != following:
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, following))


@pytest.mark.parametrize("longest", [4, 9, BLOCK + 1, 3 * BLOCK])
def test_repair_is_cheapest(longest):
    rng = random.Random(longest)
    for _ in range(200):
        turns = [Turn(i, rng.choice(["system", "user", "assistant", "tool", ""]) if rng.random() < .4
                      else ("user", "assistant")[i % 2], f"text {i}",
                      rng.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
                 for i in range(rng.randrange(longest + 1))]
        repair = Repair(1)
        rows = [row for turn in turns for row in repair.add(turn)] + list(repair.finish())
        assert (sum(r[3] for r in rows), "".join(r[2] for r in rows)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[4][0] for r in rows if r[2] != "D"))
        assert [r[6] for r in rows if r[2] != "I"] == [t.turn for t in turns]


def test_sound_turns_leave_memory():
    repair = Repair(1)
    for i in range(40 * BLOCK):
        list(repair.add(Turn(i, ("user", "assistant")[i % 2], f"text {i}.", None)))
        assert len(repair.open) <= BLOCK


def test_faults_and_edits_of_odd_rows(spark):
    rows = [(BIG, 0, "system", "Be brief."), (BIG, 1, "user", "Hello."), (BIG, 2, "assistant", "Hi"),
            (None, 0, "user", "No number?"), (1, None, None, "first."), (1, 3, "user", " \t"), (1, 5, "user", None),
            (1, 6, "user", "same."), (1, 6, "user", "same."), (1, 7, "assistant", "done!\n")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS copy", "0 AS place", "'y' AS fault")
    listed = spark.createDataFrame([(BIG,), (None,), (1,), (2,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:8] for r in repair_summary(turns, listed).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {BIG: (0, 0, 0, 1, 0, 1, "KKK"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 0, 0, 0, 0, 0, ""),
                     1: (1, 2, 1, 0, 4, 12, "DDDKDK")}
    edits = repair_conversations(turns).filter(f"conv_id = {BIG}").orderBy("place").collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in edits] == [
        ("K", "system", "Be brief.", None), ("K", "user", "Hello.", None), ("K", "assistant", "Hi", "truncated")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).count() == repair_summary(empty, empty).count() == 0
