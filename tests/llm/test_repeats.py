"""Periodic runs against a search over all periods.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from churnlake.llm import repeats
from churnlake.llm.repeats import collapse_repeats, find_runs, repeat_digest

BIG = (1 << 60) + 1


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs, from one pass over the text for each period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randrange(6)):
        block = rng.choices("abc", k=rng.randrange(1, rng.choice([3, 9, 40])))
        copies = rng.choice([0.5, 2, 4.3, 9])
        words += [block[i % len(block)] for i in range(int(len(block) * copies))]
    return " ".join(words)


@pytest.mark.parametrize("tile", [1, 64, 2048])
def test_runs_equal_a_search_over_all_periods(spark, monkeypatch, tile):
    """Short tiles cut the runs into many fragments."""
    monkeypatch.setattr(repeats, "TILE", tile)
    rng = random.Random(tile)
    texts = {str(i): repetitive(rng) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "document string, text string").repartition(3)
    found: dict[str, list] = {name: [] for name in texts}
    for r in find_runs(docs).collect():
        found[r.document].append((r.start, r.length, r.period))
    assert {name: sorted(runs) for name, runs in found.items()} == {n: all_runs(t.split()) for n, t in texts.items()}


def test_long_runs_take_a_short_time(spark):
    """Work per word grows with the number of octaves only."""
    texts = [("same", "word " * 50_000), ("pair", "one two " * 20_000), ("none", " ".join(map(str, range(20_000))))]
    runs = {(r.document, r.start, r.length, r.period)
            for r in find_runs(spark.createDataFrame(texts, "document string, text string")).collect()}
    assert runs == {("same", 0, 50_000, 1), ("pair", 0, 40_000, 2)}


def test_collapsed_text_keeps_one_copy(spark):
    rows = [(BIG, "x  a b a b a b a b\ty", 1), (None, None, 2), (None, "a a a a a a", 3), (7, "", 4), (7, "p q", 5), (7, "p q", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").selectExpr("*", "'old' AS runs", "9 AS document")
    found = sorted(collapse_repeats(docs).collect(), key=lambda r: r.length)
    assert [(r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in found] == [
        (BIG, "x a b y", [(1, 8, 2)]), (None, "", []), (None, "a", [(0, 6, 1)]), (7, "", []), (7, "p q", []), (7, "p q", [])]
    digest = {r.doc_id: r for r in repeat_digest(docs.filter("doc_id > 0")).collect()}
    assert tuple(digest[BIG])[:6] == (BIG, 1, 1, 8, 2, 4000)
    assert tuple(digest[7])[1:6] == (0, None, None, None, None)
    assert repeat_digest(docs.limit(0)).count() == 0
