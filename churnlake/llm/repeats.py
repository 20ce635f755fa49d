"""Find stretches of a text that repeat periodically, and collapse them.

A run is a stretch of words that equal the words one period further on, with
several copies of the period.  Periods are searched one octave at a time, from m
to 2m - 1 words: every run of such a period contains, among its first m words, a
multiple of m whose next 2m words come again one period later.  Only tiles
around such boundaries are searched: they are cut out with an overlap, dealt
over the cluster, and solved apart with Z-functions to both sides of the
boundary.  The fragments of a run from different tiles meet again in a shuffle
by document and period, where overlapping ones are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.llm.common import WORD, in_steps, written

TEXTS_PER_PASS, TILES_PER_STEP, WORDS_PER_BATCH = 256, 64, 200_000
TILE = 2048  # words between the first and the last boundary of a tile, or 16 octaves if more
# How far runs are followed from a boundary, in multiples of m.  Fragments from
# neighbouring boundaries then overlap by more than a period.
LEFT, RIGHT = 4, 6
TILE_SCHEMA = "document string, octave int, first int, boundaries array<int>, words array<int>"


def z_function(symbols: list[int], size: int) -> list[int]:
    """For each of the first ``size`` places, how many symbols from there on
    equal the beginning of the list."""
    total = len(symbols)
    z, left, right = [total] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < total and symbols[same] == symbols[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


def boundary_runs(words: list[int], at: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the runs with periods of the octave that hold
    the boundary and go on for 2 octaves and a period, cut at the reach of the
    search.  Periods that are multiples of a shorter one are left out."""
    after = z_function(words[at:at + RIGHT * octave], 2 * octave)
    shorter: set[int] = set()
    for d in range(1, octave):
        if after[d] >= d and d not in shorter:
            shorter.update(range(2 * d, min(after[d] + d, 2 * octave - 1) + 1, d))
    periods = [p for p in range(octave, 2 * octave) if after[p] >= 2 * octave and p not in shorter]
    if periods:
        low = max(0, at - LEFT * octave)
        back = words[low:at][::-1] + [-1]
        before = z_function(back + words[low:at + 2 * octave][::-1], len(back) + octave + 1)
        for period in periods:
            yield period, at - before[len(back) + 2 * octave - period], at + period + after[period]


def tile_runs(words: list[int], boundaries: list[int], octave: int) -> list[tuple[int, int, int]]:
    """The runs at all boundaries of a tile, with fragments of one run joined."""
    latest: dict[int, tuple[int, int]] = {}
    done = []
    for at in boundaries:
        for period, start, end in boundary_runs(words, at, octave):
            if period in latest:
                first, last = latest[period]
                if start <= last - period:
                    start, end = min(first, start), max(last, end)
                else:
                    done.append((period, first, last))
            latest[period] = start, end
    return done + [(period, *span) for period, span in latest.items()]


def repeating_tiles(texts: list[str], least_copies: int) -> Iterator[tuple[int, int, int, list[int], np.ndarray]]:
    """(text number, octave, first word, boundaries, word numbers) of the tiles
    that may hold a run.  All texts are searched at once, an octave at a time."""
    numbers: dict[str, int] = {}
    found = [[numbers.setdefault(w, len(numbers)) for w in WORD.findall(t)] for t in texts]
    sizes = np.array([len(f) for f in found])
    ends = np.cumsum(sizes + 1)  # with a separator of its own after each text
    words = np.fromiter((n for i, f in enumerate(found) for n in (*f, -i - 1)), np.int64, int(ends[-1]))
    starts = ends - sizes - 1
    hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    octave = 1
    while sizes.max() >= least_copies * octave:
        # Hashes of 2 * octave words from those of half the length.
        hashes = hashes[:-octave] * np.uint64(0xBF58476D1CE4E5B9) + hashes[octave:]
        hashes ^= hashes >> np.uint64(31)
        blocks = hashes[:len(hashes) // octave * octave].reshape(-1, octave)
        # Block i + 1 holds the places octave to 2 * octave - 1 after boundary i.
        places = np.flatnonzero((blocks[1:] == blocks[:-1, :1]).any(axis=1)) * octave
        rest = hashes[len(blocks) * octave:]
        if len(blocks) and (rest == blocks[-1, 0]).any():
            places = np.append(places, (len(blocks) - 1) * octave)
        texts_of = np.searchsorted(ends, places, side="right")
        inside = places - starts[texts_of]
        span = max(TILE, 16 * octave)
        cuts = np.flatnonzero(np.diff(texts_of) | np.diff(inside // span)) + 1
        for group in np.split(np.arange(len(places)), cuts) if len(places) else ():
            text, near = int(texts_of[group[0]]), inside[group]
            first = max(0, int(near[0]) - LEFT * octave)
            last = min(int(sizes[text]), int(near[-1]) + RIGHT * octave)
            yield text, octave, first, (near - first).tolist(), words[starts[text] + first:starts[text] + last]
        octave *= 2


def find_runs(docs: DataFrame, least_words: int = 6, least_copies: int = 4) -> DataFrame:
    """The runs of each text: document, period, start and length in words.

    ``docs`` has the columns document and text.  A run has at least
    ``least_copies`` (4 or more) times its period and ``least_words``
    words, is as long as it can be, and has no shorter period.  Rows that repeat
    a document and its text give its runs once.  Null and blank texts have none."""
    if least_copies < 4:
        raise ValueError("runs of fewer than four copies may lack a boundary")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_steps(batches, TEXTS_PER_PASS):
            names, texts = rows.column("document").to_pylist(), rows.column("text").to_pylist()
            for text, octave, first, boundaries, words in repeating_tiles(texts, least_copies):
                yield names[text], octave, first, boundaries, words

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in tiles(batches):
            rows.append(row)
            size += len(row[4])
            if size > WORDS_PER_BATCH:
                yield tile_batch(rows)
                rows, size = [], 0
        if rows:
            yield tile_batch(rows)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, TILES_PER_STEP):
            rows = []
            for tile in batch.to_pylist():
                rows += [(tile["document"], period, tile["first"] + start, tile["first"] + end)
                         for period, start, end in tile_runs(tile["words"], tile["boundaries"], tile["octave"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), *[pa.array([r[i] for r in rows], pa.int32())
                                                                for i in (1, 2, 3)]],
                ["document", "period", "start", "end"])

    fragments = docs.select("document", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(cut, TILE_SCHEMA).repartition("document", "octave", "first") \
        .mapInArrow(solve, "document string, period int, start int, end int")
    return stitched(fragments).filter(
        (F.col("length") >= least_words) & (F.col("length") >= least_copies * F.col("period")))


def tile_batch(rows: list[tuple]) -> pa.RecordBatch:
    numbers = pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
         pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], numbers),
         pa.array([r[4].astype(np.int32) for r in rows], numbers)],
        ["document", "octave", "first", "boundaries", "words"])


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs from fragments: those of one run overlap by a period or more,
    different runs of one period by less."""
    ordered = Window.partitionBy("document", "period").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    return fragments.withColumn("opens", opens) \
        .withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("document", "period", "run") \
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length")).drop("run")


@F.pandas_udf(T.StringType())
def without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The words of each text outside the spans [start, end), joined by spaces."""
    out = []
    for text, first, last in zip(texts, starts, ends):
        words = WORD.findall(text)
        if len(first):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, np.asarray(first), 1)
            np.add.at(depth, np.asarray(last), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        out.append(" ".join(words))
    return pd.Series(out, dtype=object)


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start, then period)
    and ``collapsed``: the words that no run repeats, joined by one space.

    Every run keeps its first period.  Null text counts as empty.  Repeated rows
    stay; null and repeated doc_ids are told apart by their texts; columns named
    runs and collapsed are replaced.  An empty table stays empty."""
    docs = docs.drop("runs", "collapsed")
    name = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    found = written(
        find_runs(docs.select(name.alias("document"), "text"))
        .groupBy(F.col("document").alias("_document"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")), "runs")
    runs = F.coalesce("runs", F.array().cast(found.schema["runs"].dataType))
    # At every size the same join: whether the runs could be broadcast grows with the texts.
    return docs.withColumn("_document", name).join(found.hint("merge"), "_document", "left").drop("_document") \
        .withColumn("runs", runs) \
        .withColumn("collapsed", without_spans(
            F.coalesce("text", F.lit("")), F.transform("runs", lambda r: r["start"] + r["period"]),
            F.transform("runs", lambda r: r["start"] + r["length"])))


def repeat_digest(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs
    and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    length, start, period = (longest[c].cast("long") for c in ("less", "start", "period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repeats(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), (-length).alias("length"),
        period.alias("period"), F.floor(-length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
