"""Helpers shared by the text operators: table reads, words, written steps."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.session import workspace
from churnlake.sources.tables import table_path

# A word is a run of characters other than ASCII white space.
GAP = "[\\x20\\x09-\\x0D]+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def words(text: Column) -> Column:
    """The words of a text as an array; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def window_hashes(tokens: Column, size: int) -> Column:
    """A hash of every run of ``size`` words, by joining hashes of shorter runs."""
    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))

    def grow(runs: Column, length: int, single: Column) -> Column:
        if 2 * length <= size:
            return let(joined(runs, runs, length), lambda r: grow(r, 2 * length, single))
        while length < size:
            runs, length = joined(runs, single, length), length + 1
        return F.slice(runs, 1, F.greatest(F.size(single) - size + 1, F.lit(0)))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda one: grow(one, 1, one))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step to a new folder in the cluster's shared storage and read it
    back, so later steps never recompute it and lost executors cost nothing."""
    spark = df.sparkSession
    path = workspace(spark, "text", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_steps(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows, ``size`` at a time, so that few of them are unpacked at once."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer definition file as text, from ``folder`` or TOKENIZER_DIR.
    It is a few MB whatever the data, and travels to the tasks as a value."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordHashes(dict):
    """64-bit hashes of words, kept for the words a task has seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode())
        return value

    def runs(self, text: str, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words in lower case; a shorter text
        with words is one run."""
        found = WORD.findall(text.lower())
        hashes = np.fromiter(map(self.__getitem__, found), np.uint64, len(found))
        size = max(1, min(size, len(hashes)))
        total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for i in range(size):
            total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(total)]
        return total ^ (total >> np.uint64(29))
