"""Join documents whose five-word shingles overlap by a Jaccard similarity of
0.8 or more.

Exact copies are joined first and stand for one text.  MinHash signatures are
cut into bands; texts with an equal band meet in a bucket.  A bucket does not
emit all its pairs: its leader, the text that meets most others, is compared
with every member.  Members outside the leader's class are then compared with
the others, unless counts of their shingles by hash segment rule a link out.
Every compared pair is verified on its full shingle sets.

That gives the classes, but not all links inside them.  To count these, all
texts of a class are compared, one pair of blocks of texts at a time; only the
counts leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from churnlake.llm.common import WORD, WordHashes, read, window_hashes, words, written

SHINGLE = 5
SEGMENTS = 64  # a power of two
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 1_000_000
COLUMNS = 4096  # shingles compared at a time


def bands_and_rows(similarity: float, recall: float, most: int = 128) -> tuple[int, int]:
    """The layout with most rows (fewest chance meetings) of at most ``most``
    hashes that lets a pair of this similarity meet with the given probability."""
    fitting = [(rows, bands) for rows in range(1, most + 1) for bands in range(1, most // rows + 1)
               if 1 - (1 - similarity ** rows) ** bands >= recall]
    rows = max(r for r, _ in fitting)
    return min(b for r, b in fitting if r == rows), rows


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """The set of ``size``-word runs, hashed; a shorter text is one run."""
    tokens = words(F.lower(text))
    return F.when(F.size(tokens) >= size, F.array_distinct(window_hashes(tokens, size))) \
        .when(F.size(tokens) > 0, F.array(F.xxhash64(F.array_join(tokens, " ")))) \
        .otherwise(F.array().cast("array<bigint>"))


def sign(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(doc_id, content, buckets): a digest of the words and the band hashes."""
    rng = np.random.default_rng(7)
    factor = rng.integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, bands * rows, np.uint64)
    place = rng.integers(1, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def buckets(runs: np.ndarray) -> np.ndarray:
        lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
        for i in range(0, len(runs), 512):
            mixed = runs[i:i + 512, None] * factor + shift
            lowest = np.minimum(lowest, mixed.min(axis=0))
        mixed = ((lowest.reshape(bands, rows) >> np.uint64(7)) * place).sum(axis=1, dtype=np.uint64)
        return (mixed ^ np.arange(bands, dtype=np.uint64)).view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            runs = [hashes.runs(t, SHINGLE) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "content": [hashlib.md5(" ".join(WORD.findall(t.lower())).encode()).hexdigest() for t in batch["text"]],
                "buckets": [buckets(r) if len(r) else np.zeros(0, np.int64) for r in runs]})

    # Ids pass as text: pandas would round large numbers beside a null.
    return docs.select(F.col("doc_id").cast("string"), "text") \
        .mapInPandas(run, "doc_id string, content string, buckets array<bigint>") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are that similar."""
    both = F.size(F.array_intersect("x", "y"))
    return pairs \
        .join(texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b") \
        .filter(both >= similarity * (F.size("x") + F.size("y") - both)).select("a", "b")


@F.pandas_udf(ArrayType(IntegerType()))
def spread(hashes: pd.Series) -> pd.Series:
    """How many of the hashes fall in each of the segments."""
    return hashes.map(lambda h: np.bincount(h & (SEGMENTS - 1), minlength=SEGMENTS).astype(np.int32))


def shared_shingles(texts: DataFrame) -> DataFrame:
    """(doc_id, size, shared, counts): the shingles of each text, those that
    another text has too, and how many of the latter fall in each segment."""
    own = texts.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1") \
        .groupBy("doc_id").agg(F.collect_list("shingle").alias("own"))
    shared = F.array_except("shingles", F.coalesce("own", F.array().cast("array<bigint>")))
    return texts.join(own, "doc_id", "left").select("doc_id", F.size("shingles").alias("size"), shared.alias("known")) \
        .select("doc_id", "size", F.size("known").alias("shared"), spread("known").alias("counts"))


def find_links(buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Verified links (a < b) that join all texts which share a bucket
    (bucket, doc_id, n: its texts) and are similar, directly or by others."""
    busy = buckets.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leaders = written(buckets.join(busy, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("met", "doc_id"))["doc_id"].alias("leader")), "leaders")
    members = buckets.join(leaders, "bucket")
    pairs = members.filter("doc_id != leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    led = written(verify(pairs, texts, similarity), "led")

    # Texts of the leader's class are joined already; the others are outside.
    classes = components(led)
    named = members.filter("n > 2").join(classes, "doc_id", "left") \
        .join(classes.select(F.col("doc_id").alias("leader"), F.col("class_id").alias("led_class")), "leader", "left") \
        .select("bucket", "doc_id", "leader", F.coalesce("class_id", "doc_id").alias("class_id"),
                F.coalesce("led_class", "leader").alias("led_class")) \
        .withColumn("outside", F.col("class_id") != F.col("led_class"))
    mixed = named.filter("outside").select("bucket").distinct()
    named = written(named.filter("doc_id != leader").join(mixed, "bucket", "left_semi"), "mixed")

    # Two texts share no more than the smaller count in each segment, summed.
    sizes = shared_shingles(texts.join(named.select("doc_id").distinct(), "doc_id", "left_semi"))
    able = written(named.join(sizes.filter(F.col("shared") >= similarity * F.col("size")), "doc_id")
                   .select("bucket", "doc_id", "class_id", "outside", "size", "counts"), "able")
    one, two = able.filter("outside").alias("one"), able.alias("two")
    most = F.aggregate(F.zip_with("one.counts", "two.counts", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    rest = one.join(two, (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.class_id") != F.col("two.class_id"))
                    & ((1 + similarity) * most >= similarity * (F.col("one.size") + F.col("two.size")))) \
        .select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b"))
    return led.unionByName(verify(rest.distinct(), texts, similarity))


def components(links: DataFrame) -> DataFrame:
    """(doc_id, class_id): the smallest id that links lead to.  Each round takes
    the smallest label around a node, then that label's own label."""
    edges = written(links.select(F.col("a").alias("doc_id"), F.col("b").alias("other"))
                    .union(links.select("b", "a")), "edges")
    labels = edges.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id"))
    while True:
        labels = written(labels, "labels")
        around = edges.join(labels.withColumnRenamed("doc_id", "other"), "other") \
            .groupBy("doc_id").agg(F.min("class_id").alias("near"))
        jump = labels.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("far"))
        new = written(labels.join(around, "doc_id").join(jump, "class_id").select(
            "doc_id", "class_id", F.least("class_id", "near", "far").alias("new")), "labels")
        if new.filter("new < class_id").isEmpty():
            return labels
        labels = new.select("doc_id", F.col("new").alias("class_id"))


def count_similar(sets: list[np.ndarray], blocks: np.ndarray, similarity: float) -> np.ndarray:
    """For each set of hashes, how many others are that similar: sets of the
    other block, or of the same one if all are of one block."""
    order = np.argsort(blocks, kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, column, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(order)), sizes), times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    cut = int(np.sum(blocks == blocks.min()))
    one, two = (slice(None), slice(None)) if cut == len(order) else (slice(cut), slice(cut, None))
    both = np.zeros((len(sizes[one]), len(sizes[two])))
    for start in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(order), COLUMNS), np.float32)
        has[row[here], column[here] - start] = 1
        both += has[one] @ has[two].T
    similar = both >= similarity * (sizes[one][:, None] + sizes[two] - both)
    counts = np.zeros(len(order), np.int64)
    if cut == len(order):
        np.fill_diagonal(similar, False)
        counts[order] = similar.sum(axis=1)
    else:
        counts[order] = np.r_[similar.sum(axis=1), similar.sum(axis=0)]
    return counts


def count_links(classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(text_id, n_links): how many texts of its class each text is similar to."""
    blocks = classes.join(texts.select("doc_id", "size"), "doc_id").groupBy("class_id").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # A text goes to every pair of blocks that has its own.
    placed = classes.join(blocks, "class_id").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")) \
        .join(texts.select("doc_id", "shingles"), "doc_id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("class_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                "doc_id", "own", "shingles")
    keys = ["class_id", "one", "two"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(key: tuple[int, int, int], rows: list[tuple]) -> pd.DataFrame:
            ids, own, sets = zip(*rows)
            whole = key[1] == key[2] or len(set(own)) == 2  # else one of the two blocks is empty
            return pd.DataFrame({"text_id": ids, "n": count_similar(sets, np.array(own), similarity) if whole else 0})

        key, rows = None, []
        for batch in batches:
            done = []
            for *found, doc, own, shingles in zip(*(batch[c] for c in [*keys, "doc_id", "own", "shingles"])):
                if tuple(found) != key:
                    if rows:
                        done.append(counted(key, rows))
                    key, rows = tuple(found), []
                rows.append((doc, own, shingles))
            if done:
                yield pd.concat(done)
        if rows:
            yield counted(key, rows)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "text_id long, n long") \
        .groupBy("text_id").agg(F.sum("n").alias("n_links"))


def text_classes(docs: DataFrame, similarity: float = 0.8,
                 recall: float = 0.999) -> tuple[DataFrame, DataFrame, DataFrame]:
    """doc_id, class_id and text_id as in ``near_copy_classes``; the class of
    each text that has links; and the shingles of texts."""
    bands, rows = bands_and_rows(similarity, recall)
    given = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(sign(given, bands, rows), "signatures")
    wordy = signed.filter(F.col("doc_id").isNotNull() & (F.size("buckets") > 0))
    first = wordy.groupBy("content").agg(F.min("doc_id").alias("text_id"))
    met = wordy.join(first, F.col("doc_id") == F.col("text_id"), "left_semi").dropDuplicates(["doc_id"]) \
        .select("doc_id", F.explode("buckets").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = written(met.join(shared, "bucket"), "buckets")
    texts = written(given.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]).select("doc_id", shingles(F.col("text")).alias("shingles"))
                    .withColumn("size", F.size("shingles")), "texts")
    links = written(find_links(buckets, texts, similarity), "links")
    classes = components(links)
    named = signed.select("doc_id", F.when(F.size("buckets") > 0, F.col("content")).alias("content")) \
        .join(first, "content", "left").withColumn("text_id", F.when(
            F.col("doc_id").isNotNull(), F.coalesce("text_id", "doc_id"))) \
        .join(classes.withColumnRenamed("doc_id", "text_id"), "text_id", "left") \
        .select("doc_id", F.coalesce("class_id", "text_id").alias("class_id"), "text_id")
    return named, classes, texts


def near_copy_classes(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id (the smallest doc_id of its
    class of copies and near copies), text_id (the smallest doc_id with the same
    words) and n_links (how many different texts are that similar to its text).

    doc_id names a text.  Rows with a null doc_id are in no class (null ids).
    Texts without words, null among them, are copies of nothing.  Words are
    compared in lower case; a text under five words matches its equals only.
    Repeated rows stay; an empty table gives no rows; other columns are ignored."""
    named, classes, texts = text_classes(docs, similarity, recall)
    return named.join(count_links(classes, texts, similarity), "text_id", "left") \
        .select("doc_id", "class_id", "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_copy_classes(read(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its class, once
    each; rows without a doc_id stay."""
    kept = text_classes(docs)[0].filter(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .unionByName(docs.filter(F.col("doc_id").isNull()))
