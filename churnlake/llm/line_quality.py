"""Quality rules for documents, among them the frequency of lines across them.

Page furniture repeats from document to document of a host, so normalised
lines are hashed and the documents of the host that hold each one counted.
Lines above the limit are removed, and documents left with little are rejected.

Documents with the same lines count once: text that is copied as a whole is no
furniture.  The first document with a frequent line keeps it, so no text is
lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.common import let, read, window_hashes, words, written

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
BLANKS = " \t\r\v\f"


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda s: F.array_sort(F.transform(F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct((i + WINDOW).alias("end"),
                                    (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n")),
            lambda acc: acc["n"])

    return let(window_hashes(tokens, WINDOW), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def base_metrics(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed, all from the document's own text (null text has no words)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }).withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).drop("_words", "_lines")


def line_keys(text: Column) -> Column:
    """For each line the hash of its normal form (lower case, no outer white
    space) and its length."""
    lines = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), lambda x: F.trim(x, F.lit(BLANKS)))
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).alias("chars")))


def remove_frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = 10,
                          max_share: float = 0.005, min_left: float = 0.3) -> DataFrame:
    """Add ``chars_left``, ``depleted`` and ``cleaned`` (the text without lines
    that too many documents of its host share).

    A line is frequent when it is in more than ``min_documents`` documents and
    in more than ``max_share`` of the host's.  A document is depleted when it
    lost lines and has less than ``min_left`` of its characters left.  A null
    host is a host of its own; null text has no lines and stays null; repeated
    rows share one verdict and all stay."""
    docs = docs.drop("chars_left", "depleted", "cleaned").withColumns({
        "_host": F.coalesce(F.col(host).cast("string"), F.lit("\0")),
        "_key": F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                         F.xxhash64("text").alias("text")),
        "_keys": line_keys(F.col("text"))})
    hashed = written(docs.select("_host", "_key", F.filter("_keys", lambda k: k["chars"] > 0)["line"].alias("lines"))
                     .filter(F.size("lines") > 0).select(
        "_host", "_key", F.array_distinct("lines").alias("lines"), F.xxhash64("lines").alias("copy")), "line-hashes")
    in_host = hashed.groupBy("_host").agg(F.count_distinct("copy").alias("documents"))
    lines = hashed.select("_host", "_key", "copy", F.explode("lines").alias("line"))
    frequent = lines.groupBy("_host", "line").agg(
        F.count_distinct("copy").alias("n"), F.min("_key").alias("first")) \
        .filter(F.col("n") > min_documents).join(in_host, "_host") \
        .filter(F.col("n") > max_share * F.col("documents")).select("_host", "line", "first")
    removed = lines.drop("copy").join(frequent, ["_host", "line"]).filter(F.col("_key") != F.col("first")) \
        .groupBy("_host", "_key").agg(F.collect_set("line").alias("_removed"))

    def left(keys: Column, gone: Column) -> Column:
        return F.aggregate(F.filter(keys, lambda k: ~F.array_contains(gone, k["line"])), F.lit(0),
                           lambda n, k: n + k["chars"]).cast("long")

    total = F.aggregate("_keys", F.lit(0), lambda n, k: n + k["chars"]).cast("long")
    kept_text = F.array_join(F.transform(F.filter(
        F.arrays_zip(F.split("text", "\n").alias("t"), F.col("_keys").alias("k")),
        lambda x: ~F.array_contains("_removed", x["k"]["line"])), lambda x: x["t"]), "\n")
    return docs.withColumn("_total", total).join(removed, ["_host", "_key"], "left").withColumns({
        "chars_left": F.when(F.col("_removed").isNull(), F.col("_total"))
        .otherwise(left(F.col("_keys"), F.col("_removed"))),
        "cleaned": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept_text),
    }).withColumn("depleted", F.col("_removed").isNotNull() & (
        F.col("chars_left") < min_left * F.col("_total"))) \
        .drop("_host", "_key", "_keys", "_total", "_removed")


def judge_documents(docs: DataFrame) -> DataFrame:
    """All metrics and verdicts of both rule sets, with ``kept``.

    Needs doc_id, text and source; columns named like a result are replaced.
    Null and blank texts fail the base rules.  Repeated rows all stay, with equal
    verdicts; of documents with one id, the smallest text hash counts as the first
    that has a line.  An empty table gives no rows."""
    return remove_frequent_lines(base_metrics(docs)).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("depleted"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics and verdict of every document."""
    judged = judge_documents(read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_left")
