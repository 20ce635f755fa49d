"""Mix sources to target weights by weighted fair queueing.

Documents of a source are shuffled by hash.  Each gets a virtual finish time:
the source's words up to and including it, divided by the source's weight.
Taking documents in order of finish time until the budget is spent gives every
source words in proportion to its weight.  A source may be read a few times;
when it has no more to give, the others go on and share what it leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.llm.common import read, words

# Running totals are cut into this many even hash ranges for each source, and
# finish times into as many steps, so no source's documents meet in one task.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Target words of each source, from rows (source, source_size).

    Weights repeat over the sources in code-point order, null last.  A target
    stops at ``repeats`` times the source's size and the rest is shared again
    by weight.  Sources stop in order of size over weight.  The common level is
    the first that the next source to stop can still fill; later ones are lower."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights))) \
        .withColumn("limit", repeats * F.col("source_size") / F.col("weight"))
    by_limit = Window.orderBy("limit", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(repeats * F.col("source_size")).over(by_limit.rowsBetween(
                 Window.unboundedPreceding, -1)), F.lit(0))) \
        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return weighed.withColumn("_level", level) \
        .withColumn("level", F.max(F.when(F.col("_level") <= F.col("limit"), F.col("_level"))).over(everything)) \
        .withColumn("target", F.least(F.col("limit"), F.coalesce("level", "limit")) * F.col("weight")) \
        .select("source", "source_size", "weight", "target")


def _running(df: DataFrame, group: list[str], bucket: str, order: list[Column | str], value: str) -> DataFrame:
    """Add ``upto``: the sum of ``value`` in the group up to and including each
    row; the window runs inside buckets and their totals give the offsets."""
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*group, bucket).agg(F.sum(value).alias("_sum")).select(
        *group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    return df.withColumn("_inside", F.sum(value).over(inside)).join(offsets, [*group, bucket]) \
        .withColumn("upto", F.col("_inside") + F.col("_offset")).drop("_inside", "_offset")


def row_key() -> Column:
    """Equal for repeated rows only."""
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                    F.xxhash64("source", "text").alias("content"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """One row for each different row of ``docs``: key, doc_id, source, rows (how
    many are equal), size, source_size, target and ``finishes``, the finish
    times of the readings that the mix takes (none to ``repeats``).

    The budget is the size of all documents.  Null text has size 0, null
    sources form one source, and an empty table gives no rows."""
    items = docs.select("doc_id", "source", row_key().alias("key"),
                        F.size(words(F.col("text"))).cast("long").alias("size")) \
        .groupBy("key", "doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumns({"weighs": F.col("size") * F.col("rows"), "_source": F.coalesce("source", F.lit("\0")),
                      "range": F.pmod(F.xxhash64("key"), F.lit(RANGES))})
    sizes = items.groupBy("source").agg(F.sum("weighs").alias("source_size"))
    targets = source_targets(sizes, weights, repeats) \
        .withColumn("_source", F.coalesce("source", F.lit("\0"))).drop("source")
    queued = _running(items, ["_source"], "range", [F.xxhash64("key"), "key"], "weighs").join(targets, "_source")
    # Finish times are shares of the source's target, which weights set.
    timed = queued.withColumn("finishes", F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda i: F.when(F.col("target") > 0, (i * F.col("source_size") + F.col("upto")) / F.col("target"))
        .when(i == 0, 0.0)))  # a source without words is read once
    readings = timed.select("key", "weighs", F.explode("finishes").alias("finish")).filter("finish is not null") \
        .withColumn("step", F.floor(F.col("finish") / (1 + F.col("finish")) * RANGES))
    budget = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).scalar()
    last = _running(readings, [], "step", ["finish", "key"], "weighs") \
        .filter(F.col("upto") <= budget).agg(F.max("finish")).scalar()
    return timed.withColumn("_last", last).withColumn(
        "finishes", F.filter("finishes", lambda f: f <= F.col("_last"))) \
        .select("key", "doc_id", "source", "rows", "size", "source_size", "target", "finishes")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The mixture: the rows of ``docs`` in the order in which the mix takes
    them, as often as it does.  Columns are those of ``docs``, whatever their
    names.  Null and blank texts spend nothing of the budget and come as often as
    their source is read; equal rows come together, each as often as the others."""
    plan = mix_plan(docs, weights, repeats).select("key", F.explode("finishes").alias("finish"))
    return docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(plan, "key") \
        .orderBy("finish", "key").select("row.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes, beside its source's target."""
    plan = mix_plan(read(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("finishes")).alias("taken"), "source",
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row")).drop("_row")
