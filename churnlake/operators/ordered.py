"""Ordered running totals that never funnel a group through one task.

Percentiles, precision-recall curves, ROC area and the stratified split all
need, for each row, a total over the rows ordered before it.  A window
partitioned by department or by class would put a whole department (or half
of all rows) in one task.  ``totals_before`` instead cuts the ordering value
into ranges by approximate quantiles, totals each range, turns those few
totals into offsets, and runs the window only inside each range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_COL = "_range_bucket"

# A range holds about this many rows; one task sorts it comfortably.
DEFAULT_ROWS_PER_RANGE = 2_000_000
# Inputs the optimizer estimates below this size (from file sizes, without
# running anything) are ranked in one range; there is no sizing job for them.
SMALL_INPUT_BYTES = 8 * 1024 * 1024
# Upper bound on the number of ranges, so the cut points stay a short literal.
MAX_RANGES = 1024


def _range_plan(df: DataFrame, column: str, rows: int | None,
                rows_per_range: int) -> tuple[int, list[float]]:
    """Row count and cut points, from a single aggregation: the count and a
    quantile sketch on a fixed grid are computed together, and the grid is
    thinned to the number of ranges the count calls for."""
    grid = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(column).cast("double"), grid, 4 * MAX_RANGES).alias("q"))
    row = agg.first()
    n = int(row["n"]) if rows is None else rows
    ranges = min(MAX_RANGES, math.ceil(n / rows_per_range)) if n else 1
    if ranges <= 1 or row["q"] is None:
        return n, []
    step = MAX_RANGES / ranges
    picked = [row["q"][int(round(i * step)) - 1] for i in range(1, ranges)]
    return n, sorted({float(c) for c in picked if c is not None and not math.isnan(c)})


def range_cut_points(df: DataFrame, column: str, rows: int,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> list[float]:
    """Approximate quantile cut points splitting ``column`` into ranges of
    about ``rows_per_range`` rows; an empty list when one range suffices."""
    return _range_plan(df, column, rows, rows_per_range)[1]


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def range_bucket(value: Column, cuts: Sequence[float]) -> Column:
    """Index of the range holding ``value``: the number of cut points <= it."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c <= value))


def rows_around(df: DataFrame, order_by: Sequence[tuple[str, bool]], start: int, size: int,
                rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """The ranges of rows that hold places ``start`` to ``start + size`` of an
    ordering by (column, descending) pairs, and how far into them these begin.

    Rows are counted by range of the first column; a large range whose rows share
    one value is narrowed by the other columns.  So a page deep in the log is cut
    out by a few small counts, without sorting the rows before it.  Nulls and NaN
    keep Spark's places.  A column that is neither a number nor a time is not narrowed."""
    (column, descending), rest = order_by[0], order_by[1:]
    kind = df.schema[column].dataType
    if not isinstance(kind, (T.NumericType, T.TimestampType, T.TimestampNTZType)):
        return df, start
    number = (F.col(column) if isinstance(kind, T.NumericType) else F.col(column).cast("timestamp")).cast("double")
    first, last = F.lit(-math.inf), F.lit(math.inf)
    value = F.coalesce(F.nanvl(-number, first), last) if descending else F.coalesce(F.nanvl(number, last), first)
    n, cuts = _range_plan(df.select(value.alias("value")), "value", None, rows_per_range)
    if n <= rows_per_range:
        return df, start
    # A second cut just above each gives a value that fills whole ranges one of its own.
    cuts = sorted({c for cut in cuts for c in (cut, math.nextafter(cut, math.inf))})
    ranges = df.groupBy(range_bucket(value, cuts).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"),
        F.count(column).alias("known"), F.min(column).cast("string").alias("least"),
        F.max(column).cast("string").alias("most")).orderBy("range").collect()
    before, found, skipped = 0, df.limit(0), 0
    for r in ranges:
        begin, end = max(start - before, 0), min(start + size - before, r.n)
        before += r.n
        if begin >= end:
            continue
        rows, offset = df.where(range_bucket(value, cuts) == r.range), begin
        if r.known == r.n and not isinstance(kind, (T.DoubleType, T.FloatType)):
            # A plain comparison reaches the scan, which then skips files and row groups.
            rows = rows.where(F.col(column).between(F.lit(r.least).cast(kind), F.lit(r.most).cast(kind)))
        if rest and r.low == r.high and r.n > rows_per_range:
            rows, offset = rows_around(rows, rest, begin, end - begin, rows_per_range)
        # Only the first range can begin before the page.
        skipped, found = (offset, rows) if begin or before - r.n == start else (skipped, found.unionByName(rows))
    return found, skipped


def totals_before(df: DataFrame, order_by: Sequence[str], values: Sequence[str],
                  partition_by: Sequence[str] = (), rows: int | None = None,
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                  suffix: str = "_before") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same
    ``partition_by`` group that sort strictly before this row by ``order_by``.

    ``order_by`` must identify rows uniquely within a group; its first column
    must be numeric and not null.  ``rows`` is the row count when the caller
    already knows it.
    """
    order_by, values, partition_by = list(order_by), list(values), list(partition_by)
    # Without a count, an input estimated below both SMALL_INPUT_BYTES and 8
    # bytes per row of one range cannot need a second range.
    if (rows is not None and rows <= rows_per_range) or \
            (rows is None and estimated_bytes(df) <= min(SMALL_INPUT_BYTES, 8 * rows_per_range)):
        cuts: list[float] = []
    else:
        rows, cuts = _range_plan(df, order_by[0], rows, rows_per_range)
    ranged = df.withColumn(BUCKET_COL, range_bucket(F.col(order_by[0]), cuts))
    within = Window.partitionBy(*partition_by, BUCKET_COL).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, -1)
    banded = ranged.withColumns({
        f"{v}{suffix}": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    if not cuts:
        return banded.drop(BUCKET_COL)
    # One row per (group, range): small, so the offsets join is cheap and the
    # adaptive planner broadcasts it once it sees the size.
    totals = ranged.groupBy(*partition_by, BUCKET_COL).agg(
        *[F.sum(v).alias(f"_range_total_{v}") for v in values])
    earlier = Window.partitionBy(*partition_by).orderBy(BUCKET_COL) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by, BUCKET_COL,
        *[F.coalesce(F.sum(f"_range_total_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}")
          for v in values])
    joined = banded.join(offsets, on=[*partition_by, BUCKET_COL], how="left")
    return joined.withColumns({
        f"{v}{suffix}": F.col(f"{v}{suffix}") + F.coalesce(F.col(f"_offset_{v}"), F.lit(0))
        for v in values}).drop(BUCKET_COL, *[f"_offset_{v}" for v in values])
