"""Table constraint checks, reported as (rule, column, violations) rows.

Declared defaults are applied first.  A row gives one mark for each rule that
it breaks by itself, and one with its key for each uniqueness and foreign-key
rule.  All marks are counted by rule and key in one shuffle, together with the
keys of the parent tables, so every table is read once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ConstraintSpec:
    """Constraints of one table, in report order."""
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)
    nan: list[str] = field(default_factory=list)
    defaults: dict[str, object] = field(default_factory=dict)


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill declared defaults into nulls (e.g. flags default to false)."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def _row(rule: str, column: str, count: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"),
                    count.cast("long").alias("violations"))


def row_violations(spec: ConstraintSpec) -> list[tuple[str, str, Column]]:
    """(rule, column, condition) for the rules decided row by row."""
    checks = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    checks += [("max_length", c, F.length(F.col(c)) > n) for c, n in spec.max_length.items()]
    checks += [("nan", c, F.isnan(F.col(c))) for c in spec.nan]
    return checks


def constraint_report(df: DataFrame, spec: ConstraintSpec) -> DataFrame:
    """One row per checked (rule, column), zero counts included."""
    df = apply_defaults(df, spec.defaults)
    order = ([("not_null", c) for c in spec.not_null] + [("unique", c) for c in spec.unique]
             + [("max_length", c) for c in spec.max_length]
             + [("foreign_key", c) for c in spec.foreign_keys] + [("nan", c) for c in spec.nan])
    conditions = {(rule, col): cond for rule, col, cond in row_violations(spec)}

    def mark(number: int, rule: tuple[str, str]) -> Column:
        own = rule in conditions
        key = F.lit(None) if own else F.col(rule[1])
        applies = F.coalesce(conditions[rule], F.lit(False)) if own else key.isNotNull()
        return F.when(applies, F.struct(F.lit(number).alias("rule"), key.cast("string").alias("key")))

    marks = df.select(F.inline(F.filter(F.array(*[mark(i, rule) for i, rule in enumerate(order)]),
                                        lambda m: m.isNotNull()))).withColumn("parent", F.lit(False))
    for column, (parent, parent_key) in spec.foreign_keys.items():
        marks = marks.unionByName(parent.select(
            F.lit(order.index(("foreign_key", column))).alias("rule"),
            F.col(parent_key).cast("string").alias("key"), F.lit(True).alias("parent")))
    keys = marks.groupBy("rule", "key").agg(F.count_if(~F.col("parent")).alias("n"), F.max("parent").alias("known"))

    def violations(number: int, rule: str) -> Column:
        broken = {"unique": F.col("n") > 1, "foreign_key": ~F.col("known")}.get(rule, F.lit(True))
        return F.coalesce(F.sum(F.when((F.col("rule") == number) & broken, F.col("n"))), F.lit(0))

    counts = keys.agg(*[violations(i, rule).alias(f"c{i}") for i, (rule, _) in enumerate(order)])
    return counts.select(F.inline(F.array(*[_row(rule, col, F.col(f"c{i}")) for i, (rule, col) in enumerate(order)])))


def violating_rows(df: DataFrame, spec: ConstraintSpec, conflicting_key: str | None = None) -> DataFrame:
    """``df`` with ``violations``: an array of (rule, column) structs, empty
    for a clean row.  With ``conflicting_key`` a row whose key occurs on more
    than one row is marked ``unique``."""
    checks = row_violations(spec)
    marks = [F.when(F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column")))
             for rule, col, cond in checks]
    out = df
    if conflicting_key is not None:
        counts = df.groupBy(conflicting_key).agg(F.count(F.lit(1)).alias("_versions"))
        out = out.join(counts, on=conflicting_key, how="left")
        marks.insert(0, F.when(F.col("_versions") > 1, F.struct(
            F.lit("unique").alias("rule"), F.lit(conflicting_key).alias("column"))))
    out = out.withColumn("violations", F.filter(F.array(*marks), lambda m: m.isNotNull()))
    return out.drop("_versions") if conflicting_key is not None else out
