"""Fixed department lookups used as model features.

Both are constants, not computed from data.  Names match exactly, so
'sales', ' Sales' and any department missing from the table take the
default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Historical attrition rate per department name; any other name gets 0.40.
DEPT_ATTRITION_RATES = {"Sales": 0.53, "Technology": 0.32, "HR": 0.41,
                        "Finance": 0.38, "Operations": 0.47}
DEFAULT_ATTRITION_RATE = 0.40

# External labour-market risk per department name; any other name gets 0.5.
DEPT_MARKET_RISK = {"Sales": 0.8, "Technology": 0.4, "HR": 0.5,
                    "Finance": 0.6, "Operations": 0.7}
DEFAULT_MARKET_RISK = 0.5


def lookup(name: Column, table: dict[str, float], default: float) -> Column:
    """Exact-match lookup of ``name`` in a small constant table, else default."""
    expr = None
    for key, value in table.items():
        cond = name == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default).cast("double")
    return expr.otherwise(F.lit(default)).cast("double")


def dept_attrition_rate(name: Column, rates: dict[str, float] | None = None,
                        default: float = DEFAULT_ATTRITION_RATE) -> Column:
    return lookup(name, DEPT_ATTRITION_RATES if rates is None else rates, default)


def dept_market_risk(name: Column, risks: dict[str, float] | None = None,
                     default: float = DEFAULT_MARKET_RISK) -> Column:
    return lookup(name, DEPT_MARKET_RISK if risks is None else risks, default)
