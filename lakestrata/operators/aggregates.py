"""Grouped aggregation with the naming of the gold aggregate action."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FUNCTIONS = ("sum", "avg", "count", "max", "min")


def _measure(df: DataFrame, column: str, func: str) -> Column:
    c = F.col(column)
    numeric = c.try_cast("double") if isinstance(df.schema[column].dataType, StringType) else c
    if func == "sum":
        return F.sum(numeric)
    if func == "avg":
        # Exact sum over the count, converted last: independent of summation order.
        return F.try_divide(F.sum(numeric).cast("double"), F.count(numeric))
    if func == "count":
        return F.count(c)
    if func == "max":
        return F.max(c)
    if func == "min":
        return F.min(c)
    raise ValueError(f"unknown aggregate function {func!r}; use one of {FUNCTIONS}")


def group_aggregate(df: DataFrame, keys: Sequence[str],
                    aggregations: Sequence[tuple[str, str]]) -> DataFrame:
    """Group by ``keys`` (none gives one row) and apply ``(column, function)`` pairs
    in order; each output is named ``<function>_<column>``. NULL keys form a group."""
    measures = [_measure(df, col, func.lower()).alias(f"{func.lower()}_{col}")
                for col, func in aggregations]
    return df.groupBy(*keys).agg(*measures) if keys else df.agg(*measures)


def parse_aggregations(spec: str) -> list[tuple[str, str]]:
    """Parse ``"col:func, col:func"`` into ordered pairs, keeping repeated columns."""
    pairs = []
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        if ":" not in item:
            raise ValueError(f"aggregation {item!r} must read column:function")
        column, func = (part.strip() for part in item.split(":", 1))
        pairs.append((column, func))
    return pairs
