"""Row filters and column actions of the silver and gold layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Context, Decimal, InvalidOperation
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, NumericType


def _as_type(value: Any, target: DataType) -> Any:
    """``value`` as a value of the numeric type ``target``; None if there is no equal one."""
    try:
        number = Decimal(str(value).strip())
        if isinstance(target, FractionalType) and not isinstance(target, DecimalType):
            return float(number)
        scale = target.scale if isinstance(target, DecimalType) else 0
        fitted = number.quantize(Decimal(1).scaleb(-scale), context=Context(prec=80))
    except (InvalidOperation, ValueError):
        return None
    return str(fitted) if fitted == number else None


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value``; NULL never matches.

    A numeric column compares as a number, so '5', '5.0' and '5e0' are the same. The value is
    converted to the column's type (not the other way round), so the predicate reaches the
    Parquet scan; a value that has no equal in that type matches nothing.
    """
    target = df.schema[column].dataType
    if isinstance(target, NumericType):
        value = _as_type(value, target)
    return df.filter(F.col(column) == F.lit(value).try_cast(target))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the listed columns in the listed order; an unknown name is an error."""
    return df.select(*columns)


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``select_columns`` but names compare case-sensitively and every missing
    name is reported in one error."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"columns not found: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; an unknown name leaves the frame unchanged."""
    return df.withColumnRenamed(old, new)


def add_constant(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Add a literal column last, or replace an existing one in place."""
    return df.withColumn(column, F.lit(value))


def stamp_ingest_date(df: DataFrame, ingest_date: dt.date | str | None = None,
                      column: str = "dt_ingest") -> DataFrame:
    """Add the load date; pass ``ingest_date`` for a reproducible run."""
    value = F.current_date() if ingest_date is None else F.lit(ingest_date).cast("date")
    return df.withColumn(column, value)


def flag_not_null(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Keep every row and add a boolean that tells whether ``column`` is set."""
    return df.withColumn(flag, F.col(column).isNotNull())


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (compared case-insensitively), by position.

    Rows are untouched. Selecting by position works even when the repeated names come
    from two sides of a join, where selecting by name would be ambiguous.
    """
    seen: set[str] = set()
    keep: list[int] = []
    for i, name in enumerate(df.columns):
        if name.lower() not in seen:
            seen.add(name.lower())
            keep.append(i)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def run_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run a user query; ``{name}`` placeholders refer to the frames passed by name.

    A trailing semicolon is accepted and a query needs no input frame at all.
    """
    text = query.strip().rstrip(";").strip()
    return spark.sql(text, **frames) if frames else spark.sql(text)


def apply_actions(spark: SparkSession, df: DataFrame, actions: Sequence[tuple]) -> DataFrame:
    """Apply a chain of silver actions in order; later steps see earlier names.

    Each action is a tuple: ``("filter", column, value)``, ``("select", [columns])``,
    ``("rename", old, new)``, ``("add_col", column, value)`` or ``("query", sql)``,
    where the SQL names the current result ``{input}``.
    """
    for action in actions:
        kind, args = action[0], action[1:]
        if kind == "filter":
            df = filter_equals(df, *args)
        elif kind == "select":
            df = select_columns(df, *args)
        elif kind == "rename":
            df = rename_column(df, *args)
        elif kind == "add_col":
            df = add_constant(df, *args)
        elif kind == "query":
            df = run_sql(spark, args[0], input=df)
        else:
            raise ValueError(f"unknown action {kind!r}")
    return df
