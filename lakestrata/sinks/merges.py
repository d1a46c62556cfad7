"""Rewrites that touch only some partitions of a table, and that a failure can't half finish.

A keyed table is partitioned by a hash of its key, so a batch that changes few keys rewrites few
partitions. New rows first go to the table's journal, a folder of their own, and from there into
the table. If the second step is interrupted, the next call repeats it from the journal before it
does anything else. The journal is emptied afterwards. One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import paths
from lakestrata.catalog import Lake
from lakestrata.session import setting
from lakestrata.sinks.tables import CODEC, write_table

#: Partition column of keyed tables, and how many partitions a table gets unless told otherwise.
#: A partition should hold some 100 MB: a table of 10 TB wants 100,000.
PART, PARTS = "parte", 16
_PARTS_PROPERTY = "lakestrata.parts"
OVERWRITES = "spark.sql.sources.partitionOverwriteMode"
_DONE = "_done"  # the only column of an emptied journal


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def arranged(df: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """``df`` with the partition that each row belongs to, and the rows of a partition in one task.
    Grouping them by ``PART`` and the key needs no further shuffle."""
    return df.withColumn(PART, _part(key, parts)).repartition(PART)


def create_keyed(lake: Lake, layer: str, name: str, df: DataFrame, key: str, parts: int = PARTS) -> None:
    """Write ``df`` as a keyed table, in place of one that exists. Rows that have a ``PART`` are
    arranged by it already."""
    table = lake.table(layer, name)
    write_table(df if PART in df.columns else arranged(df, key, parts), table, "overwrite", PART, gathered=True)
    lake.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PARTS_PROPERTY}' = '{parts}')")


def read_keyed(lake: Lake, layer: str, name: str, parts: Sequence[int] | None = None) -> DataFrame:
    """The rows of a keyed table, or of some of its partitions; an interrupted change is finished first."""
    finish(lake, layer, name)
    rows = lake.read(layer, name)
    return (rows if parts is None else rows.where(F.col(PART).isin(list(parts)))).drop(PART)


def parts_with(lake: Lake, layer: str, name: str, batch: DataFrame, key: str) -> list[int]:
    """The partitions of a keyed table that keys of ``batch`` belong to."""
    return [r[0] for r in batch.select(_part(key, parts_of(lake, layer, name))).distinct().collect()]


def parts_of(lake: Lake, layer: str, name: str) -> int:
    """How many partitions a keyed table was made with."""
    shown = lake.spark.sql(f"SHOW TBLPROPERTIES {lake.table(layer, name)} ('{_PARTS_PROPERTY}')")
    return int(shown.first()["value"])


def merge_keyed(lake: Lake, layer: str, name: str, batch: DataFrame, key: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Change the partitions of a keyed table that hold keys of ``batch``.

    ``merge(rows, batch)`` gets the present rows of these partitions and returns their new rows.
    It should return the same rows when the batch comes again. They are arranged by partition
    unless ``merge`` did so, which shows by their ``PART``.
    """
    touched = parts_with(lake, layer, name, batch, key)
    if touched:
        def change(rows: DataFrame) -> DataFrame:
            merged = merge(rows.drop(PART), batch)
            return merged if PART in merged.columns else arranged(merged, key, parts_of(lake, layer, name))

        rewrite(lake, layer, name, change, touched)


def partition_column(spark: SparkSession, table: str) -> str | None:
    """The first partition column of a table, if it has any."""
    return next((c.name for c in spark.catalog.listColumns(table) if c.isPartition), None)


def rewrite(lake: Lake, layer: str, name: str, change: Callable[[DataFrame], DataFrame],
            values: Sequence[Any] | None = None, scattered: bool = False) -> None:
    """Replace rows of a table by ``change(rows)``: all of them, or those of the partitions with
    the given values. The files of replaced rows are deleted.

    Rows go into the journal, and from there into the table, in the order in which ``change`` leaves
    them. If it scatters the rows of a partition over many tasks, say so, and they are gathered first.
    """
    finish(lake, layer, name)
    spark, table, journal = lake.spark, lake.table(layer, name), lake.journal(layer, name)
    rows = spark.table(table)
    column = partition_column(spark, table)
    if column:
        emptied = rows.select(column).distinct()
        if values is not None:
            rows, emptied = (df.where(F.col(column).isin(list(values))) for df in (rows, emptied))
        emptied.write.mode("overwrite").parquet(f"{journal}/parts")
    new = change(rows).select(*rows.columns)
    if scattered and column:
        new = new.hint("rebalance", F.col(column))
    new.write.mode("overwrite").option("compression", CODEC).parquet(f"{journal}/rows")
    finish(lake, layer, name)


def finish(lake: Lake, layer: str, name: str) -> None:
    """Carry out what the table's journal holds, if anything."""
    spark, table, journal = lake.spark, lake.table(layer, name), lake.journal(layer, name)
    if not paths.exists(spark, f"{journal}/rows/_SUCCESS"):
        return
    rows = spark.read.parquet(f"{journal}/rows")
    if rows.columns == [_DONE]:
        return
    column = partition_column(spark, table)
    if column is None:
        rows.write.insertInto(table, overwrite=True)
    else:
        with setting(spark, OVERWRITES, "dynamic"):
            rows.write.insertInto(table, overwrite=True)
        none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in rows.schema if f.name != column)
        left = spark.read.parquet(f"{journal}/parts").join(rows.select(column).distinct(), column, "left_anti")
        with setting(spark, OVERWRITES, "static"):
            for (value,) in left.collect():
                spark.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = '{value}') SELECT {none} WHERE false")
    spark.catalog.refreshTable(table)
    rows.limit(0).select(F.lit(True).alias(_DONE)).write.mode("overwrite").parquet(f"{journal}/rows")
