"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import ensure_checkpoint_dir

#: A table of ids with at most this many rows (some 16 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def kept_table(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, so later steps reread it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def if_small(ids: DataFrame) -> DataFrame:
    """``ids`` with a broadcast hint when its counted rows are few; otherwise Spark shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def free_memory() -> None:
    """Return what is free to the system at the end of a task, as Python workers live on between
    tasks and would keep it from those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    if trim:
        trim(0)


def by_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]
        free_memory()

    return df.mapInArrow(run, schema)


def row_name() -> Column:
    """What tells the rows of a corpus apart: doc_id and two hashes of the text, as ids may be
    null or repeated. Null and empty texts are the same."""
    text = F.coalesce("text", F.lit(""))
    return F.struct("doc_id", F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("hash2"))


def only_named(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose name is a doc_id of ``kept``, with the other columns of ``kept``.
    Rows that repeat doc_id and text are one row if ``kept`` counts several ``_rows``."""
    kept = kept_table(kept.withColumnRenamed("doc_id", "_id"))
    found = docs.withColumn("_name", row_name()).join(if_small(kept), F.col("_name").eqNullSafe(F.col("_id")))
    if not kept.where("_rows > 1").isEmpty():
        found = found.dropDuplicates(["_name"])
    return found.drop("_name", "_id", "_rows")


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def running_sum(df: DataFrame, within: list[str], place: Column, value: Column, out: str,
                rows_per_range: int = 5_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come before a row.

    ``place`` is an evenly spread number in [0, 1) that orders the rows of a group. Each group
    is cut into ranges of about ``rows_per_range`` rows, so a group that holds a third of the
    table is summed by many tasks; the ranges' totals are added as offsets. Rows with equal
    places follow each other in the order of their other columns. ``df`` is read three times
    and should be a small kept table. Null is a group of its own.
    """
    keys = [f"_k{i}" for i in range(len(within))]
    same = [F.struct(F.col(w).isNull(), F.col(w)).alias(k) for w, k in zip(within, keys)]
    rows = df.select("*", *same, place.alias("_place"), value.alias("_value"))
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_range).alias("_ranges"))
    rows = kept_table(rows.join(if_small(kept_table(sizes)), keys)
                      .withColumn("_range", F.floor(F.col("_place") * F.col("_ranges"))))
    offsets = (rows.groupBy(*keys, "_range").agg(F.sum("_value").alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(
                   Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_sum"))
    order = Window.partitionBy(*keys, "_range").orderBy("_place", *[F.col(f"`{c}`") for c in df.columns])
    inner = F.coalesce(F.sum("_value").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("_inner", inner).join(if_small(kept_table(offsets)), [*keys, "_range"])
            .select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_inner") + F.col("_offset")).alias(out)))
