"""Ranks over a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_ahead(df: DataFrame, value: str, out: str, descending: bool = False,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` sorts strictly before this row's.

    SQL's ``RANK() OVER (ORDER BY value)`` minus one, computed without a global window:

    1. rows collapse to a histogram of distinct values (map-side combined, so a value
       shared by a third of the rows becomes one row);
    2. the histogram is range-partitioned by value, so every partition holds a
       contiguous value range, and ranked inside each partition;
    3. the rows of all lower partitions are added as an offset (one number per
       partition, a list bounded by the partition count);
    4. rows pick up their value's rank by an equi-join on the value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("_v").desc() if descending else F.col("_v").asc()
    hist = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = hist.repartitionByRange(n, order).withColumn("_p", F.spark_partition_id())
    w = Window.partitionBy("_p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    sizes = local.groupBy("_p").agg(F.sum("_n").alias("_size"))
    wo = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wo), F.lit(0))).select("_p", "_offset")
    ranks = (local.join(F.broadcast(offsets), "_p")
             .select(F.col("_v").alias(value), (F.col("_before") + F.col("_offset")).alias(out)))
    return df.join(ranks, on=value, how="left")
