"""As-of joins: give each event the state that held when it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of one key that a single task may sort; a key with more is dealt out.
SLICE_ROWS = 1_000_000


def join_as_of(events: DataFrame, states: DataFrame, key: str, at: str, since: str,
               slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every row of ``events`` with the columns of the state of its ``key`` that has the greatest
    ``since`` not above ``at``; without one, or with a null key or time, they are null.

    Events and states are merged by time and the last state is carried forward, so no pairs of
    them arise. A key with more than ``slice_rows`` events is dealt out to several tasks, each of
    which gets all of that key's states. There is at most one such key for every ``slice_rows``
    events, which bounds the broadcast. A state should have a ``since`` of its own among the
    states of its key. The columns of both sides, apart from the key, need different names.
    """
    own, more = events.columns, [c for c in states.columns if c != key]
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    hot = F.broadcast(events.where(known).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("_slices"))
                      .where("_slices > 1"))
    dealt = events.where(known).join(hot, key, "left").select(
        key, F.coalesce(F.pmod(F.xxhash64(*own), "_slices"), F.lit(0)).alias("_slice"), F.col(at).alias("_time"),
        F.struct(*own).alias("_event"))
    copied = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).join(hot, key, "left").select(
        key, F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_slices", F.lit(1)) - 1)).alias("_slice"),
        F.col(since).alias("_time"), F.struct(*more).alias("_state"))
    until_now = (Window.partitionBy(key, "_slice").orderBy("_time", F.col("_event").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (dealt.unionByName(copied, allowMissingColumns=True)
             .withColumn("_state", F.last("_state", ignorenulls=True).over(until_now))
             .where(F.col("_event").isNotNull()).select("_event.*", *[F.col(f"_state.{c}").alias(c) for c in more]))
    return found.unionByName(events.where(~known), allowMissingColumns=True)
