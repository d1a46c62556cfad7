"""Row versions: pick the current one, build histories and change logs, merge batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_order(df: DataFrame, key: str, order: Sequence[str]) -> list[str]:
    """Tie-break order: the given columns, then every other column in table order."""
    rest = [c for c in df.columns if c != key and c not in order]
    return list(order) + rest


def latest_version(df: DataFrame, key: str,
                   order: Sequence[str] = ("data_atualizacao", "data_inclusao"), within: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL-or-NULL ``key``: the row that is largest by ``order`` and
    then by the remaining columns in table order (NULL lowest).

    A single aggregation: the maximum of a struct compares field by field, so the
    winner is found in one shuffle with map-side partial aggregation, and repeated
    copies of a row collapse into one. ``within`` names columns that the key determines; rows that
    are arranged by them are not shuffled again.
    """
    fields = [c for c in version_order(df, key, order) if c not in within]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*within, key).agg(best)
            .select(*within, key, *[F.col(f"_best.{c}").alias(c) for c in fields])
            .select(*df.columns))


def merge_latest(target: DataFrame, batch: DataFrame, key: str,
                 order: Sequence[str] = ("data_atualizacao", "data_inclusao")) -> DataFrame:
    """Merge a batch into a table by key: the winner under ``latest_version`` ordering
    replaces the stored row, unknown keys are inserted, losing rows change nothing.
    Merging the same batch again gives the same table."""
    return latest_version(target.unionByName(batch), key, order)


def _changed(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def per_update(df: DataFrame, key: str, ts: str = "data_atualizacao",
               tie: Sequence[str] = ("data_inclusao",)) -> DataFrame:
    """One row per (key, update time); ties resolved as ``latest_version`` does."""
    rest = [c for c in version_order(df, key, [ts, *tie]) if c != ts]
    return (df.groupBy(key, ts)
            .agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_best"))
            .select(key, ts, "_best.*")
            .select(*df.columns))


def history(df: DataFrame, key: str, tracked: Sequence[str], ts: str = "data_atualizacao",
            tie: Sequence[str] = ("data_inclusao",)) -> DataFrame:
    """Slowly changing history: one row per version of the tracked attributes with
    ``valid_from``, ``valid_to`` (NULL while current) and ``is_current``."""
    rows = per_update(df, key, ts, tie)
    w = Window.partitionBy(key).orderBy(ts)
    lagged = rows.select(key, ts, *tracked,
                         *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                         F.row_number().over(w).alias("_n"))
    starts = F.lit(False)
    for c in tracked:
        starts = starts | _changed(c, f"_prev_{c}")
    versions = lagged.where((F.col("_n") == 1) | starts)
    w2 = Window.partitionBy(key).orderBy(ts)
    return (versions
            .withColumn("valid_to", F.lead(ts).over(w2))
            .select(key, F.col(ts).alias("valid_from"), *tracked, "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
