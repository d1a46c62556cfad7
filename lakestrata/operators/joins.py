"""Equi-joins with the column layout of the gold join action."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_TYPES = {
    "inner": "inner", "cross": "inner",
    "left": "left", "left_outer": "left", "leftouter": "left",
    "right": "right", "right_outer": "right", "rightouter": "right",
    "full": "full", "outer": "full", "full_outer": "full", "fullouter": "full",
    "semi": "left_semi", "left_semi": "left_semi", "leftsemi": "left_semi",
    "anti": "left_anti", "left_anti": "left_anti", "leftanti": "left_anti",
}


def join_kind(how: str) -> str:
    """Spark's name of a join type; an unknown one is an error."""
    if how.lower() not in _JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    return _JOIN_TYPES[how.lower()]


def join_tables(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                suffix: str = "_b") -> DataFrame:
    """Join on equal values of ``keys`` (NULL never matches).

    Output: every left column in its order, then the right non-key columns in theirs;
    a right name that clashes gets ``suffix`` until it is unique. Keys are coalesced
    from both sides, as SQL ``USING`` does, so right-only rows keep their key. Semi and
    anti joins return left columns only; ``cross`` keeps the key condition.
    """
    kind, keys = join_kind(how), list(keys)
    if kind in ("left_semi", "left_anti"):
        joined = left.join(right.select(*keys), on=keys, how=kind)
        return joined.select(*[F.col(f"`{c}`") for c in left.columns])
    taken = {c.lower() for c in left.columns}
    key_set = {k.lower() for k in keys}
    renames: dict[str, str] = {}
    for name in right.columns:
        if name.lower() in key_set:
            continue
        new = name
        while new.lower() in taken:
            new += suffix
        taken.add(new.lower())
        renames[name] = new
    right = right.withColumnsRenamed({k: v for k, v in renames.items() if k != v})
    joined = left.join(right, on=keys, how=kind)
    return joined.select(*[F.col(f"`{c}`") for c in left.columns],
                         *[F.col(f"`{c}`") for c in renames.values()])
