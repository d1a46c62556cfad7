"""Assign rows to shards by a hierarchical weighted hash tree.

Shards sit in racks, racks in regions. A row descends the tree: at every node it draws an
exponential waiting time for each child, divided by the child's weight, and follows the
shortest. A child's draw depends on the row's key and the child's name only. So when a
child's weight changes, rows move to or from that child and nowhere else on this level.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import kept_table, running_sum, uniform


class Node(NamedTuple):
    """A region, rack or shard. A leaf carries the shard's number."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def group(name: str, children: list[Node]) -> Node:
    """A node above ``children`` that weighs as much as they do together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def cluster(shards: int, built_for: int, racks: int = 2, per_rack: int = 4) -> Node:
    """The tree of a cluster of equal shards.

    The first ``built_for`` shards fill regions of ``racks`` racks with ``per_rack`` shards.
    Each later one opens a region of its own, so a grown cluster moves rows only into the
    new shard: joining a present region would raise that region's weight and pull rows into
    its old shards too.
    """
    leaf = lambda i: Node(f"shard {i}", 1.0, (), i)
    first, regions = min(shards, built_for), []
    for at in range(0, first, racks * per_rack):
        inside = range(at, min(first, at + racks * per_rack))
        regions.append(group(f"region {at}", [
            group(f"rack {r}", [leaf(i) for i in inside[k:k + per_rack]])
            for k, r in zip(range(0, len(inside), per_rack), inside[::per_rack])]))
    regions += [group(f"region {i}", [group(f"rack {i}", [leaf(i)])]) for i in range(first, shards)]
    return group("cluster", regions)


def descend(tree: Node, key: str, seed: int = 5) -> Column:
    """The shard that the row's key leads to."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    live = [c for c in tree.children if c.weight > 0]
    if len(live) == 1:
        return descend(live[0], key, seed)
    waits = [F.struct((-F.log(F.lit(1.0) - uniform(seed, key, F.lit(c.name))) / c.weight).alias("wait"),
                      F.lit(i).alias("child")) for i, c in enumerate(live)]
    choice, out = F.array_min(F.array(*waits))["child"], None
    below = [descend(c, key, seed) for c in live]
    if all(c.shard is not None for c in live):
        return F.element_at(F.array(*below), choice + 1)
    for i, found in enumerate(below):
        out = F.when(choice == i, found) if out is None else out.when(choice == i, found)
    return out


#: Shards that a cluster of this size or more is taken to have begun with.
FIRST_SHARDS = 40


def assign(docs: DataFrame, shards: int = 40, built_for: int | None = None) -> DataFrame:
    """Shard and place within the shard of every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard, slot (gapless
    from 0 in each shard) and grown_shard (the shard if there were one more). The id alone
    decides, so repeated ids share a shard and null ids form one group. Null text is empty.
    ``built_for`` is the number of shards that the cluster began with; from there on, every
    further shard takes rows only into itself. It is 40 by default, or all shards if they are fewer,
    so a cluster that grows from a smaller size should name it.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    built_for = built_for or min(shards, FIRST_SHARDS)
    tree, grown = cluster(shards, built_for), cluster(shards + 1, built_for)
    rows = docs.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    rows = kept_table(rows.select("*", descend(tree, "doc_id").cast("int").alias("shard"),
                                  descend(grown, "doc_id").cast("int").alias("grown_shard")))
    placed = running_sum(rows, ["shard"], uniform(3, "doc_id"), F.lit(1).cast("long"), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
