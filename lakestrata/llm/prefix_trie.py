"""The prefix trie of conversations: which turns do conversations share from their start?

A node stands for a sequence of first turns that at least one conversation starts with. Conversations
are reduced to arrays of turn ids and range-partitioned by them, so each task holds a stretch of the
trie in depth-first order. A task pads its arrays to a matrix and sorts it; where a row differs from
the one before in a column or any column to its left, a node starts. All figures of a node are then
sums over its rows. Only nodes that a task shares with its neighbours are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import if_small, kept_table
from lakestrata.llm.words import mix

#: Columns of the matrix that are handled at a time, so one long conversation pads no other.
BLOCK = 64
_R = np.uint64(0x9E3779B97F4A7C15)
_NODE = ("node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long, ends array<long>, whole boolean, shard int")
_ARROW = pa.schema([(c.split()[0], pa.list_(pa.int64()) if "array" in c else
                     {"long": pa.int64(), "boolean": pa.bool_(), "int": pa.int32()}[c.split()[1]]) for c in _NODE.split(", ")])


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


class Rows(NamedTuple):
    """Conversations of one task: ids and turns laid end to end, the turns of row i from at[i]."""

    conv: np.ndarray
    at: np.ndarray
    length: np.ndarray
    turn: np.ndarray
    size: np.ndarray

    def block(self, rows: np.ndarray, low: int, values: np.ndarray) -> np.ndarray:
        """Turns ``low`` to ``low + BLOCK`` of some rows as a matrix, padded with 0."""
        width = min(BLOCK, int(self.length[rows].max()) - low)
        column = low + np.arange(width)
        there = column < self.length[rows, None]
        return np.where(there, values[np.where(there, self.at[rows, None] + column, 0)], 0)


def _sorted(rows: Rows, rank: np.ndarray) -> np.ndarray:
    """The order of the rows by turns and then id: stable sorts of the blocks, the last one first."""
    order = np.argsort(rows.conv, kind="stable")
    for low in range((int(rows.length.max(initial=0)) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        longer = rows.length[order] > low
        alive = order[longer]
        if len(alive):
            order = np.concatenate([order[~longer], alive[np.lexsort(rows.block(alive, low, rank).T[::-1])]])
    return order


def shard_nodes(rows: Rows, shard: int, shared_before: int, shared_after: int) -> Iterator[pa.RecordBatch]:
    """All nodes that the rows of a task belong to.

    ``shared_before`` and ``shared_after`` tell how many turns the first row shares with the last
    row of the previous task and the last row with the first one of the next task (-1: no task).
    A node that reaches into another task is not whole: its figures are this task's share.
    """
    rank = np.unique(rows.turn, return_inverse=True)[1] + 1
    order = _sorted(rows, rank)
    rows = rows._replace(conv=rows.conv[order], at=rows.at[order], length=rows.length[order])
    n = len(order)

    common = np.zeros(n + 1, np.int64)  # turns that a row shares with the row before it
    common[0], common[n] = shared_before, shared_after
    same = np.append(False, np.ones(n - 1, bool))
    alive, low = np.flatnonzero(rows.length > 0), 0
    while len(alive):
        matrix = rows.block(alive, low, rank)
        known = np.append(False, same[alive[1:]] & (np.diff(alive) == 1))
        change = np.append(np.ones((1, matrix.shape[1]), bool), matrix[1:] != matrix[:-1], 0) | (matrix == 0)
        new = np.logical_or.accumulate(np.column_stack([~known, change]), axis=1)[:, 1:]
        common[alive[1:]] += (~new[1:]).sum(1)
        same[alive] = ~new[:, -1]
        low += BLOCK
        alive = alive[rows.length[alive] > low]
    total = np.append(0, np.cumsum(rows.size))
    first = rows.at + np.maximum(common[:n], 0)
    saved = total[first] - total[rows.at]  # bytes of the shared turns
    leaf = common[1:] < rows.length  # the last of the rows that end at a childless node

    path, parent_id, parent_whole = np.zeros(n, np.uint64), np.zeros(n, np.int64), np.zeros(n, bool)
    own, before, parts = np.arange(n), np.zeros(n, np.int64), []
    for depth in range(int(rows.length.max()) + 1):
        if depth:
            stay = rows.length[own] >= depth
            own, path, before = own[stay], path[stay], before[stay]
            parent_id, parent_whole = parent_id[stay], parent_whole[stay]
            place = rows.at[own] + depth - 1
            parent, path = path, mix(path * _R + rows.turn[place].view(np.uint64) + np.uint64(depth))
        else:
            parent = path
        starts = np.flatnonzero(np.append(True, common[own[1:]] < depth))
        count = np.diff(np.append(starts, len(own)))
        whole = np.ones(len(starts), bool)
        whole[0] &= own[0] > 0 or shared_before < depth
        whole[-1] &= own[-1] < n - 1 or shared_after < depth
        again = common[own] >= depth
        ending = rows.length[own] == depth
        least = np.minimum.reduceat(rows.conv[own], starts)
        child = (common[own] <= depth) & ~ending
        ends = np.append(0, np.cumsum(np.add.reduceat(ending.astype(np.int64), starts)))
        known = parent_whole[starts] if depth else np.ones(len(starts), bool)
        parts.append(pa.RecordBatch.from_arrays([
            pa.array(path[starts].view(np.int64)), pa.array(parent[starts].view(np.int64)),
            pa.array(np.full(len(starts), depth)), pa.array(least),
            pa.array(parent_id[starts], mask=~known if depth else known), pa.array(count),
            pa.array(np.add.reduceat(child.astype(np.int64), starts)),
            pa.array(np.add.reduceat(leaf[own].astype(np.int64), starts)),
            pa.array(np.add.reduceat(np.where(again, saved[own] - before, 0), starts)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.conv[own[ending]])),
            pa.array(whole), pa.array(np.full(len(starts), shard, np.int32))], schema=_ARROW))
        if len(parts) == BLOCK:
            yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
            parts = []
        parent_id, parent_whole = np.repeat(least, count), np.repeat(whole, count)
        if depth:
            before = before + rows.size[place]
    if parts:
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _shared(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def turn_arrays(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """(conv_id, turns, sizes): the hashes and UTF-8 sizes of each conversation's turns in order."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.xxhash64(text("role"), text("text")).alias("id"),
        F.octet_length(text("text")).cast("long").alias("size")).alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("t"))
    return listed.select("conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes"))


def build(turns: DataFrame, others: DataFrame | None = None) -> Trie:
    """The trie of conversations given as rows (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; equal ones by a hash of their contents, so
    repeated rows are turns of their own. A null role or text is empty. ``others`` may list further
    conversations (conv_id), which count at the root if they have no turns. No rows give no nodes.

    ``nodes`` has one row per node: node (an id), conv_id (the smallest that starts with its turns),
    depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves (childless nodes in its
    subtree) and saved_bytes (text that storing shared turns once saves, in its subtree). ``ends``
    lists the conversations that have no further turn as (node, part, conv_ids), ids rising within a
    part and from part to part.

    The turns of one conversation, 16 bytes each, must fit in a row. Turns are told apart by 64-bit
    hashes. Two rows per task, a first and a last, pass through the driver.
    """
    own = turn_arrays(turns, others)
    shards = kept_table(own.repartitionByRange("turns", "conv_id").withColumn("shard", F.spark_partition_id()))
    edge = F.struct("turns", "conv_id")
    edges = sorted(shards.groupBy("shard").agg(F.min(edge).alias("first"), F.max(edge).alias("last")).collect())
    gaps = [-1, *(_shared(a["last"]["turns"], b["first"]["turns"]) for a, b in zip(edges, edges[1:])), -1]
    shared = {e["shard"]: gaps[k:k + 2] for k, e in enumerate(edges)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        length = table["turns"].combine_chunks().value_lengths().to_numpy()
        rows = Rows(table["conv_id"].to_numpy(), np.cumsum(length) - length, length.astype(np.int64),
                    np.append(_flat(table["turns"]), 0), np.append(_flat(table["sizes"]), 0))
        shard = table["shard"][0].as_py()
        yield from shard_nodes(rows, shard, *shared[shard])

    found = kept_table(shards.mapInArrow(run, _NODE))
    merged = kept_table(found.where("NOT whole").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]))
    above = merged.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_above"))
    nodes = (found.where("whole").select(*merged.columns).unionByName(merged)
             .join(if_small(above), ["parent", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).drop("parent", "_above"))
    ends = found.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids"))
    return Trie(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at each node, in decimal with commas between.

    The parts of a node are read one after the other, so no list of ids is ever held whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
                text = ",".join(map(str, ids.values.to_pylist())).encode()
                if new == node:
                    digest.update(b"," + text)
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = new, hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "part").mapInArrow(run, "node long, ends_sha256 string")
